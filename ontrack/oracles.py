"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each query's SQL lives in ``plans/sql/<query>.sql``; queries over fact lines
or scored hold-out rows start with a shared prefix.  Tables are expected as
views named after the input tables (``order_lines_raw``, ``holdout_scores``, ``customer_markets``).
The SQL is an independent statement of each result, used by the tests.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent / "plans" / "sql"

_PREFIX = {
    "kpi_summary": "fact_lines",
    "mode_scorecard": "fact_lines",
    "market_performance": "fact_lines",
    "problem_routes": "fact_lines",
    "delivery_flags": "fact_lines",
    "cross_market_lanes": "fact_lines",
    "sla_reset_proposal": "fact_lines",
    "product_price_history": "fact_lines",
    "reorder_after_late": "fact_lines",
    "late_label": "fact_lines",
    "roc_auc": "holdout_scored",
    "confusion_matrix": "holdout_scored",
    "cost_sweep": "holdout_scored",
    "threshold_table": "holdout_scored",
    "risk_bands": "holdout_scored",
}
_PLAIN = ["dedup_keep_first", "dim_shipping_mode", "parse_timestamps", "late_arrival_daily_revision"]


def oracle(name: str) -> str:
    body = (_DIR / f"{name}.sql").read_text()
    prefix = _PREFIX.get(name)
    if prefix is None:
        return body
    head = "\n".join(l for l in (_DIR / f"{prefix}.sql").read_text().splitlines() if not l.startswith("--"))
    return head + "\n" + body


def all_oracles() -> dict[str, str]:
    return {n: oracle(n) for n in [*_PREFIX, *_PLAIN]}
