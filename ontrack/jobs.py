"""Jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the input tables as
``<name>.parquet`` (``order_lines_raw``, ``score_requests``,
``holdout_scores``, ``customer_markets``).  Each job reads what it needs, runs its plan and
returns the result as a DataFrame; jobs that also write (snapshots, model
files, appended or merged tables, stream sinks) keep their files under the
session's shared working root (see ``ontrack.config``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack import config, schemas
from ontrack.functions import delivery
from ontrack.functions.time_formats import FEED_TIME, ISO_TIME, format_counts, time_formats
from ontrack.functions.times import utc_wall_clock
from ontrack.operators.audit import row_counts
from ontrack.operators import labels, ranking, sketches
from ontrack.operators.dedup import first_per_key, latest_per_key
from ontrack.plans import calibration, consolidation, customers, drivers, evaluation, explanation, features, forecast, growing
from ontrack.plans import importance, kpis, modeling, prices, quality, reports, staging, warehouse
from ontrack.sources import appends, csv_feed, feed_files, fs, parts, upsert, versioned
from ontrack.sources.tables import (
    FEED, read_customer_markets, read_feed, read_holdout_scores, read_score_requests, table_path, written,
)


# -- staging and the star schema ---------------------------------------------------------------

def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed in warehouse names and types, one row per feed row."""
    return staging.stage_feed(read_feed(spark, data_dir))


def fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first staged row of every order line."""
    return warehouse.fact_lines(staged(spark, data_dir))


# Raise this when tables or models come out differently for the same feed, so that published ones are built anew.
TABLE_LOGIC = 3


def input_tag(spark: SparkSession, data_dir: str) -> str:
    """Tag of what is built from one feed: its folder, its files' sizes and modification times, and the logic of the tables."""
    return config.data_tag(f"{data_dir}#{TABLE_LOGIC}#" + fs.signature(spark, table_path(data_dir, FEED)))


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    return config.job_dir(spark, "warehouse", input_tag(spark, data_dir))


def published_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The published star of this input, refreshing the warehouse first if none is published."""
    root = warehouse_root(spark, data_dir)
    found = warehouse.published_star(spark, root)
    if found is None:
        warehouse.full_refresh(spark, staged(spark, data_dir), root).collect()
        found = warehouse.published_star(spark, root)
    return found


def warehouse_full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, audit and publish the star as a new version; one row count per table."""
    return warehouse.full_refresh(spark, staged(spark, data_dir), warehouse_root(spark, data_dir))


def staged_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir)


def parse_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.parse_timestamps(read_feed(spark, data_dir))


def date_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.date_keys(read_feed(spark, data_dir))


def dedup_keep_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_per_key(read_feed(spark, data_dir), ["order_item_id"], ["src_pos"])


def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_date(staged(spark, data_dir))


def dim_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_customer(staged(spark, data_dir))


def dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_product(staged(spark, data_dir))


def dim_geography_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_geography(staged(spark, data_dir))


def dim_shipping_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_shipping_mode(staged(spark, data_dir))


def fact_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact, with keys looked up in dimensions that are written to a new folder first."""
    feed = staged(spark, data_dir)
    return warehouse.fact_orders(feed, warehouse.write_dimensions(feed, config.fresh_dir(spark, "fact")))


def constraint_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a freshly built star, written to a new folder so each table is computed once."""
    return warehouse.constraint_audit(warehouse.write_star(staged(spark, data_dir), config.fresh_dir(spark, "audit")))


def row_count_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_counts(published_star(spark, data_dir))


def star_denormalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.star_denormalize(published_star(spark, data_dir))


# -- KPIs -------------------------------------------------------------------------------------

def delivery_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_lines(spark, data_dir).select("order_item_id", *[
        c.alias(n) for n, c in delivery.flag_columns().items()
    ])


def kpi_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_summary(fact_lines(spark, data_dir))


def mode_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.mode_scorecard(fact_lines(spark, data_dir))


def market_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.market_performance(fact_lines(spark, data_dir))


def _first_product_rows(st: DataFrame) -> DataFrame:
    return first_per_key(
        st.select("product_card_id", "product_name", "category_name", "src_pos"), ["product_card_id"], ["src_pos"]
    )


def _first_customer_rows(st: DataFrame) -> DataFrame:
    return first_per_key(st.select("customer_id", "customer_segment", "src_pos"), ["customer_id"], ["src_pos"])


def category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand by the categories of product members."""
    st = staged(spark, data_dir)
    return kpis.category_demand_monthly(warehouse.fact_lines(st), _first_product_rows(st))


def customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines whose segment is that of their customer member."""
    st = staged(spark, data_dir)
    customers = _first_customer_rows(st).select("customer_id", "customer_segment")
    return warehouse.fact_lines(st).drop("customer_segment").join(customers, "customer_id", "left")


def category_demand_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_demand(spark, data_dir)


def problem_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.problem_routes(fact_lines(spark, data_dir))


def segment_profitability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.segment_profitability(customer_lines(spark, data_dir))


def kpi_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs as they stood after each month of extraction, taken in one by one."""
    feed = staged(spark, data_dir)
    month = F.date_format(utc_wall_clock("extracted_at"), "yyyy-MM")
    growing_views = growing.GrowingViews(spark, config.fresh_dir(spark, "kpi_history"))
    for name in sorted(r[0] for r in feed.select(month).distinct().collect()):
        start = _dt.datetime.strptime(name, "%Y-%m").replace(tzinfo=_dt.timezone.utc)
        end = (start + _dt.timedelta(days=31)).replace(day=1)
        growing_views.take(name, feed.where((F.col("extracted_at") >= F.lit(start)) & (F.col("extracted_at") < F.lit(end))))
    return growing_views.history().select(F.to_date("increment", "yyyy-MM").alias("as_of_month"), "*").drop("increment")


def monthly_delivery_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_delivery_trend(fact_lines(spark, data_dir))


def mode_market_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.mode_market_matrix(fact_lines(spark, data_dir))


def customer_delivery_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.customer_delivery_profile(fact_lines(spark, data_dir))


def product_delay_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    st = staged(spark, data_dir)
    return kpis.product_delay_ranking(warehouse.fact_lines(st), _first_product_rows(st))


def sla_reset_proposal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.sla_reset_proposal(fact_lines(spark, data_dir))


def cross_market_lanes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cross_market_lanes(fact_lines(spark, data_dir), read_customer_markets(spark, data_dir))


def reorder_after_late_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.reorder_after_late(fact_lines(spark, data_dir))


def consolidate_shipments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidation.consolidate_shipments(fact_lines(spark, data_dir))


def product_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.product_price_history(fact_lines(spark, data_dir))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast; its backtest error is written beside it, with that of repeating last year."""
    rows = written(forecast.demand_forecast(category_demand(spark, data_dir)), "forecast")
    forecast.backtest_error(rows).write.json(config.fresh_dir(spark, "forecast_error"))
    return rows.drop("last_year_units")


def kpi_target_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_target_gap(kpis.kpi_summary(fact_lines(spark, data_dir)))


def domain_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.domain_values(published_star(spark, data_dir))


def top_category_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_category_trend(category_demand(spark, data_dir))


def worst_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_routes(kpis.route_stats(fact_lines(spark, data_dir)))


def markets_by_otif_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.markets_by_otif(kpis.market_performance(fact_lines(spark, data_dir)))


def kpi_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six KPI views over the published warehouse of this input."""
    return reports.kpi_views(published_star(spark, data_dir))


def publish_kpi_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.publish_views(spark, kpi_views(spark, data_dir))


def snapshot_root(spark: SparkSession, data_dir: str) -> str:
    return config.job_dir(spark, "snapshots", input_tag(spark, data_dir))


def snapshot_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    values = reports.domain_values(published_star(spark, data_dir))
    return reports.export_snapshots(spark, kpi_views(spark, data_dir), values, snapshot_root(spark, data_dir))


def snapshot_scan_job(spark: SparkSession, data_dir: str, view: str = "vw_shipping_mode_scorecard",
                      source: str = "snapshot") -> DataFrame:
    """A view read back from its newest snapshot (exporting one first if none exists)."""
    root = snapshot_root(spark, data_dir)
    if source == "snapshot" and versioned.latest(root, spark) is None:
        snapshot_export_job(spark, data_dir).collect()
    if source == "live":
        reports.publish_views(spark, kpi_views(spark, data_dir))
    return reports.scan_view(spark, view, source, root)


def domains_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    values = reports.domain_values(published_star(spark, data_dir))
    path = config.fresh_dir(spark, "domains")
    reports.write_domains_json(values, path)
    return reports.read_domains_json(spark, path)


# -- feed quality ------------------------------------------------------------------------------

def feed_validation_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean rows and quarantined rows (with their reasons) to a new folder; the quarantine read back."""
    raw = read_feed(spark, data_dir)
    out = config.fresh_dir(spark, "feed_validation")
    quality.clean_rows(raw).write.mode("errorifexists").parquet(f"{out}/clean")
    quality.quarantine(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def feed_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(read_feed(spark, data_dir))


def resent_line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_lines(read_feed(spark, data_dir))


def extraction_lag_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.extraction_lag_profile(read_feed(spark, data_dir))


def late_arrival_daily_revision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_revision(staged(spark, data_dir))


# -- features ----------------------------------------------------------------------------------

def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled model input over the published warehouse."""
    return features.training_set(warehouse.star_denormalize(published_star(spark, data_dir)))


def late_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.late_label(fact_lines(spark, data_dir))


def cross_market_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cross_market_flag(warehouse.star_denormalize(published_star(spark, data_dir)))


def training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir)


def class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.class_balance(training_rows(spark, data_dir))


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.class_weights(training_rows(spark, data_dir))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_of(spark, data_dir)


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standard_scale(training_rows(spark, data_dir))


def one_hot_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot_encode(training_rows(spark, data_dir), read_score_requests(spark, data_dir))


def feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.feature_vectors(training_rows(spark, data_dir))


def request_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.request_features(read_score_requests(spark, data_dir))


def request_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    domains = reports.domain_values(published_star(spark, data_dir))
    return features.request_validation(read_score_requests(spark, data_dir), domains)


def late_driver_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.late_driver_report(training_rows(spark, data_dir))


def feature_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.feature_drift(training_rows(spark, data_dir), modeling.request_rows(read_score_requests(spark, data_dir)))


# -- evaluation of hold-out scores -------------------------------------------------------------

def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(read_holdout_scores(spark, data_dir))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(read_holdout_scores(spark, data_dir))


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(read_holdout_scores(spark, data_dir))


def threshold_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_table(read_holdout_scores(spark, data_dir))


def select_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.select_model(evaluation.roc_auc(read_holdout_scores(spark, data_dir)))


def cost_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cost_sweep(read_holdout_scores(spark, data_dir))


def optimal_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.optimal_threshold(read_holdout_scores(spark, data_dir))


def risk_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.risk_bands(read_holdout_scores(spark, data_dir))


def risk_band_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.risk_band_summary(read_holdout_scores(spark, data_dir))


def cutoff_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cutoff_summary(read_holdout_scores(spark, data_dir))


def calibration_root(spark: SparkSession, data_dir: str) -> str:
    return config.job_dir(spark, "calibration", config.data_tag(data_dir))


def calibrate_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's hold-out scores and publish the result for later scoring."""
    fitted = calibration.calibrate(read_holdout_scores(spark, data_dir))
    return calibration.save(spark, fitted, calibration_root(spark, data_dir))


def metrics_report_job(spark: SparkSession, data_dir: str, run_at: _dt.datetime | None = None) -> DataFrame:
    """The report of the hold-out models, also written as JSON under a new folder."""
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc)
    report = evaluation.metrics_report(read_holdout_scores(spark, data_dir), run_at)
    path = config.fresh_dir(spark, "metrics_report")
    evaluation.write_metrics_report(report, path)
    return evaluation.read_metrics_report(spark, path, report.schema).orderBy("model_name")


# -- training, persistence and scoring ---------------------------------------------------------

def model_root(spark: SparkSession, data_dir: str) -> str:
    return config.job_dir(spark, "models", input_tag(spark, data_dir))


def split_of(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train or test for every delivered line; needs the fact alone."""
    return features.stratified_split(features.late_label(published_star(spark, data_dir)["fact_orders"]), seed=seed)


def test_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The rows held out for testing, written once because jobs score them several times."""
    split = split_of(spark, data_dir, seed)
    held_out = split.where(F.col("split") == "test").select("order_item_id")
    return written(training_rows(spark, data_dir).join(held_out, "order_item_id"), "test_rows")


def train_late_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both candidates, evaluate on the test split, save the better one; metrics per candidate."""
    training, split = training_rows(spark, data_dir), split_of(spark, data_dir)
    return modeling.train_and_save(spark, training, split, model_root(spark, data_dir))


def train_customer_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of the baseline with and without the flag for international orders.

    The flag compares the order's market with the customer's own.  Both models'
    AUC and their difference are written under a new folder.
    """
    training = customers.with_customer_market(
        training_rows(spark, data_dir), fact_lines(spark, data_dir), read_customer_markets(spark, data_dir))
    scored = written(modeling.compare_without(training, split_of(spark, data_dir), "is_international"), "market_scores")
    auc = {c: ranking.roc_auc(scored.withColumn("model", F.lit(c)), ["model"], score=c).first()
           for c in ("score_with", "score_without")}
    values = [row["roc_auc"] if row else None for row in auc.values()]
    report = spark.createDataFrame([tuple(values)], "auc_with double, auc_without double")
    report.withColumn("gain", F.col("auc_with") - F.col("auc_without")).write.json(config.fresh_dir(spark, "market_auc"))
    return scored


def trained_root(spark: SparkSession, data_dir: str) -> str:
    """The model root of this input, training first when no model is published yet."""
    root = model_root(spark, data_dir)
    if versioned.latest(root, spark) is None:
        train_late_model_job(spark, data_dir).collect()
    return root


def _candidate_test_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model = modeling.load_candidate(spark, trained_root(spark, data_dir), name)
    return modeling.score(model, test_rows(spark, data_dir), ["order_item_id", "is_late"])


def train_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _candidate_test_scores(spark, data_dir, modeling.LOGISTIC)


def train_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _candidate_test_scores(spark, data_dir, modeling.BOOSTED)


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with the selected model in memory and after a save and reload."""
    _, model = modeling.load_selected(spark, trained_root(spark, data_dir))
    path = config.fresh_dir(spark, "model_roundtrip")
    model.write().save(path)
    reloaded = modeling.load_model(spark, path)
    test = test_rows(spark, data_dir)
    before = modeling.score(model, test, ["order_item_id"], "score_before")
    after = modeling.score(reloaded, test, ["order_item_id"], "score_after")
    return before.join(after, "order_item_id")


def score_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = modeling.load_selected(spark, trained_root(spark, data_dir))
    rows = modeling.request_rows(read_score_requests(spark, data_dir))
    return modeling.score(model, rows, ["request_id"], "probability")


def score_request_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests, quarantine the invalid ones with their rules, score and band the rest."""
    _, model = modeling.load_selected(spark, trained_root(spark, data_dir))
    requests = read_score_requests(spark, data_dir)
    domains = reports.domain_values(published_star(spark, data_dir))
    checked = features.request_validation(requests, domains)
    out = config.fresh_dir(spark, "score_batch")
    checked.where(~F.col("is_valid")).write.mode("errorifexists").parquet(f"{out}/quarantine")
    valid = modeling.request_rows(requests).join(checked.where("is_valid").select("request_id"), "request_id")
    scored = modeling.score(model, valid, ["request_id"], "probability")
    bands = evaluation.risk_columns(F.col("probability"))
    scored.select("request_id", "probability", bands["prediction"].alias("prediction"),
                  bands["risk_level"].alias("risk_level")).write.mode("errorifexists").parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def backtest_late_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's lines scored by a model of earlier quarters; rows and AUC per quarter go to a new folder."""
    day = F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd")
    quarters = published_star(spark, data_dir)["fact_orders"].select(
        "order_item_id", F.trunc(day, "quarter").alias("quarter_start"))
    scored, report = modeling.backtest(training_rows(spark, data_dir).join(quarters, "order_item_id"))
    report.coalesce(1).write.json(config.fresh_dir(spark, "backtest_report"))
    return scored


def explain_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What raises or lowers each request's risk, by the saved logistic model."""
    model = modeling.load_candidate(spark, trained_root(spark, data_dir), modeling.LOGISTIC)
    split = split_of(spark, data_dir).where(F.col("split") == "train").select("order_item_id")
    train = training_rows(spark, data_dir).join(split, "order_item_id")
    return explanation.explain_scores(model, train, modeling.request_rows(read_score_requests(spark, data_dir)))


def compare_shipping_modes(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Each request scored under every shipping mode and its usual promise; fails when no model is saved under ``root``."""
    _, model = modeling.load_selected(spark, root)
    modes = kpis.sla_reset_proposal(fact_lines(spark, data_dir)).select("shipping_mode_name", "promised_days")
    promises = {r[0]: r[1] for r in modes.collect()}  # a handful of modes
    return explanation.compare_modes(model, modeling.request_rows(read_score_requests(spark, data_dir)), promises)


def compare_shipping_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_shipping_modes(spark, data_dir, trained_root(spark, data_dir))


def permutation_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = modeling.load_selected(spark, trained_root(spark, data_dir))
    return importance.permutation_importance(model, test_rows(spark, data_dir))


def analyze_model_costs(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The analysis job: reload the saved model, rebuild the test split, sweep costs, rank features.

    Fails when no model is saved under ``root``.  Writes the cost sweep and the
    importance table under a new folder; returns the cost summary.
    """
    name, model = modeling.load_selected(spark, root)
    test = test_rows(spark, data_dir)
    scored = evaluation.scored_rows(
        modeling.score(model, test, ["order_item_id", "is_late"]).withColumn("model_name", F.lit(name)), rounded=False)
    sweep = evaluation.sweep(scored)
    out = config.fresh_dir(spark, "analysis")
    sweep.write.mode("errorifexists").parquet(f"{out}/cost_sweep")
    importance.permutation_importance(model, test).write.mode("errorifexists").parquet(f"{out}/importance")
    best = evaluation.optimal_threshold_from_sweep(spark.read.parquet(f"{out}/cost_sweep"))
    return best.select("model_name", "best_cutoff", "best_cost", "base_cost", "saving", "saving_pct")


def analyze_model_costs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyze_model_costs(spark, data_dir, trained_root(spark, data_dir))


# -- sources and sinks -------------------------------------------------------------------------

def csv_feed_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as headed Latin-1 CSV under a new folder and read it back with the feed schema."""
    path = config.fresh_dir(spark, "csv_feed")
    csv_feed.write_csv(read_feed(spark, data_dir), path)
    return csv_feed.read_csv(spark, path, schemas.RAW_FEED)


def load_feed_files(spark: SparkSession, folder: str, *, time_patterns: Sequence[str] = (FEED_TIME, ISO_TIME),
                    null_markers: Sequence[str] = feed_files.NULL_MARKERS, encoding: str = "ISO-8859-1") -> DataFrame:
    """Staged rows of all headed CSV files under ``folder``, whatever the order and choice of their columns.

    Columns are matched by name; files without order_item_id are refused, and so are
    time formats that contradict each other.  Each file's missing and unknown columns
    and the times read in each format are written under a new folder.
    """
    formats = time_formats(time_patterns)
    layouts = feed_files.headers(spark, folder, encoding)
    raw = feed_files.read_by_header(spark, folder, schemas.RAW_FEED, required=["order_item_id"], position="src_pos",
                                    null_markers=null_markers, encoding=encoding, multi_line=True)
    out = config.fresh_dir(spark, "feed_load")
    feed_files.layout_report(spark, layouts, schemas.RAW_FEED.fieldNames()).write.json(f"{out}/layouts")
    format_counts(raw, staging.TIME_COLUMNS, formats).write.json(f"{out}/time_formats")
    return staging.stage_feed(raw, formats)


def _extraction_years(df: DataFrame) -> list[int]:
    """The distinct extraction years (a handful of values) that split the feed into increments."""
    return sorted(r[0] for r in df.select(F.year(utc_wall_clock("extracted_at"))).distinct().collect())


def _extracted_in(df: DataFrame, year: int) -> DataFrame:
    """Rows extracted in a UTC year, as a plain range that the file scan can use."""
    start, end = (_dt.datetime(y, 1, 1, tzinfo=_dt.timezone.utc) for y in (year, year + 1))
    return df.where((F.col("extracted_at") >= F.lit(start)) & (F.col("extracted_at") < F.lit(end)))


def table_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged feed to a new table one extraction year at a time; the table afterwards."""
    st = staged(spark, data_dir)
    root = config.fresh_dir(spark, "appended_feed")
    for year in _extraction_years(st):
        appends.append_batch(spark, root, _extracted_in(st, year), f"y{year}")
    return appends.read_table(spark, root, schemas.STAGED)


LABELS = ["delivery_status", "shipping_mode", "customer_segment", "category_name", "market", "type"]


def conform_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of the feed's labels and the one to use for each.

    The feed in those spellings is written to a new folder, as a table of the same name: every
    other job can run on that folder, and then counts ``late delivery `` as late.
    """
    feed = read_feed(spark, data_dir)
    spellings = written(labels.label_spellings(feed, LABELS), "spellings")
    labels.with_labels(feed, spellings, LABELS).write.parquet(table_path(config.fresh_dir(spark, "conformed"), FEED))
    return spellings


NO_MONTH = "none"


def store_by_month(spark: SparkSession, staged_feed: DataFrame, root: str) -> None:
    """Store the first row of each order line under the month of its order."""
    lines = warehouse.fact_lines(staged_feed)
    parts.store(spark, root, lines, F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit(NO_MONTH)))


def reload_order_month(spark: SparkSession, staged_feed: DataFrame, root: str, month: str | None = None) -> None:
    """Replace each line of one order month (``yyyy-MM``, default the latest) by its latest version.

    Lines stay in their month, whatever the new version says, and no other month is read or written.
    """
    month = month or max((m for m in parts.folders(spark, root) if m != NO_MONTH), default=None)
    if month is None:
        return
    lines = parts.read(spark, root, schemas.STAGED, [month]).select("order_item_id")
    revised = staged_feed.join(lines, "order_item_id", "left_semi")
    parts.replace(spark, root, month, latest_per_key(revised, UPSERT_KEYS, UPSERT_VERSION).select(schemas.STAGED.fieldNames()))


def reload_order_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact by order month and reload its latest month; the whole fact afterwards."""
    feed, root = staged(spark, data_dir), config.fresh_dir(spark, "fact_by_month")
    store_by_month(spark, feed, root)
    reload_order_month(spark, feed, root)
    return parts.read(spark, root, schemas.STAGED)


UPSERT_KEYS = ["order_item_id"]
UPSERT_VERSION = ["extracted_at", "src_pos"]


def _merged_increments(spark: SparkSession, data_dir: str) -> str:
    """A new keyed table holding the staged feed in yearly increments; returns its folder."""
    st = staged(spark, data_dir)
    root = config.fresh_dir(spark, "fact_latest")
    for year in _extraction_years(st):
        increment = _extracted_in(st, year)
        upsert.merge_increment(spark, root, increment, UPSERT_KEYS, UPSERT_VERSION, f"y{year}")
    return root


def fact_upsert_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged feed into a keyed table in yearly increments; each line at its latest version."""
    root = _merged_increments(spark, data_dir)
    return upsert.read_latest(spark, root, schemas.STAGED, UPSERT_KEYS, UPSERT_VERSION)


def compact_fact_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the increments of the latest-version fact into one checked base; that base alone."""
    root = _merged_increments(spark, data_dir)
    return upsert.compact(spark, root, schemas.STAGED, UPSERT_KEYS, UPSERT_VERSION)


# -- approximate aggregates --------------------------------------------------------------------

def approx_distinct_by_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct(
        read_feed(spark, data_dir), ["market"], {"approx_customers": "customer_id", "approx_orders": "order_id"})


def approx_delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = fact_lines(spark, data_dir).where(F.col("shipping_mode_name").isNotNull())
    q = sketches.approx_quantiles(
        lines.withColumn("delay", delivery.delay_days()), ["shipping_mode_name"], "delay",
        {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99})
    return q.select("shipping_mode_name", F.col("n").alias("lines"), "p50_delay", "p90_delay", "p99_delay")


def frequent_products_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least 1.5% of feed rows: every product above 2% and none below 1%."""
    return sketches.heavy_hitters(read_feed(spark, data_dir).select("product_card_id"), "product_card_id", 0.015)
