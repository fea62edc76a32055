"""Inputs at the borders: nothing to rank, unseen categories, unlisted models, new files in a folder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ontrack import jobs
from ontrack.operators.sequence import dense_sequence
from ontrack.plans import evaluation, modeling, quality
from ontrack.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from ontrack.sources import fs
from ontrack.sources.tables import read_feed
from tests.edge_feed import edge_feed

HOLDOUT = "order_item_id long, model_name string, is_late int, score double"


def test_numbering_of_no_rows_and_of_one_range(spark):
    rows = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    assert dense_sequence(rows.where("k > 9"), ["k"], "n").count() == 0
    assert sorted(map(tuple, dense_sequence(rows, ["k"], "n", ranges=1).collect())) == [(1, 1), (2, 2), (3, 3)]


def test_auc_without_any_score_is_empty(spark):
    assert evaluation.roc_auc(spark.createDataFrame([(1, "m", 1, None)], HOLDOUT)).count() == 0


def test_listed_model_wins_a_tie(spark):
    auc = spark.createDataFrame([("aaa_unlisted", 0.7), (evaluation.CANDIDATE_ORDER[0], 0.7)], "model_name string, roc_auc double")
    assert evaluation.select_model(auc).first()["model_name"] == evaluation.CANDIDATE_ORDER[0]


@pytest.mark.parametrize(("score", "hits"), [(0.496, 0), (0.5, 1), (0.57, 1)])
def test_unrounded_probability_meets_a_cutoff_only_from_it_on(spark, score, hits):
    scored = evaluation.scored_rows(spark.createDataFrame([(1, "m", 1, score)], HOLDOUT), rounded=False)
    assert evaluation.confusion_at(scored, [50]).first()["tp"] == hits


def test_cutoff_summary_has_round_cutoffs_and_costs(spark):
    rows = spark.createDataFrame([(1, "m", 1, 0.4), (2, "m", 0, 0.6)], HOLDOUT)
    found = {float(r["cutoff"]): r["cost"] for r in evaluation.cutoff_summary(rows).collect()}
    assert len(found) == 9 and found[0.4] == 25 and found[0.45] == 175 and found[0.65] == 150


def test_report_keeps_microseconds(spark, sf0001):
    run_at = dt.datetime(2020, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)
    report = jobs.metrics_report_job(spark, sf0001, run_at).select(F.unix_micros("trained_at").alias("t")).first()
    assert report["t"] % 1_000_000 == 123456


def test_each_known_category_has_one_slot_and_unseen_ones_none(spark):
    kinds = ", ".join([*[f"{c} double" for c in NUMERIC_FEATURES], *[f"{c} string" for c in CATEGORICAL_FEATURES]])
    numbers, n = len(NUMERIC_FEATURES), len(CATEGORICAL_FEATURES)
    known = spark.createDataFrame([(*[float(i)] * numbers, *[v] * n) for i, v in enumerate("ab")], kinds)
    new = spark.createDataFrame([(*[0.0] * numbers, *["c"] * n)], kinds)
    vector = modeling.fit_feature_transform(known).transform(new).first()[modeling.FEATURES].toArray()
    assert len(vector) == numbers + 2 * n and not vector[numbers:].any()


def test_validation_writes_both_outputs(spark, sf0001):
    raw = read_feed(spark, sf0001)
    kept = jobs.feed_validation_quarantine_job(spark, sf0001)
    folder = kept.inputFiles()[0].rsplit("/quarantine/", 1)[0]
    assert kept.count() == quality.quarantine(raw).count() > 0
    assert spark.read.parquet(f"{folder}/clean").count() == quality.clean_rows(raw).count()


def test_a_file_added_deep_in_a_folder_shows(spark, scratch):
    spark.range(2).write.parquet(f"{scratch}/feed/day=1")
    before = fs.signature(spark, f"{scratch}/feed")
    assert before == fs.signature(spark, f"{scratch}/feed")
    spark.range(2).write.parquet(f"{scratch}/feed/day=1/more")
    assert fs.signature(spark, f"{scratch}/feed") != before


def test_only_rows_with_copies_are_picked_from(spark, monkeypatch):
    raw = edge_feed(spark)
    twice = raw.union(raw.where("src_pos IN (2, 3)")).union(raw.where("src_pos = 2"))
    picked, first = [], quality.first_per_key

    def noted(rows, *args):
        picked.append(rows.count())
        return first(rows, *args)

    monkeypatch.setattr(quality, "first_per_key", noted)
    want = sorted(r["src_pos"] for r in quality.clean_rows(raw).collect())
    assert sorted(r["src_pos"] for r in quality.clean_rows(twice).collect()) == want and picked == [0, 5]
    monkeypatch.setattr(quality, "_BROADCAST_ROWS", 0)
    assert sorted(r["src_pos"] for r in quality.clean_rows(twice).collect()) == want
