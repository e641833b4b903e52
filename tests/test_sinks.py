"""Saved models, run tables, CSV artifacts and key-merged tables."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from pitlane.plans import artifact_jobs, model_jobs
from pitlane.plans.common import fit_on_train, load_split_rows, in_test
from pitlane.sources import sinks
from pitlane.sources.models import load_model, save_model
from pitlane.sources.tables import read_table


def test_model_round_trip(spark, sf001, scratch):
    rows = load_split_rows(spark, sf001)
    model = fit_on_train(rows)
    path = os.path.join(scratch, "model")
    save_model(spark, model, path)
    loaded = load_model(spark, path)
    assert loaded.coefficient_rows() == model.coefficient_rows()
    before = model.transform(in_test(rows)).select("resultId", "prediction").collect()
    after = artifact_jobs.model_save_reload(spark, sf001, os.path.join(scratch, "job")).collect()
    assert sorted((r[0], r[1]) for r in before) == sorted((r["resultId"], r["prediction"]) for r in after)


def test_run_table_rerun_is_idempotent(spark, sf001, scratch):
    out = os.path.join(scratch, "runs")
    table = artifact_jobs.run_record_append(spark, sf001, out).collect()
    assert len(table) == 11
    assert len({r["run_id"] for r in table}) == 11
    sweep = {r["elastic_net_param"]: r["rmse"] for r in artifact_jobs.mixing_sweep_runs(spark, sf001).collect()}
    assert all(r["rmse"] == pytest.approx(sweep[r["elastic_net_param"]]) for r in table)
    assert glob.glob(os.path.join(out, "runs", "*", "experiment=elastic-net-position"))


def test_scored_rows_csv(spark, sf001, scratch):
    out = os.path.join(scratch, "csv")
    back = artifact_jobs.scored_rows_export(spark, sf001, out).collect()
    direct = model_jobs.predict_positions(spark, sf001).where(F.col("split") == "test").collect()
    assert sorted((r["resultId"], round(r["prediction"], 9)) for r in back) == \
        sorted((r["resultId"], round(r["prediction"], 9)) for r in direct)
    coef = spark.read.option("header", True).csv(os.path.join(out, "coefficients")).collect()
    assert coef[0]["term"] == "Intercept" and len(coef) == 7


def test_upsert_in_batches_equals_one_merge(spark, odd, scratch):
    results = read_table(spark, odd, "results")
    whole = os.path.join(scratch, "whole")
    artifact_jobs.upsert_results(results, whole, buckets=8)
    parts = os.path.join(scratch, "parts")
    ordered = results.withColumn("_i", F.monotonically_increasing_id())
    for lo, hi in [(0, 300), (300, 700), (700, 10_000)]:
        chunk = ordered.where((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i")
        artifact_jobs.upsert_results(chunk, parts, buckets=8)
    a = sorted(tuple(r) for r in artifact_jobs.upserted_results(spark, whole).collect())
    b = sorted(tuple(r) for r in artifact_jobs.upserted_results(spark, parts).collect())
    assert a == b
    artifact_jobs.upsert_results(results, parts, buckets=8)
    assert sorted(tuple(r) for r in artifact_jobs.upserted_results(spark, parts).collect()) == a


def test_ingest_counts_add_up(spark, odd, scratch):
    counts = artifact_jobs.ingest_results(read_table(spark, odd, "results"), os.path.join(scratch, "ingest"))
    assert counts["read"] == counts["dropped"] + counts["quarantined"] + counts["written"]
    q = spark.read.parquet(os.path.join(scratch, "ingest", "quarantine"))
    assert q.where(F.col("failing_column").isNull()).count() == 0
    assert q.count() == counts["quarantined"]
    assert spark.read.parquet(os.path.join(scratch, "ingest", "typed")).count() == counts["written"]
    raw = read_table(spark, odd, "results")
    assert counts["dropped"] == raw.where(F.col("fastestLapTime").isNull() | (F.col("fastestLapTime") == "\\N")).count()


def test_ingest_requires_columns(spark, odd, scratch):
    with pytest.raises(ValueError):
        artifact_jobs.ingest_results(read_table(spark, odd, "results").drop("laps"), scratch)


def test_interrupted_merge_loses_nothing(spark, odd, scratch):
    results, path = read_table(spark, odd, "results"), os.path.join(scratch, "table")
    artifact_jobs.upsert_results(results, path, buckets=8)
    before = sorted(map(tuple, artifact_jobs.upserted_results(spark, path).collect()))
    half = os.path.join(path, "batch=99999999999999999999-new-8-cut", "_bucket=1")
    os.makedirs(half)  # what a merge leaves that stopped halfway: a part file, but no end mark
    with open(os.path.join(half, "part-0.parquet"), "wb") as file:
        file.write(b"PAR1")
    assert sorted(map(tuple, artifact_jobs.upserted_results(spark, path).collect())) == before
    artifact_jobs.upsert_results(results, path, buckets=8)
    assert sorted(map(tuple, artifact_jobs.upserted_results(spark, path).collect())) == before
    with pytest.raises(ValueError):
        artifact_jobs.upsert_results(results, path, buckets=16)


def test_baseline_and_sweep_share_a_run_table(spark, sf001, scratch):
    artifact_jobs.baseline_job(spark, sf001, scratch)
    fits = artifact_jobs.sweep_job(spark, sf001, scratch).collect()
    runs = artifact_jobs.recorded_runs(spark, scratch).collect()
    assert len(runs) == 12 and {r["run_id"] for r in fits} < {r["run_id"] for r in runs}
    assert all(r[m] is not None for r in runs for m in ("rmse", "mse", "mae", "r2"))


def test_merge_during_a_compaction_stays(spark, scratch, monkeypatch):
    """A merge that starts before a compaction and ends after it is kept, though its folder's name sorts first."""
    def merge(*keys, **options):
        rows = spark.createDataFrame([(k, f"row {k}") for k in keys], "id long, text string")
        sinks.merge_into(rows, scratch + "/table", ["id"], lambda df: df.dropDuplicates(["id"]), 4, **options)

    def ids():
        return sorted(r["id"] for r in sinks.read_merged(spark, scratch + "/table", lambda df: df.dropDuplicates(["id"])).collect())

    merge(1)
    begun = sinks.time.time_ns()
    merge(2)
    merge(3, compact_after=2)  # writes the first two merges as one
    assert ids() == [1, 2, 3]
    monkeypatch.setattr(sinks.time, "time_ns", lambda: begun)
    merge(4)
    assert ids() == [1, 2, 3, 4]
    monkeypatch.undo()
    merge(5, compact_after=2)
    assert ids() == [1, 2, 3, 4, 5]


def test_interrupted_run_record_keeps_earlier_ones(spark, scratch):
    def write(name, rmse):
        runs = spark.createDataFrame([("e", name, rmse)], "experiment string, run_name string, rmse double")
        sinks.write_run_table(runs, scratch + "/runs", ["experiment", "run_name"])

    def runs():
        return sorted((r["run_name"], r["rmse"]) for r in sinks.read_run_table(spark, scratch + "/runs", ["experiment", "run_name"]).collect())

    write("a", 1.0)
    write("b", 2.0)
    write("a", 3.0)
    assert runs() == [("a", 3.0), ("b", 2.0)]
    newest = max(glob.glob(scratch + "/runs/batch=*"))
    os.remove(newest + "/_SUCCESS")  # as if the write had been cut short
    assert runs() == [("a", 1.0), ("b", 2.0)]
