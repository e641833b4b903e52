"""Approximate aggregates: each value is a real data value whose rank is within 1% of the exact rank."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from pitlane.functions.times import millis_between
from pitlane.operators import laps
from pitlane.plans import lap_jobs
from pitlane.sources.tables import read_table


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_lap_quantiles(spark, sf001):
    out = lap_jobs.lap_ms_quantiles_approx(spark, sf001).collect()
    current = laps.current_laps(read_table(spark, sf001, "lap_times")).where(F.col("ms").isNotNull())
    races = read_table(spark, sf001, "races").select("raceId", "circuitId")
    groups = defaultdict(list)
    for r in current.join(races, "raceId").select("circuitId", "ms").collect():
        groups[r[0]].append(r[1])
    assert {r["circuitId"] for r in out} == set(groups)
    for r in out:
        assert r["n_laps"] == len(groups[r["circuitId"]])
        assert _rank_ok(groups[r["circuitId"]], r["p50_ms"], 0.5)
        assert _rank_ok(groups[r["circuitId"]], r["p90_ms"], 0.9)


def test_feed_delay_quantiles(spark, odd):
    out = lap_jobs.feed_delay_quantiles_approx(spark, odd).collect()
    rows = read_table(spark, odd, "lap_times").select("raceId", millis_between("recorded_at", "crossed_at"))
    groups = defaultdict(list)
    for r in rows.collect():
        groups[r[0]].append(r[1])
    for r in out:
        assert r["n_rows"] == len(groups[r["raceId"]])
        assert _rank_ok(groups[r["raceId"]], r["p50_delay_ms"], 0.5)
        assert _rank_ok(groups[r["raceId"]], r["p99_delay_ms"], 0.99)


def test_distinct_drivers(spark, sf001):
    out = {r["year"]: r["n_drivers"] for r in lap_jobs.distinct_drivers_approx(spark, sf001).collect()}
    races = read_table(spark, sf001, "races").select("raceId", "year")
    exact = {r[0]: r[1] for r in read_table(spark, sf001, "lap_times").join(races, "raceId")
             .groupBy("year").agg(F.countDistinct("driverId")).collect()}
    assert set(out) == set(exact)
    for year, n in exact.items():
        assert out[year] == n if n <= 20 else abs(out[year] - n) <= 0.05 * n


def test_driver_form_by_brute_force(spark, odd):
    import datetime as dt

    starts = [(r["raceId"], r["driverId"], r["race_date"], r["position"])
              for r in lap_jobs.driver_starts(spark, odd).collect()]
    got = {(r["raceId"], r["driverId"]): r for r in lap_jobs.driver_form(spark, odd).collect()}
    assert len(got) == len(starts)
    for race, driver, date, _ in starts:
        prior = [p for r2, d2, date2, p in starts
                 if d2 == driver and date2 < date and (date - date2) <= dt.timedelta(days=365)]
        row = got[(race, driver)]
        assert row["n_prior_starts"] == len(prior)
        known = [p for p in prior if p is not None]
        if known:
            assert abs(row["prior_mean_position"] - sum(known) / len(known)) < 1e-9
        else:
            assert row["prior_mean_position"] is None
