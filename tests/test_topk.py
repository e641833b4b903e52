"""Salted two-stage top-k equals a plain per-group ranking, also when one group holds most rows."""

import random

from pyspark.sql import functions as F

from pitlane.operators.runs import top_k_per_group


def test_top_k_with_a_hot_group(spark):
    rng = random.Random(7)
    # Made-up rows for the test: group 1 holds about two thirds of them, with tied scores.
    rows = [(1 if rng.random() < 0.66 else rng.randint(2, 30), f"id{i:05d}", float(rng.randint(0, 50)))
            for i in range(5000)]
    df = spark.createDataFrame(rows, "g int, run_id string, score double")
    got = top_k_per_group(df, ["g"], [F.col("score").asc(), F.col("run_id").asc()], 3, salt_key="run_id")
    want = {}
    for g, rid, score in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        if len(want.setdefault(g, [])) < 3:
            want[g].append(rid)
    got_map = {}
    for r in got.orderBy("g", "rank").collect():
        got_map.setdefault(r["g"], []).append(r["run_id"])
    assert got_map == want
    unsalted = top_k_per_group(df, ["g"], [F.col("score").asc(), F.col("run_id").asc()], 3)
    assert sorted(map(tuple, unsalted.select("g", "rank", "run_id").collect())) == \
        sorted(map(tuple, got.select("g", "rank", "run_id").collect()))
