"""The range-bucketed ordered scan against a plain per-key computation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators.ordering import Running, ordinal, running
from kestrel.operators.time_windows import explode_ordinals


@pytest.mark.parametrize("buckets,seed", [(1, 1), (3, 2), (7, 3), (16, 4)])
def test_running_aggregates_match_brute_force(spark, buckets, seed):
    rnd = random.Random(seed)
    # One hot key holds most rows, as a skewed feed would.
    rows = [(i, "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 5)}", rnd.randint(-50, 50))
            for i in rnd.sample(range(10_000), 600)]
    df = spark.createDataFrame(rows, "seq bigint, key string, v int")
    out = running(df, ["key"], ["seq"], [
        Running("n", "count"), Running("s", "sum", F.col("v")), Running("mx", "max", F.col("v")),
        Running("mn_before", "min", F.col("v"), inclusive=False)], num_buckets=buckets)
    got = {r["seq"]: (r["n"], r["s"], r["mx"], r["mn_before"]) for r in out.collect()}
    state = {}
    for seq, key, v in sorted(rows):
        n, s, mx, mn = state.get(key, (0, 0, None, None))
        want = (n + 1, s + v, v if mx is None else max(mx, v), mn)
        assert got[seq] == want, (seq, key)
        state[key] = (n + 1, s + v, want[2], v if mn is None else min(mn, v))


def test_global_ordinal(spark):
    df = spark.range(0, 5000).withColumn("k", F.col("id") % 7).orderBy(F.rand(5))
    numbered = ordinal(df, ["k", "id"], name="o", num_buckets=9)
    check = numbered.withColumn("rn", F.row_number().over(Window.orderBy("k", "id")))
    assert check.filter(F.col("o") != F.col("rn")).count() == 0


def test_explode_ordinals_chunks_long_runs(spark):
    df = spark.createDataFrame([("a", 5), ("b", 1)], "k string, n bigint")
    got = sorted((r["k"], r["ordinal"]) for r in explode_ordinals(df, first=2, chunk=2).collect())
    assert got == [("a", 2), ("a", 3), ("a", 4), ("a", 5), ("a", 6), ("b", 2)]
