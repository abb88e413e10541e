"""Jobs whose results are not fixed rows, checked by their properties on sf0.01."""

from __future__ import annotations

import math

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators import cdc, sharding
from kestrel.plans import changes, dictionary, events, lineage, text_files, warehouse


def test_compacting_leaves_earlier_work_parallel(spark):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "bigint")
    rows = sharding.compact_shards(spark.range(0, 40, 1, 4).withColumn("task", task("id"))).collect()
    assert len(rows) == 40 and {r["shard"] for r in rows} == {0} and len({r["task"] for r in rows}) == 4


def test_shard_layouts(spark, sf_dir):
    by_key = text_files.shard_by_key(spark, sf_dir)
    assert by_key.groupBy(F.expr("x div 2")).agg(F.countDistinct("shard").alias("k")).filter("k > 1").count() == 0
    even = text_files.shard_evenly(spark, sf_dir)
    sizes = [r["count"] for r in even.groupBy("shard").count().collect()]
    total = sum(sizes)
    assert len(sizes) == 2 and abs(sizes[0] - sizes[1]) <= max(1, 0.01 * total)
    rnd = text_files.shard_randomly(spark, sf_dir, seed=3).toPandas()
    again = text_files.shard_randomly(spark, sf_dir, seed=3).toPandas()
    key = ["path", "line_no", "pos"]
    merged = rnd.merge(again, on=key)
    assert (merged["shard_x"] == merged["shard_y"]).all()
    if len(rnd) >= 1000:
        share = (rnd["shard"] == 0).mean()
        assert 0.45 <= share <= 0.55
    by_id = text_files.shard_by_id(spark, sf_dir)
    assert by_id.filter(F.col("shard") != F.pmod("x", F.lit(10))).count() == 0


def test_rank_versions_numbers_each_key(spark, sf_dir):
    ranked = warehouse.rank_versions(spark, sf_dir)
    rows = spark.read.parquet(f"{sf_dir}/tenant_records.parquet")
    assert ranked.count() == rows.count()
    per_key = ranked.groupBy("id", "tenant_id").agg(F.count("*").alias("n"), F.min("rn").alias("lo"),
                                                    F.max("rn").alias("hi"),
                                                    F.countDistinct("rn").alias("d"))
    assert per_key.filter("lo != 1 OR hi != n OR d != n").count() == 0
    w = Window.partitionBy("id", "tenant_id").orderBy("rn")
    nxt = ranked.withColumn("next_t", F.lead("update_time").over(w)).withColumn(
        "next_null", F.lead(F.col("update_time").isNull()).over(w))
    bad = nxt.filter((F.col("update_time").isNotNull() & F.col("next_null"))
                     | (F.col("next_t") > F.col("update_time")))
    assert bad.count() == 0


def test_delay_quantiles_within_rank_tolerance(spark, sf_dir):
    got = {r["database"]: r for r in events.event_delay_quantiles(spark, sf_dir).collect()}
    from kestrel.operators import events as ev
    msgs = spark.read.parquet(f"{sf_dir}/event_messages.parquet")
    delays = (ev.usable_events(msgs).select("database", (F.expr("unix_micros(arrival_ts) div 1000")
                                                          - F.col("ts_ms")).alias("d")).toPandas())
    for db, grp in delays.groupby("database"):
        vals = sorted(grp["d"].tolist())
        n = len(vals)
        assert got[db]["n"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = got[db][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approximate_profiles(spark, sf_dir):
    exact = {(r["table_nm"], r["column_nm"]): r for r in dictionary.profile_columns(spark, sf_dir).collect()}
    for r in dictionary.profile_columns_approx(spark, sf_dir).collect():
        e = exact[(r["table_nm"], r["column_nm"])]
        assert r["nulls_number"] == e["nulls_number"] and r["numrows"] == e["numrows"]
        if e["distinct_values"] < 100:
            assert r["distinct_values"] == e["distinct_values"]
        else:
            assert abs(r["distinct_values"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]


def test_changelog_replays_to_strict_result(spark, sf_dir):
    log = changes.replicate_changelog(spark, sf_dir).orderBy("seq").collect()
    assert [r["seq"] for r in log] == list(range(1, len(log) + 1))
    state = {}
    for r in log:
        if r["kind"] in ("+I", "+U"):
            state[r["id"]] = (r["valuess"], r["timess"])
        elif r["kind"] == "-D":
            del state[r["id"]]
    want = {r["id"]: (r["valuess"], r["timess"]) for r in changes.apply_changes_strict(spark, sf_dir).collect()}
    assert state == want
    ignored = changes.ignored_change_report(spark, sf_dir)
    lines = changes.parse_change_messages(spark, sf_dir).count()
    effective = sum(1 for r in log if r["kind"] in ("+I", "-U", "-D")) - spark.read.parquet(
        f"{sf_dir}/keyed_rows.parquet").count()
    assert ignored.count() + effective == lines


def test_keyed_table_rejects_repeated_keys(spark):
    dup = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "id bigint, valuess int, timess string")
    with pytest.raises(ValueError):
        cdc.check_keys(dup)


def test_keyed_table_buckets(spark, sf_dir):
    t = changes.create_keyed_table(spark, sf_dir)
    assert t.filter((F.col("bucket") < 0) | (F.col("bucket") > 2)).count() == 0
    assert t.count() == spark.read.parquet(f"{sf_dir}/keyed_rows.parquet").count()


def test_graph_statements_nodes_first_and_escaped(spark, sf_dir):
    script = lineage.lineage_graph_statements(spark, sf_dir).orderBy("line_no").collect()
    phases = [r["phase"] for r in script]
    assert phases == sorted(phases, key=lambda p: p != "node")
    assert [r["line_no"] for r in script] == list(range(1, len(script) + 1))
    nodes = lineage.lineage_nodes(spark, sf_dir).count()
    assert phases.count("node") == nodes
    quoted = spark.createDataFrame([("database", "o'k\\\\x")], "kind string, name string")
    from kestrel.operators import lineage as lg
    empty_c = spark.createDataFrame([], "child string, parent string")
    empty_f = spark.createDataFrame([], "source string, target string, edge_type string")
    stmt = lg.graph_statements(quoted, empty_c, empty_f).first()["statement"]
    assert stmt == "MERGE (:Database {name: 'o\\'k\\\\\\\\x'})"
