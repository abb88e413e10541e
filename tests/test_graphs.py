"""Cycles, rebuild levels and freshness against plain searches over small made-up graphs."""

from __future__ import annotations

import json
import random

import pytest

from kestrel.operators import lineage
from kestrel.operators.lineage import parse_records, table_freshness


def reached(edges, start):
    """All nodes that ``start`` leads to in one step or more."""
    seen, queue = set(), [start]
    while queue:
        for a, b in edges:
            if a == queue[-1] and b not in seen:
                seen.add(b)
                queue.insert(0, b)
        queue.pop()
    return seen


def levels(edges):
    nodes = sorted({n for e in edges for n in e})
    reach = {n: reached(edges, n) for n in nodes}
    group = {n: min([m for m in nodes if m in reach[n] and n in reach[m]] + [n]) for n in nodes}
    level = dict.fromkeys(nodes, 0)
    for _ in nodes:
        for a, b in edges:
            if group[a] != group[b]:
                top = max(level[b], level[a] + 1)
                level.update((n, max(level[n], top)) for n in nodes if group[n] == group[b])
    return {n: (level[n], group[n] if n in reach[n] else None) for n in nodes}


def test_stale_tables_pass_it_on(spark):
    """Made-up load records: b is older than its input a, c is younger than b but built from it, d stands alone."""
    def load(at, source, target):
        return json.dumps({"queryText": "insert into t", "queryId": f"q{at}", "timestamp": at, "edges": [{"sources": [0], "targets": [1], "edgeType": "PROJECTION"}],
                           "vertices": [{"id": 0, "vertexId": f"w.{source}.x"}, {"id": 1, "vertexId": f"w.{target}.x"}]})

    records = [load(5, "raw", "a"), load(3, "a", "b"), load(9, "b", "c"), load(4, "raw", "d"), load(2, "raw", "d"), "{"]
    log = spark.createDataFrame(list(enumerate(records)), "log_offset bigint, record string")
    got = {r["table_name"]: tuple(r)[1:] for r in table_freshness(parse_records(log)).collect()}
    assert got == {"w.a": (5, None, False), "w.b": (3, 5, True), "w.c": (9, 3, True), "w.d": (4, None, False)}


def through_hub(spark, n):
    """``n`` columns that feed one, which feeds ``n`` others."""
    return spark.createDataFrame([(f"raw.a.c{i}", "w.hub.x") for i in range(n)] + [("w.hub.x", f"w.b.c{i}") for i in range(n)], "source string, target string")


@pytest.mark.parametrize("bits", [2, lineage.BLOCK_BITS])
def test_search_keeps_no_row_per_pair(spark, monkeypatch, bits):
    written, keep = [], lineage.cut_lineage

    def counted(df):
        kept = keep(df)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(lineage, "BLOCK_BITS", bits)
    monkeypatch.setattr(lineage, "cut_lineage", counted)
    got = {(r["column"], r["reached"]): r["hops"] for r in lineage.downstream_impact(through_hub(spark, 40)).collect()}
    sources, targets = [f"raw.a.c{i}" for i in range(40)], [f"w.b.c{i}" for i in range(40)]
    assert got == {(s, "w.hub.x"): 1 for s in sources} | {("w.hub.x", t): 1 for t in targets} | {(s, t): 2 for s in sources for t in targets}
    assert max(written) < 40 * 40 / 2


def test_roots_and_tables_behind_a_hub(spark, monkeypatch):
    written, keep = [], lineage.cut_lineage

    def counted(df):
        kept = keep(df)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(lineage, "cut_lineage", counted)
    edges = through_hub(spark, 40)
    roots = lineage.upstream_roots(edges).groupBy("column").count().collect()
    assert {r["column"]: r["count"] for r in roots} == dict.fromkeys(["w.hub.x", *(f"w.b.c{i}" for i in range(40))], 40)
    tables = lineage.table_impact(lineage.downstream_impact(edges)).collect()
    assert {tuple(r) for r in tables} == {("raw.a", "w.hub", 1), ("w.hub", "w.b", 1), ("raw.a", "w.b", 2)}
    assert max(written) < 40 * 40 / 2


def test_starts_that_feed_one_column_share_a_row(spark, monkeypatch):
    written, keep = [], lineage.cut_lineage

    def counted(df):
        kept = keep(df)
        if "hops" in df.columns:
            written.append(kept.count())
        return kept

    monkeypatch.setattr(lineage, "BLOCK_BITS", 6)
    monkeypatch.setattr(lineage, "cut_lineage", counted)
    edges = [(f"raw.a.c{i:03d}", f"w.b.c{i % 8}") for i in range(512)]  # by name, each target's sources lie far apart
    got = lineage.upstream_roots(spark.createDataFrame(edges, "source string, target string")).collect()
    assert sorted(map(tuple, got)) == sorted((t, s, 1) for s, t in edges)
    assert max(written) <= 16


def test_table_impact_searches_from_whole_tables(spark, tmp_path, monkeypatch):
    from kestrel.plans import lineage as plans
    searched, keep = [], lineage.table_impact

    def counted(impact):
        searched.append(impact.count())
        return keep(impact)

    monkeypatch.setattr(lineage, "table_impact", counted)
    names = [f"raw.a.c{i}" for i in range(30)] + ["w.hub.x"] + [f"w.b.c{i}" for i in range(30)]
    vertices = [{"id": i, "vertexType": "COLUMN", "vertexId": n} for i, n in enumerate(names)]
    edges = [{"sources": list(range(30)), "targets": [30], "edgeType": "PROJECTION"},
             {"sources": [30], "targets": list(range(31, 61)), "edgeType": "PROJECTION"}]
    record = json.dumps({"queryText": "insert into w.b", "queryId": "q", "vertices": vertices, "edges": edges})
    spark.createDataFrame([(1, record)], "log_offset bigint, record string").write.parquet(str(tmp_path / "lineage_log.parquet"))
    got = {tuple(r) for r in plans.table_downstream_impact(spark, str(tmp_path)).collect()}
    assert got == {("raw.a", "w.hub", 1), ("w.hub", "w.b", 1), ("raw.a", "w.b", 2)}
    assert searched == [1 + 30 + 30]  # a row per table and column it reaches, not per pair of columns
