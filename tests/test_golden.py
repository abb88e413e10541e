"""Small hand-built cases with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kestrel.functions.text import split_tokens, strict_int
from kestrel.operators import aggregates as ag
from kestrel.operators import events as ev
from kestrel.operators import lineage as lg
from kestrel.operators import readings as rd
from kestrel.operators import time_windows as tw
from kestrel.operators import words

EPOCH = dt.datetime(2024, 3, 1)


def _messages(spark, rows):
    """Topic rows (partition, offset, arrival second, JSON text); made up for the test."""
    data = [(p, o, EPOCH + dt.timedelta(seconds=a), v) for p, o, a, v in rows]
    return spark.createDataFrame(data, "partition int, offset bigint, arrival_ts timestamp, value string")


def _event(db, seconds):
    base = int(EPOCH.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return '{"database": "%s", "ts": %d}' % (db, base + seconds * 1000)


def test_split_tokens_follows_jvm_split(spark):
    df = spark.createDataFrame([("a,,b,,",), (",,",), ("",), (",a",)], "value string")
    got = [r[0] for r in df.select(split_tokens("value", ",")).collect()]
    assert got == [["a", "", "b"], [], [""], ["", "a"]]


def test_strict_int_rejects_spaces_signs_and_overflow(spark):
    df = spark.createDataFrame([("12",), (" 12",), ("+1",), ("-7",), ("2147483648",), ("1e3",), ("",)],
                               "v string")
    assert [r[0] for r in df.select(strict_int("v", 32)).collect()] == [12, None, None, -7, None, None, None]


def test_word_count_drops_words_containing_yi(spark):
    lines = spark.createDataFrame([("red fox red",), ("flying fox",), ("  ",), ("",)], "value string")
    got = {r["word"]: r["n"] for r in words.word_count(lines).collect()}
    assert got == {"red": 2, "fox": 2, "": 1}


def _triples(spark):
    rows = [(1, "x", 3, 10), (2, "x", 5, 20), (3, "y", 7, 1), (4, "x", 1, 30), (5, "x", 5, 40), (6, "x", 2, 50)]
    return spark.createDataFrame(rows, "line_id bigint, key string, a int, b int")


def test_running_extremes_and_best_records(spark):
    t = _triples(spark)
    mx = {r["line_id"]: (r["a_max"], r["b"]) for r in rd.running_extreme(t, "max").collect()}
    assert mx == {1: (3, 10), 2: (5, 10), 3: (7, 1), 4: (5, 10), 5: (5, 10), 6: (5, 10)}
    mn = {r["line_id"]: (r["a_min"], r["b"]) for r in rd.running_extreme(t, "min").collect()}
    assert mn == {1: (3, 10), 2: (3, 10), 3: (7, 1), 4: (1, 10), 5: (1, 10), 6: (1, 10)}
    mnb = {r["line_id"]: (r["a"], r["b"]) for r in rd.running_best(t, "min").collect()}
    assert mnb == {1: (3, 10), 2: (3, 10), 3: (7, 1), 4: (1, 30), 5: (1, 30), 6: (1, 30)}
    mxb = {r["line_id"]: (r["a"], r["b"], r["best_line_id"]) for r in rd.running_best(t, "max").collect()}
    assert mxb == {1: (3, 10, 1), 2: (5, 20, 2), 3: (7, 1, 3), 4: (5, 20, 2), 5: (5, 20, 2), 6: (5, 20, 2)}


def test_count_windows(spark):
    t = _triples(spark)
    assert [tuple(r) for r in rd.window_sums(t, 4).collect()] == [("x", 0, 14, 100)]
    assert [tuple(r) for r in rd.window_product_sum(t, 4).collect()] == [("x", 0, 7500)]
    pairs = sorted(tuple(r) for r in rd.window_pair_apply(t, 2).collect())
    assert pairs == [(1, "x", 13, 2), (2, "x", 25, 2), (4, "x", 31, 2), (5, "x", 45, 2)]
    counter = sorted((r["line_id"], r["seen"], r["value"]) for r in rd.running_counter(t).collect())
    assert counter == [(1, 1, 4), (2, 2, 7), (3, 1, 8), (4, 3, 4), (5, 4, 9), (6, 5, 7)]


def test_product_overflow_raises(spark):
    big = 2_000_000_000
    rows = [(i, "k", big, 1) for i in range(1, 5)]
    t = spark.createDataFrame(rows, "line_id bigint, key string, a int, b int")
    try:
        rd.window_product_sum(t, 4).collect()
    except Exception as e:
        assert "64-bit" in str(e)
    else:
        raise AssertionError("overflow was not reported")


def test_tumbling_sliding_and_sessions(spark):
    msgs = _messages(spark, [(0, i, s, _event("shop", s)) for i, s in enumerate([1, 2, 12, 25])])
    events = ev.usable_events(msgs)
    tumbling = {r["window_start"].second + 60 * r["window_start"].minute: r["n"]
                for r in tw.window_counts(events, ["database"], "event_time", "10 seconds").collect()}
    assert tumbling == {0: 2, 10: 1, 20: 1}
    sliding = {(r["window_start"] - EPOCH).total_seconds(): r["n"]
               for r in tw.window_counts(events, ["database"], "event_time", "10 seconds", "5 seconds").collect()}
    assert sliding == {-5: 2, 0: 2, 5: 1, 10: 1, 20: 1, 25: 1}
    gap = _messages(spark, [(0, i, s, _event("shop", s)) for i, s in enumerate([0, 10, 21])])
    summary = tw.sessions(ev.usable_events(gap), ["database"], "event_time", "10 seconds")
    ords = sorted(((r["session_start"] - EPOCH).total_seconds(), (r["session_end"] - EPOCH).total_seconds(),
                   r["ordinal"]) for r in tw.explode_ordinals(summary, first=2).collect())
    assert ords == [(0, 20, 2), (0, 20, 3), (21, 31, 2)]


def test_sessions_merge_across_ranges(spark):
    """Sessions cut by range edges are merged back: many ranges over dense data."""
    import random
    rnd = random.Random(7)
    times, t = [], 0
    for _ in range(400):
        t += rnd.choice([1, 2, 3, 9, 10, 11, 30])
        times.append(t)
    msgs = _messages(spark, [(0, i, s, _event("k", s)) for i, s in enumerate(times)])
    got = sorted(((r["session_start"] - EPOCH).total_seconds(), r["n"]) for r in
                 tw.sessions(ev.usable_events(msgs), ["database"], "event_time", "10 seconds",
                             num_buckets=16).collect())
    want, start, n, prev = [], times[0], 0, None
    for s in times:
        if prev is not None and s - prev > 10:
            want.append((start, n))
            start, n = s, 0
        n, prev = n + 1, s
    want.append((start, n))
    assert got == [(float(a), b) for a, b in want]


def test_late_rows_against_arrival_watermark(spark):
    # Arrival order 1, 2, 12, 25, 26, 3, 13: row 3's window closed (watermark 16), 13's did not.
    order = [1, 2, 12, 25, 26, 3, 13]
    msgs = _messages(spark, [(0, i, i, _event("shop", s)) for i, s in enumerate(order)])
    marked = tw.arrival_watermarks(ev.usable_events(msgs), ev.ARRIVAL_ORDER, "event_time", "10 seconds")
    _, end = tw.window_bounds("event_time", "10 seconds")
    late = sorted(((r["event_time"] - EPOCH).total_seconds()) for r in
                  marked.filter(end <= F.col("watermark")).collect())
    assert late == [3.0]


def test_event_validation_reasons(spark):
    # Made-up messages: valid, truncated, array, missing database, quoted ts, JSON null database.
    msgs = _messages(spark, [
        (0, 0, 0, ' {"database": "a", "ts": 5}\n'), (0, 1, 0, '{"database": "a", "ts": '),
        (0, 2, 0, '[1, 2]'), (0, 3, 0, '{"ts": 5}'), (0, 4, 0, '{"database": "a", "ts": "5"}'),
        (0, 5, 0, '{"database": null, "ts": 5}'), (0, 5, 0, '{"database": null, "ts": 5}'),
        (0, 6, 0, '{"Database": "a", "ts": 5}')])
    got = {r["offset"]: r["reason"] for r in ev.quarantine_events(msgs).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "no_database", 4: "no_ts", 5: "no_database",
                   6: "no_database"}


def test_median_of_repeated_values(spark):
    """One value fills most of the table; it is counted before the shuffle. Null keys are a group too."""
    rows = spark.range(30_001).selectExpr("IF(id % 3 = 0, NULL, id % 3) AS k", "IF(id < 25000, 7.0D, id) AS v")
    rows = rows.union(spark.range(40_000).selectExpr("9L", "CAST(id AS DOUBLE)"))
    got = {r["k"]: r["median"] for r in ag.group_median(rows, ["k"], "v").collect()}
    assert got == {None: 7.0, 1: 7.0, 2: 7.0, 9: 19_999.5}
    nulls = spark.range(1001).selectExpr("CAST(NULL AS STRING) AS k", "id AS v")
    assert [tuple(r) for r in ag.group_median(nulls, ["k"], "v").collect()] == [(None, 500.0)]
    assert ag.group_median(nulls.limit(0), ["k"], "v").count() == 0


def test_function_cases(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 9.0), ("a", None), ("b", None),
                                ("c", -5.0), ("c", -2.0)], "k string, v double")
    med = {r["k"]: r["median"] for r in ag.group_median(df, ["k"], "v").collect()}
    assert med == {"a": 3.0, "b": None, "c": -3.5}
    mx = {r["k"]: r["max_v"] for r in ag.group_max(df, ["k"], ["v"]).collect()}
    assert mx["c"] == -2.0 and mx["b"] is None
    sm = {r["k"]: r["sum_v"] for r in ag.group_sum(df, ["k"], ["v"]).collect()}
    assert sm["c"] == -7.0 and sm["b"] is None
    txt = spark.createDataFrame([("123456789",), (None,)], "s string")
    assert [r[0] for r in txt.select(ag.fingerprint("s")).collect()] == ["25f9e794323b453885f5181f1b624d0b", ""]
    arr = spark.createDataFrame([('["a","b"]',), ('[1, 2.50, true, null, {"a": 1}]',), ("[]",), (None,),
                                 ("  ",), ("null",), ('{"a":1}',), ("[1,",)], "t string")
    got = [r[0] for r in arr.select(ag.expand_json_array("t")).collect()]
    assert got[0] == ["a", "b"]
    assert got[1] == ["1", "2.5", "true", None, '{"a":1}']
    assert got[2] == []
    assert got[3:] == [None] * 5


def test_lineage_small_graph(spark):
    # A made-up lineage record: vertices listed out of id order, one unused vertex.
    record = ('{"queryText": "INSERT INTO dw.o SELECT ...", "queryId": "q1", "user": "u", "timestamp": 1,'
              ' "edges": [{"sources": [1], "targets": [0], "edgeType": "PROJECTION"},'
              ' {"sources": [3, 4], "targets": [2], "edgeType": "PROJECTION"},'
              ' {"sources": [4], "targets": [0, 2], "edgeType": "PREDICATE"}],'
              ' "vertices": [{"id": 5, "vertexType": "COLUMN", "vertexId": "ods.x.unused"},'
              ' {"id": 0, "vertexType": "COLUMN", "vertexId": "dw.o.id"},'
              ' {"id": 1, "vertexType": "COLUMN", "vertexId": "ods.o.id"},'
              ' {"id": 2, "vertexType": "COLUMN", "vertexId": "dw.o.amt"},'
              ' {"id": 3, "vertexType": "COLUMN", "vertexId": "ods.o.price"},'
              ' {"id": 4, "vertexType": "COLUMN", "vertexId": "ods.o.qty"}]}')
    log = spark.createDataFrame([(1, record), (2, record), (3, '{"queryText": "create_time only"}')],
                                "log_offset bigint, record string")
    graph = lg.graph_records(lg.parse_records(log))
    assert lg.nodes(graph).count() == 9
    assert lg.containment(graph).count() == 7
    edges = {tuple(r) for r in lg.column_edges(graph).collect()}
    assert len(edges) == 5
    assert ("ods.o.qty", "dw.o.id", "PREDICATE") in edges
    assert "ods.x" not in {r["name"] for r in lg.nodes(graph).collect()}
    hops = {(r["column"], r["reached"]): r["hops"] for r in lg.downstream_impact(lg.column_edges(graph)).collect()}
    assert hops[("ods.o.qty", "dw.o.amt")] == 1
