"""Change application checked against a plain sequential model of the rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.operators import cdc

LINE_SCHEMA = ("partition int, offset bigint, line_no int, op string, id bigint, valuess int, "
               "timess string, n_fields int")
TABLE_SCHEMA = "id bigint, valuess int, timess string"


def model(table, lines, mode):
    """Apply lines one by one; returns (final table, changelog, ignored)."""
    state = {i: (v, t) for i, v, t in table}
    log = [("+I", i, v, t) for i, v, t in sorted(table)]
    ignored = []
    for p, o, n, op, i, v, t, nf in sorted(lines, key=lambda x: (x[0], x[1], x[2])):
        present = i in state
        if op == "D":
            if present:
                log.append(("-D", i, *state.pop(i)))
            else:
                ignored.append((p, o, n, "delete_absent"))
            continue
        if mode == "strict" and op == "I" and present:
            ignored.append((p, o, n, "insert_existing"))
            continue
        if mode == "strict" and op == "U" and not present:
            ignored.append((p, o, n, "update_absent"))
            continue
        if not present:
            state[i] = (v if nf >= 2 else None, t if nf >= 3 else None)
            log.append(("+I", i, *state[i]))
        else:
            old = state[i]
            new = (v if nf >= 2 else old[0], t if nf >= 3 else old[1])
            state[i] = new
            log.append(("-U", i, *old))
            log.append(("+U", i, *new))
    return sorted((i, v, t) for i, (v, t) in state.items()), log, sorted(ignored)


FIXTURE = [  # (id, [(op, valuess)]) on an empty table: both rule sets
    (1, [("I", 10), ("I", 11)]), (2, [("U", 20)]), (3, [("I", 30), ("U", 31)]),
    (4, [("I", 40), ("D", None), ("U", 41)]), (5, [("I", 50), ("D", None), ("I", 51)])]


def _fixture_lines():
    out, off = [], 0
    for i, ops in FIXTURE:
        for op, v in ops:
            nf = 1 if v is None else 3
            out.append((0, off, 0, op, i, v, None if v is None else "t", nf))
            off += 1
    return out


def test_fixture_strict_and_upsert(spark):
    lines = spark.createDataFrame(_fixture_lines(), LINE_SCHEMA)
    empty = spark.createDataFrame([], TABLE_SCHEMA)
    strict = {r["id"]: r["valuess"] for r in cdc.apply_strict(empty, lines).collect()}
    upsert = {r["id"]: r["valuess"] for r in cdc.apply_upsert(empty, lines).collect()}
    assert strict == {1: 10, 3: 31, 5: 51}
    assert upsert == {1: 11, 2: 20, 3: 31, 4: 41, 5: 51}


ops = st.lists(st.tuples(st.sampled_from("IUD"), st.integers(1, 4), st.integers(0, 99), st.integers(1, 3)),
               min_size=0, max_size=14)
snap = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 99)), max_size=3, unique_by=lambda x: x[0])


@settings(max_examples=12, deadline=None)
@given(ops, snap)
def test_strict_upsert_changelog_match_model(spark, ops_list, snapshot):
    table = [(i, v, "s") for i, v in snapshot]
    lines = [(k % 2, k, 0, op, i, v if nf >= 2 else None, "t%d" % k if nf >= 3 else None, nf)
             for k, (op, i, v, nf) in enumerate(ops_list)]
    t_df = spark.createDataFrame(table, TABLE_SCHEMA)
    l_df = spark.createDataFrame(lines, LINE_SCHEMA)
    want_strict, want_log, want_ignored = model(table, lines, "strict")
    want_upsert, _, _ = model(table, lines, "upsert")
    assert sorted(tuple(r) for r in cdc.apply_strict(t_df, l_df).collect()) == want_strict
    assert sorted(tuple(r) for r in cdc.apply_upsert(t_df, l_df).collect()) == want_upsert
    got_log = [tuple(r)[1:] for r in cdc.changelog(t_df, l_df).orderBy("seq").collect()]
    # Table rows share one position, so only their set (not their order) is fixed.
    n0 = len(table)
    assert sorted(got_log[:n0]) == sorted(want_log[:n0]) and got_log[n0:] == want_log[n0:]
    got_ignored = sorted((r["partition"], r["offset"], r["line_no"], r["reason"])
                         for r in cdc.ignored_changes(t_df, l_df).collect())
    assert got_ignored == want_ignored


def test_message_parsing_odd_lines(spark):
    # Made-up change messages with CRLF, padding, lower-case and unknown ops, bad numbers.
    msgs = spark.createDataFrame([
        (0, 0, "  \r\nIxxx1xxx10xxx2024-01-01 00:00:00\r\nuxxx1xxx11\nXxxx9xxx1\nDxxx\n\t"),
        (0, 0, "  \r\nIxxx1xxx10xxx2024-01-01 00:00:00\r\nuxxx1xxx11\nXxxx9xxx1\nDxxx\n\t"),
        (0, 1, " Ixxx2xxx5"), (0, 2, "Uxxx3xxx99999999999"), (0, 3, "Dxxx4")],
        "partition int, offset bigint, value string").withColumn("arrival_ts", F.current_timestamp())
    got = sorted((r["offset"], r["line_no"], r["op"], r["id"], r["valuess"], r["timess"], r["n_fields"])
                 for r in cdc.parse_changes(msgs).collect())
    assert got == [(0, 0, "I", 1, 10, "2024-01-01 00:00:00", 3), (0, 1, "U", 1, 11, None, 2),
                   (3, 0, "D", 4, None, None, 1)]


def test_envelope_changes_apply_like_lines(spark):
    from kestrel.sources.changelog import envelope_lines
    # Made-up change envelopes for a three-column table.
    rows = [(0, 0, '{"op": "c", "after": {"id": 1, "valuess": 10, "timess": "t1"}}'),
            (0, 1, '{"op": "u", "before": {"id": 1}, "after": {"id": 1, "valuess": 11, "timess": "t2"}}'),
            (0, 2, '{"op": "c", "after": {"id": 2, "valuess": 20, "timess": "t3"}}'),
            (0, 3, '{"op": "d", "before": {"id": 2, "valuess": 20, "timess": "t3"}}'),
            (0, 4, '{"op": "x", "after": {"id": 3}}'), (0, 5, "not json")]
    env = spark.createDataFrame(rows, "partition int, offset bigint, value string")
    lines = envelope_lines(env, "id BIGINT, valuess INT, timess STRING")
    empty = spark.createDataFrame([], TABLE_SCHEMA)
    assert sorted(tuple(r) for r in cdc.apply_strict(empty, lines).collect()) == [(1, 11, "t2")]


def test_strict_changes_merge_equals_full_application(spark, sf_dir):
    from kestrel.sources.tables import load
    table = load(spark, sf_dir, "keyed_rows")
    lines = cdc.parse_changes(load(spark, sf_dir, "change_messages"))
    merged = cdc.merge_changes(table, cdc.strict_changes(table, lines))
    assert sorted(tuple(r) for r in merged.collect()) == sorted(
        tuple(r) for r in cdc.apply_strict(table, lines).collect())


def test_history_follows_the_changelog(spark):
    """Versions start and end where the changelog adds and takes back rows; made-up changes, some in one message."""
    ops = "I1,10 U1,11 U1,11 D1 U1,5 I1,12 I2,20 D2 D2 I3,30 U4,41 D4 I4,42 U4,43".split()
    lines = [(0, k // 2, k % 2, o[0], int(o[1:].split(",")[0]), int((o + ",0").split(",")[1]) if "," in o else None, None, 2 if "," in o else 1)
             for k, o in enumerate(ops)]
    table = spark.createDataFrame([(4, 40, "a"), (5, None, None)], TABLE_SCHEMA)
    l_df = spark.createDataFrame(lines, LINE_SCHEMA)
    arrivals = spark.range(20).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("arrival_ts"))
    got = cdc.history(table, l_df, arrivals.unionByName(arrivals)).select(
        "id", "version", "valuess", "timess", F.unix_seconds("valid_from").alias("a"), F.unix_seconds("valid_to").alias("b")).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == [
        (1, 1, 10, None, 0, 0), (1, 2, 11, None, 0, 1), (1, 3, 11, None, 1, 1), (1, 4, 12, None, 2, None), (2, 1, 20, None, 3, 3), (3, 1, 30, None, 4, None),
        (4, 1, 40, "a", None, 5), (4, 2, 41, "a", 5, 5), (4, 3, 42, None, 6, 6), (4, 4, 43, None, 6, None), (5, 1, None, None, None, None)]
    assert {(r["id"], r["valuess"], r["timess"]) for r in got if r["b"] is None} == {tuple(r) for r in cdc.apply_strict(table, l_df).collect()}
