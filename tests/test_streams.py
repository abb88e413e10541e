"""Streaming jobs on small made-up topics landed in slices: late rows, restarts, no repeats."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from kestrel.streaming.event_windows import WindowCountJob
from kestrel.streaming.keyed_table import KeyedTableJob
from kestrel.streaming.mirror import MirrorJob
from kestrel.streaming.running import RunningJob
from kestrel.operators import cdc
from kestrel.operators.ordering import Running, running

EPOCH = dt.datetime(2024, 3, 1)
SCHEMA = "partition int, offset bigint, arrival_ts timestamp, value string"


def _event(seconds):
    base = int(EPOCH.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return '{"database": "shop", "ts": %d}' % (base + seconds * 1000)


def _land(spark, landing, name, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    df.write.parquet(os.path.join(landing, name))


def test_window_stream_drops_closed_windows_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="kestrel-stream-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    source = os.path.join(landing, "*", "*.parquet")
    batches = [[1, 2, 12], [25], [26], [3, 13], [3]]
    offset = 0
    for k, batch in enumerate(batches):
        rows = []
        for s in batch:
            # the last slice redelivers the record at offset 5 (event at second 3)
            off = 5 if k == 4 else offset
            rows.append((0, off, EPOCH + dt.timedelta(seconds=100 + offset), _event(s)))
            offset += 1
        _land(spark, landing, f"slice{k}", rows)
        WindowCountJob(spark, source, state).run_available()  # a fresh job each time: a restart
    job = WindowCountJob(spark, source, state)
    job.finish()
    got = {(r["window_start"] - EPOCH).total_seconds(): r["n"] for r in job.result().collect()}
    assert got == {0.0: 2, 10.0: 2, 20.0: 2}


def test_keyed_table_stream_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="kestrel-cdc-")
    landing = os.path.join(root, "landing")
    table = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "id bigint, valuess int, timess string")
    slices = [["Ixxx3xxx30xxx2024-01-01 00:00:00", "Uxxx1xxx11"],
              ["Dxxx2\nIxxx2xxx21xxxt", "Ixxx1xxx99"],
              ["Uxxx1xxx11"]]  # the last slice redelivers offset 1
    offset = 0
    job_state = os.path.join(root, "state")
    for k, msgs in enumerate(slices):
        rows = []
        for m in msgs:
            off = 1 if k == 2 else offset
            rows.append((0, off, EPOCH + dt.timedelta(seconds=offset), m))
            offset += 1
        _land(spark, landing, f"slice{k}", rows)
        KeyedTableJob(spark, os.path.join(landing, "*", "*.parquet"), table, job_state).run_available()
    got = sorted(tuple(r) for r in KeyedTableJob(spark, "", table, job_state).current().collect())
    all_rows = spark.read.parquet(os.path.join(landing, "*", "*.parquet"))
    want = sorted(tuple(r) for r in cdc.apply_strict(table, cdc.parse_changes(all_rows)).collect())
    assert got == want == [(1, 11, "a"), (2, 21, "t"), (3, 30, "2024-01-01 00:00:00")]


def test_late_messages_of_a_spread_id_still_merge_in_order(spark, tmp_path):
    """One id's changes come from two partitions, and the earlier partition's arrive last; a batch is also repeated."""
    table = spark.createDataFrame([(1, 10, "a"), (2, None, None)], "id bigint, valuess int, timess string")
    slices = [[(1, 0, "Uxxx1xxx50"), (1, 1, "Ixxx7xxx1xxxt"), (1, 2, "Uxxx2xxxbad")], [(0, 5, "Dxxx1"), (0, 6, "Ixxx1xxx60xxxb"), (1, 1, "Ixxx7xxx1xxxt")],
              [(0, 1, "Uxxx7xxx9"), (0, 2, "Uxxx1xxx11xxxc")], [(0, 9, "note")]]
    source, state = str(tmp_path / "landing" / "*" / "*.parquet"), str(tmp_path / "state")
    for k, rows in enumerate(slices):
        _land(spark, str(tmp_path / "landing"), f"slice{k}", [(p, o, EPOCH, v) for p, o, v in rows])
        job = KeyedTableJob(spark, source, table, state, buckets=4)
        job.run_available()
    everything = spark.read.parquet(source)
    want = {tuple(r) for r in cdc.apply_strict(table, cdc.parse_changes(everything)).collect()}
    assert {tuple(r) for r in job.current().collect()} == want == {(1, 50, "b"), (2, None, None), (7, 1, "t")}
    job.apply_batch(spark.read.parquet(str(tmp_path / "landing" / "slice2")), 2)
    assert {tuple(r) for r in job.current().collect()} == want
    replica = {r["id"]: tuple(r) for r in table.collect()}
    for r in sorted(job.changes().collect(), key=lambda r: r["batch"]):
        replica.pop(r["id"], None)
        if r["op"] != "D":
            replica[r["id"]] = (r["id"], r["valuess"], r["timess"])
    assert set(replica.values()) == want
    assert [(r["partition"], r["offset"], r["valuess_text"]) for r in job.rejected().collect()] == [(1, 2, "bad")]


def test_mirrored_rows_follow_the_last_arrival(spark, tmp_path):
    """A delete that arrived later wins over an older event that lands after it."""
    def event(kind, id_, **data):
        return json.dumps({"database": "shop", "table": "item", "type": kind, "data": {"id": id_, **data}})

    slices = [[(0, event("insert", 1, amount=2, note="n")), (9, event("delete", 2)), (3, event("insert", 3, amount="2", note=5))],
              [(5, event("update", 1, amount=2.5)), (4, event("insert", 2, amount=1)), (6, event("insert", "4")), (7, event("truncate", 1)), (8, "{")]]
    source, state = str(tmp_path / "landing" / "*" / "*.parquet"), str(tmp_path / "state")
    for k, rows in enumerate(slices):
        _land(spark, str(tmp_path / "landing"), f"slice{k}", [(0, s, EPOCH + dt.timedelta(seconds=s), v) for s, v in rows])
        job = MirrorJob(spark, source, state, buckets=3)
        job.run_available()
    assert {(r["id"], r["amount"], r["note"], (r["changed_at"] - EPOCH).seconds) for r in job.rows().collect()} == {(1, 2.5, None, 5), (3, None, None, 3)}
    assert {r["offset"] for r in job.rejected().collect()} == {6, 7, 8}


def test_running_aggregates_go_on_over_batches(spark, tmp_path):
    specs = [Running("seen", "count"), Running("top", "max", F.struct("a", "n")), Running("total", "sum", F.col("a"))]
    rows = [(n, f"k{n % 3 % 2}", (n * 7) % 11) for n in range(40)]
    for k in range(4):
        spark.createDataFrame(rows[k * 10:k * 10 + 10], "n bigint, key string, a int").write.parquet(str(tmp_path / "landing" / f"slice{k}"))
        job = RunningJob(spark, str(tmp_path / "landing" / "*" / "*.parquet"), "n bigint, key string, a int", lambda df: df, ["key"], ["n"], specs,
                         str(tmp_path / "state"), buckets=2)
        if k != 1:  # the third run takes two slices
            job.run_available()
    want = {tuple(r) for r in running(spark.createDataFrame(rows, "n bigint, key string, a int"), ["key"], ["n"], specs)
            .select("n", "key", "seen", "top.n", "total").collect()}
    got = job.result().select("n", "key", "seen", "top.n", "total").collect()
    assert len(got) == 40 and {tuple(r) for r in got} == want


def test_session_stream_emits_closed_sessions(spark):
    from kestrel.streaming.event_windows import SessionJob
    root = tempfile.mkdtemp(prefix="kestrel-sessions-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    source = os.path.join(landing, "*", "*.parquet")
    for k, batch in enumerate([[0, 10], [21], [10]]):  # the last slice redelivers offset 1
        rows = [(0, 1 if k == 2 else 2 * k + i, EPOCH + dt.timedelta(seconds=100 + k), _event(s))
                for i, s in enumerate(batch)]
        _land(spark, landing, f"slice{k}", rows)
        SessionJob(spark, source, state).run_available()
    job = SessionJob(spark, source, state)
    job.finish()
    got = sorted(((r["session_start"] - EPOCH).total_seconds(), (r["session_end"] - EPOCH).total_seconds(),
                  r["ordinal"]) for r in job.result().collect())
    assert got == [(0, 20, 2), (0, 20, 3), (21, 31, 2)]
