"""Sources: text and delimited files, offsets to resume from, records past committed offsets."""

from __future__ import annotations

import json
import os
import tempfile

from kestrel.sources.files import number_sequence, read_delimited, read_text
from kestrel.streaming.topic import records_after, starting_offsets_after


def test_text_and_delimited_files(spark):
    root = tempfile.mkdtemp(prefix="kestrel-files-")
    with open(os.path.join(root, "people.csv"), "w") as f:
        f.write("alice f\nbob m\n")  # made-up person rows
    lines = read_text(spark, root)
    assert sorted(r["value"] for r in lines.collect()) == ["alice f", "bob m"]
    people = read_delimited(spark, root, "name STRING, sex STRING", " ")
    assert sorted(tuple(r) for r in people.collect()) == [("alice", "f"), ("bob", "m")]
    assert [r["id"] for r in number_sequence(spark, 1, 3).collect()] == [1, 2, 3]


def test_resume_offsets(spark):
    assert json.loads(starting_offsets_after("events", {0: 4, 3: 9})) == {"events": {"0": 5, "3": 10}}
    msgs = spark.createDataFrame([(0, o, "v") for o in range(5)] + [(1, o, "w") for o in range(3)],
                                 "partition int, offset bigint, value string")
    committed = spark.createDataFrame([(0, 2)], "partition int, offset bigint")
    got = sorted((r["partition"], r["offset"]) for r in records_after(msgs, committed).collect())
    assert got == [(0, 3), (0, 4), (1, 0), (1, 1), (1, 2)]
