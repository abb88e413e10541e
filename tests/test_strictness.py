"""Malformed input is recognised, set aside or reported instead of being accepted or lost."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kestrel.functions.text import split_tokens, strict_int
from kestrel.operators.aggregates import expand_json_array
from kestrel.operators.events import check_messages
from kestrel.operators.lineage import parse_records, reachability
from kestrel.sources.files import read_delimited
from kestrel.sources.tables import read_if_there


def test_event_text_must_be_one_object(spark):
    good = '{"database":"a","ts":5}'
    reasons = {good: None, f" {good}\n": None, f"{good} junk": "not_json", good + good: "not_json", f"{good},{good}": "not_json", " ": "not_json", "": "not_json",
               "{'database':'a','ts':5}": "not_json", "[1]": "not_json", good + ",{}] x": "not_json", '{"database":"a","ts":9223372036854775807}': "no_ts", '{"ts":5}': "no_database"}
    rows = [(0, i, None, v) for i, v in enumerate(reasons)]
    got = check_messages(spark.createDataFrame(rows, "partition int, offset bigint, arrival_ts timestamp, value string"), "value")
    assert {r["value"]: r["reason"] for r in got.collect()} == reasons


def test_final_line_breaks_count(spark):
    row = spark.range(1).select(strict_int(F.lit("12\n")).alias("a"), strict_int(F.lit("12")).alias("b"), split_tokens(F.lit("a,,\r"), ",").alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == (None, 12, ["a", "", "\r"])


def test_json_arrays(spark):
    texts = {'["a",null]': ["a", None], "['a']": None, "[NaN]": None, "[1,2] x": None, "[1],[]] x": None, "": None, "{}": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", expand_json_array("t").alias("a")).collect()
    assert {r["t"]: r["a"] for r in got} == texts


def test_reachability_follows_long_chains(spark):
    chain = spark.createDataFrame([(f"t{i}", f"t{i + 1}") for i in range(6)], "source string, target string")
    assert reachability(chain).count() == 21


def test_malformed_lines_are_written_aside(spark, tmp_path):
    (tmp_path / "people.txt").write_text("ann 1\nbob x\ncid 3 4\n")  # made-up person rows
    rows = read_delimited(spark, str(tmp_path / "people.txt"), "name STRING, n INT", " ", str(tmp_path / "bad"))
    assert [tuple(r) for r in rows.collect()] == [("ann", 1)]
    assert [r["name"] for r in rows.select("name").collect()] == ["ann"] and rows.count() == 1
    assert {r["value"] for r in spark.read.json(str(tmp_path / "bad")).collect()} == {"bob x", "cid 3 4"}


def test_lineage_text_must_be_one_object(spark):
    record = '{"queryText":"create table t","vertices":[],"edges":[]}'
    rows = [(0, record), (1, record + ",{}] x"), (2, record + " x"), (3, f" {record} ")]
    got = parse_records(spark.createDataFrame(rows, "log_offset bigint, record string"))
    assert {r["log_offset"]: r["is_object"] for r in got.collect()} == {0: True, 1: False, 2: False, 3: True}


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_if_there(spark, str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        read_if_there(spark, str(tmp_path / "empty"))
