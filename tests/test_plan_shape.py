"""Plan checks: batch jobs stay on the JVM (no Python evaluation nodes) and filters reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from kestrel.__main__ import _jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState")
STREAMING = {"streams.event_time_tumbling_counts", "streams.read_event_topic", "streams.read_change_topic",
             "streams.change_log_to_keyed_table", "streams.lineage_log_to_graph"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def smoke_dir(tiny_dir):
    return tiny_dir


@pytest.mark.parametrize("job", sorted(set(_jobs()) - STREAMING))
def test_batch_job_has_no_python_evaluation(spark, smoke_dir, job):
    plan = _plan(_jobs()[job](spark, smoke_dir))
    assert not any(node in plan for node in PYTHON_NODES), job


def test_suffix_filter_reaches_the_scan(spark, tiny_dir):
    from kestrel.plans import text_files
    plan = _plan(text_files.batch_word_count(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(path), StringEndsWith(path,.txt)]" in plan
    assert "ReadSchema: struct<path:string,value:string>" in plan


def test_event_scan_reads_only_needed_columns(spark, tiny_dir):
    from kestrel.plans import events
    plan = _plan(events.hourly_event_counts(spark, tiny_dir))
    assert "ReadSchema: struct<partition:int,offset:bigint,value:string>" in plan
    assert plan.count("from_json(") == 1  # each document is parsed once
