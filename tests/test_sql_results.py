"""Each job against the SQL statement of its result, run by DuckDB over the same sf0.01 tables."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_rows

CASES = [
    ("events", "parse_event_messages", "PARSED_EVENTS_SQL"),
    ("events", "event_parse_quarantine", "QUARANTINED_EVENTS_SQL"),
    ("events", "source_payload_fields", "PAYLOAD_FIELDS_SQL"),
    ("events", "dedupe_redelivered_messages", "MESSAGE_COPIES_SQL"),
    ("events", "hourly_event_counts", "HOURLY_EVENT_COUNTS_SQL"),
    ("events", "event_time_tumbling_counts_all", "EVENT_TUMBLING_ALL_SQL"),
    ("events", "event_time_sliding_counts", "EVENT_SLIDING_COUNTS_SQL"),
    ("events", "event_session_summary", "EVENT_SESSIONS_SQL"),
    ("events", "event_time_session_ordinals", "EVENT_SESSION_ORDINALS_SQL"),
    ("events", "cumulative_window_ordinals", "CUMULATIVE_WINDOW_ORDINALS_SQL"),
    ("events", "late_event_audit", "LATE_EVENT_AUDIT_SQL"),
    ("events", "arrival_time_tumbling_counts", "ARRIVAL_TUMBLING_COUNTS_SQL"),
    ("events", "arrival_time_tumbling_counts_all", "ARRIVAL_TUMBLING_ALL_SQL"),
    ("events", "arrival_time_sliding_counts", "ARRIVAL_SLIDING_COUNTS_SQL"),
    ("events", "arrival_time_session_ordinals", "ARRIVAL_SESSION_ORDINALS_SQL"),
    ("events", "count_window_payload_concat", "PAYLOAD_CONCAT_SQL"),
    ("events", "count_window_all_concat", "ALL_CONCAT_SQL"),
    ("readings", "parse_reading_lines", "PARSED_READINGS_SQL"),
    ("readings", "keyed_running_max", "RUNNING_MAX_SQL"),
    ("readings", "keyed_running_min", "RUNNING_MIN_SQL"),
    ("readings", "keyed_running_min_by", "RUNNING_MIN_BY_SQL"),
    ("readings", "keyed_running_max_by", "RUNNING_MAX_BY_SQL"),
    ("readings", "keyed_running_counter", "RUNNING_COUNTER_SQL"),
    ("readings", "count_window_sums", "WINDOW_SUMS_SQL"),
    ("readings", "count_window_product_sum", "WINDOW_PRODUCT_SUM_SQL"),
    ("readings", "count_window_pair_apply", "WINDOW_PAIR_APPLY_SQL"),
    ("readings", "hourly_reading_extremes", "HOURLY_READING_EXTREMES_SQL"),
    ("text_files", "batch_word_count", "WORD_COUNT_SQL"),
    ("text_files", "tokenize_lines", "TOKENIZE_LINES_SQL"),
    ("text_files", "running_name_count", "RUNNING_NAME_COUNT_SQL"),
    ("text_files", "csv_people_load", "CSV_PEOPLE_SQL"),
    ("text_files", "shard_by_id", "SHARD_BY_ID_SQL"),
    ("text_files", "compact_shards", "COMPACT_SHARDS_SQL"),
    ("text_files", "replicate_to_shards", "REPLICATE_SHARDS_SQL"),
    ("changes", "parse_change_messages", "PARSED_CHANGES_SQL"),
    ("changes", "apply_inserts", "INSERTS_APPLIED_SQL"),
    ("changes", "apply_updates", "UPDATES_APPLIED_SQL"),
    ("changes", "apply_deletes", "DELETES_APPLIED_SQL"),
    ("changes", "apply_changes_strict", "STRICT_APPLIED_SQL"),
    ("changes", "apply_changes_upsert", "UPSERT_APPLIED_SQL"),
    ("changes", "hourly_change_op_counts", "HOURLY_CHANGE_OPS_SQL"),
    ("changes", "compact_change_log", "COMPACTED_CHANGES_SQL"),
    ("lineage", "warehouse_table_usage", "TABLE_USAGE_SQL"),
    ("lineage", "lineage_records", "LINEAGE_RECORDS_SQL"),
    ("lineage", "lineage_vertices", "LINEAGE_VERTICES_SQL"),
    ("lineage", "lineage_edge_sets", "LINEAGE_EDGE_SETS_SQL"),
    ("lineage", "lineage_nodes", "LINEAGE_NODES_SQL"),
    ("lineage", "lineage_containment", "LINEAGE_CONTAINMENT_SQL"),
    ("lineage", "lineage_column_edges", "LINEAGE_COLUMN_EDGES_SQL"),
    ("lineage", "find_lineage_nodes", "FIND_LINEAGE_NODES_SQL"),
    ("lineage", "table_lineage_edges", "TABLE_LINEAGE_EDGES_SQL"),
    ("lineage", "lineage_column_sources", "LINEAGE_COLUMN_SOURCES_SQL"),
    ("lineage", "lineage_downstream_impact", "DOWNSTREAM_IMPACT_SQL"),
    ("lineage", "lineage_upstream_roots", "UPSTREAM_ROOTS_SQL"),
    ("lineage", "table_downstream_impact", "TABLE_DOWNSTREAM_IMPACT_SQL"),
    ("dictionary", "list_catalog_tables", "LIST_TABLES_SQL"),
    ("dictionary", "list_catalog_columns", "LIST_COLUMNS_SQL"),
    ("dictionary", "profile_columns", "PROFILE_COLUMNS_SQL"),
    ("dictionary", "profile_tables", "TABLE_FACTS_SQL"),
    ("dictionary", "attach_column_stats", "COLUMN_STATS_SQL"),
    ("dictionary", "attach_table_facts", "TABLE_FACTS_ATTACHED_SQL"),
    ("dictionary", "build_data_dictionary", "BUILD_DICTIONARY_SQL"),
    ("dictionary", "refresh_dictionary_scope", "SCOPED_REFRESH_SQL"),
    ("dictionary", "dictionary_drift_report", "DRIFT_SQL"),
    ("warehouse", "latest_version_per_key", "LATEST_VERSIONS_SQL"),
    ("warehouse", "group_median", "GROUP_MEDIAN_SQL"),
    ("warehouse", "group_max", "GROUP_MAX_SQL"),
    ("warehouse", "group_sum", "GROUP_SUM_SQL"),
    ("warehouse", "fingerprint_columns", "FINGERPRINT_SQL"),
    ("streams", "read_event_topic", "EVENT_TOPIC_RECORDS_SQL"),
    ("streams", "read_change_topic", "CHANGE_TOPIC_RECORDS_SQL"),
    ("streams", "change_log_to_keyed_table", "changes.STRICT_APPLIED_SQL"),
    ("streams", "mirror_source_tables", "MIRRORED_ROWS_SQL"),
    ("streams", "lineage_log_to_graph", "lineage.LINEAGE_GRAPH_EDGES_SQL"),
]


def _sql(module, name: str) -> str:
    if "." in name:
        other, const = name.split(".")
        return getattr(importlib.import_module(f"kestrel.plans.{other}"), const)
    return getattr(module, name)


@pytest.mark.parametrize("module_name,job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, sf_dir, module_name, job, sql_name):
    module = importlib.import_module(f"kestrel.plans.{module_name}")
    assert_same_rows(getattr(module, job)(spark, sf_dir), sf_dir, _sql(module, sql_name))
