"""Lineage jobs over the warehouse's lineage log (table ``lineage_log``)."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import lineage as lg
from kestrel.operators.graphs import rebuild_levels
from kestrel.session import cut_lineage
from kestrel.sources.tables import load


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.parse_records(load(spark, data_dir, "lineage_log"))


def _graph(spark: SparkSession, data_dir: str) -> DataFrame:
    # Parsed once and written to the checkpoint folder: the graph jobs read the
    # records in several branches (vertex names, edge ends, both edge sides).
    return cut_lineage(lg.graph_records(_records(spark, data_dir)).select("log_offset", "vertices", "edges"))


def lineage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of writing queries, one row per query id."""
    return lg.record_summary(_records(spark, data_dir))


def lineage_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of every parsable record, name split into database, table and column."""
    return lg.vertex_rows(_records(spark, data_dir))


def lineage_edge_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge of every parsable record: source ids, target ids, edge type."""
    return lg.edge_set_rows(_records(spark, data_dir))


def lineage_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database, table and column nodes of the vertices that edges of writing queries name."""
    return lg.nodes(_graph(spark, data_dir))


def lineage_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-to-database and column-to-table edges."""
    return lg.containment(_graph(spark, data_dir))


def lineage_column_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column data-flow edges with their edge type."""
    return lg.column_edges(_graph(spark, data_dir))


def table_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tables feed which, with projection and predicate pair counts."""
    return lg.table_edges(lineage_column_edges(spark, data_dir))


def lineage_column_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target column, the source tables and columns projecting into it."""
    return lg.column_sources(lineage_column_edges(spark, data_dir))


def lineage_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column reachable downstream of each column, with the shortest hop count."""
    return lg.downstream_impact(lineage_column_edges(spark, data_dir))


def table_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table reachable downstream of each table through column flows, shortest hops."""
    return lg.table_impact(lg.downstream_impact(lineage_column_edges(spark, data_dir), group=lg.table_of))


def lineage_upstream_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The root columns each derived column comes from, with the shortest hop count."""
    return lg.upstream_roots(lineage_column_edges(spark, data_dir))


# Database nodes looked up by the registered lookup job: known layers, a repeat and an unknown name.
LOOKUP_KIND = "database"
LOOKUP_NAMES = ["ods", "dwd", "dws", "dwd", "no_such_database"]


def find_lineage_nodes(spark: SparkSession, data_dir: str, kind: str = LOOKUP_KIND,
                       names: Sequence[str] = tuple(LOOKUP_NAMES)) -> DataFrame:
    """Nodes of one kind whose names are in a list (exact, case-sensitive)."""
    wanted = spark.createDataFrame([(n,) for n in names], "name string")
    return lg.find_nodes(lineage_nodes(spark, data_dir), kind, wanted)


def lineage_graph_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lineage graph as an ordered, escaped graph-load script (nodes first)."""
    graph = _graph(spark, data_dir)
    flows = lg.column_edges(graph)
    return lg.graph_statements(lg.nodes(graph), lg.containment(graph), flows)


def table_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which tables can be rebuilt, inputs first; tables that feed each other share a level."""
    edges = table_lineage_edges(spark, data_dir).select(F.col("source_table").alias("source"), F.col("target_table").alias("target"))
    return rebuild_levels(edges).select(F.col("node").alias("table_name"), "level", "cycle")


def warehouse_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when each table was last written and read, to find stale and unread ones."""
    return lg.table_usage(lg.parse_records(load(spark, data_dir, "lineage_log")))


def warehouse_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that are out of date because one they are built from was loaded after them."""
    return lg.table_freshness(lg.parse_records(load(spark, data_dir, "lineage_log")))


# --- expected results as SQL (DuckDB) ---------------------------------------

# Parsed records: JSON objects, string queryText/queryId, typed vertex and edge arrays.
LINEAGE_SQL_PREFIX = r"""
WITH r AS (SELECT log_offset, record FROM lineage_log
           WHERE json_valid(record) AND json_type(record) = 'OBJECT'),
p AS (SELECT log_offset,
             CASE WHEN json_type(record, '$.queryText') = 'VARCHAR'
                  THEN json_extract_string(record, '$.queryText') END AS query_text,
             CASE WHEN json_type(record, '$.queryId') = 'VARCHAR'
                  THEN json_extract_string(record, '$.queryId') END AS query_id,
             json_extract_string(record, '$.user') AS user_name,
             TRY_CAST(json_extract_string(record, '$.timestamp') AS BIGINT) AS start_s,
             TRY_CAST(json_extract_string(record, '$.endTime') AS BIGINT) AS end_s,
             CASE WHEN json_type(record, '$.vertices') = 'ARRAY' THEN from_json(json_extract(record, '$.vertices'),
                  '[{"id": "INTEGER", "vertexType": "VARCHAR", "vertexId": "VARCHAR"}]') END AS vertices,
             CASE WHEN json_type(record, '$.edges') = 'ARRAY' THEN from_json(json_extract(record, '$.edges'),
                  '[{"sources": ["INTEGER"], "targets": ["INTEGER"], "edgeType": "VARCHAR"}]') END AS edges
      FROM r),
w AS (SELECT *, coalesce(regexp_matches(query_text, '(?i)\b(create|insert)\b'), false) AS writes FROM p),
g AS (SELECT * FROM w WHERE writes AND vertices IS NOT NULL AND edges IS NOT NULL),
nm AS (SELECT log_offset, v.id AS vid, v.vertexId AS name
       FROM (SELECT log_offset, unnest(vertices) AS v FROM g)
       WHERE len(string_split(v.vertexId, '.')) >= 3),
ed AS (SELECT log_offset, i AS edge_no, edges[i] AS e
       FROM (SELECT log_offset, edges, unnest(range(1, len(edges) + 1)) AS i FROM g)),
ends AS (SELECT log_offset, edge_no, e.edgeType AS edge_type, 'S' AS side, unnest(e.sources) AS vid FROM ed
         UNION ALL
         SELECT log_offset, edge_no, e.edgeType, 'T', unnest(e.targets) FROM ed),
res AS (SELECT ends.*, array_to_string(string_split(name, '.')[1:3], '.') AS full_name
        FROM ends JOIN nm USING (log_offset, vid)),
ce AS (SELECT DISTINCT s.full_name AS source, t.full_name AS target, s.edge_type
       FROM res s JOIN res t ON s.log_offset = t.log_offset AND s.edge_no = t.edge_no
       WHERE s.side = 'S' AND t.side = 'T'),
cols AS (SELECT DISTINCT full_name AS name, string_split(full_name, '.')[1] AS db,
                array_to_string(string_split(full_name, '.')[1:2], '.') AS tbl FROM res)
"""

LINEAGE_RECORDS_SQL = LINEAGE_SQL_PREFIX + """
SELECT DISTINCT ON (query_id) query_id, query_text, user_name, start_s, end_s,
       coalesce(len(vertices), 0)::INTEGER AS n_vertices, coalesce(len(edges), 0)::INTEGER AS n_edges
FROM w WHERE writes AND query_id IS NOT NULL
"""

LINEAGE_VERTICES_SQL = LINEAGE_SQL_PREFIX + """
, vv AS (SELECT DISTINCT ON (query_id, v.id) query_id, v.id AS vertex_id, v.vertexType AS vertex_type,
                v.vertexId AS name
         FROM (SELECT query_id, unnest(vertices) AS v FROM p WHERE query_id IS NOT NULL AND vertices IS NOT NULL))
SELECT *, string_split(name, '.')[1] AS db,
       CASE WHEN len(string_split(name, '.')) >= 2 THEN string_split(name, '.')[2] END AS tbl,
       CASE WHEN len(string_split(name, '.')) >= 3 THEN string_split(name, '.')[3] END AS col
FROM vv
"""

LINEAGE_NODES_SQL = LINEAGE_SQL_PREFIX + """
SELECT DISTINCT * FROM (SELECT 'database' AS kind, db AS name FROM cols UNION ALL
                        SELECT 'table', tbl FROM cols UNION ALL SELECT 'column', name FROM cols)
"""

LINEAGE_CONTAINMENT_SQL = LINEAGE_SQL_PREFIX + """
SELECT DISTINCT * FROM (SELECT tbl AS child, db AS parent FROM cols UNION ALL SELECT name, tbl FROM cols)
"""

LINEAGE_COLUMN_EDGES_SQL = LINEAGE_SQL_PREFIX + "SELECT source, target, edge_type FROM ce"

TABLE_LINEAGE_EDGES_SQL = LINEAGE_SQL_PREFIX + """
SELECT array_to_string(string_split(source, '.')[1:2], '.') AS source_table,
       array_to_string(string_split(target, '.')[1:2], '.') AS target_table,
       count(*) FILTER (WHERE edge_type = 'PROJECTION') AS projection_pairs,
       count(*) FILTER (WHERE edge_type = 'PREDICATE') AS predicate_pairs
FROM ce GROUP BY 1, 2
"""

LINEAGE_COLUMN_SOURCES_SQL = LINEAGE_SQL_PREFIX + """
SELECT target,
       array_to_string(list_sort(list(DISTINCT array_to_string(string_split(source, '.')[1:2], '.'))), ',')
           AS fromtable,
       array_to_string(list_sort(list(DISTINCT source)), ',') AS fromcolumn
FROM ce WHERE edge_type = 'PROJECTION' GROUP BY target
"""

FIND_LINEAGE_NODES_SQL = "SELECT kind, name FROM (" + LINEAGE_NODES_SQL + """)
WHERE kind = 'database' AND name IN ('ods', 'dwd', 'dws', 'no_such_database')
"""

DOWNSTREAM_IMPACT_SQL = LINEAGE_SQL_PREFIX + """
, e AS (SELECT DISTINCT source, target FROM ce),
bound AS (SELECT count(*) AS n FROM (SELECT source FROM e UNION SELECT target FROM e)),
walk AS (SELECT * FROM (WITH RECURSIVE rr(col, reached, hops) AS (
            SELECT source, target, 1 FROM e
            UNION
            SELECT rr.col, e.target, rr.hops + 1 FROM rr JOIN e ON rr.reached = e.source
            WHERE rr.hops < (SELECT n FROM bound))
         SELECT * FROM rr))
SELECT col AS "column", reached, min(hops)::INTEGER AS hops FROM walk GROUP BY 1, 2
"""

UPSTREAM_ROOTS_SQL = LINEAGE_SQL_PREFIX + """
, e AS (SELECT DISTINCT source, target FROM ce),
roots AS (SELECT DISTINCT source AS r FROM e WHERE source NOT IN (SELECT target FROM e)),
bound AS (SELECT count(*) AS n FROM (SELECT source FROM e UNION SELECT target FROM e)),
walk AS (SELECT * FROM (WITH RECURSIVE rr(root, reached, hops) AS (
            SELECT source, target, 1 FROM e WHERE source IN (SELECT r FROM roots)
            UNION
            SELECT rr.root, e.target, rr.hops + 1 FROM rr JOIN e ON rr.reached = e.source
            WHERE rr.hops < (SELECT n FROM bound))
         SELECT * FROM rr))
SELECT reached AS "column", root, min(hops)::INTEGER AS hops FROM walk GROUP BY 1, 2
"""

LINEAGE_EDGE_SETS_SQL = LINEAGE_SQL_PREFIX + """
, one AS (SELECT DISTINCT ON (query_id) query_id, edges FROM p WHERE query_id IS NOT NULL AND edges IS NOT NULL)
SELECT query_id, (i - 1)::INTEGER AS edge_no, edges[i].sources AS sources, edges[i].targets AS targets,
       edges[i].edgeType AS edge_type
FROM (SELECT query_id, edges, unnest(range(1, len(edges) + 1)) AS i FROM one)
"""

LINEAGE_GRAPH_EDGES_SQL = LINEAGE_SQL_PREFIX + """
SELECT DISTINCT * FROM (
  SELECT 'contains' AS kind, tbl AS src, db AS dst, NULL::VARCHAR AS edge_type FROM cols
  UNION ALL SELECT 'contains', name, tbl, NULL FROM cols
  UNION ALL SELECT 'flows', source, target, edge_type FROM ce)
"""

LINEAGE_GRAPH_SQL = "SELECT kind, name AS src, NULL::VARCHAR AS dst, NULL::VARCHAR AS edge_type FROM (" + LINEAGE_NODES_SQL + \
    ") UNION ALL SELECT * FROM (" + LINEAGE_GRAPH_EDGES_SQL + ")"

TABLE_DOWNSTREAM_IMPACT_SQL = "WITH d AS (" + DOWNSTREAM_IMPACT_SQL + """)
SELECT array_to_string(string_split("column", '.')[1:2], '.') AS "table",
       array_to_string(string_split(reached, '.')[1:2], '.') AS reached_table, min(hops) AS hops
FROM d GROUP BY 1, 2
"""

TABLE_USAGE_SQL = LINEAGE_SQL_PREFIX.replace("g AS (SELECT * FROM w WHERE writes AND", "g AS (SELECT * FROM w WHERE query_text IS NOT NULL AND query_id IS NOT NULL AND") + """
, u AS (SELECT query_id, user_name, start_s, side = 'T' AS written, array_to_string(string_split(full_name, '.')[1:2], '.') AS table_name
        FROM res JOIN g USING (log_offset) WHERE side = 'S' OR writes)
SELECT table_name, count(DISTINCT query_id) FILTER (written) AS writes, count(DISTINCT query_id) FILTER (NOT written) AS reads,
       count(DISTINCT user_name) FILTER (NOT written) AS readers, max(start_s) FILTER (written) AS last_write_s,
       max(start_s) FILTER (NOT written) AS last_read_s
FROM u GROUP BY table_name
"""
