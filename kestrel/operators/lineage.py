"""Column-level lineage graphs from the warehouse's lineage log.

Each log record is JSON: ``queryText``, ``queryId``, ``user``, ``timestamp``,
``endTime`` (epoch seconds), ``vertices`` ``[{id, vertexType, vertexId}]``
with names ``database.table.column``, and ``edges``
``[{sources: [id], targets: [id], edgeType}]``. No SQL is parsed: the graph
comes from these records. Vertex ids resolve by their ``id`` field within
the same record (a join on ``(log_offset, id)``), never by array position.

The graph has three node kinds (database, table, column), containment edges
(table to database, column to table) and column data-flow edges tagged with
the edge type (``PROJECTION`` or ``PREDICATE``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.json import field_kind, is_object_text, sole_value, string_field
from kestrel.functions.text import dotted_part
from kestrel.operators.graphs import downstream_of
from kestrel.operators.ordering import ordinal
from kestrel.session import cut_lineage

VERTICES_TYPE = "array<struct<id:int,vertexType:string,vertexId:string>>"
EDGES_TYPE = "array<struct<sources:array<int>,targets:array<int>,edgeType:string>>"
# A writing query names create or insert as a whole word, in any case.
WRITE_QUERY = r"(?i)\b(create|insert)\b"
# Starts whose numbers differ only in so many low bits share a row of the search, which has a long for every 64 of them.
BLOCK_BITS = 9


def parse_records(log: DataFrame) -> DataFrame:
    """Top-level fields of each log record, typed; fields of the wrong JSON type are null.

    ``vertices`` and ``edges`` are null unless the record holds them as JSON
    arrays; ``writes`` says whether ``queryText`` names create or insert.
    """
    parsed = log.select("log_offset", is_object_text("record").alias("_obj"),
                        sole_value("record").alias("_v"))
    v = F.col("_v")
    ok = v.isNotNull() & F.col("_obj")

    def array_field(path: str, type_: str) -> Column:
        return F.when(ok & field_kind(v, path).startswith("ARRAY"), F.try_variant_get(v, path, type_))

    text = F.when(ok, string_field(v, "$.queryText"))
    return parsed.select(
        "log_offset", ok.alias("is_object"),
        text.alias("query_text"),
        F.when(ok, string_field(v, "$.queryId")).alias("query_id"),
        F.when(ok, F.try_variant_get(v, "$.user", "string")).alias("user_name"),
        F.when(ok, F.try_variant_get(v, "$.timestamp", "bigint")).alias("start_s"),
        F.when(ok, F.try_variant_get(v, "$.endTime", "bigint")).alias("end_s"),
        array_field("$.vertices", VERTICES_TYPE).alias("vertices"),
        array_field("$.edges", EDGES_TYPE).alias("edges"),
        F.coalesce(text.rlike(WRITE_QUERY), F.lit(False)).alias("writes"))


def record_summary(records: DataFrame) -> DataFrame:
    """One row per query id of writing queries: text, user, times and graph sizes."""
    passing = records.filter(F.col("writes") & F.col("query_id").isNotNull())
    return (passing.dropDuplicates(["query_id"])
            .select("query_id", "query_text", "user_name", "start_s", "end_s",
                    F.coalesce(F.size("vertices"), F.lit(0)).cast("int").alias("n_vertices"),
                    F.coalesce(F.size("edges"), F.lit(0)).cast("int").alias("n_edges")))


def graph_records(records: DataFrame) -> DataFrame:
    """Writing-query records that carry both vertex and edge arrays."""
    return records.filter(F.col("writes") & F.col("vertices").isNotNull() & F.col("edges").isNotNull())


def vertex_rows(records: DataFrame) -> DataFrame:
    """One row per distinct (query id, vertex id) with the name split into parts."""
    rows = (records.filter(F.col("query_id").isNotNull() & F.col("vertices").isNotNull())
            .select("query_id", F.inline("vertices")))
    return (rows.select("query_id", F.col("id").alias("vertex_id"), F.col("vertexType").alias("vertex_type"),
                        F.col("vertexId").alias("name"))
            .dropDuplicates(["query_id", "vertex_id"])
            .select("*", dotted_part("name", 1).alias("db"), dotted_part("name", 2).alias("tbl"),
                    dotted_part("name", 3).alias("col")))


def edge_set_rows(records: DataFrame) -> DataFrame:
    """One row per edge of each distinct query id, in written order."""
    rows = (records.filter(F.col("query_id").isNotNull() & F.col("edges").isNotNull())
            .dropDuplicates(["query_id"])
            .select("query_id", F.posexplode("edges").alias("edge_no", "e")))
    return rows.select("query_id", F.col("edge_no").cast("int"), F.col("e.sources").alias("sources"),
                       F.col("e.targets").alias("targets"), F.col("e.edgeType").alias("edge_type"))


def _names(records: DataFrame) -> DataFrame:
    """Vertex names of at least three parts, keyed by (log_offset, id)."""
    v = records.select("log_offset", F.inline("vertices"))
    return (v.filter(F.size(F.split("vertexId", r"\.", -1)) >= 3)
            .select("log_offset", F.col("id").alias("vid"), F.col("vertexId").alias("name")))


def _endpoints(records: DataFrame, side: str) -> DataFrame:
    e = records.select("log_offset", F.posexplode("edges").alias("edge_no", "e"))
    return e.select("log_offset", "edge_no", F.col("e.edgeType").alias("edge_type"),
                    F.explode(F.col(f"e.{side}")).alias("vid"))


def mentioned_columns(graph: DataFrame) -> DataFrame:
    """Distinct full column names (``db.tbl.col``) of vertices that some edge names."""
    ends = _endpoints(graph, "sources").unionByName(_endpoints(graph, "targets")).select("log_offset", "vid")
    named = ends.join(_names(graph), ["log_offset", "vid"])
    parts = F.split("name", r"\.", -1)
    return named.select(F.concat_ws(".", F.slice(parts, 1, 3)).alias("name"),
                        F.get(parts, 0).alias("db"),
                        F.concat_ws(".", F.slice(parts, 1, 2)).alias("tbl")).distinct()


def nodes(graph: DataFrame) -> DataFrame:
    """Distinct (kind, name) nodes: database, table and column of every mentioned column."""
    cols = mentioned_columns(graph)
    kinds = cols.select(F.explode(F.array(
        F.struct(F.lit("database").alias("kind"), F.col("db").alias("name")),
        F.struct(F.lit("table").alias("kind"), F.col("tbl").alias("name")),
        F.struct(F.lit("column").alias("kind"), F.col("name").alias("name")))).alias("n"))
    return kinds.select("n.kind", "n.name").distinct()


def containment(graph: DataFrame) -> DataFrame:
    """Distinct (child, parent) edges: table to database, column to table."""
    cols = mentioned_columns(graph)
    pairs = cols.select(F.explode(F.array(
        F.struct(F.col("tbl").alias("child"), F.col("db").alias("parent")),
        F.struct(F.col("name").alias("child"), F.col("tbl").alias("parent")))).alias("p"))
    return pairs.select("p.child", "p.parent").distinct()


def column_edges(graph: DataFrame) -> DataFrame:
    """Distinct (source, target, edge_type): every source column to every target column of an edge."""
    names = _names(graph)
    full = F.concat_ws(".", F.slice(F.split("name", r"\.", -1), 1, 3))
    src = _endpoints(graph, "sources").join(names, ["log_offset", "vid"]) \
        .select("log_offset", "edge_no", "edge_type", full.alias("source"))
    tgt = _endpoints(graph, "targets").join(names, ["log_offset", "vid"]) \
        .select("log_offset", "edge_no", full.alias("target"))
    return src.join(tgt, ["log_offset", "edge_no"]).select("source", "target", "edge_type").distinct()


def table_of(c) -> Column:
    """``db.tbl`` of a full column name."""
    return F.concat_ws(".", F.slice(F.split(c, r"\.", -1), 1, 2))


def table_edges(col_edges: DataFrame) -> DataFrame:
    """Column edges rolled up to table pairs, counting projection and predicate pairs."""
    return (col_edges.groupBy(table_of("source").alias("source_table"), table_of("target").alias("target_table"))
            .agg(F.count(F.when(F.col("edge_type") == "PROJECTION", 1)).alias("projection_pairs"),
                 F.count(F.when(F.col("edge_type") == "PREDICATE", 1)).alias("predicate_pairs")))


def _tables_named(ids: Column) -> Column:
    """The tables of the record's vertices whose id is among ``ids``, each once."""
    named = F.filter("vertices", lambda v: F.coalesce(F.array_contains(ids, v["id"]), F.lit(False)) & (F.size(F.split(v["vertexId"], r"\.", -1)) >= 3))
    return F.array_distinct(F.transform(named, lambda v: table_of(v["vertexId"])))


def table_uses(records: DataFrame) -> DataFrame:
    """Every table that a query reads or writes: ``query_id, user_name, start_s, table_name, written``.

    Any query reads the tables its edges start from; only a writing query
    writes those they end in.
    """
    flat = lambda side: F.flatten(F.transform("edges", lambda e: F.coalesce(e[side], F.array().cast("array<int>"))))
    queries = records.where(F.col("query_text").isNotNull() & F.col("query_id").isNotNull())
    uses = queries.select("query_id", "user_name", "start_s", F.explode(F.array(
        F.struct(F.lit(False).alias("written"), _tables_named(flat("sources")).alias("tables")),
        F.struct(F.lit(True).alias("written"), F.when(F.col("writes"), _tables_named(flat("targets"))).alias("tables")))).alias("_u"))
    return uses.select("query_id", "user_name", "start_s", F.explode("_u.tables").alias("table_name"), "_u.written")


def table_usage(records: DataFrame) -> DataFrame:
    """How many queries write and read each table, by how many users it is read, and when that last happened."""
    written = F.col("written")
    return table_uses(records).groupBy("table_name").agg(
        F.count_distinct(F.when(written, F.col("query_id"))).alias("writes"), F.count_distinct(F.when(~written, F.col("query_id"))).alias("reads"),
        F.count_distinct(F.when(~written, F.col("user_name"))).alias("readers"),
        F.max(F.when(written, F.col("start_s"))).alias("last_write_s"), F.max(F.when(~written, F.col("start_s"))).alias("last_read_s"))


def table_freshness(records: DataFrame) -> DataFrame:
    """Whether each written table is older than one it is built from: ``table_name, last_write_s, newest_input_s, stale``.

    ``newest_input_s`` is the latest load among the other tables that feed it
    directly. A table is stale if that is later than its own, or if a table
    that feeds it, directly or through others, is stale.
    """
    dated = graph_records(records).where(F.col("query_text").isNotNull() & F.col("start_s").isNotNull())
    pairs = dated.select("start_s", F.explode("edges").alias("e"), "vertices").select(
        "start_s", _tables_named(F.col("e.sources")).alias("_from"), F.explode(_tables_named(F.col("e.targets"))).alias("target"))
    written = cut_lineage(pairs.groupBy("target").agg(F.max("start_s").alias("last_write_s")))
    edges = cut_lineage(pairs.select(F.explode("_from").alias("source"), "target").where("source != target").distinct())
    newest = edges.join(written.select(F.col("target").alias("source"), F.col("last_write_s").alias("_at")), "source") \
        .groupBy("target").agg(F.max("_at").alias("newest_input_s"))
    judged = cut_lineage(written.join(newest, "target", "left"))
    stale = downstream_of(judged.where("newest_input_s > last_write_s").select(F.col("target").alias("node")), edges)
    return judged.join(stale.select(F.col("node").alias("target"), F.lit(True).alias("_stale")), "target", "left").select(
        F.col("target").alias("table_name"), "last_write_s", "newest_input_s", F.coalesce("_stale", F.lit(False)).alias("stale"))


def column_sources(col_edges: DataFrame) -> DataFrame:
    """Per target column, the distinct source tables and columns projecting into it, sorted."""
    proj = col_edges.filter(F.col("edge_type") == "PROJECTION")
    return proj.groupBy("target").agg(
        F.array_join(F.array_sort(F.collect_set(table_of("source"))), ",").alias("fromtable"),
        F.array_join(F.array_sort(F.collect_set("source")), ",").alias("fromcolumn"))


def _words() -> list[str]:
    """Names of the long columns that hold a block's starts, one bit each."""
    return [f"w{i}" for i in range(max(1, (1 << BLOCK_BITS) // 64))]


def reachability(col_edges: DataFrame, starts: DataFrame | None = None, group: Callable[[Column], Column] | None = None) -> DataFrame:
    """Shortest path lengths by breadth-first search: ``start, reached, hops``.

    Each round passes the starts that newly reached a column on along its
    edges and keeps only pairs not seen in earlier rounds, so cycles end.
    ``starts`` (one column ``start``) limits the start nodes; by default every
    node with an outgoing edge starts. ``group`` names what a start belongs to,
    such as its table: the members of a group start together, ``start`` is the
    group, and ``hops`` counts from its nearest member.

    There are far more pairs than columns, and the same pair is found on many
    ways. So starts are numbered in blocks of ``2 ** BLOCK_BITS``, those that
    feed the same column side by side, and a row holds all starts of one block
    that reach a column, a bit each. Ways that meet are merged before they are
    shuffled, and names come back at the end. Each round's new rows are written
    once to the shared checkpoint folder, which keeps every plan short however
    deep the graph is.
    """
    words = _words()
    named = cut_lineage(col_edges.select("source", "target").distinct())
    columns = cut_lineage(named.select(F.explode(F.array("source", "target")).alias("name")).distinct()
                          .orderBy("name").withColumn("id", F.monotonically_increasing_id()))
    edges = cut_lineage(named.join(columns.select(F.col("name").alias("source"), F.col("id").alias("_source")), "source")
                        .join(columns.select(F.col("name").alias("target"), F.col("id").alias("_target")), "target")
                        .select(F.col("_source").alias("source"), F.col("_target").alias("target")))
    first = named if starts is None else named.join(starts, named["source"] == starts["start"], "left_semi")
    first = first.select((group(F.col("source")) if group else F.col("source")).alias("start"), "target")
    place = F.col("id").bitwiseAND((1 << BLOCK_BITS) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    blocks = cut_lineage(first.groupBy("start").agg(F.min("target").alias("near")).orderBy("near", "start")
                         .withColumn("id", F.monotonically_increasing_id())
                         .select("start", F.shiftright("id", BLOCK_BITS).alias("block"),
                                 *(F.when(F.shiftright(place, 6) == i, bit).otherwise(F.lit(0).cast("long")).alias(w) for i, w in enumerate(words))))
    first = first.join(blocks, "start").join(columns.select(F.col("name").alias("target"), F.col("id").alias("node")), "target")
    rounds = [cut_lineage(first.groupBy("node", "block").agg(*(F.bit_or(w).alias(w) for w in words)).withColumn("hops", F.lit(1)))]
    while not rounds[-1].isEmpty():
        hops = len(rounds) + 1
        passed = rounds[-1].join(edges, rounds[-1]["node"] == edges["source"]) \
            .select(F.col("target").alias("node"), "block", *words, F.lit(hops).alias("hops"))
        none, is_new = F.lit(0).cast("long"), F.col("hops") == hops
        met = reduce(DataFrame.unionByName, [*rounds, passed]).groupBy("node", "block").agg(
            *(F.bit_or(F.when(is_new, F.col(w)).otherwise(none)).alias(w) for w in words),
            *(F.bit_or(F.when(is_new, none).otherwise(F.col(w))).alias(f"_{w}") for w in words))
        fresh = met.select("node", "block", *(F.col(w).bitwiseAND(F.bitwise_not(f"_{w}")).alias(w) for w in words))
        rounds.append(cut_lineage(fresh.where(reduce(Column.bitwiseOR, map(F.col, words)) != 0).withColumn("hops", F.lit(hops))))
    found = reduce(DataFrame.unionByName, rounds).join(columns.select(F.col("id").alias("node"), F.col("name").alias("reached")), "node").alias("found")
    held = reduce(Column.bitwiseOR, (F.col(f"found.{w}").bitwiseAND(F.col(f"blocks.{w}")) for w in words))
    return found.join(blocks.alias("blocks"), (F.col("found.block") == F.col("blocks.block")) & (held != 0)).select("start", "reached", "hops")


def downstream_impact(col_edges: DataFrame, group: Callable[[Column], Column] | None = None) -> DataFrame:
    """Every column and each column it reaches downstream, with the shortest hop count.

    With a ``group``, such as ``table_of``, ``column`` is the group that a column belongs to.
    """
    return reachability(col_edges, group=group).select(F.col("start").alias("column"), "reached",
                                                       F.col("hops").cast("int"))


def table_impact(impact: DataFrame) -> DataFrame:
    """Column reachability rolled up to tables: ``table, reached_table, hops`` (shortest).

    ``column`` may name a column or, where the search began from whole tables, a table.
    """
    return (impact.groupBy(table_of("column").alias("table"), table_of("reached").alias("reached_table"))
            .agg(F.min("hops").alias("hops")))


def upstream_roots(col_edges: DataFrame) -> DataFrame:
    """Every column with inputs and each root column (no inputs) it derives from."""
    edges = cut_lineage(col_edges.select("source", "target").distinct())
    roots = edges.select(F.col("source").alias("start")).distinct() \
        .join(edges.select(F.col("target").alias("start")), "start", "left_anti")
    return reachability(edges, roots).select(F.col("reached").alias("column"), F.col("start").alias("root"),
                                             F.col("hops").cast("int"))


def find_nodes(node_df: DataFrame, kind: str, names: DataFrame) -> DataFrame:
    """Nodes of ``kind`` whose name is listed in ``names`` (column ``name``), exact match."""
    return node_df.filter(F.col("kind") == kind).join(names.select("name").distinct(), "name", "left_semi") \
        .select("kind", "name")


def _quote(c) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), "'", r"\\'")
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def graph_statements(node_df: DataFrame, contains: DataFrame, flows: DataFrame) -> DataFrame:
    """A graph-load script (Cypher ``MERGE`` statements), node statements first.

    Returns ``line_no, phase, statement``; values are quoted with backslash
    escapes. Lines are numbered in (phase, kind, name) order by an ordered
    scan, so the script can be written in order without a single-task sort.
    """
    label = F.initcap("kind")
    node_stmt = node_df.select(F.lit(0).alias("phase"), F.col("kind").alias("k1"), F.col("name").alias("k2"),
                               F.concat(F.lit("MERGE (:"), label, F.lit(" {name: "), _quote(F.col("name")),
                                        F.lit("})")).alias("statement"))
    parent_label = F.when(F.size(F.split("child", r"\.", -1)) == 2, F.lit("Database")).otherwise(F.lit("Table"))
    child_label = F.when(F.size(F.split("child", r"\.", -1)) == 2, F.lit("Table")).otherwise(F.lit("Column"))
    contain_stmt = contains.select(
        F.lit(1).alias("phase"), F.col("child").alias("k1"), F.col("parent").alias("k2"),
        F.concat(F.lit("MATCH (a:"), child_label, F.lit(" {name: "), _quote(F.col("child")),
                 F.lit("}), (b:"), parent_label, F.lit(" {name: "), _quote(F.col("parent")),
                 F.lit("}) MERGE (a)-[:BELONGS_TO]->(b)")).alias("statement"))
    flow_stmt = flows.select(
        F.lit(2).alias("phase"), F.concat_ws(" ", "source", "target").alias("k1"),
        F.col("edge_type").alias("k2"),
        F.concat(F.lit("MATCH (a:Column {name: "), _quote(F.col("source")),
                 F.lit("}), (b:Column {name: "), _quote(F.col("target")),
                 F.lit("}) MERGE (a)-[:FLOWS_TO {edge_type: "), _quote(F.coalesce("edge_type", F.lit(""))),
                 F.lit("}]->(b)")).alias("statement"))
    script = node_stmt.unionByName(contain_stmt).unionByName(flow_stmt)
    numbered = ordinal(script, ["phase", "k1", "k2"], name="line_no")
    return numbered.select("line_no", F.when(F.col("phase") == 0, "node").otherwise("edge").alias("phase"),
                           "statement")
