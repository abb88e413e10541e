"""Change-data capture into a keyed table.

Change messages are text: one or more lines, each an op code and fields
joined by a literal separator, e.g. ``Ixxx1814xxx516263xxx2024-03-01 00:04:19``
(op, id, valuess, timess). Ops are ``I`` (insert), ``U`` (update) and ``D``
(delete), in any case.

The keyed table is ``(id, valuess, timess)``. Applying a log never loops
over rows: the rules are rewritten as aggregates per id, which Spark computes
with map-side partial aggregation, so an id with a huge history does not
pin one task.

Strict rules (the table's own semantics): an insert of a present id, or an
update or delete of an absent id, does nothing; inserts and updates set only
the fields they supply. Upsert rules: the last operation wins and a final
delete removes the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import quote_regex, strict_int, trim_control
from kestrel.operators.ordering import Running, ordinal, running
from kestrel.session import cut_lineage

SEP = "xxx"
TABLE_COLUMNS = ["id", "valuess", "timess"]
LINE_KEY = ["partition", "offset", "line_no"]
ORDER = ["_src", "partition", "offset", "line_no"]
# Table rows all share one position ahead of the log; the id spreads them over ranges.
RANGE_ORDER = [*ORDER, "id"]


def split_change_lines(messages: DataFrame, sep: str = SEP) -> DataFrame:
    """Every ``I``/``U``/``D`` line of every distinct message, with a validity flag.

    A message holding CR or LF is trimmed of control characters and spaces at
    both ends, then split on LF; each line loses one trailing CR and splits on
    ``sep`` keeping empty fields. ``n_fields`` counts the fields after the op.
    A line is valid when its id is a 64-bit decimal integer and its valuess,
    when supplied, a 32-bit one.
    """
    msgs = messages.dropDuplicates(["partition", "offset"])
    value = F.when(F.col("value").rlike("[\r\n]"), trim_control("value")).otherwise(F.col("value"))
    lines = msgs.select("partition", "offset", "arrival_ts",
                        F.posexplode(F.split(value, "\n", -1)).alias("line_no", "line"))
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), quote_regex(sep), -1)
    parts = lines.select("partition", "offset", "arrival_ts", F.col("line_no").cast("int"),
                         F.upper(F.get(fields, 0)).alias("op"),
                         (F.size(fields) - 1).cast("int").alias("n_fields"),
                         F.get(fields, 1).alias("_id"), F.get(fields, 2).alias("_v"),
                         F.get(fields, 3).alias("timess"))
    parts = parts.filter(F.col("op").isin("I", "U", "D"))
    typed = parts.select("*", strict_int("_id", 64).alias("id"), strict_int("_v", 32).alias("valuess"))
    valid = F.col("id").isNotNull() & ((F.col("n_fields") < 2) | F.col("valuess").isNotNull())
    return typed.withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def parse_changes(messages: DataFrame, sep: str = SEP) -> DataFrame:
    """Valid change lines: ``partition, offset, line_no, op, id, valuess, timess, n_fields``."""
    return (split_change_lines(messages, sep).filter("is_valid")
            .select(*LINE_KEY, "op", "id", "valuess", "timess", "n_fields"))


def rejected_lines(split: DataFrame) -> DataFrame:
    """The malformed lines of ``split_change_lines`` with their position and raw fields."""
    return split.filter(~F.col("is_valid")).select(*LINE_KEY, "op", "n_fields", F.col("_id").alias("id_text"), F.col("_v").alias("valuess_text"), "timess")


def change_quarantine(messages: DataFrame, sep: str = SEP) -> DataFrame:
    """Malformed ``I``/``U``/``D`` lines with their position and raw fields."""
    return rejected_lines(split_change_lines(messages, sep))


def operations(table: DataFrame, lines: DataFrame) -> DataFrame:
    """The table's rows as inserts ahead of every log line, plus the log lines.

    ``_src`` is 0 for table rows and 1 for log lines; ``seq`` is the order
    ``(_src, partition, offset, line_no)`` as one comparable struct.
    """
    snap = table.select(F.lit(0).alias("_src"), F.lit(-1).alias("partition"),
                        F.lit(-1).cast("bigint").alias("offset"), F.lit(0).alias("line_no"),
                        F.lit("I").alias("op"), F.col("id").cast("bigint").alias("id"),
                        F.col("valuess").cast("int").alias("valuess"),
                        F.col("timess").cast("string").alias("timess"), F.lit(3).alias("n_fields"))
    log = lines.select(F.lit(1).alias("_src"), "partition", "offset", "line_no", "op", "id",
                       "valuess", "timess", "n_fields")
    ops = snap.unionByName(log)
    return ops.withColumn("seq", F.struct(*[F.col(c) for c in ORDER]))


def _materialised(ops: DataFrame) -> DataFrame:
    """The operations written once to the checkpoint folder.

    The rules read the operations in several branches (aggregates and the
    joins back to them); reading a checkpoint keeps the messages from being
    read, deduplicated and split once per branch. The rows are not
    repartitioned by id, so the aggregates still pre-aggregate per task and
    an id with a very long history is not forced into one task.
    """
    return cut_lineage(ops.select("_src", *LINE_KEY, "op", "id", "valuess", "timess", "n_fields", "seq"))


def _latest(cond: Column, value: str) -> Column:
    """The ``value`` of the latest row (by ``seq``) where ``cond`` holds."""
    return F.max(F.when(cond, F.struct(F.col("seq").alias("s"), F.col(value).alias("v"))))["v"]


def _after_last_delete(ops: DataFrame) -> DataFrame:
    last_d = ops.groupBy("id").agg(F.max(F.when(F.col("op") == "D", F.col("seq"))).alias("_last_d"))
    return (ops.join(last_d, "id")
            .filter(F.col("_last_d").isNull() | (F.col("seq") > F.col("_last_d"))).drop("_last_d"))


def apply_strict(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply an ordered log to the table under strict rules.

    After an id's last delete it is absent whatever came before; the first
    insert after that creates it (later inserts do nothing) and the updates
    after that insert set the fields they supply. Updates before it find the
    id absent.
    """
    after = _after_last_delete(_materialised(operations(table, lines)))
    anchor = after.groupBy("id").agg(F.min(F.when(F.col("op") == "I", F.col("seq"))).alias("_anchor"))
    live = (after.join(anchor, "id")
            .filter(F.col("_anchor").isNotNull() & (F.col("seq") >= F.col("_anchor"))
                    & ((F.col("seq") == F.col("_anchor")) | (F.col("op") == "U"))))
    is_anchor = F.col("seq") == F.col("_anchor")
    return live.groupBy("id").agg(
        _latest(is_anchor | (F.col("n_fields") >= 2), "valuess").alias("valuess"),
        _latest(is_anchor | (F.col("n_fields") >= 3), "timess").alias("timess"))


def strict_changes(table: DataFrame, lines: DataFrame) -> DataFrame:
    """The effect of ``lines`` on ``table`` for the ids the lines name only.

    One row per named id: ``id, valuess, timess, present`` (``present`` false
    when the id ends up absent). This is the input of a by-key merge: rows of
    ids the lines do not name stay as they are, and only the named ids'
    history enters the aggregation.
    """
    named = lines.select("id").distinct()
    touched = table.select(*TABLE_COLUMNS).join(named, "id", "left_semi")
    final = apply_strict(touched, lines).withColumn("present", F.lit(True))
    return (named.join(final, "id", "left")
            .select("id", "valuess", "timess", F.coalesce("present", F.lit(False)).alias("present")))


def merge_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after a by-key merge of ``strict_changes`` rows."""
    kept = table.select(*TABLE_COLUMNS).join(changes.select("id"), "id", "left_anti")
    return kept.unionByName(changes.filter("present").select(*TABLE_COLUMNS))


def net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns one state of the table into another: ``op, id, valuess, timess``, one row per id that differs.

    ``I`` and ``U`` carry the whole row at the end, ``D`` only the id. Applied
    in any order they give ``after``.
    """
    sides = before.select("id", F.lit(0).alias("_side"), F.struct("valuess", "timess").alias("_row")).unionByName(
        after.select("id", F.lit(1).alias("_side"), F.struct("valuess", "timess").alias("_row")))
    both = sides.groupBy("id").agg(F.max(F.when(F.col("_side") == 0, F.col("_row"))).alias("_old"),
                                   F.max(F.when(F.col("_side") == 1, F.col("_row"))).alias("_new"))
    op = F.when(F.col("_old").isNull(), "I").when(F.col("_new").isNull(), "D").otherwise("U")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(op.alias("op"), "id", "_new.valuess", "_new.timess")


def apply_upsert(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply an ordered log with upsert rules: the last supplied value of each field
    since the id's last delete wins; an id whose last operation is a delete is gone."""
    after = _after_last_delete(_materialised(operations(table, lines))).filter(F.col("op").isin("I", "U"))
    return after.groupBy("id").agg(
        _latest(F.col("n_fields") >= 2, "valuess").alias("valuess"),
        _latest(F.col("n_fields") >= 3, "timess").alias("timess"))


def apply_inserts(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Insert lines only: the first insert of an id absent from the table adds it."""
    ins = lines.filter(F.col("op") == "I").withColumn("seq", F.struct(*[F.col(c) for c in LINE_KEY]))
    first = (ins.groupBy("id")
             .agg(F.min(F.struct(F.col("seq").alias("s"), F.col("valuess").alias("valuess"),
                                 F.col("timess").alias("timess"))).alias("_f"))
             .select("id", "_f.valuess", "_f.timess"))
    return table.select(*TABLE_COLUMNS).unionByName(first.join(table.select("id"), "id", "left_anti"))


def apply_updates(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Update lines only: present ids take the last supplied value of each field."""
    upd = lines.filter(F.col("op") == "U").withColumn("seq", F.struct(*[F.col(c) for c in LINE_KEY]))
    last = upd.groupBy("id").agg(
        F.max(F.when(F.col("n_fields") >= 2, F.struct(F.col("seq").alias("s"),
                                                        F.col("valuess").alias("v")))).alias("_v"),
        F.max(F.when(F.col("n_fields") >= 3, F.struct(F.col("seq").alias("s"),
                                                        F.col("timess").alias("v")))).alias("_t"))
    joined = table.select(*TABLE_COLUMNS).join(last, "id", "left")
    return joined.select(
        "id",
        F.when(F.col("_v").isNotNull(), F.col("_v.v")).otherwise(F.col("valuess")).alias("valuess"),
        F.when(F.col("_t").isNotNull(), F.col("_t.v")).otherwise(F.col("timess")).alias("timess"))


def apply_deletes(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Delete lines only: drop table rows whose id a delete names."""
    gone = lines.filter(F.col("op") == "D").select("id")
    return table.select(*TABLE_COLUMNS).join(gone, "id", "left_anti")


def replay_strict(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Every operation with its effect under strict rules, in order.

    Adds ``effective`` and, for effective operations, the row before
    (``old_valuess``, ``old_timess``) and after (``new_valuess``,
    ``new_timess``). An id is present before an operation exactly when the
    latest earlier insert-or-delete was an insert; the current values are
    those of the latest earlier effective supplier of each field (the insert
    that created the row, or a later update supplying it). Both passes are
    running aggregates per id, computed range by range (see ``ordering``).
    """
    ops = operations(table, lines)
    marked = running(ops, ["id"], RANGE_ORDER, [Running(
        "_prev", "max", F.when(F.col("op").isin("I", "D"), F.struct(F.col("seq").alias("s"),
                                                                    F.col("op").alias("op"))),
        inclusive=False)])
    present = F.coalesce(F.col("_prev.op") == "I", F.lit(False))
    marked = marked.withColumn("present_before", present).withColumn(
        "effective", F.when(F.col("op") == "I", ~present).otherwise(present)).drop("_prev")
    eff_i = F.col("effective") & (F.col("op") == "I")
    eff_u = F.col("effective") & (F.col("op") == "U")

    def supplier(cond, value):
        return F.when(cond, F.struct(F.col("seq").alias("s"), F.col(value).alias("v")))

    state = running(marked, ["id"], RANGE_ORDER, [
        Running("_old_v", "max", supplier(eff_i | (eff_u & (F.col("n_fields") >= 2)), "valuess"), False),
        Running("_old_t", "max", supplier(eff_i | (eff_u & (F.col("n_fields") >= 3)), "timess"), False)])
    old_v, old_t = F.col("_old_v.v"), F.col("_old_t.v")
    new_v = F.when(F.col("op") == "I", F.col("valuess")) \
        .when(F.col("n_fields") >= 2, F.col("valuess")).otherwise(old_v)
    new_t = F.when(F.col("op") == "I", F.col("timess")) \
        .when(F.col("n_fields") >= 3, F.col("timess")).otherwise(old_t)
    return state.select(*ORDER, "op", "id", "valuess", "timess", "n_fields", "present_before",
                        "effective", old_v.alias("old_valuess"), old_t.alias("old_timess"),
                        new_v.alias("new_valuess"), new_t.alias("new_timess"))


def changelog(table: DataFrame, lines: DataFrame) -> DataFrame:
    """The table and its changes as a changelog: ``seq, kind, id, valuess, timess``.

    Table rows and effective inserts give ``+I``; an effective update gives
    ``-U`` (old row) then ``+U`` (new row); an effective delete gives ``-D``
    (old row). ``seq`` numbers the rows in emission order.
    """
    eff = replay_strict(table, lines).filter("effective")
    rows = eff.select(*ORDER, "id", F.explode(F.array(
        F.when(F.col("op") == "I", F.struct(F.lit(0).alias("sub"), F.lit("+I").alias("kind"),
                                            F.col("new_valuess").alias("valuess"),
                                            F.col("new_timess").alias("timess"))),
        F.when(F.col("op") == "U", F.struct(F.lit(0).alias("sub"), F.lit("-U").alias("kind"),
                                            F.col("old_valuess").alias("valuess"),
                                            F.col("old_timess").alias("timess"))),
        F.when(F.col("op") == "U", F.struct(F.lit(1).alias("sub"), F.lit("+U").alias("kind"),
                                            F.col("new_valuess").alias("valuess"),
                                            F.col("new_timess").alias("timess"))),
        F.when(F.col("op") == "D", F.struct(F.lit(0).alias("sub"), F.lit("-D").alias("kind"),
                                            F.col("old_valuess").alias("valuess"),
                                            F.col("old_timess").alias("timess"))))).alias("r"))
    rows = rows.filter(F.col("r").isNotNull()).select(*ORDER, "id", "r.*")
    numbered = ordinal(rows, [*ORDER, "id", "sub"], name="seq")
    return numbered.select("seq", "kind", "id", "valuess", "timess")


def history(table: DataFrame, lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every version of every row with the time it was valid: ``id, version, valuess, timess, valid_from, valid_to``.

    ``arrivals`` (``partition, offset, arrival_ts``) dates the messages.
    ``valid_from`` is null for rows of ``table``, ``valid_to`` for present
    ones. The end of a version is its id's next effective change, found by
    joining consecutive steps, so a long history isn't sorted in one task.
    """
    effective = replay_strict(table, lines).filter("effective")
    dated = effective.join(arrivals.dropDuplicates(["partition", "offset"]).select("partition", "offset", "arrival_ts"), ["partition", "offset"], "left")
    steps = cut_lineage(running(dated, ["id"], RANGE_ORDER, [Running("_step", "count"), Running("version", "sum", F.when(F.col("op") == "D", 0).otherwise(1))])
                        .select("id", "op", "_step", "version", "new_valuess", "new_timess", "arrival_ts"))
    ends = steps.select("id", (F.col("_step") - 1).alias("_step"), F.col("arrival_ts").alias("valid_to"))
    return steps.where("op != 'D'").join(ends, ["id", "_step"], "left").select(
        "id", F.col("version").cast("bigint"), F.col("new_valuess").alias("valuess"), F.col("new_timess").alias("timess"),
        F.col("arrival_ts").alias("valid_from"), "valid_to")


def ignored_changes(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Log lines that changed nothing under strict rules, with the reason."""
    replay = replay_strict(table, lines).filter((F.col("_src") == 1) & ~F.col("effective"))
    reason = (F.when(F.col("op") == "I", "insert_existing").when(F.col("op") == "U", "update_absent")
              .otherwise("delete_absent"))
    return replay.select(*LINE_KEY, "op", "id", reason.alias("reason"))


def check_keys(table: DataFrame, key: str = "id") -> None:
    """Raise ``ValueError`` when the key is null or repeated anywhere in the table."""
    bad = (table.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col(key).isNull() | (F.col("_n") > 1)).limit(1).collect())
    if bad:
        raise ValueError(f"key {key!r} is null or repeated (e.g. {bad[0][key]!r})")


def bucket_of(key: str = "id", buckets: int = 3) -> Column:
    """The bucket Spark's ``bucketBy`` assigns: Murmur3 hash of the key modulo ``buckets``."""
    return F.pmod(F.hash(F.col(key)), F.lit(buckets)).cast("int")


def write_keyed_table(table: DataFrame, name: str, path: str, key: str = "id", buckets: int = 3) -> None:
    """Write the table hash-bucketed on its key and record the key as a table property."""
    check_keys(table, key)
    (table.write.format("parquet").option("path", path).bucketBy(buckets, key).sortBy(key)
     .mode("errorifexists").saveAsTable(name))
    table.sparkSession.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('primary_key' = '{key}')")
