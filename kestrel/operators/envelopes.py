"""JSON change events of many source tables: ``{"database", "table", "type", "data": {"id", ...}, ...}``.

``data`` is the whole row, so the last event to arrive decides what a row looks like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.json import as_integral, as_string, is_object, kind, parse_fields
from kestrel.operators.events import MESSAGE_KEY
from kestrel.session import cut_lineage

ROW_KEY = ["database", "table_name", "id"]
TYPES = ("insert", "update", "delete")
#: type names of JSON numbers
_NUMBER = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def _field(row: Column, name: str) -> Column:
    return F.try_variant_get(row, f"$.{name}", "variant")


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Each message's row change and whether it is ``usable``.

    Usable is one JSON object with strings ``database`` and ``table``, a known
    ``type`` and an object ``data`` with an integral ``id``. ``amount`` is null
    unless it is a number, ``note`` unless it is a string.
    """
    parsed = messages.select(*MESSAGE_KEY, "arrival_ts", F.inline(F.array(F.struct(parse_fields("value", ["database", "table", "type", "data"]).alias("_j")))))
    event, row = F.get("_j", 0), F.get("_j", 0)["data"]
    amount = _field(row, "amount")
    fields = parsed.select(
        *MESSAGE_KEY, "arrival_ts", is_object("_j").alias("_object"), as_string(event["database"]).alias("database"),
        as_string(event["table"]).alias("table_name"), as_string(event["type"]).alias("type"),
        F.when(kind(row).startswith("OBJECT"), as_integral(_field(row, "id"))).alias("id"),
        F.when(kind(amount).rlike(_NUMBER), F.try_variant_get(amount, "$", "double")).alias("amount"),
        as_string(_field(row, "note")).alias("note"))
    usable = F.col("_object") & F.col("database").isNotNull() & F.col("table_name").isNotNull() & F.col("type").isin(*TYPES) & F.col("id").isNotNull()
    return fields.withColumn("usable", F.coalesce(usable, F.lit(False))).drop("_object")


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change to arrive for each row of each source table, deletions included."""
    fields = ["arrival_ts", *MESSAGE_KEY, "type", "amount", "note"]
    return changes.groupBy(*ROW_KEY).agg(F.max(F.struct(*fields)).alias("_last")).select(*ROW_KEY, "_last.*")


def rows_left(last: DataFrame) -> DataFrame:
    """The rows that remain after their last change: ``database, table_name, id, amount, note, changed_at``."""
    return last.where("type != 'delete'").select(*ROW_KEY, "amount", "note", F.col("arrival_ts").alias("changed_at"))


def payload_fields(messages: DataFrame) -> DataFrame:
    """The fields right inside ``data``, by source table, name and JSON type.

    ``events`` counts the events that carry the field with that type,
    ``table_events`` all events of the table, so optional fields show.
    """
    parsed = messages.select(*MESSAGE_KEY, "arrival_ts", F.inline(F.array(F.struct(parse_fields("value", ["database", "table", "data"]).alias("_j")))))
    event = F.get("_j", 0)
    fields = F.try_variant_get(event["data"], "$", "map<string, variant>")
    json_type = F.transform(F.map_entries(fields), lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("json_type")))
    usable = is_object("_j") & kind(event["data"]).startswith("OBJECT")
    events = parsed.select(*MESSAGE_KEY, "arrival_ts", as_string(event["database"]).alias("database"), as_string(event["table"]).alias("table_name"),
                           F.when(usable, json_type).alias("fields")).dropDuplicates(MESSAGE_KEY) \
        .where("database is not null and table_name is not null and fields is not null")
    table = ["database", "table_name"]
    # Field names repeat from event to event, so partial sums are small; the events are read once.
    counted = cut_lineage(events.select(*table, "arrival_ts", F.explode(F.concat("fields", F.array(F.struct(
        F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type"))))).alias("_f"))
        .groupBy(*table, "_f.field", "_f.json_type").agg(F.count(F.lit(1)).alias("events"), F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen")))
    totals = counted.where("field is null").select(*table, F.col("events").alias("table_events"))
    return counted.where("field is not null").join(totals, table).select(*table, "field", "json_type", "events", "table_events", "first_seen", "last_seen")


def _json_type(value: Column) -> Column:
    name = kind(value)
    return F.when(name.rlike(_NUMBER), "number").when(name == "VOID", "null").when(name.startswith("OBJECT"), "object") \
        .when(name.startswith("ARRAY"), "array").otherwise(F.coalesce(F.lower(name), F.lit("null")))
