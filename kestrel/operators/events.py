"""Queued JSON change events: validation, deduplication and event-time extraction.

A message is a row ``(partition, offset, arrival_ts, value)`` as delivered by a
topic; ``(partition, offset)`` names a record and redelivered copies repeat
it. ``value`` holds one JSON object such as
``{"database": "trade", "table": "order_item", "ts": 1709251439153, ...}``
whose ``ts`` is event time in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.json import as_integral, as_string, is_object, parse_fields

MESSAGE_KEY = ["partition", "offset"]
ARRIVAL_ORDER = ["arrival_ts", "partition", "offset"]

# Milliseconds that fit a timestamp, which counts microseconds in 64 bits.
MOST_MILLIS = 9_223_372_036_854_775

# Reasons a message cannot be used, in the order they are checked.
NOT_JSON, NO_DATABASE, NO_TS = "not_json", "no_database", "no_ts"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``; redelivered copies are identical."""
    return messages.dropDuplicates(MESSAGE_KEY)


def check_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse each message once and expose the fields the window jobs use.

    Adds ``is_object`` (the text is a JSON object), ``database`` (the field
    when it is a JSON string, else null), ``ts_ms`` (the field when it is an
    integral JSON number that a timestamp can hold, else null), ``event_time`` (``ts_ms`` as a
    timestamp) and ``reason`` (null for a usable event, else why not).
    Only the message key, ``arrival_ts`` and the ``keep`` columns are carried.
    """
    # The parse runs inside a generator: filters on the derived fields can be
    # pushed down to it but not below it, so each document is parsed once.
    parsed = messages.select(*MESSAGE_KEY, "arrival_ts", *keep, F.inline(F.array(F.struct(
        parse_fields("value", ["database", "ts"]).alias("_j")))))
    checked = parsed.select(
        *MESSAGE_KEY, "arrival_ts", *keep,
        is_object("_j").alias("is_object"),
        as_string(F.get("_j", 0)["database"]).alias("database"),
        as_integral(F.get("_j", 0)["ts"]).alias("ts_ms")) \
        .withColumn("ts_ms", F.when(F.col("ts_ms").between(-MOST_MILLIS, MOST_MILLIS), F.col("ts_ms")))
    return checked.select(
        "*",
        F.timestamp_millis("ts_ms").alias("event_time"),
        F.when(~F.col("is_object"), F.lit(NOT_JSON))
         .when(F.col("database").isNull(), F.lit(NO_DATABASE))
         .when(F.col("ts_ms").isNull(), F.lit(NO_TS)).alias("reason"))


def usable_events(messages: DataFrame, *keep: str, need_ts: bool = True) -> DataFrame:
    """Distinct messages that are JSON objects with a string database (and integral ts).

    The validity filter is applied after the deduplication on purpose: the
    aggregate stops the optimizer from pushing the filter below the parse,
    where it would re-parse each document once per condition.
    """
    ok: Column = F.col("is_object") & F.col("database").isNotNull()
    if need_ts:
        ok = ok & F.col("ts_ms").isNotNull()
    return distinct_messages(check_messages(messages, *keep)).filter(ok)


def parse_events(messages: DataFrame) -> DataFrame:
    """Key and event time of every usable event, keeping the raw payload."""
    return (usable_events(messages, "value")
            .select(*MESSAGE_KEY, "arrival_ts", "database", "event_time",
                    F.col("value").alias("payload")))


def quarantine_events(messages: DataFrame) -> DataFrame:
    """Every distinct message that cannot be used, with the first failed check."""
    checked = check_messages(messages).select(*MESSAGE_KEY, "reason")
    return distinct_messages(checked).filter(F.col("reason").isNotNull())


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Collapse redelivered copies, counting them; the copies are identical."""
    return (messages.groupBy(*MESSAGE_KEY)
            .agg(F.first("arrival_ts").alias("arrival_ts"), F.first("value").alias("value"),
                 F.count(F.lit(1)).alias("copies")))
