"""Tokenising text lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import split_tokens
from kestrel.operators.ordering import Running, running


def tokenize(lines: DataFrame, sep: str, value: str = "value", token: str = "token") -> DataFrame:
    """One row per token with its 0-based position ``pos`` (JVM ``split`` rules)."""
    others = [c for c in lines.columns if c != value]
    return lines.select(*others, F.posexplode(split_tokens(value, sep)).alias("pos", token)) \
        .withColumn("pos", F.col("pos").cast("int"))


def filter_contains(df: DataFrame, col: str, *needles: str) -> DataFrame:
    """Rows whose ``col`` contains every needle (case-sensitive)."""
    for needle in needles:
        df = df.filter(F.col(col).contains(needle))
    return df


def filter_excludes(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose ``col`` does not contain ``needle`` (case-sensitive)."""
    return df.filter(~F.col(col).contains(needle))


def word_count(lines: DataFrame, sep: str = " ", exclude: str = "yi") -> DataFrame:
    """Count each token, dropping tokens that contain ``exclude`` (case-sensitive).

    The count is a plain aggregate, so a very frequent word is pre-counted
    in every task before the shuffle.
    """
    words = tokenize(lines.select("value"), sep, token="word")
    if exclude:
        words = filter_excludes(words, "word", exclude)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(lines: DataFrame, sep: str = ",", needle: str = "zhang") -> DataFrame:
    """Tokens containing ``needle``, each with the running count of that word so far."""
    words = filter_contains(tokenize(lines.select("path", "line_no", "value"), sep, token="word"),
                            "word", needle)
    counted = running(words, ["word"], ["path", "line_no", "pos"], [Running("running_n", "count")])
    return counted.select("path", "line_no", "pos", "word", F.col("running_n").cast("bigint"))
