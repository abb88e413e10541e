"""Jobs over lines of landed text files (table ``text_lines``: path, line_no, value).

File kinds go by suffix: ``.txt`` words, ``.log`` comma-separated names,
``.num`` comma-separated integers and ``.csv`` ``name sex`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import strict_int
from kestrel.operators import sharding
from kestrel.operators import words
from kestrel.operators.aggregates import expand_json_array as expand_array
from kestrel.operators.people import parse_people, people_quarantine
from kestrel.session import work_dir
from kestrel.sources.tables import load, set_aside

NUMBER_ID = ["path", "line_no", "pos"]


def _lines(spark: SparkSession, data_dir: str, suffix: str | None = None) -> DataFrame:
    lines = load(spark, data_dir, "text_lines")
    return lines.filter(F.col("path").endswith(suffix)) if suffix else lines


def numbers(lines: DataFrame) -> DataFrame:
    """Every field of a ``.num`` line that is a plain 64-bit decimal integer, with its position."""
    fields = lines.select("path", "line_no", F.posexplode(F.split("value", ",", -1)).alias("pos", "f"))
    return fields.select("path", "line_no", F.col("pos").cast("int").alias("pos"),
                         strict_int("f", 64).alias("x")).filter(F.col("x").isNotNull())


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over ``.txt`` files: split on single spaces, drop words containing ``yi``."""
    return words.word_count(_lines(spark, data_dir, ".txt"), " ", "yi")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated token of every line, with its position."""
    return words.tokenize(_lines(spark, data_dir).select("path", "line_no", "value"), ",")


def running_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per name of comma-separated ``.log`` tokens containing ``zhang``."""
    return words.running_word_count(_lines(spark, data_dir, ".log"), ",", "zhang")


def csv_people_load(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Headerless space-separated ``name sex`` rows of ``.csv`` files; malformed lines are written to ``rejected``."""
    set_aside(csv_people_quarantine(spark, data_dir), rejected, "people")
    return parse_people(_lines(spark, data_dir, ".csv")).filter("is_valid").drop("is_valid")


def csv_people_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``.csv`` lines that are not exactly two non-empty space-separated fields."""
    return people_quarantine(_lines(spark, data_dir, ".csv"))


def shard_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two shards; numbers with equal ``x div 2`` share one."""
    nums = numbers(_lines(spark, data_dir, ".num"))
    return sharding.shard_by_key(nums, F.expr("x div 2"), 2)


def shard_by_id(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Ten shards, written as a folder each; the number names its shard (``x mod 10``, non-negative)."""
    path = path or work_dir(spark, "shards")
    sharded = sharding.shard_by_id(numbers(_lines(spark, data_dir, ".num")), F.col("x"), 10)
    sharding.write_shards(sharded, path)
    return spark.read.schema(sharded.schema).parquet(path)


def shard_evenly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two shards of equal size (round robin), whatever the values."""
    return sharding.shard_evenly(numbers(_lines(spark, data_dir, ".num")), NUMBER_ID, 2)


def shard_randomly(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Two shards chosen by a seeded hash of the number's position."""
    return sharding.shard_randomly(numbers(_lines(spark, data_dir, ".num")), NUMBER_ID, seed, 2)


def compact_shards(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All numbers gathered into one shard, written as a single file."""
    path = path or work_dir(spark, "compacted")
    compacted = sharding.compact_shards(numbers(_lines(spark, data_dir, ".num")), 1)
    sharding.write_single_file(compacted, path)
    return spark.read.schema(compacted.schema).parquet(path)


def replicate_to_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of two shards holds a full copy of the numbers."""
    return sharding.replicate_to_shards(numbers(_lines(spark, data_dir, ".num")), 2)


def expand_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[`` + line + ``]`` of each ``.num`` line read as a JSON array of element strings."""
    lines = _lines(spark, data_dir, ".num")
    text = F.concat(F.lit("["), F.col("value"), F.lit("]"))
    return lines.select("path", "line_no", expand_array(text).alias("elements"))


# --- expected results as SQL (DuckDB) ---------------------------------------

# Tokens under JVM split rules: trailing empty tokens dropped, "" gives one empty token.
TOKENS_SQL_TEMPLATE = r"""
WITH l AS (SELECT path, line_no, value, regexp_replace(value, '({sep})+$', '') AS st FROM text_lines
           WHERE {where}),
t AS (SELECT path, line_no,
             CASE WHEN value = '' THEN [''] WHEN st = '' THEN []::VARCHAR[]
                  ELSE string_split(st, '{sep}') END AS toks FROM l),
k AS (SELECT path, line_no, unnest(range(len(toks)))::INTEGER AS pos, unnest(toks) AS token FROM t)
"""

WORD_COUNT_SQL = TOKENS_SQL_TEMPLATE.format(sep=" ", where="path LIKE '%.txt'") + """
SELECT token AS word, count(*) AS n FROM k WHERE NOT contains(token, 'yi') GROUP BY token
"""

TOKENIZE_LINES_SQL = TOKENS_SQL_TEMPLATE.format(sep=",", where="true") + """
SELECT path, line_no, pos, token FROM k
"""

RUNNING_NAME_COUNT_SQL = TOKENS_SQL_TEMPLATE.format(sep=",", where="path LIKE '%.log'") + """
SELECT path, line_no, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY path, line_no, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_n
FROM k WHERE contains(token, 'zhang')
"""

CSV_PEOPLE_SQL = """
WITH s AS (SELECT path, line_no, string_split(value, ' ') AS f FROM text_lines WHERE path LIKE '%.csv')
SELECT path, line_no, f[1] AS name, f[2] AS sex FROM s WHERE len(f) = 2 AND f[1] <> '' AND f[2] <> ''
"""

# Plain 64-bit decimal integers of .num lines with their field positions.
NUMBERS_SQL_PREFIX = r"""
WITH s AS (SELECT path, line_no, string_split(value, ',') AS f FROM text_lines WHERE path LIKE '%.num'),
u AS (SELECT path, line_no, unnest(range(len(f)))::INTEGER AS pos, unnest(f) AS fld FROM s),
nums AS (SELECT path, line_no, pos, TRY_CAST(fld AS BIGINT) AS x FROM u
         WHERE regexp_full_match(fld, '-?[0-9]+') AND TRY_CAST(fld AS BIGINT) IS NOT NULL)
"""

SHARD_BY_ID_SQL = NUMBERS_SQL_PREFIX + """
SELECT path, line_no, pos, x, (((x % 10) + 10) % 10)::INTEGER AS shard FROM nums
"""

COMPACT_SHARDS_SQL = NUMBERS_SQL_PREFIX + """
SELECT path, line_no, pos, x, 0 AS shard FROM nums
"""

REPLICATE_SHARDS_SQL = NUMBERS_SQL_PREFIX + """
SELECT path, line_no, pos, x, s.shard::INTEGER AS shard FROM nums, (VALUES (0), (1)) s(shard)
"""
