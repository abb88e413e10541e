"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document first gets as many
whole copies as the target holds times its source; the words still missing
are drawn without replacement, with a chance in proportion to a document's
size: each document's random odds are divided by its inclusion odds and the
smallest ranks are taken until the source's words are used up (Pareto order
sampling, fixed size, unequal probabilities).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordering import Running, running
from kestrel.session import cut_lineage

#: a word is a run of characters other than space and 0x09 to 0x0D
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """One row per source with its size and its target in words.

    Sources in code-point order (null last) weigh ``weights`` in turn and share
    the words of all sources by weight. A target stops at ``max_copies`` times
    the source's size and the excess is shared among the others: with sources
    sorted by the level at which they fill up, the common level is the first
    one that the next source doesn't reach.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("_full_at", "_source_no")
    per_source = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_source_no", F.row_number().over(named))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                            ((F.col("_source_no") - 1) % len(weights) + 1).cast("int")))
        .withColumn("_most", (F.col("source_size") * max_copies).cast("double"))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(Window.partitionBy())
                               - F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
                    / F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_common", F.min(F.when(F.col("_full_at") > F.col("_level"), F.struct("_full_at", "_level")))
                    .over(Window.partitionBy())["_level"]))
    return per_source.select(
        "source", "_source_no", "source_size",
        F.least("_most", F.coalesce(F.col("_common") * F.col("_weight"), "_most")).alias("target"))


def _chance_per_word(fitting: DataFrame) -> DataFrame:
    """``_source_no`` and ``_per_word``: by a chance of this times its size, at most 1, the documents give the missing words on average.

    Documents from some size on are certain. That size is the first one, from
    the largest down, at which the others' chance doesn't exceed 1; there is
    none where all documents are needed.
    """
    smaller = Window.partitionBy("_source_no").orderBy("size")
    larger = F.sum("_all").over(Window.partitionBy("_source_no")) - F.sum("_all").over(smaller)
    return fitting.groupBy("_source_no", "size").agg(F.sum("size").cast("double").alias("_all"), F.first("_missing").alias("_missing")) \
        .withColumn("_per_word", (F.col("_missing") - larger) / F.sum(F.col("_all") * F.col("size")).over(smaller)) \
        .where(F.col("_per_word") * F.col("size") <= 1).groupBy("_source_no").agg(F.max_by("_per_word", "size").alias("_per_word"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words) to each document's id and source.

    Documents without words take nothing. A null source is a source of its
    own. Repeated rows are documents of their own. The draw depends on the
    documents and ``seed`` only, so a rerun takes the same ones.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                        .withColumn("_row", F.monotonically_increasing_id()))
    share = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).cast("int")
    plan = cut_lineage(source_targets(sizes, weights, max_copies).withColumn("_whole", share)
                       .withColumn("_missing", F.col("target") - F.col("_whole") * F.col("source_size")))
    rows = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).drop(plan["source"])

    def fitting(missing: str) -> DataFrame:
        """Per source the words of its documents that aren't longer than what is missing."""
        return rows.where(F.col("size").between(1, F.col(missing))).groupBy("_source_no").agg(F.sum("size").alias("_fitting"))

    # where documents longer than the missing words leave too few to draw from, the others are certain once more
    again = F.least(F.floor(F.col("_missing") / F.col("_fitting")), F.lit(max_copies) - F.col("_whole")).cast("int")
    rows = rows.join(fitting("_missing"), "_source_no", "left").withColumn("_again", F.coalesce(again, F.lit(0))) \
        .withColumn("_certain", F.col("_whole") + F.when(F.col("size") <= F.col("_missing"), F.col("_again")).otherwise(0)) \
        .withColumn("_missing", F.col("_missing") - F.col("_again") * F.coalesce("_fitting", F.lit(0))).drop("_fitting", "_again")
    rows = cut_lineage(rows)
    fits = F.col("size").between(1, F.col("_missing")) & (F.col("_certain") < max_copies)
    # random odds over inclusion odds; a certain document ranks first
    chance = F.least(F.col("_per_word") * F.col("size"), F.lit(1 - 1e-9))
    u = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    ranked = running(
        rows.where(fits).join(_chance_per_word(rows.where(fits)), "_source_no", "left")
        .select("_row", "_source_no", "size", "_missing",
                (u / (1 - u) / (chance / (1 - chance))).alias("_rank")),
        ["_source_no"], ["_source_no", "_rank", "_row"], [Running("_words", "sum", F.col("size"))])
    ranked = cut_lineage(ranked.select("_row", "_source_no", "size", "_missing", (F.col("_words") <= F.col("_missing")).alias("_drawn")))
    # the one document more that best fits the words the draw leaves open
    gaps = ranked.groupBy("_source_no").agg(
        (F.first("_missing") - F.sum(F.when(F.col("_drawn"), F.col("size")).otherwise(0))).alias("_gap"))
    last = ranked.where(~F.col("_drawn")).join(gaps, "_source_no") \
        .withColumn("_off", F.abs(F.col("size") - F.col("_gap"))).where(F.col("_off") < F.col("_gap")) \
        .groupBy("_source_no").agg(F.min(F.struct("_off", "_row"))["_row"].alias("_row"))
    drawn = ranked.where("_drawn").select("_row").unionByName(last.select("_row")).withColumn("_extra", F.lit(1))
    return (rows.join(drawn, "_row", "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.col("_certain") + F.coalesce("_extra", F.lit(0))).otherwise(0).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).cast("bigint").alias("taken")))
