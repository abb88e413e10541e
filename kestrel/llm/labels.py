"""A bounded sample of labelled documents for fitting small models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept away from training: crc32 of the id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, withheld: Callable[[Column], Column] = held_out) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` documents, picked by a hash of the id.

    Documents that ``withheld`` names, null ids, null labels and ids with
    contradicting labels are left out. The picked ids are few, so the text
    isn't shuffled.
    """
    usable = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~withheld(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other"))
              .where("label = _other").select("doc_id", F.col("label").cast("double").alias("label")))
    # Of many labels only the least hashes are sorted: as many as wanted, and enough to spare.
    share = (rows + 10 * rows**0.5 + 100) / max(1, usable.count())
    if share < 0.5:
        usable = usable.where(F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 < share)
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])
