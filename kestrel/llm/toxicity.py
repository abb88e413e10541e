"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of word beginnings that mark toxic texts is learned from the
labelled sample, so insults are found in inflected forms and in any language
the labels cover. Each text then becomes a handful of densities, boosted trees
turn them into a raw score, and isotonic regression on documents that the
trees have not seen turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.labels import held_out, labelled_sample
from kestrel.session import cut_lineage

#: lengths of the word beginnings that the lexicon may hold
PREFIXES = (4, 5, 6)
#: words that address the reader, in the languages of the corpus
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu toi te ton vous votre tú ti tus usted".split())
FEATURES = ("lexicon_density", "lexicon_hits", "lexicon_kinds", "near_second_person", "capitals", "punctuation", "obfuscation", "length")
_OBFUSCATED = re.compile(r"(?<=[^\W\d_])[0-9@$*!]{1,3}(?=[^\W\d_])")
_EDGES = ".,;:!?\"'()[]{}*#-"


def _words(text: str) -> list[str]:
    return text.lower().split()


def toxic_lexicon(sample: DataFrame, least_documents: int = 4, least_share: float = 0.5, most_terms: int = 5000) -> set[str]:
    """Word beginnings whose documents are toxic far more often than not.

    A beginning counts once per document. It enters the lexicon if the lower
    95 % bound of its toxic share is at least ``least_share``. The ``most_terms``
    most frequent ones are kept, which bounds what every task has to hold.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                words = {w.strip(_EDGES) for w in _words(text or "")}
                terms = {w[:k] for w in words if len(w) >= PREFIXES[0] for k in PREFIXES}
                seen.update(terms)
                if label:
                    toxic.update(terms)
        yield pa.RecordBatch.from_pydict({"term": list(seen), "n": list(seen.values()), "toxic": [toxic[t] for t in seen]},
                                         schema=pa.schema([("term", pa.string()), ("n", pa.int64()), ("toxic", pa.int64())]))

    share, z = F.col("toxic") / F.col("n"), 1.96
    lower = (share + z * z / 2 / F.col("n") - z * F.sqrt((share * (1 - share) + z * z / 4 / F.col("n")) / F.col("n"))) / (1 + z * z / F.col("n"))
    rows = sample.select("text", "label").mapInArrow(count, "term string, n bigint, toxic bigint") \
        .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")) \
        .where(F.col("n") >= least_documents).where(lower >= least_share) \
        .orderBy(F.desc("n"), "term").limit(most_terms).collect()
    return {r["term"] for r in rows}


def text_features(text: str, lexicon: set[str]) -> tuple[float, ...]:
    """The ``FEATURES`` of one text; all 0 for an empty one."""
    words = _words(text)
    if not words:
        return (0.0,) * len(FEATURES)
    hits = [i for i, w in enumerate(words) if w[:4] in lexicon or w[:5] in lexicon or w[:6] in lexicon
            or not w[0].isalnum() and w.strip(_EDGES)[:6] in lexicon]
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - 3):i + 4]) for i in hits)
    n, data = len(words), np.frombuffer(text.encode(), np.uint8)
    return (len(hits) / n, math.log1p(len(hits)), len({words[i][:4] for i in hits}) / math.sqrt(n), near / n,
            float(((data >= 65) & (data <= 90)).mean()), (text.count("!") + text.count("?")) / n,
            len(_OBFUSCATED.findall(text)) / n, math.log1p(n))


def with_features(docs: DataFrame, lexicon: set[str]) -> DataFrame:
    """The ``FEATURES`` of each text beside all of the document's columns, which are packed into ``document``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            rows = [text_features(t or "", terms) for t in batch["text"].to_pylist()]
            columns = [pa.array(c, pa.float64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.float64())] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([batch["document"], *columns], names=["document", *FEATURES])

    schema = packed.select("document").schema
    for f in FEATURES:
        schema = schema.add(f, "double")
    return packed.mapInArrow(measure, schema)


def with_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Every row of ``docs``, packed into ``document``, and its toxicity ``score`` from 0 to 1.

    At most ``sample_rows`` labelled documents are used for fitting: the
    lexicon and the trees learn from three quarters of them, the calibration
    from the rest. Null and empty texts are scored by their (zero) features.
    Without both labels in the sample every score is the share of toxic labels.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    sample = cut_lineage(labelled_sample(docs, labels, "toxic", sample_rows).withColumn("part", part))
    known = {(r["calibrates"], r["label"]): r["count"] for r in sample.groupBy((F.col("part") == 0).alias("calibrates"), "label").count().collect()}
    if len(known) < 4:
        share = sum(n for (_, y), n in known.items() if y) / max(1, sum(known.values()))
        return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.lit(float(share)).alias("score"))
    lexicon = toxic_lexicon(sample.where("part > 0"))
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    measured = cut_lineage(assemble(with_features(sample, lexicon)).select("document.label", "document.part", "features").coalesce(4))
    trees = GBTClassifier(labelCol="label", maxDepth=3, maxIter=15, stepSize=0.3, seed=7).fit(measured.where("part > 0"))
    raw = vector_to_array("probability")[1].alias("raw")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score") \
        .fit(trees.transform(measured.where("part = 0")).select("label", raw))
    return calibration.transform(trees.transform(assemble(with_features(docs, lexicon))).select("document", raw)).select("document", "score")


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out`` (its labels are never learned), ``score`` and ``predicted`` for every row of ``docs``."""
    doc_id = F.col("document.doc_id")
    return with_toxicity(docs.select("doc_id", "text"), labels).select(
        doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
