"""SentencePiece encoding and decoding over a relational lattice.

A word's lattice holds an edge for each of its substrings that is a piece.
Substrings of bounded length are exploded, joined to the piece table and
grouped by word again; a fold over the edges then picks the segmentation: for
unigram models the best sum of scores (Viterbi), for byte-pair models the
edges in order of their merge rank, each taken if it joins two neighbours.

The lattice is solved once per distinct word, most frequent first, up to a
fixed number of words that every task can hold. Rarer words run through the
same fold in the task that meets them.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored

SPACE = "▁"
#: words that every task holds with their ids
DICTIONARY_WORDS = 1 << 18
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class PieceModel:
    """The piece table of a SentencePiece model file."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    unknown: int
    merges: bool
    texts: tuple[bytes, ...]

    @property
    def longest(self) -> int:
        return max(map(len, self.pieces))


def load_model(path: str) -> PieceModel:
    """Read a model; byte-pair models have whole-numbered falling scores, which are their merge ranks."""
    import sentencepiece
    m = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(m.get_piece_size())
    special = {i for i in ids if m.is_control(i) or m.is_unknown(i) or m.is_unused(i)}
    plain = {m.id_to_piece(i): (i, m.get_score(i)) for i in ids if i not in special and not m.is_byte(i)}
    texts = tuple(b"" if i in special else bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i)
                  else m.id_to_piece(i).replace(SPACE, " ").encode() for i in ids)
    return PieceModel(plain, tuple(i for i in ids if m.is_byte(i)), m.unk_id(), all(s == int(s) for _, s in plain.values()), texts)


def piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    """``piece``, ``id`` and ``score``; its size is that of the vocabulary."""
    return spark.createDataFrame([(p, i, float(s)) for p, (i, s) in model.pieces.items()], "piece string, id int, score double")


def lattice(words: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """One row per word with its ``edges`` (order, start, end, id); ``words`` has distinct ``word`` values."""
    n = F.length("word")
    spans = words.select("word", F.explode(F.sequence(F.lit(0), n - 1)).alias("start")) \
        .select("word", "start", F.explode(F.sequence(F.col("start") + 1, F.least(n, F.col("start") + longest))).alias("end")) \
        .withColumn("piece", F.expr("substring(word, start + 1, end - start)"))
    return spans.join(F.broadcast(pieces), "piece").groupBy("word").agg(
        F.collect_list(F.struct((-F.col("score")).alias("cost"), "start", "end", "id")).alias("edges"))


def _merge_fold(edges: Column, n: Column) -> Column:
    """Boundaries left after taking merges by rank; ``nexts[i]`` is the end of the symbol that starts at ``i``, or 0."""
    at = lambda a, i: F.element_at(a, i + 1)
    merges = F.array_sort(F.filter(edges, lambda e: e["end"] - e["start"] > 1))

    def take(nexts: Column, e: Column) -> Column:
        middle = at(nexts, e["start"])
        joins = (middle > 0) & (middle < e["end"]) & (at(nexts, F.least(middle, n - 1)) == e["end"])
        return F.when(joins, F.transform(nexts, lambda x, i: F.when(i == e["start"], e["end"]).when(i == middle, 0).otherwise(x))).otherwise(nexts)

    return F.aggregate(merges, F.transform(F.sequence(F.lit(1), n), lambda x: x.cast("int")), take)


def _best_paths(edges: Column, n: Column) -> Column:
    """The cheapest way to each position; an uncovered character costs more than any path."""
    first = F.transform(F.sequence(F.lit(0), n), lambda i: F.struct((i * 1e6).alias("cost"), F.greatest(i - 1, F.lit(0)).cast("int").alias("start")))
    by_end = F.array_sort(F.transform(edges, lambda e: F.struct(e["end"].alias("end"), e["start"].alias("start"), e["cost"].alias("cost"))))

    def relax(best: Column, e: Column) -> Column:
        cost = F.element_at(best, e["start"] + 1)["cost"] + e["cost"]
        return F.transform(best, lambda b, i: F.when((i == e["end"]) & (cost < b["cost"]), F.struct(cost.alias("cost"), e["start"].alias("start"))).otherwise(b))

    return F.aggregate(by_end, first, relax)


def _walk_back(best: Column, n: Column) -> Column:
    """The ends of the best path's symbols at their starts, 0 elsewhere."""
    def step(s: Column, i: Column) -> Column:
        start = F.element_at(best, i + 1)["start"]
        marked = F.transform(s["nexts"], lambda x, k: F.when(k == start, i.cast("int")).otherwise(x))
        return F.when(i == s["at"], F.struct(start.alias("at"), marked.alias("nexts"))).otherwise(s)

    start = F.struct(n.cast("int").alias("at"), F.array_repeat(F.lit(0), n).alias("nexts"))
    return F.aggregate(F.reverse(F.sequence(F.lit(1), n)), start, step)["nexts"]


def segment(words: DataFrame, model: PieceModel) -> DataFrame:
    """``word`` and ``symbols``: the strings that its best segmentation cuts it into, in order.

    A word without any piece comes back as single characters.
    """
    n = F.length("word")
    solved = words.join(lattice(words, piece_table(words.sparkSession, model), model.longest), "word", "left") \
        .withColumn("edges", F.coalesce("edges", F.expr("cast(array() as array<struct<cost: double, start: int, end: int, id: int>>)")))
    if model.merges:
        nexts = _merge_fold(F.col("edges"), n)
    else:
        solved = solved.withColumn("_best", _best_paths(F.col("edges"), n))
        nexts = _walk_back(F.col("_best"), n)
    cuts = F.filter(F.transform(nexts, lambda e, s: F.struct(s.alias("s"), e.alias("e"))), lambda c: c["e"] > 0)
    return solved.withColumn("_cuts", cuts).select(
        "word", F.transform("_cuts", lambda c: F.col("word").substr(c["s"] + 1, c["e"] - c["s"])).alias("symbols"))


class WordEncoder(dict):
    """Ids by word: those of the shared dictionary, and by the same fold those of words beyond it once they are asked for."""

    def __init__(self, model: PieceModel, known: dict[str, bytes]):
        super().__init__(known)
        self.model, self._rare = model, []
        # pieces by character: each step leads to the pieces that go on with it, "" to the cost of the piece that ends
        self._steps: dict = {}
        for piece, (_, score) in model.pieces.items():
            at = self._steps
            for c in piece:
                at = at.setdefault(c, {})
            at[""] = -score

    def ids(self, symbols: list[str]) -> bytes:
        out: list[int] = []
        for s in symbols:
            if s in self.model.pieces:
                out.append(self.model.pieces[s][0])
            elif self.model.byte_ids:
                out += [self.model.byte_ids[b] for b in s.encode()]
            else:
                out.append(self.model.unknown)
        return np.array(out, "<i4").tobytes()

    def _edges(self, word: str, least: int) -> list[tuple[float, int, int]]:
        """``(cost, start, end)`` of the substrings of at least ``least`` characters that are pieces."""
        edges = []
        for i in range(len(word) - least + 1):
            at = self._steps
            for j, c in enumerate(word[i:], i + 1):
                at = at.get(c)
                if at is None:
                    break
                if "" in at and j - i >= least:
                    edges.append((at[""], i, j))
        return edges

    def _fold(self, word: str) -> list[str]:
        n, edges = len(word), self._edges(word, 2 if self.model.merges else 1)
        if self.model.merges:
            nexts = list(range(1, n + 1))
            for _, i, j in sorted(edges):
                k = nexts[i]
                if 0 < k < j and nexts[k] == j:
                    nexts[i], nexts[k] = j, 0
            return [word[i:j] for i, j in enumerate(nexts) if j]
        best = [(i * 1e6, max(i - 1, 0)) for i in range(n + 1)]
        for j, i, cost in sorted((j, i, cost) for cost, i, j in edges):
            best[j] = min(best[j], (best[i][0] + cost, i))
        out = []
        while n:
            out.append(word[best[n][1]:n])
            n = best[n][1]
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self._rare) > 200_000:
            for w in self._rare:
                del self[w]
            self._rare.clear()
        self._rare.append(word)
        found = self[word] = self.ids(self._fold(word))
        return found


_encoders: dict[str, WordEncoder] = {}


def word_units(text: str) -> list[str]:
    """Cut a text into words with their leading spaces, which no piece crosses."""
    return _UNIT.findall(SPACE + text.replace(" ", SPACE))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of up to 64 characters with their number in each batch of texts."""
    for batch in batches:
        seen: Counter[str] = Counter()
        for text in batch["text"].to_pylist():
            seen.update(word_units(text))
        short = {w: n for w, n in seen.items() if len(w) <= 64}
        yield pa.RecordBatch.from_arrays([pa.array(short.keys(), pa.string()), pa.array(short.values(), pa.int64())], names=["word", "n"])


def frequent_words(docs: DataFrame, most: int) -> DataFrame:
    """At most ``most`` words of up to 64 characters: all that occur at least so many times, twice or more.

    The least count comes from a table of how many words have each count, so no
    task has to sort the words.
    """
    counted = stored(docs.where("text != ''").select("text").mapInArrow(_count_words, "word string, n bigint")
                     .groupBy("word").agg(F.sum("n").alias("count")).where("count > 1"), "word-counts")
    tail = F.sum("words").over(Window.orderBy(F.desc("least")))
    least = counted.groupBy(F.least("count", F.lit(100_000)).alias("least")).agg(F.count("word").alias("words")) \
        .select("least", tail.alias("kept")).where(F.col("kept") <= most).agg(F.min("least")).first()[0]
    return counted.where(F.col("count") >= F.lit(least)).select("word").repartition("word")


def encode_documents(docs: DataFrame, model_path: str, dictionary_words: int = DICTIONARY_WORDS) -> DataFrame:
    """``doc_id``, ``pieces`` (ids) and ``decoded`` (the text from those ids) for every row.

    A null or empty text has no pieces. Decoding gives the text back exactly,
    except that the mark U+2581 is read as a space, as the model defines it.
    """
    spark = docs.sparkSession
    model = load_model(model_path)
    frequent = frequent_words(docs, dictionary_words)
    blank = WordEncoder(model, {})
    known = {r["word"]: blank.ids(r["symbols"]) for r in segment(frequent, model).toLocalIterator()}
    shared, key = spark.sparkContext.broadcast((model, known)), uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # kept between the tasks of a worker, so that rare words are folded once
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordEncoder(*shared.value)
        encoder = _encoders[key]
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first in range(0, len(texts), 500):
                part = [np.frombuffer(b"".join(map(encoder.__getitem__, word_units(t))), "<i4") if t else np.zeros(0, np.int32)
                        for t in texts[first:first + 500]]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(part)), pa.array(part, pa.list_(pa.int32())), pa.array([decode(p, encoder.model) for p in part])],
                    names=["doc_id", "pieces", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pieces array<int>, decoded string")


def decode(ids: np.ndarray, model: PieceModel) -> str:
    """The text of a list of ids, without the space that encoding puts in front."""
    return b"".join(map(model.texts.__getitem__, ids.tolist())).decode(errors="replace")[1:]
