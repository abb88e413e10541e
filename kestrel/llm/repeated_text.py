"""Removing passages that occur earlier in the corpus, by prefix-free parsing.

Rolling hashes choose trigger strings: in every window of ``WIDTH`` bytes the
string of ``TRIGGER`` bytes with the least hash. Triggers depend on content
alone, so equal windows are cut at equal places, and a text becomes a parse of
phrases: the stretch of windows that share a trigger. The dictionary of
distinct phrases is a small part of a repetitive corpus:

1. a phrase seen before, whole, is a repeat in all its windows;
2. the first phrases of their kind that share a trigger with a different one
   may still hold some of its windows. Their suffixes, each a window of
   ``WIDTH`` bytes, are ordered by content and then by corpus position, and
   all but the first of equal ones are repeats.

Both steps split the work by trigger, and both are exact up to 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.llm.text_hash import U64, WindowHasher, mix, text_slices
from kestrel.session import shuffle_partitions

#: bytes of a repeated passage at least, and bytes of a trigger
WIDTH, TRIGGER = 100, 24
#: phrases that share a trigger from which on their suffixes are dealt to several tasks
CROWD = 10_000


def _parse(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of a slice of texts: text number, first window, number of windows, trigger hash, phrase hash, trigger offset."""
    none = np.zeros(0, np.int64)
    if len(data) < WIDTH:
        return (none,) * 6
    hasher = WindowHasher(data)
    least, at = hasher.every(TRIGGER), np.arange(len(data) - TRIGGER + 1, dtype=np.int32)
    reach, span = 1, WIDTH - TRIGGER + 1
    while reach < span:
        step = min(reach, span - reach)
        right = least[step:] < least[:-step]
        least, at = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
        reach += step
    # windows that would run over the end of their text
    number = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))[:len(at)]
    inside = np.arange(len(at)) + WIDTH < starts[number + 1]
    opens = inside & np.concatenate([[True], (at[1:] != at[:-1]) | ~inside[:-1] | (number[1:] != number[:-1])])
    first = np.flatnonzero(opens)
    if not len(first):
        return (none,) * 6
    ends = np.cumsum(inside)
    count = np.diff(np.append(ends[first] - 1, ends[-1]))
    offset = at[first] - first
    phrase = mix(hasher(first, first + count - 1 + WIDTH) + offset.astype(U64))
    return number[first], first, count, least[first], phrase, offset


def _phrases(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, starts in text_slices(batch["text"]):
                number, first, count, trigger, phrase, _ = _parse(data, starts)
                if len(first):
                    who = pa.array(number + row)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(who), batch["version"].take(who), pa.array((first - starts[number]).astype(np.int32)),
                         pa.array(count.astype(np.int32)), pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64))],
                        names=["doc_id", "version", "start", "windows", "trigger", "phrase"])

    return docs.mapInArrow(run, f"doc_id {_kind(docs)}, version int, start int, windows int, trigger bigint, phrase bigint")


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _same_text(a: DataFrame, b: DataFrame):
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["version"] == b["version"])


def _open_phrases(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The bytes of the phrases that still need a look, in pieces of ``width`` windows that only fit pieces of the same place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for i, (text, opened) in enumerate(zip(batch["text"].to_pylist(), batch["opened"].to_pylist(), strict=True)):
                data = text.encode()
                wanted = {o["start"]: o["crowded"] for o in opened}
                _, first, count, trigger, _, offset = _parse(np.frombuffer(data + b"\n", np.uint8), np.array([0, len(data) + 1]))
                picked = np.flatnonzero(np.isin(first, list(wanted)))
                for s, n, t, o in zip(*(c[picked].tolist() for c in (first, count, trigger.view(np.int64), offset)), strict=True):
                    width = 8 if wanted[s] else WIDTH
                    while n > 0:
                        place = o // width
                        fit = min(n, o - place * width + 1)
                        out.append((i, t, place, s, o, data[s:s + fit - 1 + WIDTH]))
                        s, n, o = s + fit, n - fit, o - fit
            if out:
                who, trigger, place, start, offset, piece = zip(*out, strict=True)
                who = pa.array(who, pa.int32())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(who), batch["version"].take(who), pa.array(trigger, pa.int64()),
                                                  pa.array(place, pa.int32()), pa.array(start, pa.int32()), pa.array(piece, pa.binary())],
                                                 names=["doc_id", "version", "trigger", "place", "start", "piece"])

    opened = marks.where(F.size("opened") > 0)
    return docs.join(opened, _same_text(docs, opened)).select(docs["doc_id"], docs["version"], "text", "opened") \
        .mapInArrow(run, f"doc_id {_kind(docs)}, version int, trigger bigint, place int, start int, piece binary")


def _later_suffixes(pieces: DataFrame) -> DataFrame:
    """Windows of the pieces that an earlier piece with the same trigger holds too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        going, seen = None, np.zeros(0, U64)
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = mix(batch["trigger"].to_numpy().view(U64) + batch["place"].to_numpy().astype(U64))
            rows = list(zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["start"].to_pylist(), keys.tolist(), strict=True))
            twice = np.array([r == p for r, p in zip(rows, [last, *rows[:-1]], strict=True)])
            last = rows[-1]
            texts = batch["piece"].to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            lengths = np.array([len(t) for t in texts])
            begin, count = np.cumsum(lengths) - lengths, lengths - WIDTH + 1
            count[twice] = 0
            who = np.repeat(np.arange(len(texts)), count)
            step = np.arange(len(who)) - np.repeat(np.cumsum(count) - count, count)
            at = begin[who] + step
            suffix = mix(WindowHasher(data)(at, at + WIDTH) + keys[who])
            _, first, group = np.unique(suffix, return_index=True, return_inverse=True)
            later = first[group] != np.arange(len(suffix))
            on = keys[who] == going if going is not None else np.zeros(len(who), bool)
            later[on] |= np.isin(suffix[on], seen)
            own = suffix[keys[who] == keys[-1]]
            seen = np.union1d(seen, own) if going == keys[-1] else np.unique(own)
            going = keys[-1]
            hit = np.flatnonzero(later)
            opens = np.flatnonzero(np.diff(hit, prepend=-2) != 1 if len(hit) else [])
            opens = np.unique(np.concatenate([opens, np.flatnonzero(np.diff(who[hit], prepend=-1))])).astype(int)
            runs = np.diff(np.append(opens, len(hit)))
            row = pa.array(who[hit[opens]])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(row), batch["version"].take(row), pa.array((batch["start"].to_numpy()[who[hit[opens]]] + step[hit[opens]]).astype(np.int32)),
                 pa.array(runs.astype(np.int32))], names=["doc_id", "version", "start", "windows"])

    return pieces.repartition(shuffle_partitions(pieces.sparkSession), "trigger", "place") \
        .sortWithinPartitions("trigger", "place", "doc_id", "version", "start") \
        .mapInArrow(run, f"doc_id {_kind(pieces)}, version int, start int, windows int")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per text its ``repeats``: runs (``start``, ``windows``) of windows that also start earlier in the corpus."""
    order = F.struct("doc_id", "version", "start")
    kinds, alike = Window.partitionBy("trigger"), Window.partitionBy("trigger", "phrase")
    seen = (_phrases(docs)
            .withColumn("_again", order > F.min(order).over(alike))
            .withColumn("_differ", F.min("phrase").over(kinds) != F.max("phrase").over(kinds))
            .withColumn("_crowd", F.sum(F.when(~F.col("_again"), 1).otherwise(0)).over(kinds) > CROWD)
            .where("_again or _differ"))
    marks = stored(seen.groupBy("doc_id", "version").agg(
        F.collect_list(F.when(F.col("_again"), F.struct("start", "windows"))).alias("repeats"),
        F.collect_list(F.when(~F.col("_again"), F.struct("start", F.col("_crowd").alias("crowded")))).alias("opened")), "repeated-phrases")
    late = _later_suffixes(_open_phrases(docs, marks))
    return marks.select("doc_id", "version", F.explode("repeats").alias("r")).select("doc_id", "version", "r.*").unionByName(late) \
        .groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of ``WIDTH`` bytes that also starts earlier.

    Earlier means a smaller ``doc_id``, or an earlier start in the same text;
    strings are judged on the input. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``kept_text`` (cut characters become U+FFFD). A null text counts as empty,
    a null id comes first. Texts that share an id are ordered by a hash; rows
    that repeat id and text count as one document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.hash("text"))
    repeats = repeated_windows(texts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist(), strict=True):
                data, kept, removed, spans, done = text.encode(), [], 0, 0, 0
                for start, end in sorted((r["start"], r["start"] + r["windows"] - 1 + WIDTH) for r in found or ()):
                    if start > done or not spans:
                        kept.append(data[done:start])
                        spans += 1
                        done = start
                    removed += max(0, end - done)
                    done = max(done, end)
                left = b"".join(kept) + data[done:]
                rows.append((len(data), removed, spans, hashlib.sha256(left).hexdigest(), left.decode(errors="replace")))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return texts.join(repeats, _same_text(texts, repeats), "left").select(texts["doc_id"], "text", "repeats") \
        .mapInArrow(cut, f"doc_id {_kind(docs)}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string")
