"""Binary token files: zstandard frames that share one dictionary.

A store is a folder with three Parquet tables:

* ``frames``: per document its id, shard, offset within the shard, number of
  ids and one zstandard frame with the ids as little-endian integers, sorted
  by id. Row-group statistics on ``doc_id`` let a reader fetch one short
  document without touching the rest;
* ``shards``: ids per shard and the offset at which each shard starts;
* ``dictionary``: the shared zstandard dictionary and its hash, which every
  frame's row repeats.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import shuffle_partitions

#: words that an encoder keeps; it starts anew beyond them
_CACHE_LIMIT = 900_000


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    A byte-level tokenizer splits a text before every single space that has a
    non-space character on both sides, so the ids between two such spaces
    depend on the word alone. Texts with other spacing, or with the text of a
    special token, go through the tokenizer as a whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._opens_word = np.zeros(self._tokenizer.get_vocab_size() + 1, bool)
        self._opens_word[[i for t, i in self._tokenizer.get_vocab().items() if t.startswith("Ġ")]] = True
        self._words: dict[str, bytes | None] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: Iterable[str]) -> None:
        plain = []
        for w in words:
            if not w or w[0].isspace() or any(s in w for s in self._special):
                self._words[w] = None
            else:
                plain.append(w)
        groups = [plain[i:i + 1000] for i in range(0, len(plain), 1000)]
        joined = self._tokenizer.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False)
        for group, encoded in zip(groups, joined, strict=True):
            ids = np.array(encoded.ids, "<u4")
            cuts = np.flatnonzero(self._opens_word[ids]).tolist() + [len(ids)]
            raw = ids.tobytes()
            for w, a, b in zip(group, cuts[:-1], cuts[1:], strict=True):
                self._words[w] = raw[4 * a:4 * b]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._words) > _CACHE_LIMIT:
            self._words.clear()
        split = [t.split(" ") for t in texts]
        self._learn(set().union(*split) - self._words.keys())
        out = []
        for text, words in zip(texts, split, strict=True):
            known = list(map(self._words.__getitem__, words[1:]))
            if None in known or any(s in text for s in self._special):
                out.append(self._whole(text))
            else:
                out.append(self._whole(words[0]) + b"".join(known))
        return out


_encoders: dict[int, TextEncoder] = {}


def encoder(tokenizer_json: str) -> TextEncoder:
    """This process's encoder for a tokenizer, kept between tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def text_groups(texts: list[str], max_chars: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cut a list into groups of bounded length, each with its first index."""
    first = size = 0
    for i, t in enumerate(texts):
        if i > first and size + len(t) > max_chars:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(t)
    if first < len(texts):
        yield first, texts[first:]


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int, sample: int = 500, size: int = 64 << 10) -> bytes:
    """Train the shared dictionary on the ids of ``sample`` documents picked by hash.

    The dictionary changes how small the frames get, never what they hold. An
    empty dictionary is returned when there is too little to train on.
    """
    import zstandard
    ids = docs.where("text is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    picked = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").collect()
    arrays = [_narrow(raw, end_id) for raw in encoder(tokenizer_json).encode([r["text"] for r in picked])]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _narrow(raw: bytes, end_id: int) -> bytes:
    ids = np.append(np.frombuffer(raw, "<u4"), np.uint32(end_id))
    return ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else b"\x01" + ids.astype("<u4").tobytes()


def _widen(data: bytes) -> np.ndarray:
    """Undo ``_narrow``: an odd length marks 32-bit ids."""
    return np.frombuffer(data[1:], "<u4") if len(data) % 2 else np.frombuffer(data, "<u2").astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the ids of every document, each followed by ``end_id``, in ascending ``doc_id`` order.

    A null text counts as empty, null ids come first, and rows that share an
    id are all written, one after the other.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    trained = train_dictionary(docs, tokenizer_json, end_id)
    digest = hashlib.sha256(trained).hexdigest()
    shared = spark.sparkContext.broadcast((tokenizer_json, trained))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext
        tokenizer, dictionary = shared.value
        encode = encoder(tokenizer).encode
        compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).compress
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in text_groups([t or "" for t in batch["text"].to_pylist()]):
                data = [_narrow(raw, end_id) for raw in encode(texts)]
                counts = np.array([len(_widen(d)) for d in data], np.int64)
                starts = offset + np.cumsum(counts) - counts
                offset += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array([shard] * len(texts), pa.int32()), pa.array(starts),
                     pa.array(counts), pa.array([digest] * len(texts)), pa.array(map(compress, data), pa.binary())],
                    names=["doc_id", "shard", "offset", "n_tokens", "dictionary", "frame"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(spark), "doc_id") \
        .sortWithinPartitions("doc_id", "text") \
        .mapInArrow(frames, f"doc_id {kind}, shard int, offset bigint, n_tokens bigint, dictionary string, frame binary") \
        .write.parquet(f"{path}/frames")
    totals = spark.read.parquet(f"{path}/frames").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{path}/shards")
    spark.createDataFrame([(digest, bytearray(trained))], "dictionary string, data binary").write.parquet(f"{path}/dictionary")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read a store back: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if wanted, the ids."""
    dictionaries = {r["dictionary"]: bytes(r["data"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    shared = spark.sparkContext.broadcast(dictionaries)

    def open_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        readers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None) for k, d in shared.value.items()}
        for batch in batches:
            ids = [_widen(readers[k].decompress(f)) for k, f in zip(batch["dictionary"].to_pylist(), batch["frame"].to_pylist(), strict=True)]
            columns = [batch["doc_id"], batch["start"], pa.array([len(i) for i in ids], pa.int64()),
                       pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64())]
            if with_ids:
                columns.append(pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    frames = spark.read.parquet(f"{path}/frames")
    placed = frames.join(spark.read.parquet(f"{path}/shards").select("shard", F.col("start").alias("_shard_start")), "shard") \
        .select("doc_id", (F.col("_shard_start") + F.col("offset")).alias("start"), "dictionary", "frame")
    kind = frames.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(open_frames, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)
