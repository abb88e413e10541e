"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature has 48 minima of hashed five-word shingles, cut into 6 chunks of
8. By the pigeonhole principle two signatures that differ in at most 17 places
have a chunk with at most 2 differences, so every way of leaving 2 places out
of a chunk becomes an index key and such a pair always shares one. At a
similarity of 0.75 the expected difference is 12 places. Pairs that share a
key are confirmed on their full shingle sets.

Texts with equal sets are one node from the start. Where few nodes share a
key, all of them are compared. In a crowded key they are compared with one
pivot, which connects most of a group of near copies; links of the others are
then found over the shingles that set them apart from the pivot. So no link
that matters to the groups is lost, and no group is compared pair by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.storage import stored
from kestrel.llm.text_hash import LOWER, U64, WindowHasher, mix, text_slices, word_bounds

SHINGLE = 5
CHUNKS, PER_CHUNK, ERRORS = 6, 8, 2
#: places in which a similar pair can differ; at a similarity of 0.75 the chance of more is below 1 in 10,000
MOST_DIFFERENCES = 24
#: in a key of up to so many nodes all are compared with each other, in a larger one with a pivot first
FEW = 4
_SEEDS = mix(np.arange(1, CHUNKS * PER_CHUNK + 1, dtype=U64) * U64(0xD1342543DE82EF95)) | U64(1)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of 1 to 4 words has one shingle of all of them."""
    for _, data, starts in text_slices(texts):
        begin, end = word_bounds(data)
        words = WindowHasher(LOWER[data])(begin, end)
        windows = words.copy()
        for k in range(1, SHINGLE):
            windows[:-k] = mix(windows[:-k] * U64(3) + words[k:])
        first = np.searchsorted(begin, starts)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= SHINGLE:
                yield np.unique(windows[a:b - SHINGLE + 1])
            elif b > a:
                one = U64(b - a) + words[a:a + 1]
                for w in words[a + 1:b]:
                    one = mix(one * U64(5) + w)
                yield one
            else:
                yield words[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_SEEDS), ~U64(0))
    for i in range(0, len(shingles), 4096):
        part = shingles[i:i + 4096]
        least = np.minimum(least, ((part ^ (part >> U64(29)))[:, None] * _SEEDS + _SEEDS[::-1]).min(0))
    return (least >> U64(32)).astype(np.uint32).view(np.int32)


def _fingerprint(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (128-bit fingerprint of the set) and ``signature``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for s in _shingle_sets(batch["text"]):
                sizes.append(len(s))
                keys.append(_fingerprint(s))
                signatures.append(_signature(s))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(signatures, pa.list_(pa.int32()))], names=["doc_id", "n_shingles", "set_key", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles bigint, set_key binary, signature array<int>")


def _index_keys(nodes: DataFrame) -> DataFrame:
    """``id`` and ``key`` for all index keys of each signature: per chunk, one for each choice of places that may differ."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                codes = mix(part["signature"].flatten().to_numpy().reshape(part.num_rows, -1).astype(U64) * _SEEDS)
                for c in range(0, CHUNKS * PER_CHUNK, PER_CHUNK):
                    chunk = codes[:, c:c + PER_CHUNK]
                    # a sum of place codes without those left out
                    keys = [chunk.sum(1, dtype=U64) - chunk[:, list(out)].sum(1, dtype=U64) for out in combinations(range(PER_CHUNK), ERRORS)]
                    keys = [mix(k + U64(c * 1000 + i)) for i, k in enumerate(keys)]
                    ids = part["id"].take(pa.array(np.tile(np.arange(part.num_rows), len(keys))))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(keys).view(np.int64))], names=["id", "key"])

    return nodes.select("id", "signature").mapInArrow(run, f"id {nodes.schema['id'].dataType.simpleString()}, key bigint")


def _sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the texts that ``nodes`` (``id``, ``set_key``) name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets = [], []
            for i, key, s in zip(batch["id"].to_pylist(), batch["set_key"].to_pylist(), _shingle_sets(batch["text"]), strict=True):
                if _fingerprint(s) == key:
                    ids.append(i)
                    sets.append(s.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch["id"].type), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.select(F.col("doc_id").alias("id"), "text").join(nodes, "id").select("id", "set_key", "text") \
        .mapInArrow(run, f"id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<bigint>").dropDuplicates(["id"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b")), "b") \
        .withColumn("_shared", F.size(F.array_intersect("_a", "_b")))
    return both.where(100 * F.col("_shared") >= percent * (F.size("_a") + F.size("_b") - F.col("_shared"))).select("a", "b")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each pair of ``pivot`` and ``id`` with what the two sets share and what only the second has."""
    both = pairs.join(sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("_pivot")), "pivot").join(sets, "id") \
        .select("pivot", "met", "id", F.size("shingles").alias("size"), F.size("_pivot").alias("_size"),
                F.array_intersect("shingles", "_pivot").alias("common"), F.array_except("shingles", "_pivot").alias("rare"))
    # sets a and b are linked if they share at least percent / (100 + percent) of |a| + |b|
    near = (100 + percent) * F.size("common") >= percent * (F.col("size") + F.col("_size"))
    most = F.floor((100 - percent) * F.col("size") / 100).cast("int") + 1
    return both.select("pivot", "met", "id", "size", near.alias("near"), (F.col("size") < F.col("_size")).alias("small"),
                       F.slice(F.array_sort("rare"), 1, most).alias("rare"), F.size("rare").alias("n_rare"), F.size("common").alias("n_common"), F.col("_size").alias("n_pivot"),
                       F.slice(F.array_sort("common"), 1, F.greatest(most - F.size("rare"), F.lit(0))).alias("common"))


def _centred(compared: DataFrame) -> DataFrame:
    """Pairs of ``pivot`` and ``id`` in which the member with most of its group's usual shingles replaces the pivot.

    A pivot that lacks a shingle which most members have would leave that
    shingle to tell members apart. Shingles are usual if half of the group has them.
    """
    own = compared.select("pivot", "id", F.explode("rare").alias("_s"))
    half = compared.groupBy("pivot").agg((F.count(F.lit(1)) / 2).alias("_half"))
    usual = own.groupBy("pivot", "_s").agg(F.count(F.lit(1)).alias("_n")).join(half, "pivot").where("_n >= _half").select("pivot", "_s")
    more = own.join(usual, ["pivot", "_s"]).groupBy("pivot", "id").agg(F.count(F.lit(1)).alias("_more"))
    members = compared.select("pivot", "met", "id", "n_common").unionByName(
        compared.select("pivot", "met", F.col("pivot").alias("id"), F.col("n_pivot").alias("n_common")).distinct())
    centres = members.join(more, ["pivot", "id"], "left").groupBy("pivot") \
        .agg(F.max(F.struct(F.col("n_common") + F.coalesce("_more", F.lit(0)), F.col("id") != F.col("pivot"), "id"))["id"].alias("_centre"))
    return members.join(centres, "pivot").where("id != _centre").select(F.col("_centre").alias("pivot"), "met", "id") \
        .groupBy("pivot", "id").agg(F.max("met").alias("met"))


def _against_pivots(keyed: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the members of crowded keys with one pivot a key: ``pivot``, ``id``, ``near`` (linked) and the member's ``rare`` and ``common`` shingles.

    Pivots are the members whose signature agrees most with all others, so they
    lie in the middle of a group, and keys of one group tend to share one. ``common`` are the shingles shared with the pivot.
    Only as many shingles are kept as two linked sets can differ in, and one
    more, ``rare`` ones first: linked sets have one of these in common.
    """
    minima = nodes.join(keyed.select("id").distinct(), "id", "left_semi").select("id", F.posexplode("signature").alias("_place", "_least"))
    alike = minima.groupBy("_place", "_least").agg(F.count(F.lit(1)).alias("_n"))
    met = minima.join(alike, ["_place", "_least"]).groupBy("id").agg(F.sum("_n").alias("_met"))
    tops = keyed.join(met, "id").groupBy("key").agg(F.max(F.struct("_met", F.xxhash64("id"), "id")).alias("top"))
    seen = stored(keyed.join(tops, "key").select("id", "top").distinct(), "near-duplicate-tops")
    # a key's top member gives way to the best one that it meets in any of its keys
    best = seen.groupBy("id").agg(F.max("top").alias("_best"))
    pairs = seen.join(best.select(F.col("id").alias("_top"), "_best"), F.col("top.id") == F.col("_top")) \
        .select(F.col("_best.id").alias("pivot"), F.col("_best._met").alias("met"), "id").where("id != pivot").distinct()
    first = stored(_compared(pairs, sets, percent), "near-duplicate-pivots")
    return _compared(_centred(first), sets, percent)


def _beside_pivots(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of one pivot that may be linked though not both are linked to the pivot.

    A set that is not linked to the pivot shares too little with it to be
    linked, by such shingles alone, to any set of the pivot's size or more. So
    pairs meet on shingles that the pivot lacks, and on the pivot's own only
    where the second set is smaller than the pivot. The place of a shingle in
    the order of each set bounds what the two can share from there on. Sets
    that one pivot connects already, be it that of another key, are left out.
    """
    linked = compared.where("near").select("id", "met", "pivot").unionByName(compared.select(F.col("pivot").alias("id"), "met", "pivot"))
    homes = linked.groupBy("id").agg(F.max(F.struct("met", "pivot"))["pivot"].alias("home"))
    compared = compared.join(homes, "id", "left").withColumn("home", F.coalesce("home", "id"))
    rare = F.transform("rare", lambda s, i: F.struct(s.alias("shingle"), (F.col("size") - i).alias("rest"), F.lit(False).alias("pivotal")))
    common = F.transform("common", lambda s, i: F.struct(s.alias("shingle"), (F.col("size") - F.col("n_rare") - i).alias("rest"), F.lit(True).alias("pivotal")))
    placed = compared.select("pivot", "id", "home", "size", "near", "small", F.explode(
        F.when(F.col("near") & ~F.col("small"), rare).otherwise(F.concat(rare, common))).alias("_at")).select("*", "_at.*").drop("_at")
    a = placed.where("not near").select("pivot", "shingle", F.col("id").alias("a"), F.col("size").alias("_na"), F.col("rest").alias("_ra"), F.col("home").alias("_ha"))
    b = placed.where("small or not pivotal").select("pivot", "shingle", F.col("id").alias("b"), F.col("size").alias("_nb"), F.col("rest").alias("_rb"), F.col("home").alias("_hb"), "near")
    return a.join(b, ["pivot", "shingle"]).where("(near or a < b) and _ha != _hb") \
        .where((100 + percent) * F.least("_ra", "_rb") >= percent * (F.col("_na") + F.col("_nb"))) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links(docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links between nodes (``id``, ``set_key``, ``n_shingles``, ``signature``) that connect every group of near duplicates."""
    alike = F.count(F.lit(1)).over(Window.partitionBy("key"))
    keyed = stored(_index_keys(nodes).withColumn("n", alike).where("n > 1"), "near-duplicate-keys")
    candidates = nodes.join(keyed.select("id").distinct(), "id", "left_semi")
    sets = stored(_sets_of(docs, candidates.select("id", "set_key")), "near-duplicate-sets")

    few = keyed.where(F.col("n") <= FEW)
    pairs = few.select("key", F.col("id").alias("a")).join(few.select("key", F.col("id").alias("b")), "key").where("a < b").select("a", "b").distinct()
    a, b = (nodes.select(F.col("id").alias(c), F.col("n_shingles").alias(f"_n{c}"), F.col("signature").alias(f"_s{c}")) for c in "ab")
    differ = F.size(F.filter(F.arrays_zip("_sa", "_sb"), lambda p: p["_sa"] != p["_sb"]))
    pairs = pairs.join(a, "a").join(b, "b") \
        .where(100 * F.least("_na", "_nb") >= percent * F.greatest("_na", "_nb")).where(differ <= MOST_DIFFERENCES).select("a", "b")

    compared = stored(_against_pivots(keyed.where(F.col("n") > FEW), nodes, sets, percent), "near-duplicate-pivots")
    rest = pairs.unionByName(_beside_pivots(compared, percent)).distinct()
    return compared.where("near").select(F.col("pivot").alias("a"), F.col("id").alias("b")).unionByName(_confirmed(rest, sets, percent))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their sets of five-word shingles (A-Z in lower
    case) overlap by ``percent`` of their union. ``component_id`` is the least
    id a document reaches over links, and only the document with that id is
    kept. Texts without words are linked with nothing. Rows that repeat an id
    share one result per text; a row with a null id is linked with nothing.
    """
    sketches = stored(sketch(docs), "near-duplicate-sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    nodes = usable.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("_node")) \
        .select("set_key", F.col("_node.doc_id").alias("id"), "_node.n_shingles", "_node.signature")
    nodes = stored(nodes, "near-duplicate-nodes")
    groups = connected_components(_links(docs, nodes, percent))
    same_set = nodes.select("set_key", F.col("id").alias("_node")).join(groups, F.col("_node") == groups["id"], "left") \
        .select("set_key", F.coalesce("component", "_node").alias("_node"))
    return sketches.join(same_set, "set_key", "left") \
        .withColumn("component_id", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("_node")).otherwise(F.col("doc_id"))) \
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
