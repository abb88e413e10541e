"""Near-duplicate embeddings by dual traversal of a cover tree.

The tree's nodes are vectors picked so that each level's nodes lie further
apart than half the radius of the level above. Every vector hangs below its
nearest leaf, and each node knows how far its farthest vector lies. Traversing
the tree against itself drops a pair of nodes as soon as the distance between
them exceeds both covering radii and the threshold; the leaf pairs left are
compared vector by vector in double precision, one Spark group per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.storage import stored

#: leaves of the tree at most, and vectors that train it
MOST_LEAVES, SAMPLE = 512, 4096
#: vectors that one comparison holds on either side
BLOCK = 2048


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors as rows; shorter vectors are filled up with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = flat
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


class CoverTree:
    """Nested levels of centres with halving radii over a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, leaves: int):
        # farthest-first order: every prefix is a net, and its radius falls
        order, reach = [0], np.linalg.norm(sample - sample[0], axis=1)
        falls = [2.0]
        while len(order) < leaves and (far := float(reach.max())) > 1e-6:
            order.append(int(reach.argmax()))
            falls.append(far)
            reach = np.minimum(reach, np.linalg.norm(sample - sample[order[-1]], axis=1))
        self.centres = sample[order]
        # level k holds the centres picked before the radius fell below 2 / 2**k
        level = np.floor(1 - np.log2(np.array(falls))).astype(int).clip(0)
        self.levels = [np.flatnonzero(level <= k) for k in range(level.max() + 1)]

    def leaf_pairs(self, radius: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
        """Pairs of leaves ``a <= b`` that can hold vectors within ``threshold``; ``radius`` covers each leaf's vectors."""
        children: list[dict[int, list[int]]] = []
        cover = [dict(enumerate(radius))]
        for upper, lower in zip(self.levels[-2::-1], self.levels[:0:-1], strict=True):
            near = np.linalg.norm(self.centres[lower][:, None] - self.centres[upper][None], axis=2)
            below: dict[int, list[int]] = {int(u): [] for u in upper}
            wide = dict.fromkeys(below, 0.0)
            for i, c in enumerate(map(int, lower)):
                parent = int(upper[near[i].argmin()])
                below[parent].append(c)
                wide[parent] = max(wide[parent], float(near[i].min()) + cover[-1][c])
            children.append(below)
            cover.append(wide)
        pairs = {(int(a), int(b)) for a in self.levels[0] for b in self.levels[0] if a <= b}
        for depth in range(len(cover) - 1, -1, -1):
            wide = cover[depth]
            a, b = (np.array(x) for x in zip(*pairs, strict=True)) if pairs else (np.zeros(0, int), np.zeros(0, int))
            apart = np.concatenate([np.linalg.norm(self.centres[a[i:i + 65536]] - self.centres[b[i:i + 65536]], axis=1)
                                    for i in range(0, len(a), 65536)]) if len(a) else np.zeros(0)
            pairs = {(int(x), int(y)) for x, y, d in zip(a, b, apart, strict=True) if d <= wide[x] + wide[y] + threshold + 1e-9}
            if depth:
                below = children[depth - 1]
                pairs = {(min(x, y), max(x, y)) for u, v in pairs for x in below[u] for y in below[v]}
        yield from sorted(pairs)


def _compare(width: int, cosine: float):
    """Compare the two sides of a pair: links per vector, and a member of its group within the pair."""
    def blocks(m: np.ndarray) -> list[slice]:
        return [slice(i, i + BLOCK) for i in range(0, len(m), BLOCK)]

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        side, rows = table["side"].to_numpy(), table["row"].to_numpy()
        vectors = _matrix(table["embedding"].chunk(0) if table.num_rows else pa.array([], table["embedding"].type), width)
        alone = not (side == 1).any()
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if alone else 1))
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for p in blocks(a):
            for q in blocks(b):
                if alone and q.start < p.start:
                    continue
                x, y = a[p], b[q]
                near = vectors[x] @ vectors[y].T >= cosine
                if same := alone and p == q:
                    np.fill_diagonal(near, False)
                i, j = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
                if not len(i):
                    continue
                near, ids_x, ids_y = near[np.ix_(i, j)], rows[x[i]], rows[y[j]]
                group_x, group_y, most = ids_x.copy(), ids_y.copy(), np.iinfo(np.int64).max
                while True:
                    now_x = np.minimum(group_x, np.where(near, group_y, most).min(1))
                    now_y = np.minimum(group_y, np.where(near, now_x[:, None], most).min(0))
                    if (now_x == group_x).all() and (now_y == group_y).all():
                        break
                    group_x, group_y = now_x, now_y
                out.append((ids_x, near.sum(1), group_x))
                out.append((ids_y, near.sum(0) * (not same), group_y))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("row", "n_links", "member"), columns, strict=True)))

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors are linked if their cosine is at least ``cosine``. Vectors that
    are null, zero, or hold a null or non-finite component are linked with
    nothing; a shorter vector counts as filled up with zeros. Rows that repeat
    an id are vectors of their own.
    """
    spark = vectors.sparkSession
    # row numbers are fixed by writing them
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.col("embedding").cast("array<double>").cast("array<float>").alias("embedding")
                                 if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else F.col("embedding").cast("array<double>").alias("embedding")), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0)).select("row", "embedding")
    n, width = usable.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    own = F.col("vec_id")
    if not n:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), own.alias("component_id"), F.lit(True).alias("kept"))
    sample = usable.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).toArrow()["embedding"].combine_chunks()
    tree = CoverTree(_matrix(sample.chunk(0) if isinstance(sample, pa.ChunkedArray) else sample, width), min(MOST_LEAVES, math.ceil(n / BLOCK)))
    shared = spark.sparkContext.broadcast(tree.centres)

    def hang(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _matrix(batch["embedding"], width) @ shared.value.T
                leaf = near.argmax(1)
                apart = np.sqrt(np.maximum(0, 2 - 2 * near[np.arange(len(leaf)), leaf]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32()), pa.array(apart)], names=["row", "embedding", "leaf", "apart"])

    kind = rows.schema["embedding"].dataType.simpleString()
    hung = stored(usable.mapInArrow(hang, f"row bigint, embedding {kind}, leaf int, apart double"), "hung-vectors")
    leaves = {r["leaf"]: r for r in hung.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("apart")).collect()}
    radius = np.array([leaves[i]["apart"] if i in leaves else 0.0 for i in range(len(tree.centres))])
    # a crowded leaf is dealt to several parts, so no group outgrows the others
    share = max(BLOCK, math.ceil(n / MOST_LEAVES))
    parts = {i: [(i, k) for k in range(math.ceil(r["n"] / share))] for i, r in leaves.items()}
    pairs = []
    for a, b in tree.leaf_pairs(radius, math.sqrt(2 - 2 * cosine)):
        for p in parts.get(a, []):
            for q in parts.get(b, []):
                if p <= q:
                    pairs += [(len(pairs), *p, 0)] + [(len(pairs), *q, 1)] * (p != q)
    dealt = spark.createDataFrame([(i, leaf, part, side, len(parts[leaf])) for i, leaf, part, side in pairs], "pair int, leaf int, part int, side int, parts int")
    sides = hung.join(F.broadcast(dealt), "leaf").where(F.pmod(F.xxhash64("row"), "parts") == F.col("part")).select("pair", "side", "row", "embedding")
    found = stored(sides.groupBy("pair").applyInArrow(_compare(width, cosine), "row bigint, n_links bigint, member bigint"), "vector-links")
    groups = connected_components(found.select(F.col("row").alias("a"), F.col("member").alias("b")))
    linked = found.groupBy("row").agg(F.sum("n_links").alias("n_links")).join(groups.withColumnRenamed("id", "row"), "row")
    rows = rows.select("row", "vec_id").join(linked, "row", "left").withColumn("component", F.coalesce("component", "row"))
    least = rows.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return rows.join(least, "component").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                                                own.eqNullSafe(F.col("component_id")).alias("kept"))
