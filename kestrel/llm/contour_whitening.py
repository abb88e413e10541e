"""Whitening of embeddings on their leading principal components.

The covariance is summed by Spark; its leading eigenvectors come from contour
integration: a quadrature of complex shifted solves around an interval of
eigenvalues projects a random block onto the eigenvectors inside it, and a
small Rayleigh-Ritz problem takes them apart. The signs in a triangular
factorisation count the eigenvalues above any bound, which places the interval
and proves that none inside was missed.

Entries are scaled to whole numbers and centred on the nearest whole number to
their mean, so all sums are exact and don't depend on the order of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import shuffle_partitions

SCALE, OFFSET = 1024, 100_000
#: scaled entries stay within this, as their type would otherwise overflow
LARGEST = 1 << 62
NODES = 8


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``: the positive pivots of ``matrix - bound``."""
    rest = matrix - bound * np.eye(len(matrix))
    least = np.finfo(float).eps * max(np.abs(matrix).max(), abs(bound), np.finfo(float).tiny)
    above = 0
    while len(rest):
        pivot = rest[0, 0] if abs(rest[0, 0]) > least else -least
        above += bool(pivot > 0)
        rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:] / pivot)
    return above


def _bound_with(matrix: np.ndarray, least: int, low: float, high: float) -> float:
    """A bound between ``low`` and ``high`` with ``least`` eigenvalues above it, or a few more where some are equal."""
    for _ in range(40):
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        if above == least:
            return middle
        low, high = (middle, high) if above > least else (low, middle)
        if high - low < 1e-9 * high:
            break
    return low


def eigenpairs_between(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues between two bounds, falling, and their eigenvectors; the count of eigenvalues tells whether all were found."""
    n = len(matrix)
    inside = eigenvalues_above(matrix, low) - eigenvalues_above(matrix, high)
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (points + 1))
    block = np.random.default_rng(1).standard_normal((n, min(n, 2 * inside + 4)))
    best, pairs = np.inf, None
    for _ in range(60):
        projected = sum((w * t * np.linalg.solve((centre + radius * t) * np.eye(n) - matrix, block)).real for t, w in zip(turns, weights, strict=True))
        basis = np.linalg.qr(projected)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ mix
        chosen = np.flatnonzero((values > low) & (values < high))[::-1]
        if len(chosen) != inside:
            continue
        error = np.abs(matrix @ block[:, chosen] - block[:, chosen] * values[chosen]).max(initial=0)
        if error < best:
            pairs = values[chosen], block[:, chosen]
        if error >= best / 2 and best < 1e-9 * high:
            break
        best = min(best, error)
    if pairs is None:
        raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but not all of them were found")
    return pairs


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric positive matrix, falling, and their unit eigenvectors as columns.

    They are sought in intervals from the top, none wider than a factor of
    four, so that the contours tell small eigenvalues apart as well. Those that
    are zero but for rounding are left out, so fewer may come back.
    """
    n = len(matrix)
    high = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.001
    nothing, found = high * n * 1e-14, [(np.zeros(0), np.zeros((n, 0)))]
    taken = 0
    while taken < min(count, n):
        below = nothing
        while high > 1.02 * below:
            middle = float(np.sqrt(high * below))
            high, below = (middle, below) if eigenvalues_above(matrix, middle) == taken else (high, middle)
        if below == nothing:
            break
        low = high / 4
        if eigenvalues_above(matrix, low) > count:
            low = _bound_with(matrix, count, low, high)
        found.append(eigenpairs_between(matrix, low, high))
        taken += len(found[-1][0])
        high = low
    values, vectors = (np.concatenate(parts, axis=-1) for parts in zip(*found, strict=True))
    return values[:count], vectors[:, :count]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are null, empty or hold a null or non-finite entry."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(F.coalesce(finite & (F.size(value) > 0), F.lit(False))).select("vec_id", value.alias("embedding"))


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors as rows of scaled whole numbers."""
    values = pc.list_flatten(batch["embedding"]).to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    return np.clip(np.floor(values * SCALE) + OFFSET, -LARGEST, LARGEST).astype(np.int64)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches, added up in tasks, then in the square root of as many, then here."""
    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [total.astype("<f8").tobytes()]})

    parse = lambda raw: np.frombuffer(raw, "<f8")
    first = vectors.mapInArrow(lambda batches: add(part(_whole(b)) for b in batches if len(b)), "sums binary")
    second = first.repartition(isqrt(shuffle_partitions(vectors.sparkSession)) + 1) \
        .mapInArrow(lambda batches: add(parse(raw) for b in batches for raw in b["sums"].to_pylist()), "sums binary")
    return sum((parse(bytes(r["sums"])) for r in second.collect()), np.zeros(1))


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """The leading principal components of every usable vector, scaled to unit variance: one row per vector and component.

    * ``deviation``: the sum over all entries ``x`` of ``(n * x - sum)^2``,
      exactly; null beyond 64 bits;
    * ``whitened``: the centred vector on the component, over its deviation;
    * ``explained``: the component's share of the total variance;
    * ``identity_error``: how far the covariance of all whitened values is from the identity.

    Null vectors and those with null or non-finite entries are left out, as are
    vectors of another length than the most frequent one (the longer of equally
    frequent ones). Repeated rows count each time. There are no rows for
    components without variance.
    """
    vectors = usable_vectors(embeddings)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    width, n = (sizes[0]["size"], sizes[0]["count"]) if sizes else (0, 0)
    vectors = vectors.where(F.size("embedding") == width)
    # Entries are split into high and low halves, whose sums are exact as doubles.
    halves = _summed(vectors, lambda x: np.concatenate([(x >> 24).sum(axis=0), (x & 0xFFFFFF).sum(axis=0)]).astype(float)) if n else np.zeros(0)
    sums = [(int(a) << 24) + int(b) for a, b in zip(halves[:width], halves[width:], strict=True)]
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    shift = np.array([(s - int(m) * n) / n for s, m in zip(sums, middle, strict=True)])

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - middle).astype(float)
        return (centred.T @ centred).ravel()

    covariance = (_summed(vectors, products).reshape(width, width) / n - np.outer(shift, shift)) if n else np.zeros((0, 0))
    values, axes = leading_eigenpairs(covariance, components)
    scaled = axes / np.sqrt(values)
    found, trace = len(values), float(np.trace(covariance))
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(found)).max(initial=0))
    rest = np.array([s - int(m) * n for s, m in zip(sums, middle, strict=True)], np.int64)

    def deviations(x: np.ndarray) -> pa.Array:
        """``n * x - sum`` is ``n * (x - middle) - rest``. Whole numbers wrap around at 64 bits, so a sum that fits is right."""
        centred = x - middle
        exact = ((n * centred - rest) ** 2).sum(axis=1)
        rough = ((float(n) * centred - rest) ** 2).sum(axis=1)
        return pa.array(exact, mask=(exact < 0) | (rough > 1.5 * 2.0**63))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _whole(batch)
            rows = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                 deviations(x).take(pa.array(rows)), pa.array((((x - middle) - shift) @ scaled).ravel()), pa.array(np.tile(values / trace, len(x)))],
                names=["vec_id", "component", "deviation", "whitened", "explained"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"vec_id {kind}, component int, deviation bigint, whitened double, explained double").select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
