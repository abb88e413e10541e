"""Toxicity scores on held-out rows, vector groups against brute force, and components of graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kestrel.llm import cover_tree, toxicity
from kestrel.llm.components import connected_components


def brute_groups(n, pairs):
    group = list(range(n))
    for a, b in pairs:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    return group


def test_components(spark):
    rng = random.Random(4)
    pairs = [(i, i + 1) for i in range(40)] + [(50, 50 + i) for i in range(30)] + [(rng.randrange(90, 200), rng.randrange(90, 200)) for _ in range(60)] + [(210, 210)]
    want = brute_groups(220, pairs)
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(pairs + [(None, 3)], "a bigint, b bigint")).collect()}
    assert got == {i: want[i] for i in {x for p in pairs for x in p}}


@pytest.mark.parametrize("block", [16, 2048])
def test_near_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK", block)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 12))
    rows = [base[i % 60 if i < 150 else 0] + rng.normal(size=12) * rng.choice([0, 0.05, 0.1]) for i in range(240)]
    vectors = [v.tolist() for v in rows] + [None, [0.0] * 12, [float("nan")] * 12, [1.0, None], [], [float("inf")], rows[0].tolist(), base[1][:5].tolist()]
    unit = np.array([np.resize(v, 12) if i < 240 or i == 246 else np.r_[base[1][:5], np.zeros(7)] if i == 247 else np.zeros(12)
                     for i, v in enumerate([*rows, *[np.zeros(12)] * 6, rows[0], rows[0]])])
    unit /= np.maximum(np.linalg.norm(unit, axis=1), 1e-300)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = brute_groups(len(vectors), np.argwhere(near).tolist())
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>").repartition(3)
    got = {r["vec_id"]: r for r in cover_tree.near_vectors(frame).collect()}
    for i in range(len(vectors)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (near[i].sum(), want[i], want[i] == i), i
    assert cover_tree.near_vectors(frame.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(8)
    # made-up insults inside made-up prose
    insults = ["grobnak", "grobnaken", "vilfet", "vilfets"]
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ten", "su", "dor", "wy"]) for _ in range(3))
    texts, labels = [], []
    for i in range(1500):
        toxic = i % 6 == 0
        texts.append(" ".join(rng.choice(insults) if toxic and rng.random() < 0.06 or toxic and k == 5 else word() for k in range(rng.randint(10, 80))))
        labels.append(int(toxic))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, ""])], "doc_id bigint, text string, label string")
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels)] + [(None, 1), (3, None), (10 ** 6, 1)], "doc_id bigint, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, known).collect()}
    assert len(rows) == 1502 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows.values())
    held = [i for i, r in rows.items() if r["held_out"] and i < 1500]
    assert 400 < len(held) < 600
    assert sum(rows[i]["predicted"] == labels[i] for i in held) > 0.97 * len(held)
    assert rows[1500]["predicted"] == rows[1501]["predicted"] == 0
