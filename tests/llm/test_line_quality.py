"""Line quality: messages against all label sequences, features against plain Python, accuracy on made-up documents."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa

from kestrel.llm.line_quality import FEATURES, Chains, LineField, Lines, measure_lines, score_lines, score_quality
from kestrel.llm.text_hash import text_slices
from tests.llm.corpus import documents, invented_texts


def test_marginals_equal_those_of_all_label_sequences():
    rng = np.random.default_rng(3)
    lengths = [4, 1, 6, 2]
    first = np.cumsum([0, *lengths])
    evidence, change = rng.normal(0, 2, first[-1]), rng.normal(0, 2, (2, 2))
    up, down = Chains(first).messages(evidence, change)
    for a, b in zip(first[:-1], first[1:]):
        total, good = 0.0, np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(np.dot(labels, evidence[a:b]) + sum(change[x, y] for x, y in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
        assert np.allclose(1 / (1 + np.exp(-(up + down)[a:b])), good / total)


def test_line_features():
    texts = ["One two two\n\n  \nONE!! a|b $$\nOne two two", None, "", "é x", "\n\n", "One two two"]
    _, data, starts = next(text_slices(pa.array(texts)))
    lines = measure_lines(data, starts)
    assert np.diff(lines.first).tolist() == [3, 1, 1, 1, 1, 1] and lines.sizes.tolist() == [9, 10, 9, 1, 1, 2, 1, 9]
    value = lambda name: lines.features[:, FEATURES.index(name)].round(3).tolist()
    assert value("repeated_line") == [0, 0, 1, 0, 0, 0, 0, 0]
    assert value("echoes") == [0.333, 0, 0.333, 0, 0, 0, 0, 0.333] == value("repeated_words")
    assert value("capitals") == [0.111, 0.3, 0.111, 0, 0, 0, 0, 0.111]
    assert value("capitals_before") == [0, 0.111, 0.3, 0, 0, 0, 0, 0] and value("capitals_after") == [0.3, 0.111, 0, 0, 0, 0, 0, 0]
    assert value("symbols")[1] == round(np.tanh(2 / 3), 3) and value("exclamations")[1] == round(np.tanh(2 / 3), 3)


def test_held_out_accuracy_and_odd_rows(spark):
    """Documents whose middle is made-up junk are told from sound ones, also where labels were withheld."""
    rng, rows, labels = random.Random(6), [], []
    for i, text in enumerate(t for t in invented_texts(400) if t and 20 < len(t.split()) < 500):
        good = rng.random() < 0.7
        if not good:
            lines = text.split("\n")
            text = "\n".join(x if k % 3 == 1 else " ".join(w + "###" for w in x.split()) for k, x in enumerate(lines))
        rows.append(text)
        labels.append((i, int(good)))
    odd = [None, "", "\n", "word", "x" * 300_000, "a\n" * 5000]
    docs = documents(spark, rows + odd)
    known = spark.createDataFrame([(i, g) for i, g in labels] + [(0, 1 - labels[0][1]), (None, 1), (5, None)], "doc_id bigint, quality int")
    got = {r["doc_id"]: r for r in score_quality(docs, known).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert sum(got[i]["predicted"] == g for i, g in labels if got[i]["held_out"]) >= 0.95 * sum(got[i]["held_out"] for i, _ in labels)
    assert got[len(rows) + 5]["n_lines"] == 5000 and got[len(rows)]["n_lines"] == 1


def test_without_labels_or_documents(spark):
    docs = documents(spark, ["Some text.", ""])
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r["score"] for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(docs.limit(0), none).count() == 0
    field = LineField(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    assert field.good(Lines(np.zeros((2, len(FEATURES))), np.ones(2), np.array([0, 2]))).tolist() == [0.5, 0.5]
    assert score_lines(docs, field).count() == 2
