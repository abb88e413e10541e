"""The text operators against brute-force versions over small made-up corpora."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.llm import decision_lists, disclosure, near_duplicates, piece_lattice, repeated_text, source_mix, token_files, token_trees
from kestrel.session import work_dir
from tests.llm.corpus import SCHEMA, documents, invented_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    return invented_texts(130)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def removed_bytes(texts, width=100):
    """Every window in corpus order; those seen before mark their bytes."""
    seen, out = set(), []
    for t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if (w := data[i:i + width]) in seen:
                gone[i:i + width] = b"\1" * width
            seen.add(w)
        out.append((data, gone))
    return out


@pytest.mark.parametrize("crowd", [0, 10_000])
def test_repeated_text(monkeypatch, docs, texts, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    got = by_id(repeated_text.remove_repeats(docs))
    for i, (data, gone) in enumerate(removed_bytes(texts)):
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(data), sum(gone), spans), i
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def shingles(text):
    words = tuple(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    return {words[i:i + 5] for i in range(len(words) - 4)} if len(words) >= 5 else {words} - {()}


def test_near_duplicates(docs, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = by_id(near_duplicates.near_duplicates(docs))
    assert len(set(group)) < len(group) - 20
    for i, s in enumerate(sets):
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(s), group[i], group[i] == i), i


def test_near_duplicates_in_one_large_group(spark):
    """Copies of one text with 0 to 9 changed words: many pairs lie close to the threshold on either side."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(260):
        words = list(base)
        for i in rng.sample(range(120), rng.randrange(10)):
            words[i] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = by_id(near_duplicates.near_duplicates(documents(spark, texts)))
    assert len(set(group)) > 1
    assert [got[i]["component_id"] for i in range(len(texts))] == group


def test_text_statistics(docs, texts):
    got = by_id(decision_lists.apply_rules(docs, []))
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in (t or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i][c] for c in decision_lists.COUNTS) == want, i
        assert got[i]["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_rules_are_learned_and_ordered(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    columns = {"a": rng.random(2000), "b": rng.random(2000)}
    low = (columns["a"] > 0.8) | ((columns["b"] < 0.3) & (columns["a"] < 0.5))
    rules = decision_lists.learn_rules(columns, low)
    frame = spark.createDataFrame(list(zip(*(c.tolist() for c in columns.values()), low.tolist(), strict=True)), "a double, b double, low boolean")
    assert frame.where(decision_lists.verdict(rules) != F.col("low")).count() > 1950


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub(r"\D", "", m)) <= 19 and sum(
        int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
}


def test_pattern_spans():
    # made-up addresses and numbers, some of them malformed on purpose
    parts = ["a.b@x.org", "@x.org", "a@b", "q@@r.s", "a@b.c@d.e", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "0010.2.3.4", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (415) 555-2671", "+12", "+1 23456789012345678", "é漢", ".", "7", "-", " ", "+49 30 1234567 1.1.1.1"]
    import random
    rng = random.Random(1)
    for _ in range(3000):
        text = rng.choice(["", " "]).join(rng.choices(parts, k=rng.randint(1, 7)))
        want = [(k, *m.span()) for k, (p, ok) in PATTERNS.items() for m in re.finditer(p, text) if ok(m[0])]
        assert disclosure.find_entities(text) == want, text


def test_revealing_terms_are_masked(spark):
    # made-up people and addresses
    texts = [f"note {i} from wilhelmina at w.h@mail.example about topic{i}" for i in range(5)] + ["note nothing about any topic from anyone"] * 9 + [None, ""]
    docs = documents(spark, texts)
    clean = by_id(disclosure.sanitise(docs))
    assert clean[0]["text"] == "note 0 from [TERM] at [EMAIL] about topic0"
    assert clean[7]["text"] == texts[7] and clean[14]["text"] is None
    assert disclosure.sanitise(docs).columns == docs.columns
    report = by_id(disclosure.span_report(disclosure.personal_spans(docs)))
    assert report[0]["spans"] == "email:26:42,term:12:22" and report[0]["n_email"] == 1
    assert report[0]["base_sha256"] == hashlib.sha256(b"email:26:42").hexdigest()


def test_revealing_terms_are_masked_wherever_they_stand(spark):
    # made-up people and addresses
    filler = "and then a good many other things were said before the end of this long day"
    texts = [f"Wilhelmina wrote part{i}. {filler} mail w.h@mail.example {filler} Yours, WILHELMINA" for i in range(4)]
    texts += [f"{filler} {i}. Yours, who wrote part of this mail" for i in range(30)]
    clean = by_id(disclosure.sanitise(documents(spark, texts)))
    for i in range(4):
        assert clean[i]["text"] == f"[TERM] wrote part{i}. {filler} mail [EMAIL] {filler} Yours, [TERM]"
    assert all(clean[i]["text"] == texts[i] for i in range(4, len(texts)))


def test_terms_that_reveal_a_domain_or_network(spark):
    # made-up firms and addresses, none of which stands in two texts
    texts = [f"ask Quillworks about it by user{i}@quill.example today" for i in range(4)] + [f"ask about it today, Borealis runs 10.20.30.{i}" for i in range(4)]
    texts += [f"ask about it today, she runs by number {i}" for i in range(30)]
    clean = by_id(disclosure.sanitise(documents(spark, texts)))
    for i in range(4):
        assert clean[i]["text"] == "ask [TERM] about it by [EMAIL] today"
        assert clean[i + 4]["text"] == "ask about it today, [TERM] runs [IP]"


def test_an_address_below_all_texts_reveals_no_words(spark):
    # a made-up address
    texts = [f"some words of text {i} contact info@site.example" for i in range(20)]
    clean = by_id(disclosure.sanitise(documents(spark, texts)))
    assert [clean[i]["text"] for i in range(20)] == [t.replace("info@site.example", "[EMAIL]") for t in texts]


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    path = work_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    got, start = by_id(token_files.read_token_files(spark, path)), 0
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert got[i]["ids"] == ids, i
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids))
        assert got[i]["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
        start += len(ids)


@pytest.mark.parametrize("words", [50, piece_lattice.DICTIONARY_WORDS])
def test_pieces_equal_the_library(docs, texts, words):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    got = by_id(piece_lattice.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), words))
    for i, t in enumerate(texts):
        assert got[i]["pieces"] == library.encode(t or ""), i
        assert got[i]["decoded"] == (t or "").replace("▁", " ")


def test_best_path_of_a_unigram_model(spark):
    scores = {"a": -3.0, "b": -3.0, "c": -4.0, "ab": -4.0, "bc": -3.5, "abc": -9.0, "▁": -1.0, "▁a": -2.0}
    model = piece_lattice.PieceModel({p: (i + 1, s) for i, (p, s) in enumerate(scores.items())}, (), 0, False, (b"",) * 9)
    words = ["abc", "▁abc", "abab", "xab", "c"]
    got = {r["word"]: r["symbols"] for r in piece_lattice.segment(spark.createDataFrame([(w,) for w in words], "word string"), model).collect()}
    cuts = lambda w: [[w]] * (w in scores or len(w) == 1) + [[w[:k], *rest] for k in range(1, len(w)) if w[:k] in scores or k == 1 for rest in cuts(w[k:])]
    for w in words:
        assert got[w] == max(cuts(w), key=lambda c: sum(scores.get(s, -1e6) for s in c))
        assert piece_lattice.WordEncoder(model, {})._fold(w) == got[w]


def test_edited_counts(spark, docs, texts):
    import random
    rng = random.Random(2)
    edits = [(i, a, min(n, a + rng.randint(0, 30)), rng.choice(["", "x", " new words ", "\n", "'s", "  "]))
             for i, t in enumerate(texts) for n in [len(t or "")] for a in [rng.randint(0, n) for _ in range(3)]]
    edits += [(0, None, 3, "x"), (1, 10 ** 6, 10 ** 6 + 1, "x"), (None, 1, 2, "x"), (2, 1, 1, None)]
    table = spark.createDataFrame(edits, "doc_id bigint, start int, end int, new string")
    got = by_id(token_trees.count_edited(token_trees.attach_edits(docs, table), tokenizer_file("byte_bpe_50k.tiktoken")))
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        encode = token_trees._tokenizer(f.read()).encode_ordinary
    for i, t in enumerate(texts):
        text, limit = t or "", len(t or "")
        assert got[i]["n_tokens"] == len(encode(text))
        for a, b, new in sorted(((a, b, n or "") for d, a, b, n in edits if d == i and a is not None), reverse=True):
            if a <= b <= limit:
                text, limit = text[:a] + new + text[b:], a
        assert (got[i]["n_tokens_edited"], got[i]["n_chars_edited"]) == (len(encode(text)), len(text)), i
    assert got[max(range(len(texts)), key=lambda i: len(texts[i] or ""))]["n_chars_encoded"] < 5000


def test_trees_equal_whole_encoding(monkeypatch):
    """Small leaves and many edits at once, so that leaves end at every kind of character."""
    import random
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        encode = token_trees._tokenizer(f.read()).encode_ordinary
    count = lambda s: len(encode(s))
    monkeypatch.setattr(token_trees, "LEAF", 8)
    rng = random.Random(1)
    some = lambda n: "".join(rng.choice(["a", "bc", " ", "  ", "\n", "\n\n", "'", "re", "s", "12", "!?", "é", "\u3000", "\t", "'ll", " word"]) for _ in range(rng.randint(0, n)))
    for _ in range(2000):
        text = some(60)
        tree = token_trees.build_tree(text, count)
        assert tree.total == count(text), text
        for _ in range(3):
            at = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(1, 4)))
            edits, want = [(a, b, some(4)) for a, b in zip(at[::2], at[1::2], strict=True)], text
            for a, b, new in reversed(edits):
                want = want[:a] + new + want[b:]
            tree, text, _ = token_trees.edit_tree(tree, text, edits, count)
            assert (text, tree.total, sum(tree.sizes)) == (want, count(want), len(want)), edits


def test_stored_trees_take_further_edits(spark):
    long = "one two three. " * 40_000
    docs = spark.createDataFrame([(1, long, "x"), (2, None, "y"), (3, "", None)], "doc_id bigint, text string, token_sums string")
    path, edits = tokenizer_file("byte_bpe_50k.tiktoken"), "doc_id bigint, start int, end int, new string"
    planted = token_trees.plant_trees(docs, path)
    first = spark.createDataFrame([(1, i * 600, i * 600 + 3, "four") for i in range(900)] + [(3, 0, 0, "new text")], edits)
    once = token_trees.edit_trees(token_trees.attach_edits(planted, first), path)
    twice = by_id(token_trees.edit_trees(token_trees.attach_edits(once, spark.createDataFrame([(1, 0, 4, "five six"), (3, 3, 8, "")], edits)), path))
    with open(path, "rb") as f:
        encode = token_trees._tokenizer(f.read()).encode_ordinary
    want = "five six" + "".join(("four" if i and i < 900 else "one" if i else "") + long[i * 600 + 3:i * 600 + 600] for i in range(1000))
    assert twice[1]["text"] == want and twice[1]["n_tokens_edited"] == twice[1]["token_sums"][1] == len(encode(want))
    assert twice[1]["n_chars_encoded"] < 2000
    assert (twice[2]["text"], twice[2]["n_tokens_edited"]) == (None, 0) and (twice[3]["text"], twice[3]["n_tokens_edited"]) == ("new", 1)


def test_source_mix(docs, texts):
    rows = source_mix.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(docs).collect()))
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or "")) and r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, want, left = {s: 1 + i % 3 for i, s in enumerate(names)}, {}, set(names)
    while left:
        free = sum(sizes.values()) - sum(want.values())
        over = {s for s in left if free * weight[s] / sum(weight[x] for x in left) > 3 * sizes[s]}
        if not over:
            want |= {s: free * weight[s] / sum(weight[x] for x in left) for s in left}
            break
        want |= {s: 3 * sizes[s] for s in over}
        left -= over
    for s in names:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) < 0.05 * sum(sizes.values()) / len(names), s


def test_longer_documents_are_drawn_more_often(spark):
    # two sources of equal size: the first one gives two thirds of its words
    rows = spark.range(4000).selectExpr("id AS doc_id", "IF(id < 2000, 'a', 'b') AS source", "repeat('w ', IF(id % 2 = 0, 1, 9)) AS text")
    drawn = {r["size"]: r["share"] for r in source_mix.mix_sources(rows).where("source = 'a'").groupBy("size").agg(F.avg("copies").alias("share")).collect()}
    per_word = 2 / 3 * 10_000 / (1000 * 1 + 1000 * 81)
    assert drawn[9] == pytest.approx(9 * per_word, abs=0.05) and drawn[1] == pytest.approx(per_word, abs=0.04)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    from kestrel.llm import toxicity
    path = work_dir(spark, "test-no-tokens")
    results = [repeated_text.remove_repeats(none), near_duplicates.near_duplicates(none), disclosure.sanitise(none), source_mix.mix_sources(none),
               decision_lists.apply_rules(none, decision_lists.quality_rules(none, labels)), toxicity.score_toxicity(none, labels),
               token_trees.count_edited(disclosure.masking_edits(none), tokenizer_file("byte_bpe_50k.tiktoken")),
               piece_lattice.encode_documents(none, tokenizer_file("piece_bpe_32k.model"))]
    token_files.write_token_files(none, path, tokenizer_file("byte_bpe_50k.json"))
    assert [df.count() for df in [*results, token_files.read_token_files(spark, path)]] == [0] * 9
