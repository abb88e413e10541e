"""Finding personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
The words of the texts that hold such an entity are then weighed by information:
if nearly all documents with a word hold one and the same entity, in several
different texts, the word reveals the entity even after it has been masked, and
it is masked too. So is a word that gives away a mail domain or a network, whose
single addresses may never recur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: what a span is replaced by when a text is sanitised
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", TERM: "[TERM]"}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Find each domain first and walk back over the name, so a long run of letters costs no repeated tries."""
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """Entities of a text as ``(kind, start, end)`` in code points, by kind and then by start."""
    found = []
    if "@" in text:
        found += [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _named(kind: str, entity: str) -> list[str]:
    """What a word can reveal of an entity: itself, and the mail domain or the network (its first three numbers) that it is part of."""
    if kind == "email":
        return [entity, entity[entity.index("@"):].lower()]
    if kind == "ip":
        return [entity, ".".join(str(int(p)) for p in entity.split(".")[:3]) + ".*"]
    return [entity]


def _outside(length: int, found: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a text that no entity covers."""
    done = 0
    for start, end in sorted((a, b) for _, a, b in found):
        if start > done:
            yield done, start
        done = max(done, end)
    yield done, length


def _scan(docs: DataFrame) -> DataFrame:
    """One pass over the texts: a row per document, and rows that count per task how many documents hold a word.

    Documents with entities also list all their words outside these.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows(ids: pa.Array, keys: pa.Array, texts: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*texts, strict=True), (pa.list_(span), strings, strings, places, places), strict=True)]
            none = pa.nulls(len(texts))
            return pa.RecordBatch.from_arrays([ids, keys, *columns, none.cast(pa.string()), none.cast(pa.int64())], schema=schema)

        def counted() -> pa.RecordBatch:
            none = pa.nulls(len(counts))
            out = pa.RecordBatch.from_arrays([*(none.cast(f.type) for f in list(schema)[:-2]), pa.array(list(counts), pa.string()),
                                              pa.array(list(counts.values()), pa.int64())], schema=schema)
            counts.clear()
            return out

        for batch in batches:
            first, n_words, texts = 0, 0, []
            for i, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                found = find_entities(text)
                if found:
                    at = [m for a, b in _outside(len(text), found) for m in _WORD.finditer(text, a, b)]
                    words = [m[0].lower() for m in at]
                    texts.append(([{"kind": k, "start": a, "end": b} for k, a, b in found], list({e for k, a, b in found for e in _named(k, text[a:b])}),
                                  words, [m.start() for m in at], [m.end() for m in at]))
                    counts.update(set(words))
                    n_words += len(words)
                else:
                    texts.append(([], None, None, None, None))
                    counts.update({w.lower() for w in set(_WORD.findall(text))})
                if n_words > 200_000 or i + 1 == batch.num_rows:
                    yield rows(batch["doc_id"][first:i + 1], batch["text_key"][first:i + 1], texts)
                    first, n_words, texts = i + 1, 0, []
                if len(counts) > 500_000:
                    yield counted()
        if counts:
            yield counted()

    from pyspark.sql.pandas.types import to_arrow_type
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    strings, places = pa.list_(pa.string()), pa.list_(pa.int32())
    schema = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("text_key", pa.int64()), ("spans", pa.list_(span)), ("entities", strings),
                        ("words", strings), ("starts", places), ("ends", places), ("word", pa.string()), ("n", pa.int64())])
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        scan, f"doc_id {kind}, text_key bigint, spans array<struct<kind string, start int, end int>>, entities array<string>, "
              "words array<string>, starts array<int>, ends array<int>, word string, n bigint")


def _terms(scan: DataFrame, least_texts: int, least_share: float) -> DataFrame:
    """``text_key`` and ``_terms``, the spans of all words that reveal an entity of the text."""
    holding = scan.where("size(entities) > 0")
    held = holding.select("text_key", F.explode("entities").alias("entity")).groupBy("entity", "text_key").agg(F.count(F.lit(1)).alias("_copies"))
    # entities of the very same texts can't be told apart by words, so a list of addresses counts as one
    same_texts = F.xxhash64(F.count(F.lit(1)), F.bit_xor("text_key"), F.bit_xor(F.xxhash64("text_key")))
    groups = held.groupBy("entity").agg(same_texts.alias("group"), F.count(F.lit(1)).alias("_texts"), F.sum("_copies").alias("_held")) \
        .where(F.col("_texts") >= least_texts)
    of_text = held.join(groups, "entity").groupBy("text_key").agg(F.first("_copies").alias("_copies"), F.collect_set("group").alias("groups"))
    texts = holding.select("text_key", "words", "starts", "ends").join(of_text, "text_key").dropDuplicates(["text_key"])

    together = texts.select("_copies", "groups", F.explode(F.array_distinct("words")).alias("word")) \
        .select("word", "_copies", F.explode("groups").alias("group")).groupBy("word", "group") \
        .agg(F.count(F.lit(1)).alias("_texts"), F.sum("_copies").alias("_together")).where(F.col("_texts") >= least_texts)
    totals = scan.where("word is not null").groupBy("word").agg(F.sum("n").alias("_total"))
    corpus = scan.agg(F.count_if(F.col("word").isNull()).alias("_documents"), F.approx_count_distinct("word").alias("_words"))
    # by chance alone, fewer than one word of the corpus would meet the entity this often
    telling = together.join(totals, "word").where(F.col("_together") >= least_share * F.col("_total")) \
        .join(groups.select("group", "_held").distinct(), "group").crossJoin(F.broadcast(corpus)) \
        .where(F.col("_texts") * F.log2(F.col("_documents") / F.col("_held")) > F.log2(F.col("_words"))) \
        .groupBy("word").agg(F.collect_set("group").alias("_told"))
    return texts.select("text_key", "groups", F.explode(F.arrays_zip("words", "starts", "ends")).alias("_at")) \
        .select("text_key", "groups", F.col("_at.words").alias("word"), F.col("_at.starts").alias("start"), F.col("_at.ends").alias("end")) \
        .join(telling, "word").where(F.arrays_overlap("groups", "_told")) \
        .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct(F.lit(TERM).alias("kind"), "start", "end"))).alias("_terms"))


def personal_spans(docs: DataFrame, least_texts: int = 3, least_share: float = 0.8) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``spans`` (kind, start, end) of every document.

    Pattern spans come first, by kind and start; then ``term`` spans: every use
    of a word that reveals an entity of the text, or its mail domain or network,
    however far away it stands. A word does if at least ``least_share`` of the documents that hold it hold
    this entity too, among them ``least_texts`` different texts, and if that is
    more than chance, as it isn't for an address that stands below most texts.
    Null texts have no spans.
    """
    scan = stored(_scan(docs), "personal-spans")
    documents = scan.where("word is null").select("doc_id", "text_key", "spans")
    return documents.join(_terms(scan, least_texts, least_share), "text_key", "left").select(
        "doc_id", "text_key", F.concat("spans", F.coalesce("_terms", F.array().cast(documents.schema["spans"].dataType))).alias("spans"))


def span_report(spans: DataFrame) -> DataFrame:
    """Counts per kind, the spans as text (``kind:start:end``, comma-joined) and a fingerprint of the pattern spans."""
    written = lambda found: F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return spans.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] != TERM)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), count(TERM).alias("n_term"))


def masking_edits(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``edits`` (``start``, ``end``, ``new``) that would mask the text's pattern spans."""
    edit = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("new", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = [[{"start": a, "end": b, "new": MASKS[k]} for k, a, b in find_entities(t or "")] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], pa.array(edits, pa.list_(edit))], names=["doc_id", "text", "edits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text string, edits array<struct<start: int, end: int, new: string>>")


def _masked(text: str, spans: list[dict]) -> str:
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= done:
            out += [text[done:s["start"]], MASKS[s["kind"]]]
        done = max(done, s["end"])
    return "".join(out) + text[done:]


def sanitise(docs: DataFrame, **limits) -> DataFrame:
    """Replace all personal spans in ``text`` by a mask that names their kind; rows and other columns stay.

    Where spans overlap, the first one names the mask.
    """
    spans = personal_spans(docs, **limits).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"]) \
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))

    columns = docs.columns

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_masked(t, s) if s else t for t, s in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in columns], names=columns)

    return docs.join(spans, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key")), "left") \
        .select(*docs.columns, "_spans").mapInArrow(mask, docs.schema)
