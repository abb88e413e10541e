"""Token counts that follow edits without encoding a text again.

Each document keeps a segment tree over its pre-tokens: leaves hold a stretch
of text with its number of tokens, inner nodes the sums of two children. Trees
are columns of a table, so they can be stored beside the texts and taken back
with the next edits. Only leaves that an edit touches are encoded again,
together with as much text around them as can change, and the sums on their
paths are updated. The result equals the count of the edited text as a whole.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from kestrel.llm.storage import stored

#: how the byte-level tokenizer cuts a text before it merges bytes
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: characters that a leaf holds at least
LEAF = 256
#: columns that hold a tree
TREE = ("leaf_chars", "token_sums")


@lru_cache(maxsize=4)
def _tokenizer(ranks: bytes):
    import tiktoken
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


_PRE_TOKEN = regex.compile(PATTERN)


class TokenTree:
    """A segment tree: ``sizes`` are characters per leaf, ``sums`` token counts with the root at 1."""

    def __init__(self, sizes: list[int], sums: list[int]):
        self.sizes, self.sums = sizes, sums

    @classmethod
    def over(cls, sizes: list[int], counts: list[int]) -> TokenTree:
        """The tree over leaves; a text without characters has one empty leaf."""
        sizes, counts = sizes or [0], counts or [0]
        width = 1 << (len(counts) - 1).bit_length()
        sums = [0] * width + counts + [0] * (width - len(counts))
        for i in range(width - 1, 0, -1):
            sums[i] = sums[2 * i] + sums[2 * i + 1]
        return cls(sizes, sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def counts(self) -> list[int]:
        """Tokens per leaf."""
        width = len(self.sums) // 2
        return self.sums[width:width + len(self.sizes)]

    def put(self, leaf: int, size: int, count: int) -> None:
        """Change one leaf and the sums above it."""
        self.sizes[leaf] = size
        i = leaf + len(self.sums) // 2
        more = count - self.sums[i]
        while i:
            self.sums[i] += more
            i >>= 1


def _cuts(text: str, start: int) -> Iterator[int]:
    """Places from ``start`` on where a leaf may end: behind pre-tokens other than white space.

    How white space is cut depends on what follows it, so it stays in the leaf
    of the word behind it. Where a pre-token starts, the rest of the text alone
    decides how it is cut.
    """
    for m in _PRE_TOKEN.finditer(text, start):
        if m.end() == len(text) or not m.group().isspace():
            yield m.end()


def build_tree(text: str, count) -> TokenTree:
    """The tree of a text; ``count`` gives the number of tokens of a string."""
    sizes, counts, at = [], [], 0
    least = LEAF
    for m in _PRE_TOKEN.finditer(text):
        # the places of _cuts, looked at only where a leaf is full
        if m.end() >= least and not m.group().isspace():
            sizes.append(m.end() - at)
            counts.append(count(text[at:m.end()]))
            at = m.end()
            least = at + LEAF
    if at < len(text):
        sizes.append(len(text) - at)
        counts.append(count(text[at:]))
    return TokenTree.over(sizes, counts)


def edit_tree(tree: TokenTree, text: str, edits: list[tuple[int, int, str]], count) -> tuple[TokenTree, str, int]:
    """Replace each ``text[start:end]`` by ``new``; returns the tree, the new text and the characters encoded again.

    ``edits`` are ``(start, end, new)`` in the order of the text and don't
    overlap. Cutting reads two characters ahead at most, so encoding starts at
    the last leaf that begins two characters before an edit, and ends where a
    cut behind the edit meets the end of an old leaf.
    """
    parts, done = [], 0
    for start, end, new in edits:
        parts += [text[done:start], new]
        done = end
    edited = "".join([*parts, text[done:]])
    bounds = list(accumulate(tree.sizes, initial=0))
    changed: list[tuple[int, int, list[int], list[int]]] = []
    shift = k = last = 0
    while k < len(edits):
        first = max(last, bisect_right(bounds, edits[k][0] - 2) - 1)
        at = behind = bounds[first] + shift
        sizes, counts, last, reach = [], [], len(tree.sizes), edits[k][0] + shift + 1
        for cut in _cuts(edited, at):
            # the first edit, and those that begin before this cut, are part of what is encoded here
            while k < len(edits) and edits[k][0] + shift < max(cut, reach):
                start, end, new = edits[k]
                behind = start + shift + len(new)
                shift += len(new) - (end - start)
                k, reach = k + 1, 0
            old = bisect_left(bounds, cut - shift)
            met = behind <= cut < len(edited) and bounds[old] == cut - shift
            if met or cut - at >= 2 * LEAF or cut == len(edited):
                sizes.append(cut - at)
                counts.append(count(edited[at:cut]))
                at = cut
            if met:
                last = old
                break
        else:
            k = len(edits)
        changed.append((first, last, sizes, counts))
    again = sum(sum(sizes) for _, _, sizes, _ in changed)
    if all(len(sizes) == last - first for first, last, sizes, _ in changed):
        for first, _, sizes, counts in changed:
            for leaf, (size, n) in enumerate(zip(sizes, counts, strict=True), first):
                tree.put(leaf, size, n)
        return tree, edited, again
    all_sizes, all_counts, known, done = [], [], tree.counts(), 0
    for first, last, sizes, counts in [*changed, (len(tree.sizes), 0, [], [])]:
        all_sizes += tree.sizes[done:first] + sizes
        all_counts += known[done:first] + counts
        done = last
    return TokenTree.over(all_sizes, all_counts), edited, again


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add the ``edits`` of each document from a table of edits (``doc_id``, ``start``, ``end``, ``new``)."""
    grouped = edits.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "end", "new")).alias("edits"))
    return docs.drop("edits").join(grouped, F.col("doc_id") == F.col("_id"), "left").drop("_id")


def plant_trees(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add the token tree of each ``text`` as ``leaf_chars`` and ``token_sums``, to be stored with the documents.

    ``token_sums[1]`` is the text's number of tokens. Rows and other columns
    stay as they are; null texts count as empty.
    """
    with open(ranks_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop(*TREE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(shared.value).encode_ordinary
        for batch in batches:
            trees = [build_tree(t or "", lambda s: len(encode(s))) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([t.sizes for t in trees], pa.list_(pa.int32())),
                                              pa.array([t.sums for t in trees], pa.list_(pa.int32()))], names=[*batch.schema.names, *TREE])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *(StructField(c, ArrayType(IntegerType())) for c in TREE)]))


def edit_trees(planted: DataFrame, ranks_path: str) -> DataFrame:
    """Apply ``edits`` to documents that carry their token trees, encoding only what the edits touch.

    ``edits`` is an array of ``start``, ``end`` (code points of the text, end
    exclusive) and ``new``. Of edits that overlap the last one counts; one that
    lies outside the text or has a null bound is skipped, and a null ``new``
    counts as empty. Returns ``doc_id``, the edited ``text`` with its
    ``leaf_chars`` and ``token_sums``, ready for further edits, and
    ``n_tokens`` (before), ``n_edits`` (applied), ``n_tokens_edited``,
    ``n_chars_edited`` (length of the edited text) and ``n_chars_encoded``
    (characters encoded again). A null text without edits stays null.
    """
    with open(ranks_path, "rb") as f:
        shared = planted.sparkSession.sparkContext.broadcast(f.read())
    numbers = ["n_tokens", "n_edits", "n_tokens_edited", "n_chars_edited", "n_chars_encoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(shared.value).encode_ordinary
        for batch in batches:
            rows = []
            for i, (text, changes) in enumerate(zip(batch["text"].to_pylist(), batch["edits"].to_pylist(), strict=True)):
                tree = TokenTree(*(batch[c][i].as_py() for c in TREE))
                before, again, limit, chosen = tree.total, 0, len(text or ""), []
                known = [(c["start"], c["end"], c["new"] or "") for c in changes or () if c and None not in (c["start"], c["end"])]
                for start, end, new in sorted(known, reverse=True):
                    if 0 <= start <= end <= limit:
                        chosen.append((start, end, new))
                        limit = start
                if chosen:
                    tree, text, again = edit_tree(tree, text or "", chosen[::-1], lambda s: len(encode(s)))
                rows.append((text, tree.sizes, tree.sums, before, len(chosen), tree.total, len(text or ""), again))
            columns = zip(*rows, strict=True) if rows else [[]] * 8
            kinds = [pa.string(), *[pa.list_(pa.int32())] * 2, *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, kinds)], names=["doc_id", "text", *TREE, *numbers])

    kind = planted.schema["doc_id"].dataType.simpleString()
    return planted.select("doc_id", "text", "edits", *TREE) \
        .mapInArrow(run, f"doc_id {kind}, text string, {', '.join(f'{c} array<int>' for c in TREE)}, {', '.join(f'{c} bigint' for c in numbers)}")


def count_edited(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token counts of every document before and after its ``edits``, by way of stored trees.

    ``docs`` has ``doc_id``, ``text`` and ``edits`` as ``edit_trees`` takes
    them; the result holds the numbers that it returns.
    """
    planted = stored(plant_trees(docs.select("doc_id", "text", "edits"), ranks_path), "token-trees")
    return edit_trees(planted, ranks_path).drop("text", *TREE)
