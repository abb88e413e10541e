"""Small made-up corpora for the tests of this folder, with odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, version string, component string, edits string, size string"


def invented_texts(n: int, seed: int = 3) -> list[str | None]:
    """Made-up prose with exact copies, edited copies, a shared passage, repeated lines, empty texts and one long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ten", "ré", "su", "dor", "wy"]) for _ in range(rng.randint(1, 4)))
    prose = lambda k: " ".join(word() + rng.choice(["", "", "", ".", ",\n"]) for _ in range(k))
    shared, texts = prose(60), []
    for i in range(n):
        old = rng.choice(texts) if texts else ""
        kind = i % 9
        if kind == 3 and old:
            texts.append(old)
        elif kind == 4 and old:
            words = old.split(" ")
            for _ in range(max(1, len(words) // 40)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
        elif kind == 5:
            texts.append(prose(30) + " " + shared + " " + prose(20))
        elif kind == 6:
            texts.append((prose(7) + "\n") * 3 + prose(9))
        else:
            texts.append(prose(rng.randint(1, 150)))
    odd = [None, "", " ", "a", "\n\n", "one two  three ", "x" * 400, prose(6000), "ab " * 300, "▁ mark   <|endoftext|> é漢"]
    return texts + odd + odd[:4]


def documents(spark, texts: list[str | None]):
    """Documents with a null source, a repeated row and columns named like the operators' own."""
    rows = [(i, t, "en", None if i % 11 == 0 else f"src{i % 4}", len(t or ""), "x", "y", "z", "e", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
