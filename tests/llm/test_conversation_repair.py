"""Conversation repair against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from kestrel.llm.conversation_repair import audit_conversations, conversation_hashes, repair_conversations, tight_edits

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(initials, faults):
    """The least ``(cost, edits)`` over all edit strings, two insertions in a row at most."""
    @lru_cache(None)
    def rest(i, kept, inserted):
        options = [(0, "")] if i == len(initials) and SOUND.fullmatch(kept) else []
        if inserted < 2:
            options += [(cost + 2, "I" + edits) for r in "ua" for cost, edits in [rest(i, tail(kept + r), inserted + 1)]]
        if i < len(initials):
            cost, edits = rest(i + 1, kept, 0)
            options.append((cost + 3, "D" + edits))
            if faults[i] not in (1, 2):
                for r in {initials[i], "u", "a"}:
                    cost, edits = rest(i + 1, tail(kept + r), 0)
                    keeps = r == initials[i]
                    options.append((cost + (faults[i] == 3) + 2 * (not keeps), ("K" if keeps else "R") + edits))
        return min(options, default=(10**6, ""))

    def tail(kept):
        """The kept roles with whole pairs folded away; ``x`` once they can't become sound."""
        kept = re.sub("^(s?)(ua)+", r"\1ua", kept)
        return kept if re.fullmatch("s?(ua)?u?", kept) else "x"

    return rest(0, "", 0)


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(5)
    for _ in range(1500):
        n = rng.randint(0, 9)
        initials, faults = "".join(rng.choice("uuaasx") for _ in range(n)), [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(n)]
        assert tight_edits(initials, faults) == cheapest(initials, faults), (initials, faults)


def expected(rows):
    """Counts, edits and hash of one conversation, in plain Python."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults.append(1 if not words else 2 if (role, text) in seen else 0 if words[-1] in ".!?" else 3)
        seen.add((role, text))
    initials = "".join(r[1][:1] if r[1][:1] in tuple("sua") else "?" for r in rows)
    turns = [r[0] for r in rows if r[0] is not None]
    cost, edits = tight_edits(initials, faults)
    lines, left, kept = [], list(zip(rows, initials)), ""
    for e in edits:
        row, initial = left.pop(0) if e != "I" else ((None, None, ""), None)
        if e != "D":
            role = row[1] if e == "K" else "assistant" if kept.endswith("u") else "user"
            kept += role[0]
            lines.append(f"{role}:{row[2]}")
    assert SOUND.fullmatch(kept)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults.count(1), faults.count(2), faults.count(3),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_conversations_with_odd_rows(spark):
    """Null keys, turns, roles and texts, repeated rows, equal turns, a long conversation and a clashing column."""
    rng = random.Random(8)
    texts = ["One.", "Two?", "open end", "", "  \t", None, "It goes\non. ", "Done!\n", "x" * 50_000 + "."]
    talks = {c: [(rng.choice([None, 0, 1, 2, 3, 5]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts))
                 for _ in range(rng.randint(1, 9))] for c in [None, *range(60)]}
    talks[99] = [(i, "user" if i % 2 else "assistant", f"Line {i % 700}.") for i in range(3000)]
    rows = [(c, *r, "x") for c, talk in talks.items() for r in talk]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string").repartition(5)
    audits = audit_conversations(df).cache()
    hashes = {r["conv_id"]: r["repaired_sha256"] for r in conversation_hashes(repair_conversations(df, audits)).collect()}
    got = {r["conv_id"]: (*r[1:], hashes.get(r["conv_id"], hashlib.sha256(b"").hexdigest())) for r in audits.collect()}
    assert got == {c: expected(talk) for c, talk in talks.items()}


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    audits = audit_conversations(df)
    assert audits.count() == 0 and conversation_hashes(repair_conversations(df, audits)).count() == 0
