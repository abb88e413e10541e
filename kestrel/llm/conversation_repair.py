"""Repair of conversations whose turns are missing, empty, repeated or out of order.

A sound conversation is an optional system turn followed by pairs of one user
and one assistant turn. The cheapest edits that lead there come from dynamic
programming over four states: what the last kept turn was. Costs run backwards
and edits forwards; only the cost vectors at every square root of the length
are stored, and those in between are computed again when the walk reaches them.

Each conversation passes through one task in order of its turns. What a task
holds of it is two bytes a turn and its edits, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
#: states: nothing kept yet, after a system, a user, an assistant turn. Each with the role that comes next and the state behind it.
AFTER_SYSTEM = 1
NEXT = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
#: cost of completing a conversation that ends in each state
END = (0, 2 * INSERT_COST, INSERT_COST, 0)
_SPACE = r"\x20\x09-\x0D"


def _costs_ahead(behind: Sequence[int], initial: str, fault: int) -> tuple[int, ...]:
    """Least cost from each state ahead of a turn, given those behind it."""
    costs = [c + DELETE_COST for c in behind]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        for state, (role, then) in enumerate(NEXT):
            costs[state] = min(costs[state], behind[then] + extra + REROLE_COST * (initial != role[0]))
        if initial == "s":
            costs[0] = min(costs[0], behind[AFTER_SYSTEM] + extra)
    for state in (2, 3, 0, 1):
        costs[state] = min(costs[state], costs[NEXT[state][1]] + INSERT_COST)
    return tuple(costs)


def tight_edits(initials: str, faults: Sequence[int]) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the first in ASCII order of the edit strings with that cost.

    ``initials`` holds the first letter of each turn's role and ``faults`` its fault.
    """
    n = len(initials)
    width = isqrt(n) + 1
    checkpoints, costs = {n: END}, END
    for i in reversed(range(n)):
        costs = _costs_ahead(costs, initials[i], faults[i])
        if i % width == 0:
            checkpoints[i] = costs
    edits, state = [], 0
    for first in range(0, n, width):
        last = min(first + width, n)
        block = [checkpoints[last]]
        for i in reversed(range(first, last)):
            block.append(_costs_ahead(block[-1], initials[i], faults[i]))
        for i in range(first, last):
            behind, ahead = block[last - i - 1], block[last - i]
            extra = TRUNCATED_COST * (faults[i] == TRUNCATED)
            while ahead[state] != behind[state] + DELETE_COST and ahead[state] == ahead[NEXT[state][1]] + INSERT_COST:
                edits.append(INSERT)
                state = NEXT[state][1]
            role, then = NEXT[state]
            if ahead[state] == behind[state] + DELETE_COST:
                edits.append(DELETE)
            elif state == 0 and initials[i] == "s" and ahead[0] == behind[AFTER_SYSTEM] + extra:
                edits.append(KEEP)
                state = AFTER_SYSTEM
            else:
                edits.append(KEEP if initials[i] == role[0] else REROLE)
                state = then
    while END[state]:
        edits.append(INSERT)
        state = NEXT[state][1]
    return costs[0], "".join(edits)


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with what puts them in order: null turns first, equal ones by role and the text's hash."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("text_md5"))


#: ascending order puts null turns first
ORDER = ["turn", "role", "text_md5"]


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation (``conv_id, turn, role, text``), one row each.

    * ``gaps``: turn numbers missing between the least and the greatest one;
    * ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (no
      closing mark): turns by their first fault;
    * ``illegal``: neighbours other than system-user, user-assistant, assistant-user;
    * ``cost`` and ``audit``: the edits as a string of ``D``, ``I``, ``K`` and ``R``.

    A null role or text is read as one space. Null turn numbers come first and
    don't count as gaps. Rows with one turn number are ordered by role and
    text hash; rows that are repeated exactly are duplicates. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    turns = _turns(conversations)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text_md5").orderBy("turn")) > 1
    fault = F.when(~F.col("text").rlike(f"[^{_SPACE}]"), BLANK).otherwise(
        F.when(F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), SOUND).otherwise(TRUNCATED))
    judged = turns.select("conv_id", "turn", "role", "text_md5", fault.alias("fault")).repartition("conv_id") \
        .withColumn("fault", F.when(seen & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))) \
        .sortWithinPartitions("conv_id", *ORDER) \
        .select("conv_id", "turn", F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("?").alias("initial"), "fault")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summary(conv_id: object, numbers: tuple[int, int, int] | None, initials: bytearray, faults: bytearray) -> tuple:
        letters = initials.decode()
        cost, audit = tight_edits(letters, faults)
        least, greatest, distinct = numbers or (0, -1, 0)
        legal = sum(pair in LEGAL_PAIRS for pair in zip(letters, letters[1:]))
        return (conv_id, greatest - least + 1 - distinct, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)),
                len(letters) - 1 - legal, cost, audit)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, numbers, initials, faults = None, None, bytearray(), bytearray()
        for batch in batches:
            done = []
            for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if initials and conv_id != current:
                    done.append(summary(current, numbers, initials, faults))
                    numbers, initials, faults = None, bytearray(), bytearray()
                current = conv_id
                initials += initial.encode()
                faults.append(fault)
                if turn is not None:
                    least, greatest, distinct = numbers or (turn, None, 0)
                    numbers = least, turn, distinct + (turn != greatest)
            yield as_batch(done)
        if initials:
            yield as_batch([summary(current, numbers, initials, faults)])

    conv_type = conversations.schema["conv_id"].dataType.simpleString()
    arrow = pa.schema([("conv_id", _arrow_type(conversations, "conv_id")), *((c, pa.int64()) for c in counts), ("audit", pa.string())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow.types, strict=True)], schema=arrow)

    return judged.mapInArrow(audit, f"conv_id {conv_type}, " + ", ".join(f"{c} bigint" for c in counts) + ", audit string")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(df.schema[column].dataType)


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns ``conv_id, position, role, text``, following the edits in ``audits``.

    Inserted turns have an empty text. The turns of one conversation stand
    together in one partition, in order. A conversation without an audit is
    left out, as is one of which no turn remains.
    """
    turns = _turns(conversations)
    script = audits.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"),
                           F.lit("").alias("text"), F.lit("").alias("text_md5"), "audit")
    ordered = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(script).repartition("conv_id") \
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "role", "text", "audit")
    conv_arrow = _arrow_type(conversations, "conv_id")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, edits, at, state, position = None, "", 0, 0, 0
        for batch in batches:
            out: list[tuple] = []
            for conv_id, role, text, audit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is not None:
                    current, edits, at, state, position = conv_id, audit, 0, 0, 0
                elif conv_id != current or not edits:
                    continue
                else:
                    edit, at = edits[at], at + 1
                    if edit == KEEP:
                        out.append((conv_id, position, role, text))
                        state = AFTER_SYSTEM if role[0] == "s" else NEXT[state][1]
                    elif edit == REROLE:
                        out.append((conv_id, position, NEXT[state][0], text))
                        state = NEXT[state][1]
                    position += edit != DELETE
                while at < len(edits) and edits[at] == INSERT:
                    out.append((conv_id, position, NEXT[state][0], ""))
                    at, position, state = at + 1, position + 1, NEXT[state][1]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (conv_arrow, pa.int64(), pa.string(), pa.string()), strict=True)],
                                             names=["conv_id", "position", "role", "text"])

    conv_type = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(repair, f"conv_id {conv_type}, position bigint, role string, text string")


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, for turns ordered as ``repair_conversations`` returns them."""
    conv_arrow = _arrow_type(repaired, "conv_id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield as_batch(done)
        if running:
            yield as_batch([(current, running.hexdigest())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], conv_arrow), pa.array([r[1] for r in rows], pa.string())],
                                          names=["conv_id", "repaired_sha256"])

    conv_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digest, f"conv_id {conv_type}, repaired_sha256 string")
