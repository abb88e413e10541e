"""Per-key state for running aggregates and count windows in a stream.

Window functions are not allowed on streams, so the streaming forms keep
their accumulator in ``GroupState`` through ``applyInPandasWithState``: a
running counter per key, and for count windows the rows of the unfinished
window (at most ``n - 1`` of them). Within a micro-batch a key's rows are
sorted by the arrival column before they are folded in; across batches the
stream delivers later arrivals later. The micro-batch size (files or offsets
per trigger) bounds what one key brings into one call.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout


def running_counts(records: DataFrame, key: str, order: str, value: str | None = None) -> DataFrame:
    """One row per record: ``order, key, seen`` (records of the key so far) and,
    with ``value``, ``value + seen`` as ``total``."""
    out_cols = [order, key, "seen"] + (["total"] if value else [])
    schema = f"{order} bigint, {key} string, seen bigint" + (", total bigint" if value else "")

    def fold(k, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        counts = seen + pd.RangeIndex(1, len(rows) + 1).to_numpy()
        out = pd.DataFrame({order: rows[order].astype("int64").to_numpy(), key: rows[key].to_numpy(),
                            "seen": counts.astype("int64")})
        if value:
            out["total"] = rows[value].astype("int64").to_numpy() + out["seen"].to_numpy()
        if len(rows):
            state.update((int(counts[-1]),))
        yield out[out_cols]

    return records.groupBy(key).applyInPandasWithState(
        fold, schema, "seen bigint", "append", GroupStateTimeout.NoTimeout)


def count_window_concat(events: DataFrame, key: str, order: list[str], payload: str, n: int) -> DataFrame:
    """Per key, every ``n`` consecutive rows emit ``key, window_no, payloads`` (joined newest first).

    The state keeps the next window number and the pending rows of the
    unfinished window, so windows complete across batches and restarts.
    """
    schema = f"{key} string, window_no bigint, payloads string"
    state_schema = "next_window bigint, pending array<string>"

    def fold(k, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        next_window, pending = (state.get[0], list(state.get[1])) if state.exists else (0, [])
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        values = pending + rows[payload].tolist()
        out_key, out_no, out_text = [], [], []
        full = len(values) // n
        for w in range(full):
            window = values[w * n:(w + 1) * n]
            out_key.append(k[0])
            out_no.append(next_window + w)
            out_text.append("".join(reversed(window)))
        rest = values[full * n:]
        state.update((next_window + full, rest))
        yield pd.DataFrame({key: out_key, "window_no": pd.Series(out_no, dtype="int64"), "payloads": out_text})

    return events.groupBy(key).applyInPandasWithState(
        fold, schema, state_schema, "append", GroupStateTimeout.NoTimeout)
