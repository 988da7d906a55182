"""Custom per-record state for the post stream.

Two rules depend on the arrival times of one record's copies, which built-in
deduplication doesn't look at. Both keep a time for each record digest (32
bytes per distinct record) and run with ``applyInPandasWithState``: Spark
shuffles the digest and the few columns asked for, keeps the state in the
state store and checkpoints it. Records with neighbouring keys share a state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.functions import record_digest

DIGEST = "_digest"


def neighbours(key: Column | str) -> Column:
    """The range of 1,024 keys that a key lies in.

    State kept for a range costs one call for all its keys, and stays small however
    long the stream runs, since keys don't come back as others.
    """
    return F.shiftright(key, 10)


def _by_neighbours(df: DataFrame, record_cols: list[str], keep_cols: list[str]):
    """Digests and ``keep_cols`` grouped by ranges of the records' key, their first column; without a key, by digest."""
    home = F.coalesce(neighbours(record_cols[0]), F.xxhash64(DIGEST))
    return (df.withColumn(DIGEST, record_digest(*record_cols)).select(home.alias("_neighbours"), DIGEST, *keep_cols)
            .groupBy("_neighbours"))


def _times(state: GroupState) -> dict[bytes, int]:
    """The time kept for each digest."""
    if not state.exists:
        return {}
    digests, times = state.get
    return {bytes(digests[32 * i:32 * i + 32]): t for i, t in enumerate(np.frombuffer(times, np.int64).tolist())}


def _keep_times(state: GroupState, times: dict[bytes, int]) -> None:
    state.update((b"".join(times), np.array(list(times.values()), np.int64).tobytes()))


def _rows_and_micros(batches: Iterator[pd.DataFrame], time_col: str, missing: int) -> tuple[pd.DataFrame, np.ndarray]:
    rows = pd.concat(list(batches), ignore_index=True)
    times = rows[time_col].to_numpy("datetime64[us]")
    return rows, np.where(np.isnat(times), missing, times.astype(np.int64))


_STATE = "digests binary, times binary"
_NEVER = 2**62


def dedup_within_delay(decoded: DataFrame, record_cols: list[str], time_col: str,
                       order_col: str, delay_seconds: int = 3600,
                       out_cols: tuple[str, ...] = (), late_seconds: int = 7 * 86400) -> DataFrame:
    """Drop copies of a record that arrive within ``delay_seconds`` of its last kept copy.

    The first copy is kept; a later copy is dropped when it comes at most
    ``delay_seconds`` after the last kept one and kept otherwise (becoming the
    new reference). Rows may arrive out of order by ``late_seconds``; Spark
    discards later ones. A record's state is released once the watermark
    (``time_col`` minus ``late_seconds``) passes its last kept copy by
    ``delay_seconds``: any copy still to come would be kept anyway. Copies
    without a time count as one copy that comes first.
    """
    delay_us = delay_seconds * 1_000_000
    keep_cols = list(dict.fromkeys([order_col, time_col, *out_cols]))
    schema = decoded.select(*keep_cols).schema

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last = _times(state)
        rows, times = _rows_and_micros(batches, time_col, 0)
        order = np.lexsort((rows[order_col], times))
        kept = []
        for i, digest, at in zip(order.tolist(), rows[DIGEST].to_numpy()[order], times[order].tolist(), strict=True):
            digest = bytes(digest)
            if digest not in last or at - last[digest] > delay_us:
                kept.append(i)
                last[digest] = at
        clock = state.getCurrentWatermarkMs()
        _keep_times(state, {d: at for d, at in last.items() if (at + delay_us) // 1000 >= clock} or last)
        state.setTimeoutTimestamp(max((max(last.values()) + delay_us) // 1000, clock) + 1)
        if kept:
            yield rows.loc[kept, keep_cols]

    return (_by_neighbours(decoded.withWatermark(time_col, f"{late_seconds} seconds"), record_cols, keep_cols)
            .applyInPandasWithState(step, schema, _STATE, "append", GroupStateTimeout.EventTimeTimeout))


def first_arrivals(decoded: DataFrame, record_cols: list[str], time_col: str,
                   out_cols: tuple[str, ...]) -> DataFrame:
    """Changes to the set of distinct records, each placed at its earliest arrival.

    A new record gives one row with ``change`` 1. If a copy that arrived earlier
    turns up in a later micro-batch, the record moves: -1 at the old time, 1 at
    the new one. Sums of ``change`` therefore count each record once, at its
    earliest arrival, whatever the order of its copies. ``out_cols`` are record fields.
    """
    keep_cols = [time_col, *out_cols]
    schema = f"{decoded.select(*keep_cols)._jdf.schema().toDDL()}, change int"

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        earliest = _times(state)
        rows, times = _rows_and_micros(batches, time_col, _NEVER)
        found, changes = {}, []
        for i, (digest, at) in enumerate(zip(rows[DIGEST], times.tolist(), strict=True)):
            digest = bytes(digest)
            if digest not in found or at < found[digest][0]:
                found[digest] = at, i
        for digest, (at, i) in found.items():
            old = earliest.get(digest)
            if old is None or at < old:
                changes += [(i, at, 1)] if old is None else [(i, old, -1), (i, at, 1)]
                earliest[digest] = at
        if changes:
            _keep_times(state, earliest)
            at_row, at, change = map(np.array, zip(*changes, strict=True))
            moved = pd.Series(np.where(at == _NEVER, np.datetime64("NaT"), at.astype("datetime64[us]")))
            yield rows.loc[at_row, keep_cols].reset_index(drop=True).assign(**{time_col: moved, "change": change})

    return (_by_neighbours(decoded, record_cols, keep_cols)
            .applyInPandasWithState(step, schema, _STATE, "append", GroupStateTimeout.NoTimeout))
