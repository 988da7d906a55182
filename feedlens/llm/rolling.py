"""Hashes of byte strings inside large buffers, computed for whole arrays at once.

A polynomial modulo 2^64 over random byte values: with running sums, the hash
of any stretch of a buffer takes one subtraction and one multiplication. A
final mix spreads the bits.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that separate words: ASCII white space, or all ASCII but letters and digits.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RunningHash:
    """Hashes of stretches [start, end) of one buffer."""

    def __init__(self, data: np.ndarray) -> None:
        room = 1 << max(16, int(len(data)).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(room, _BASE)[:len(data)], out=self.sums[1:])
        self.inverse = _powers(room, pow(_BASE, -1, 2**64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, length: int) -> np.ndarray:
        """Hash of each stretch of ``length`` bytes, by its start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n]) if n > 0 else np.empty(0, np.uint64)


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``width`` neighbouring values."""
    n, done, out = len(values) - width + 1, 1, values
    while 2 * done <= width:
        out = best(out[:-done], out[done:])
        done *= 2
    return best(out[:n], out[width - done:width - done + n]) if done < width else out


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column without copying, and where each row's begin (one more at the end).

    NULL rows are empty.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of each word of the texts that ``bounds`` cuts ``data`` into; A-Z count as a-z."""
    part = _LOWER[data]
    gap = np.ones(len(part) + 1, bool)
    gap[:-1] = separators[part]
    before = np.append(True, gap[:-1])
    before[bounds[:-1]] = True  # a text's first byte begins a word, whatever stands before it
    after = np.append(gap[1:], True)[:len(part)]
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    begins = np.flatnonzero(before & ~gap)
    ends = np.flatnonzero(after & ~gap[:-1]) + 1
    return begins, ends, RunningHash(part).of(begins, ends)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring words."""
    out = hashes[:max(0, len(hashes) - length + 1)].copy()
    for k in range(1, length):
        out = mix(out) + hashes[k:k + len(out)]
    return mix(out)


def packed(frame: dict[str, np.ndarray], bucket: np.ndarray) -> pd.DataFrame:
    """One row for each bucket with its values as bytes, so that few rows are shuffled."""
    if not len(bucket):
        return pd.DataFrame({name: pd.Series(dtype=object) for name in ("bucket", *frame)}).astype({"bucket": np.int64})
    order = np.argsort(bucket, kind="stable")
    buckets, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    columns = {name: np.ascontiguousarray(values[order]) for name, values in frame.items()}
    return pd.DataFrame({"bucket": buckets.astype(np.int64)} | {
        name: [values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
        for name, values in columns.items()})


def unpacked(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)
