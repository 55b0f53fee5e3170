"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Operators that must look at every word hand whole Arrow batches to these functions, so
no Python object is made per word. A word is a run of bytes other than the six ASCII
white-space characters; UTF-8 keeps those apart from every other character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in groups of about this many bytes, which bounds the memory of a task;
# one text longer than this forms a group of its own.
GROUP_BYTES = 500_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal low bits no longer go with similar inputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ..., n - 1 modulo 2 ** 64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, GROUP_BYTES)
        steps = np.full(size, base & _MASK, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def text_groups(batch: pa.RecordBatch, column: str,
                limit: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a batch into groups of texts of about ``limit`` bytes.

    Yields (first row, row after the last, bytes, offsets); text i of a group is
    ``bytes[offsets[i]:offsets[i + 1]]``. The column must hold no nulls.
    """
    text = batch.column(column)
    kind = np.int64 if pa.types.is_large_string(text.type) else np.int32
    if not len(text):
        return
    offsets = np.frombuffer(text.buffers()[1], kind)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    raw = text.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start and end byte of each word and the index of its text."""
    solid = ~SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end also ends its last word
    opens[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold_case``, A-Z count as a-z."""
    table = _FOLDED if fold_case else _BYTES
    inverse = pow(_BASE, -1, 1 << 64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(inverse, len(data) + 1)[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; one value for each possible start."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, np.uint64)
    for k, factor in enumerate(powers(0xD6E8FEB86659FD93, size)):
        total += words[k:k + n] * factor
    return mix(total)
