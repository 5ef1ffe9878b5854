"""Whole text columns as byte arrays, scanned with NumPy inside tasks.

Arrow hands a task its texts as one buffer of UTF-8 bytes plus offsets. The functions
here find words and lines in such a buffer and hash them without a Python step per word.
Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only; other letters keep their bytes

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_VALUES = np.where(SPACE, np.uint64(0), _BYTE_VALUES)
_LINE_VALUES = _BYTE_VALUES.copy()
_LINE_VALUES[10] = 0


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches between rows into parts of about ``limit`` text bytes (a longer text is
    a part of its own): the rows, their texts' bytes, and where each text starts, with the
    end of the last one appended. A null text is empty. ``column`` may also hold bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of the first word of each text with the
    total appended. No word crosses the border of two texts. ``between`` marks the bytes that
    separate words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    finishes[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all lines and the number of the text each lies in. A line ends before a
    line feed or the end of its text; an empty text has no line."""
    after = np.flatnonzero(data == 10) + 1
    starts = np.union1d(offsets[:-1][offsets[:-1] < offsets[1:]], after[~np.isin(after, offsets)])
    return starts, np.searchsorted(offsets, starts, side="right") - 1


def earlier(data: np.ndarray, offsets: np.ndarray, distance: int, blank: int = 0) -> np.ndarray:
    """For each byte the one ``distance`` before it in the same text, or ``blank``."""
    found = np.full(len(data), blank, data.dtype)
    found[distance:] = data[:max(len(data) - distance, 0)]
    for i in range(distance):
        at = offsets[:-1] + i
        found[at[at < offsets[1:]]] = blank
    return found


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[starts[0]:] * powers[place], starts - starts[0]))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that starts at ``starts`` (all words of the buffer)."""
    return _span_hashes(_WORD_VALUES[data], starts)


def line_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each line that starts at ``starts`` (all lines of the buffer)."""
    return _span_hashes(_LINE_VALUES[data], starts)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text, whose items begin at ``first`` (total appended)."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
