"""Suffix arrays by difference cover, in NumPy."""

from __future__ import annotations

import numpy as np

LONGEST = (1 << 21) - 4
COMPARED_AT_ONCE = 2_000
_BITS = np.uint64(21)


def suffix_order(values: np.ndarray, enough: int = LONGEST) -> np.ndarray:
    """Start positions of all suffixes of ``values`` (from 1 to ``LONGEST``) in sorted order.
    Suffixes that agree in their first ``enough`` values are neighbours in any order.

    Suffixes that start at two of every three places are the sample. They are named by the
    order of their first three values; where names repeat, the suffixes of the string of
    names are sorted the same way. Every other suffix is one or two values away from a
    sampled one, which sorts them and merges both kinds. A name stands for three values, so the
    strings of names need only be told apart over a third of the length.
    """
    n = len(values)
    if n > LONGEST:
        raise ValueError(f"a text of {n} values is too long to sort at once")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: values[i:].tolist()), np.int64)
    text = np.zeros(n + 4, np.uint64)
    text[:n] = values
    # If the text ends just before a sampled place, an empty suffix there parts both halves.
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    triples = text[sample] << _BITS + _BITS | text[sample + 1] << _BITS | text[sample + 2]
    kinds, names = np.unique(triples, return_inverse=True)
    if len(kinds) == len(sample):
        in_order = np.empty_like(sample)
        in_order[names] = sample
    elif enough <= 3:
        in_order = sample[np.argsort(names)]
    else:
        in_order = sample[suffix_order(names + 1, -(-enough // 3))]
    rank = np.zeros(n + 4, np.uint64)
    rank[in_order] = np.arange(1, len(sample) + 1)
    rank[n:] = 0

    def near(at: np.ndarray) -> np.ndarray:
        return text[at] << _BITS | rank[at + 1]

    def far(at: np.ndarray) -> np.ndarray:
        return text[at] << _BITS + _BITS | text[at + 1] << _BITS | rank[at + 2]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(near(rest))]
    after_one = np.searchsorted(np.sort(near(one[one < n])), near(rest))
    # Suffixes that agree for long enough may come in another order here.
    after_two = np.maximum.accumulate(np.searchsorted(np.sort(far(two)), far(rest)))
    place = np.arange(len(rest)) + after_one + after_two
    order, sampled = np.empty(n, np.int64), np.ones(n, bool)
    order[place], sampled[place] = rest, False
    order[sampled] = in_order[in_order < n]
    return order


def repeated_prefixes(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Which positions of ``valid`` start a string of ``length`` bytes that starts at another
    one too: equal strings are neighbours in the suffix array, so neighbours are compared."""
    chosen = np.zeros(len(data), bool)
    chosen[valid] = True
    order = suffix_order(data.astype(np.int64) + 1, length)
    order = order[chosen[order]]
    a, b = order[:-1], order[1:]
    found, data = np.zeros(len(data), bool), np.ascontiguousarray(data)
    # Eight bytes at a time and then the last ones; few pairs outlast the first eight.
    for size, kind, at in ((length // 8, "<u8", 0), (length % 8, "u1", length - length % 8)):
        if size and len(a):
            windows = np.ndarray((len(data) - length + 1, size), kind, data, at, (1, np.dtype(kind).itemsize))
            same = windows[a, 0] == windows[b, 0]
            a, b = a[same], b[same]
            same = [(windows[a[i:i + COMPARED_AT_ONCE]] == windows[b[i:i + COMPARED_AT_ONCE]]).all(axis=1)
                    for i in range(0, len(a), COMPARED_AT_ONCE)]
            same = np.concatenate([np.zeros(0, bool), *same])
            a, b = a[same], b[same]
    found[a] = found[b] = True
    return found[valid]
