"""A minimal acyclic transducer: a word list as an automaton that shares beginnings and endings.

Each arc adds a number, and the numbers along a word add up to its place in the sorted list, so
whatever belongs to a word is found in an array at that place. The automaton is a flat table
that many words walk at once, one byte each a step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def compile_words(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The automaton of sorted, distinct, non-empty ``words``: the column of each byte, and per
    state and column the next state (upper half) and the number that the arc adds (lower half).

    Column 0 stands for the end of the word. State 0 is a dead end, state 1 the start. A state
    is closed once no later word can add to it, and then merged with an equal one if there is.
    """
    columns = np.zeros(256, np.int64)
    used = sorted(set().union(*words)) if words else []
    columns[used] = np.arange(1, len(used) + 1)
    known: dict[tuple, int] = {}  # a closed state's arcs: its number
    sizes, arcs_of = [0, 0], [(), ()]  # words below each state, arcs of each state
    open_states: list[list[tuple[int, int]]] = [[]]  # along the last word, from the start

    def close(depth: int, word: bytes) -> None:
        while len(open_states) > depth + 1:
            arcs = tuple(open_states.pop())
            state = known.setdefault(arcs, len(sizes))
            if state == len(sizes):
                sizes.append(sum(sizes[to] if byte >= 0 else 1 for byte, to in arcs))
                arcs_of.append(arcs)
            open_states[-1].append((word[len(open_states) - 1], state))

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared, last)
        open_states += [[] for _ in word[shared:]]
        open_states[-1].append((-1, 0))
        last = word
    close(0, last)
    arcs_of[1] = tuple(open_states[0])

    table = np.zeros((len(sizes), len(used) + 1), np.int64)
    for state, arcs in enumerate(arcs_of):
        before = 0
        for byte, to in arcs:
            table[state, columns[byte] if byte >= 0 else 0] = (to << 32 | before) if byte >= 0 else 1 << 32
            before += sizes[to] if byte >= 0 else 1
    return columns, table


def places(columns: np.ndarray, table: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The place in the word list of each stretch of ``data``, -1 for one that isn't in it."""
    order = np.argsort(-lengths.astype(np.int32), kind="stable")
    at, left = starts[order], lengths[order]
    width, arcs = table.shape[1], table.ravel()
    state, place = np.ones(len(at), np.int64), np.zeros(len(at), np.int64)
    # Longest first: those with a byte at each step are always the first ones.
    alive = np.searchsorted(-left, -np.arange(1, (int(left[0]) if len(left) else 0) + 1), side="right")
    for step, n in enumerate(alive):
        column = columns[data[at[:n] + step]]
        arc = arcs[state[:n] * width + column]
        arc[column == 0] = 0
        state[:n] = arc >> 32
        place[:n] += arc & 0xFFFFFFFF
        if not state[:n].any():
            break
    ends = arcs[state * width] > 0
    found = np.empty(len(at), np.int64)
    found[order] = np.where(ends, place, -1)
    return found
