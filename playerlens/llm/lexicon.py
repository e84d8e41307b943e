"""Words and their token ids as a minimal acyclic transducer in one array.

States with the same continuations are one state, so common endings are stored once. Every
arc carries how many words come before those behind it; summed along a path they give the
number of the word, which finds its ids. The array can be written to a file and mapped into
memory, where all processes of a machine share it.
"""

from __future__ import annotations

import numpy as np


class Lexicon:
    """Looks up many words at once in a compiled array."""

    def __init__(self, data: np.ndarray) -> None:
        arcs, states, words = (int(n) for n in data[:3])
        cuts = np.cumsum([3, arcs, arcs, arcs, states, words + 1])
        self._keys, self._targets, self._skips, self._final, self._starts = (
            data[start:stop] for start, stop in zip(cuts, cuts[1:], strict=False))
        self._ids = data[cuts[-1]:]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1; all words advance by one byte at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text, begins = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive = np.flatnonzero(sizes > 0)
        state[sizes == 0] = -1
        for step in range(int(sizes.max(initial=0))):
            alive = alive[(sizes[alive] > step)]
            keys = state[alive] * 256 + text[begins[alive] + step]
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            there = self._keys[arcs] == keys
            state[alive[~there]] = -1
            alive, arcs = alive[there], arcs[there]
            state[alive], number[alive] = self._targets[arcs], number[alive] + self._skips[arcs]
        return np.where((state >= 0) & (self._final[state] > 0), number, -1)

    def ids(self, number: int) -> bytes:
        """Token ids of a word, as little-endian unsigned 32-bit integers."""
        return self._ids[self._starts[number]:self._starts[number + 1]].astype("<u4").tobytes()


def compile_lexicon(entries: dict[bytes, bytes]) -> np.ndarray:
    """The transducer of words and their ids, built word by word in sorted order.

    Once a word no longer shares a prefix with the next, the states behind the shared part
    cannot change and are replaced by equal ones met before.
    """
    known: dict[tuple, int] = {}
    arcs: list[tuple] = []       # of finished states
    reach: list[int] = []        # number of words that a finished state leads to

    def finish(final: bool, out: list[tuple[int, int]]) -> int:
        key = (final, *out)
        if key not in known:
            known[key] = len(arcs)
            arcs.append(key)
            reach.append(final + sum(reach[target] for _, target in out))
        return known[key]

    path: list[list] = [[False, []]]   # open states of the last word: final, finished arcs
    last = b""

    def close(keep: int) -> None:
        while len(path) > keep + 1:
            final, out = path.pop()
            path[-1][1].append((last[len(path) - 1], finish(final, out)))

    for word in sorted(entries):
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0], last = True, word
    close(0)
    root = finish(*path[0])

    # The root becomes state 0; arcs are ordered by state and byte.
    place = {root: 0, 0: root}
    rows = []
    for state, (final, *out) in enumerate(arcs):
        before = int(final)
        for byte, target in out:
            rows.append((place.get(state, state) * 256 + byte, place.get(target, target), before))
            before += reach[target]
    rows.sort()
    final = np.zeros(len(arcs), np.int64)
    final[[place.get(state, state) for state, (end, *_) in enumerate(arcs) if end]] = 1
    ids = [np.frombuffer(entries[word], "<u4").astype(np.int64) for word in sorted(entries)]
    starts = np.cumsum([0, *map(len, ids)])
    columns = np.array(rows, np.int64).reshape(-1, 3).T if rows else np.full((3, 1), -1, np.int64)
    return np.concatenate([[columns.shape[1], len(arcs), len(ids)], *columns, final, starts, *ids]).astype(np.int64)
