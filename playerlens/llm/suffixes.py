"""Sorted suffixes of a byte text, found by induction through queues that may wait on disk.

A suffix is small if it sorts before the one that starts a byte later, else large. Small ones
after a large one are seeds. They are sorted directly, one first byte at a time. A pass upwards
through all first bytes then induces the large suffixes, because each sorts as its first byte
and the rest, which was met before. A pass downwards induces the small ones. Every suffix
carries how many bytes it shares with its neighbour, so equal strings stand out at once.

Only the first `DEPTH` bytes of suffixes decide their order; longer common strings count as
`DEPTH`. The text may be a memory map. Apart from a few bytes for each byte of text, memory
holds the suffixes of one first byte at a time.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator

import numpy as np

DEPTH = 50
PADDING = bytes(DEPTH + 8)   # ends every text
HELD_BYTES = 64 << 20        # queued suffixes that may wait in memory

Ordered = tuple[np.ndarray, np.ndarray]   # places of suffixes in order, and bytes shared with the one before


class SuffixQueue:
    """Suffixes by first byte, in order of arrival. Those that memory has no room for wait in a
    scratch file of the task, which vanishes when the queue does."""

    def __init__(self, held_bytes: int = HELD_BYTES) -> None:
        self._waiting: list[list[np.ndarray | tuple[int, int]]] = [[] for _ in range(256)]
        self._room = held_bytes
        self._file = None

    def push(self, first: int, places: np.ndarray, common: np.ndarray) -> None:
        entries = places.astype(np.int64) << 8 | common
        if entries.nbytes <= self._room:
            self._room -= entries.nbytes
            self._waiting[first].append(entries)
            return
        self._file = self._file or tempfile.TemporaryFile()
        self._waiting[first].append((self._file.seek(0, 2), len(entries)))
        self._file.write(entries.tobytes())

    def _read(self, part: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(part, np.ndarray):
            self._room += part.nbytes
            return part
        self._file.seek(part[0])
        return np.frombuffer(self._file.read(8 * part[1]), np.int64)

    def pop(self, first: int) -> Ordered:
        """All suffixes that wait under `first`."""
        parts, self._waiting[first] = self._waiting[first], []
        entries = np.concatenate([np.empty(0, np.int64), *map(self._read, parts)])
        return entries >> 8, (entries & 255).astype(np.int16)


def sort_directly(text: np.ndarray, places: np.ndarray) -> Ordered:
    """Suffixes at `places` in order, compared eight bytes at a time while they are equal."""
    places, common = places.copy(), np.zeros(len(places), np.int16)
    tied, group = np.arange(len(places)), np.zeros(len(places), np.int64)
    for done in range(0, DEPTH, 8):
        if not len(tied):
            break
        words = np.asarray(text[places[tied][:, None] + np.arange(done, done + 8)]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((words, group)) if done else np.argsort(words, kind="stable")
        places[tied], words = places[tied][order], words[order]
        together, differs = group[1:] == group[:-1], words[1:] ^ words[:-1]
        equal = sum((differs >> np.uint64(64 - 8 * k) == 0).astype(np.int16) for k in range(1, 8)) + (differs == 0)
        common[tied[1:][together]] = done + equal[together]
        starts = np.append(True, ~together | (differs != 0))
        alone = starts & np.append(starts[1:], True)
        tied, group = tied[~alone], np.cumsum(starts)[~alone]
    return places, np.minimum(common, DEPTH)


def induce(text: np.ndarray, wanted: np.ndarray, runs: np.ndarray, firsts: Iterable[int],
           seeds: Callable[[int], Ordered]) -> Iterator[tuple[int, Ordered, Ordered]]:
    """For every first byte, in the order of `firsts`: the `wanted` suffixes, and the seeds that follow them."""
    queue = SuffixQueue()
    # Fewest bytes shared by neighbours since a suffix last went to each queue; -1 before the first.
    lowest = np.full(256, -1, np.int16)

    def pass_on(places: np.ndarray, common: np.ndarray) -> None:
        """Queue the suffixes that start a byte earlier."""
        if not len(places):
            return
        until = np.minimum.accumulate(common)
        going = np.flatnonzero((places > 0) & wanted[places - 1])
        if len(going):
            bytes_before = text[places[going] - 1]
            order = np.argsort(bytes_before, kind="stable")
            going, bytes_before = going[order], bytes_before[order]
            padded = np.append(common, np.int16(DEPTH))
            after = np.minimum.accumulate(padded[::-1])[::-1]
            starts = np.flatnonzero(np.append(True, bytes_before[1:] != bytes_before[:-1]))
            ends = np.append(starts[1:], len(going))
            shared = np.append(np.int16(0), np.minimum.reduceat(padded, going + 1)[:-1])
            shared[starts] = np.minimum(lowest[bytes_before[starts]], until[going[starts]])
            shared = np.minimum(shared + 1, DEPTH)
            for first, a, b in zip(bytes_before[starts].tolist(), starts, ends, strict=True):
                queue.push(first, places[going[a:b]] - 1, shared[a:b])
        np.minimum(lowest, until[-1], out=lowest)
        if len(going):
            lowest[bytes_before[starts]] = after[going[ends - 1] + 1]

    if wanted[-1]:     # the empty suffix sorts before all others
        pass_on(np.array([len(text)]), np.zeros(1, np.int16))
    for first in firsts:
        waves = [queue.pop(first)]
        while len(waves[-1][0]):
            pass_on(*waves[-1])
            waves.append(queue.pop(first))
        places, common = (np.concatenate(part) for part in zip(*waves, strict=True))
        own, own_common = seeds(first)
        if len(own):
            own_common[0] = min(runs[places[-1]], runs[own[0]]) if len(places) else 0
            pass_on(own, own_common)
        yield first, (places, common), (own, own_common)


def sorted_suffixes(text: np.ndarray) -> Iterator[Ordered]:
    """All suffixes of `text`, which ends with `PADDING`, in descending order, one first byte at a time."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    sizes = np.diff(ends, prepend=-1)
    small = np.repeat(np.append(text[ends[:-1]] < text[ends[:-1] + 1], False), sizes)
    runs = np.minimum(np.repeat(ends, sizes) - np.arange(len(text)) + 1, DEPTH).astype(np.int16)
    del ends, sizes

    stars = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    stars = stars[np.argsort(text[stars], kind="stable")]
    limits = np.searchsorted(text[stars], np.arange(257))
    large = SuffixQueue()
    for first, (places, common), _ in induce(text, ~small, runs, range(256), lambda first: sort_directly(
            text, stars[limits[first]:limits[first + 1]])):
        large.push(first, places, common)
    del stars

    def downwards(first: int) -> Ordered:
        places, common = large.pop(first)
        return places[::-1], np.append(np.zeros(1, np.int16), common[:0:-1])[:len(places)]

    for _, induced, seeds in induce(text, small, runs, range(255, -1, -1), downwards):
        yield tuple(np.concatenate(part) for part in zip(induced, seeds, strict=True))
