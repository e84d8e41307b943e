"""Words of a text as bytes, and 64-bit hashes of all its fixed-length word windows.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Window hashes are Rabin-Karp hashes over word hashes modulo 2**64, taken
for all windows at once from one running sum.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64, kept for the next text."""
    table = _powers[base]
    if len(table) < size:
        steps = np.full(max(size, 2 * len(table)), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` units; empty when the text is shorter."""
    n = len(units)
    if n < length:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(units * _power_table(INVERSE, n), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _power_table(BASE, n)[length - 1:])
