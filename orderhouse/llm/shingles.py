"""Word shingles as sets of 64-bit numbers.

Words are runs of bytes other than space and the control characters 9 to 13, with A-Z
lower-cased.  A text with fewer words than a shingle has its whole sequence as its only
shingle, and a text without words has none.
"""

from __future__ import annotations

import numpy as np

from orderhouse.llm.tokens import slices

_PRIME, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[9:14] = 32
_VALUE = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _PRIME
    return x ^ (x >> np.uint64(32))


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the prime and of its inverse, modulo 2^64."""
    if len(_powers[0]) < size:
        inverse = np.uint64(pow(int(_PRIME), -1, 1 << 64))
        for i, base in enumerate((_PRIME, inverse)):
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:size], _powers[1][:size]


def word_hashes(text: str) -> np.ndarray:
    """A number for each word, equal for equal words."""
    found = []
    for part in slices(text):
        letters = _LOWER[np.frombuffer(part.encode(), np.uint8)]
        inside = np.concatenate(([False], letters != 32, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if len(edges):
            up, down = _power(len(letters))
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUE[letters] * up)))
            found.append(mixed((total[edges[1::2]] - total[edges[::2]]) * down[edges[::2]]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct numbers of the text's shingles of ``words`` words."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    wide = min(words, len(hashes))
    out = np.full(len(hashes) - wide + 1, wide, np.uint64)
    for i in range(wide):
        out = mixed(out + hashes[i:len(hashes) - wide + 1 + i])
    return np.unique(out)
