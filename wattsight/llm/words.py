"""Words of many texts at once, as numpy arrays."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64. The longest run so far is kept."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(2 * n, 1024), base, dtype=np.uint64)
        known[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(known)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(31))


class SplitTexts:
    """Lower-case words between white space: bytes, ``starts``, ``ends`` and ``hashes``.

    Words ``offsets[i]`` to ``offsets[i + 1]`` belong to text i. Every text begins with a space and
    ends with three in ``data``.
    """

    def __init__(self, texts: list[str]):
        parts = [b" " + " ".join(t.lower().split()).encode("utf-8", "replace") + b"   " for t in texts]
        self.data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        space = self.data == 32
        self.starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
        self.ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        self.offsets = np.searchsorted(self.starts, np.concatenate([[0], np.cumsum([len(p) for p in parts])]))
        # A word's hash is a polynomial over its bytes, from differences of prefix sums.
        terms = self.data.astype(np.uint64) * powers(BASE, len(self.data))
        prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        down = powers(INVERSE, len(self.data))
        self.hashes = mixed((prefix[self.ends] - prefix[self.starts]) * down[self.starts])
