"""Hashes of many substrings at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Substrings:
    """64-bit hashes of substrings of texts up to any length, from sums over their prefixes."""

    def __init__(self) -> None:
        self._up = np.ones(1, np.uint64)
        self._down = np.ones(1, np.uint64)

    def _powers(self, count: int) -> None:
        while len(self._up) < count:  # doubled as needed, so that one long text costs no loop over its bytes
            n = len(self._up)
            self._up = np.concatenate([self._up, self._up * np.uint64(pow(_BASE, n, 1 << 64))])
            self._down = np.concatenate([self._down, self._down * np.uint64(pow(_BASE, -n, 1 << 64))])

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Sums over all prefixes of ``data`` (bytes), the empty one first."""
        self._powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self._up[: len(data)], out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the substring from each ``start`` up to each ``end``."""
        return mixed((sums[end] - sums[start]) * self._down[start] + (end - start).astype(np.uint64))
