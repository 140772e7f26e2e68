"""Hash codes of words and word shingles, computed with numpy over a whole text at once."""

from __future__ import annotations

import numpy as np

BLANK = 32
_BASE = 0x9E3779B97F4A7C15                         # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def code_points(text: str) -> np.ndarray:
    """The text's code points, with every ASCII white space as a blank and a blank at both ends."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4").copy()
    points[(points >= 9) & (points <= 13)] = BLANK
    return points


def lower_ascii(points: np.ndarray) -> np.ndarray:
    """The code points with A-Z in lower case."""
    return np.where((points >= 65) & (points <= 90), points + 32, points)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes evenly."""
    codes = (codes ^ (codes >> np.uint64(32))) * _FOLD
    return codes ^ (codes >> np.uint64(29))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


def word_codes(points: np.ndarray) -> np.ndarray:
    """A 64-bit code for each word between blanks, in order; equal words have equal codes."""
    edges = np.flatnonzero(np.diff(points == BLANK)) + 1
    starts, ends = edges[::2], edges[1::2]
    terms = (points.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(points))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(points))[starts])


def shingle_codes(words: np.ndarray, size: int) -> np.ndarray:
    """A code for each run of ``size`` words; with fewer words, one for all of them, and none without words."""
    size = min(size, len(words))
    if not size:
        return words
    runs = len(words) - size + 1
    codes = words[:runs]
    for k in range(1, size):
        codes = mix(codes * _FOLD + words[k:k + runs])
    return codes
