"""Hashes of every substring of a byte or code sequence from one running sum.

All arithmetic is modulo 2**64. A sequence's symbols are replaced by fixed
random 64-bit numbers and weighted with powers of an odd base, so the hash of
any span is one subtraction and one multiplication, for all spans at once.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20240117).integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums over a uint8 array, one longer than the array."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_SYMBOLS[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for arrays of starts and ends; equal bytes give equal hashes."""
    return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(sums))[start])


def all_spans(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of data[i:i+length] for every i at which such a span fits."""
    n = len(sums) - length
    return mix((sums[length:] - sums[:n]) * _powers_of(_INVERSE, n))
