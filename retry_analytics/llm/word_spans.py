"""Hashes of every run of consecutive words, built by doubling the length of the run."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def by_doubling(values: np.ndarray, length: int, join: Callable) -> np.ndarray:
    """Combine every ``length`` neighbours: runs of 1, 2, 4 ... are joined in pairs, the last pair overlapping."""
    size = 1
    while size < length <= len(values) + size - 1:
        step = min(size, length - size)
        values = join(values[:-step], values[step:])
        size += step
    return values if size == length else values[:0]


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) ^ (right + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def span_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each ``length`` consecutive words, by their first word."""
    return by_doubling(hashes, length, _mix)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0
