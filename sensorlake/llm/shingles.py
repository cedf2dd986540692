"""Hashes of all runs of k consecutive words of a text."""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """White-space separated words with A-Z in lower case."""
    return (text or "").encode().translate(_LOWER).split()


def shingle_hashes(words: list[bytes], k: int) -> np.ndarray:
    """XXH64 of each shingle, repeats included; fewer than ``k`` words are one shingle, none give none."""
    if not words:
        return np.zeros(0, np.uint64)
    joined, k = b" ".join(words), min(k, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[k - 1:].tolist())], np.uint64)
