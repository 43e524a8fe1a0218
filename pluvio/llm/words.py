"""Words of a text as numbers, so that runs of words can be compared in arrays."""

from __future__ import annotations

import numpy as np
import xxhash

FACTOR = 0x9E3779B97F4A7C15  # odd, so that products with it lose nothing
PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(PLAIN).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive hashes; empty if there are fewer."""
    runs, width = hashes, 1
    for digit in f"{n:b}"[1:]:
        runs = runs[:-width] * np.uint64(pow(FACTOR, width, 1 << 64)) + runs[width:]
        width *= 2
        if digit == "1":
            runs = runs[:-1] * np.uint64(FACTOR) + hashes[width:]
            width += 1
    return runs
