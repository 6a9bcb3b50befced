"""Vectorised hashes of words and word windows over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BLOCK_BYTES = 1 << 19


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with all its bits stirred."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WindowHash:
    """One family of hashes, fixed by ``seed``: the same in every process."""

    def __init__(self, seed: int):
        rng = np.random.Generator(np.random.PCG64(seed))
        self.of_byte = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.of_byte[SPACE] = 0
        self.base, self.step = (int(b) | 1 for b in rng.integers(1 << 62, 1 << 63, 2))
        self.back = pow(self.step, -1, 1 << 64)

    def words(self, data: np.ndarray, starts: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A hash for each word; ``at`` is every byte's place in its word."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        return mixed(np.add.reduceat(self.of_byte[data] * powers(self.base, int(at.max()) + 1)[at], starts))

    def windows(self, words: np.ndarray, length: int) -> np.ndarray:
        """A hash for each run of ``length`` words, across text borders too."""
        n = len(words) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(self.step, len(words)), out=total[1:])
        return mixed((total[length:] - total[:-length]) * powers(self.back, n))


def split_words(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For joined UTF-8 texts: word starts, each byte's place in its word, each word's text."""
    solid = ~SPACE[data]
    fresh = np.r_[True, ~solid[:-1]]
    fresh[text_starts[text_starts < len(data)]] = True
    starts = np.flatnonzero(solid & fresh)
    if not len(starts):
        return starts, np.zeros(len(data), np.int64), starts
    at = np.arange(len(data)) - np.repeat(np.r_[0, starts[1:]], np.diff(np.r_[0, starts[1:], len(data)]))
    at[:starts[0]] = 0
    at[starts[0]:starts[1] if len(starts) > 1 else None] -= starts[0]
    at[~solid] = 0
    return starts, at, np.searchsorted(text_starts, starts, "right") - 1


def blocks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, joined bytes, start of each text) in blocks of about ``BLOCK_BYTES``."""
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= BLOCK_BYTES or k == len(texts) - 1:
            lengths = np.fromiter(map(len, held), np.int64, len(held))
            yield first, np.frombuffer(b"".join(held), np.uint8), np.cumsum(lengths) - lengths
            first, held, size = k + 1, [], 0


def running_min(x: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` consecutive values."""
    have = 1
    while have < length:
        by = min(have, length - have)
        x, have = np.minimum(x[:-by], x[by:]), have + by
    return x
