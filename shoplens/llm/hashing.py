"""Hashes of words and of their letter groups, for whole lists of words at once."""

from __future__ import annotations

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finishing step of SplitMix64)."""
    x = x + _FACTOR
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process: a polynomial of its bytes, mixed."""
    if not words:
        return np.zeros(0, "u8")
    data = np.frombuffer(b"\1".join(words) + b"\1", "u1").astype("u8") + np.uint64(1)
    sizes = np.fromiter(map(len, words), "i8", len(words)) + 1
    ends = np.cumsum(sizes)
    place = np.arange(len(data)) - np.repeat(ends - sizes, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), np.uint64(0x100000001B3)), dtype="u8")
    return mixed(np.add.reduceat(data * powers[place], ends - sizes))


def letter_groups(words: list[bytes], sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the groups of neighbouring bytes in each word, with marks for its ends.

    Returns the hashes and the number of the word that each belongs to, in ascending order.
    """
    data = np.frombuffer(b"".join(b"<" + word + b">" for word in words), "u1").astype("u8")
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), "i8", len(words)) + 2)
    hashes, owners, rolled = [], [], np.zeros(len(data), "u8")
    for size in range(1, max(sizes) + 1):
        if size > len(data):
            break
        rolled = rolled[:len(data) - size + 1] * np.uint64(0x100000001B3) + data[size - 1:] + np.uint64(1)
        if size in sizes:
            inside = owner[:len(rolled)] == owner[size - 1:]
            hashes.append(mixed(rolled[inside]))
            owners.append(owner[:len(rolled)][inside])
    hashes, owners = np.concatenate(hashes or [np.zeros(0, "u8")]), np.concatenate(owners or [np.zeros(0, "i8")])
    order = np.argsort(owners, kind="stable")
    return hashes[order], owners[order]
