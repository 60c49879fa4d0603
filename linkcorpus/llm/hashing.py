"""Vectorised hashes of the words of texts, for sketches built in Python workers."""

from __future__ import annotations

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_POWERS = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(1023, _BASE)]))
# Long texts are hashed in slices of about this many bytes, which bounds memory.
SLICE = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word in order: runs of bytes other than ASCII white space, A-Z lower-cased."""
    data = np.frombuffer(text, np.uint8)
    found, at = [], 0
    while at < len(data):
        end = at + SLICE
        if end < len(data):
            rest = SPACES[data[end : end + SLICE]]
            while end < len(data) and not rest.any():
                end += SLICE
                rest = SPACES[data[end : end + SLICE]]
            end = min(len(data), end + int(rest.argmax())) if rest.any() else len(data)
        found.append(_hash_slice(LOWER[data[at:end]]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _hash_slice(data: np.ndarray) -> np.ndarray:
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = data[inside[1:-1]].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    block, place = place >> 10, place & 1023
    terms = letters * _POWERS[place]
    if block.any():
        terms = np.where(block > 0, mix(terms + mix(block.astype(np.uint64))), terms)
    return mix(np.add.reduceat(terms, first))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, an empty one has none."""
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for n in range(size):
        runs = mix(runs * np.uint64(3) + words[n : len(words) - size + 1 + n])
    return np.unique(runs)
