"""Five-word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 5
# Texts are hashed together up to this many bytes; a longer one is hashed alone.
TOGETHER = 1 << 20

_RANDOM = np.random.RandomState(5)
_BYTES = _RANDOM.randint(0, 2**63, 256, np.int64).astype(np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _RANDOM.randint(0, 2**62, WIDTH + 1, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A reversible scrambling of 64-bit numbers, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word."""
    raw = np.frombuffer(data, np.uint8)
    word = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    first = np.flatnonzero(word & ~np.append(False, word[:-1]))
    if not len(first):
        return np.zeros(0, np.uint64), first
    place = np.arange(len(raw)) - np.repeat(np.append(0, first), np.diff(np.concatenate([[0], first, [len(raw)]])))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE))
    return mixed(np.add.reduceat(np.where(word, _BYTES[raw] * powers[place], np.uint64(0)), first)), first


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, sorted.

    Words are runs of characters other than space, tab, LF, VT, FF and CR, with A-Z
    lower-cased.  Fewer than five words make one shingle, no word makes none.
    """
    group, size = [], 0
    for text in texts:
        data = text.encode("utf-8", "replace")
        if group and size + len(data) > TOGETHER:
            yield from _sets(group)
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield from _sets(group)


def _sets(group: list[bytes]) -> Iterator[np.ndarray]:
    words, first = _word_hashes(b" ".join(group))
    ends = np.cumsum([len(d) + 1 for d in group])
    bounds = np.append(0, np.searchsorted(first, ends))
    full = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
    for k in range(WIDTH):
        full += words[k:k + len(full)] * _PLACES[k]
    full = mixed(full)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= WIDTH:
            yield np.unique(full[a:b - WIDTH + 1])
        elif b > a:
            whole = np.append(words[a:b], np.uint64(b - a)) * np.append(_PLACES[:b - a], _PLACES[WIDTH])
            yield mixed(whole.sum(keepdims=True))
        else:
            yield np.zeros(0, np.uint64)
