"""Sets of hashed word shingles, computed for many texts at once.

Words are maximal runs without white space (ASCII), lower-cased from A to Z.  A word's hash
is a difference of running sums over the bytes, a shingle's a mix of its words' hashes, all
modulo 2**64; two different shingles of a corpus agree with negligible odds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

_BASE = np.uint64(0x9E6C63D0876A9A47)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CHUNK = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b)]), dtype=np.uint64)
                 for b in (_BASE, _BASE_INVERSE))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a text that ends in white space."""
    a = np.frombuffer(data, np.uint8)
    word = (a != 32) & ((a < 9) | (a > 13))
    edges = np.flatnonzero(np.diff(word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(10, len(a).bit_length())
    up, down = _powers(size) if size <= 2 * _CHUNK else _powers.__wrapped__(size)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((a + np.uint64(1)) * up[:len(a)], dtype=np.uint64)])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text of fewer words than
    ``width`` is one shingle, one without words has none."""
    group, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace").lower() + b"\n"
        if group and size + len(data) > _CHUNK:
            yield from _sets(group, width)
            group, size = [], 0
        group.append(data)
        size += len(data)
    if group:
        yield from _sets(group, width)


def _sets(group: list[bytes], width: int) -> Iterator[np.ndarray]:
    starts, words = _word_hashes(b"".join(group))
    bounds = np.searchsorted(starts, np.cumsum([0, *map(len, group)]))
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for i in range(width):
        rolled = mix(rolled + words[i:len(words) - width + 1 + i])
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= width:
            yield np.unique(rolled[first:last - width + 1])
        elif last > first:
            short = np.full(1, last - first, dtype=np.uint64)
            for i in range(first, last):
                short = mix(short + words[i:i + 1])
            yield short
        else:
            yield words[:0]
