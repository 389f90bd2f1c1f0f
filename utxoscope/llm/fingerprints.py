"""Word and shingle fingerprints of whole texts, computed on byte arrays without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Space and the five ASCII control characters that end a word.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters and digits; bytes of longer characters belong to words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_SEGMENT = 1 << 19


class _Powers:
    """Powers of the hash base modulo 2**64 and their inverses, as far as they have been needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            size = max(2 * len(cls.up), n)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _segments(data: np.ndarray, breaks: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` in pieces of about half a megabyte, cut only where a word ends."""
    start = 0
    while start < len(data):
        end = start + _SEGMENT
        while end < len(data) and not breaks[data[end]]:
            end += 1
        yield data[start:end]
        start = end


def word_hashes(text: str | None, breaks: np.ndarray = WHITE_SPACE, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """A 64-bit hash of every word of ``text`` in order, A-Z taken as a-z.

    The first array holds the hashes of whole words. One more array for each entry of
    ``prefixes`` holds the hashes of the words' first so many bytes.
    """
    found: list[list[np.ndarray]] = [[] for _ in range(1 + len(prefixes))]
    for data in _segments(np.frombuffer((text or "").encode(), np.uint8), breaks):
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~breaks[data]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        _Powers.reach(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _Powers.up[: len(data)], out=sums[1:])
        for out, length in zip(found, (None, *prefixes), strict=True):
            stops = ends if length is None else np.minimum(starts + length, ends)
            out.append(mixed((sums[stops] - sums[starts]) * _Powers.down[starts]))
    return [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in found]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    hashes = word_hashes(text)[0]
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    rolled = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = mixed(rolled * np.uint64(0xD6E8FEB86659FD93) + hashes[k : len(hashes) - width + 1 + k])
    rolled.sort()
    return rolled[np.concatenate(([True], rolled[1:] != rolled[:-1]))]
