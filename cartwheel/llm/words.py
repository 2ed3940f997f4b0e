"""Words of many texts at once, as NumPy arrays over Arrow string columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Those bytes never occur inside a UTF-8
multi-byte character, so scanning bytes finds whole words in any script.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LONG_WORD = 64  # bytes; patterns in longer words can cancel out in a sum of powers

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """Words of a run of texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    texts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of all stretches of a sequence from one pass of prefix sums.

    A stretch hashes to the sum of value times base to the power of its place
    in the stretch, modulo 2**64; the base is odd, so powers can be undone.
    """

    def __init__(self, base: int):
        self.base = base | 1
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = 1 << int(n - 1).bit_length()
            for name, base in (("powers", self.base), ("inverses", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def stretches(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for every pair of bounds."""
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        return (sums[end] - sums[start]) * self.inverses[start]


_LETTERS = Rolling(0x9E3779B97F4A7C15), Rolling(0xC2B2AE3D27D4EB4F)
_SHINGLES = Rolling(0xD6E8FEB86659FD93)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts add up to about ``limit`` bytes, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(texts):
        before = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield low, high
        low = high


def find_words(texts: pa.Array) -> Words:
    """Word bounds of a string column; a null has no words."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, dtype=np.uint8)[offsets[0] : offsets[-1]] if whole else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    word = ~_SPACE[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]  # texts follow each other without a gap
    opens[bounds] = word[bounds]
    closes[bounds - 1] = word[bounds - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def word_hashes(words: Words, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``which`` (0 or 1) chooses between two independent ones."""
    sums = _LETTERS[which].stretches(words.data.astype(np.uint64) + np.uint64(1), words.start, words.end)
    hashes = mix(sums + (words.end - words.start).astype(np.uint64))
    for i in np.flatnonzero(words.end - words.start > LONG_WORD):
        digest = hashlib.blake2b(words.data[words.start[i] : words.end[i]], digest_size=16).digest()
        hashes[i] = int.from_bytes(digest[which * 8 : which * 8 + 8], "little")
    return hashes


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``size`` words.

    A text of fewer words has one shingle, of all its words; a text without
    words has none.
    """
    hashes = word_hashes(words)
    counts = np.diff(words.first)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), per_text)
    start = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    end = np.minimum(start + size, words.first[text + 1])
    return text, mix(_SHINGLES.stretches(hashes, start, end))
