"""Word shingles of whole texts, hashed in bulk.

Words are the runs of bytes between ASCII white space, with A-Z lower-cased. A text's set holds the
distinct hashes of its runs of `width` words. A shorter text gives one hash for its whole word
sequence, and a text without words, or a null text, gives the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, so that memory stays bounded.
SLICE_BYTES = 1 << 18

_SEED = np.random.default_rng(7)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _byte_values() -> np.ndarray:
    values = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's start (with the end at last)."""
    texts = texts.cast(pa.large_binary()) if texts.null_count == 0 else texts.fill_null("").cast(pa.large_binary())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `most` bytes each; a longer text stands alone."""
    _, starts = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        yield first, min(last, len(texts))
        first = last


def word_hashes(raw: np.ndarray, starts: np.ndarray, apart: np.ndarray = _SPACE, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word, and the number of the first word of each text (with the end at last).

    `apart` marks the bytes between words; with `first_bytes`, a hash covers only so much of a word.
    """
    space = apart[raw]
    begins = ~space
    begins[1:] &= space[:-1]
    inner = starts[:-1][starts[:-1] < len(raw)]
    begins[inner] = ~space[inner]
    first = np.flatnonzero(begins)
    ends = ~space
    ends[:-1] &= space[1:]
    last = inner[inner > 0] - 1
    ends[last] = ~space[last]
    end = np.flatnonzero(ends) + 1
    starts = np.searchsorted(first, starts)
    if first_bytes is not None:
        end = np.minimum(end, first + first_bytes)
    # The hash of a word is the sum of value(byte) * base^place, shifted to start at place 0.
    base = np.uint64(0xD6E8FEB86659FD93)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * _powers(base, max(1, len(raw)))[: len(raw)], out=total[1:])
    back = _powers(inverse, max(1, len(raw)))
    hashes = mix((total[end] - total[first]) * back[first] + (end - first).astype(np.uint64) * _ODD)
    return hashes, starts


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, last in slices(texts):
        raw, starts = text_bytes(texts.slice(first, last - first))
        words, at = word_hashes(raw, starts)
        n = max(0, len(words) - width + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(width):
            runs = runs * _ODD + words[k : k + n]
        runs = mix(runs)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= width:
                x = np.sort(runs[a : b - width + 1])
                yield x[np.concatenate(([True], x[1:] != x[:-1]))]
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    whole = mix(whole * _ODD + words[k : k + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
