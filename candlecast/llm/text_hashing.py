"""64-bit hashes of words and word shingles, computed over whole Arrow batches with numpy.

A word's hash is a polynomial of its bytes modulo 2**64, read from one running
sum over the batch, so no Python object is made per word.  ASCII letters are
lower-cased; words are runs of bytes other than space and the controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
PLACES = np.random.default_rng(11).integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CODES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)
CASED_CODES = CODES.copy()  # tell capitals from small letters
CODES[65:91] = CODES[97:123]
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


# Bytes that end a word where punctuation is ignored: all of ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


TABLES = {"up": powers(BASE, SLICE_BYTES), "down": powers(INVERSE, SLICE_BYTES)}


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of rows of about ``SLICE_BYTES``: first row, UTF-8 bytes, row offsets.

    A longer text forms a run of its own; null texts have no bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE,
                codes: np.ndarray = CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, each row's first word position (with the end), and the words' byte starts."""
    word = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(apart[data], out=word[:-1])
    begins, ends = word[:-1].copy(), word[:-1].copy()
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    joined_before = word[:-2] if len(data) else word[:0]
    begins[1:] &= ~joined_before
    begins[cut] = word[cut]
    ends &= ~word[1:]
    ends[cut - 1] = word[cut - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = TABLES["up"], TABLES["down"]
    if len(data) > len(up):
        up, down = powers(BASE, len(data)), powers(INVERSE, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[stops + 1] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets), starts


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words is one shingle; a text without words has none.
    """
    for _, data, offsets in text_slices(texts):
        words, rows, _ = word_hashes(data, offsets)
        joined = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            joined += words[k:k + len(joined)] * PLACES[k]
        joined = mix(joined)
        for first, last in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if last - first >= width:
                yield np.unique(joined[first:last - width + 1])
            else:
                short = words[first:last] * PLACES[4:4 + last - first]
                yield mix(short.sum(dtype=np.uint64, keepdims=True)) if last > first else words[:0]
