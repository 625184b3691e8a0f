"""Word hashes of many texts at once, computed on Arrow string buffers with numpy.

A text's words are runs of bytes that are not separators; A-Z count as a-z.  No Python string
is made per word, so a task hashes tens of megabytes a second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space and the control characters tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: White space and ASCII punctuation; bytes of non-ASCII characters belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of text handled at once; a longer single text is still taken whole.
SLICE_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    folded = np.arange(256)
    folded[65:91] += 32
    return mix((folded.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))


_CODES = _byte_codes()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of _STEP and of its inverse modulo 2^64, for at least n positions."""
    size = max(SLICE_BYTES, 1 << int(n - 1).bit_length())
    if size not in _powers:
        made = []
        for base in (_STEP, _INVERSE):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            made.append(np.multiply.accumulate(t))
        if size > SLICE_BYTES:
            return made[0], made[1]
        _powers[size] = (made[0], made[1])
    return _powers[size]


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts laid end to end, and the number of each word's text.

    data: UTF-8 bytes; offsets: where each text begins, and the end of the last.
    """
    lo = int(offsets[0])
    data = data[lo:int(offsets[-1])]
    at = offsets.astype(np.int64) - lo
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[at[:-1]] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    starts = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    stops = np.flatnonzero(ends) + 1
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=sums[1:])
    words = mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))
    return words, np.searchsorted(at, starts, side="right") - 1


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of rows of about SLICE_BYTES: (first row, end row, bytes, offsets)."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offs, data = texts.buffers()
    offsets = np.frombuffer(offs, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, int(offsets[i]) + SLICE_BYTES, side="right")) - 1)
        yield i, j, raw, offsets[i:j + 1]
        i = j


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` consecutive words (len(words) - width + 1 of them)."""
    n = len(words) - width + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(width):
        total = total * np.uint64(_STEP) + (words[k:k + n] ^ np.uint64(k + 1))
    return mix(total)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of `width` words of every text: (first row, sorted hashes, bounds by row).

    A text with fewer words has its whole word sequence as its one shingle, a text without words none.
    """
    for i, j, raw, offsets in text_slices(texts):
        words, row = hash_words(raw, offsets, WHITE_SPACE)
        counts = np.bincount(row, minlength=j - i)
        ends = np.cumsum(counts)
        if len(words) >= width:
            runs = combine(words, width)
            whole = row[:len(runs)] == row[width - 1:]
            runs, owner = runs[whole], row[:len(whole)][whole]
        else:
            runs, owner = np.empty(0, np.uint64), np.empty(0, np.int64)
        few = np.flatnonzero((counts > 0) & (counts < width))
        if len(few):
            short = np.array([combine(words[ends[r] - counts[r]:ends[r]], int(counts[r]))[0] + np.uint64(counts[r])
                              for r in few], np.uint64)
            at = np.searchsorted(owner, few)
            runs, owner = np.insert(runs, at, short), np.insert(owner, at, few)
        bounds = np.searchsorted(owner, np.arange(j - i + 1))
        for r in range(j - i):
            runs[bounds[r]:bounds[r + 1]].sort()
        fresh = np.ones(len(runs), bool)
        fresh[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
        yield i, runs[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
