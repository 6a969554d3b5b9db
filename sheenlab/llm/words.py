"""Hashed words of many texts at once, straight from an Arrow string column.

A text is a run of UTF-8 bytes.  Letters A-Z count as a-z, and a word is a
longest run of word bytes, so every byte from 0x80 on (any non-ASCII letter)
belongs to the word around it.  Words become 64-bit hashes: a polynomial in the
bytes, taken as a difference of running sums, so no word is ever made a Python
object.  Work goes through the bytes in slices of bounded size; a slice ends
between words, so only a single word longer than a slice makes one longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words end at ASCII white space only.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Words are letters and digits; every other ASCII byte ends them.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map), so that near values get unlike ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, SLICE_BYTES + 1), _powers(_INVERSE, SLICE_BYTES + 1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column, and where each text begins (with the end as last entry); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _slices(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes between words, in slices of SLICE_BYTES where words allow it."""
    start = 0
    while start < len(data):
        stop = min(start + SLICE_BYTES, len(data))
        if stop < len(data):
            gaps = np.flatnonzero(~word_bytes[data[start:stop]])
            text = int(bounds[np.searchsorted(bounds, stop, side="right") - 1])
            cut = max(start + int(gaps[-1]) + 1 if len(gaps) else start, text)
            if cut <= start:  # one word fills the slice: go on to its end
                step = stop
                while step < len(data) and not len(gaps := np.flatnonzero(~word_bytes[data[step : step + SLICE_BYTES]])):
                    step += SLICE_BYTES
                cut = step + int(gaps[0]) if step < len(data) else len(data)
                later = bounds[np.searchsorted(bounds, start, side="right")]
                cut = min(cut, int(later))
            stop = cut
        yield start, stop
        start = stop


def hashed_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the index of each text's first word (with the count of all words as last entry)."""
    hashes, starts = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
    for begin, end in _slices(data, bounds, word_bytes):
        part = data[begin:end]
        inside = word_bytes[part]
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        first = bounds[np.searchsorted(bounds, begin) : np.searchsorted(bounds, end)] - begin
        before[first] = False
        at = np.flatnonzero(inside & ~before)
        if not len(at):
            continue
        after = np.empty_like(inside)
        after[-1], after[:-1] = False, inside[1:]
        after[first[first > 0] - 1] = False
        to = np.flatnonzero(inside & ~after) + 1
        up, down = (_UP, _DOWN) if len(part) <= SLICE_BYTES else (_powers(_BASE, len(part) + 1), _powers(_INVERSE, len(part) + 1))
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=total[1:])
        hashes.append(mix((total[to] - total[at]) * down[at]))
        starts.append(at + begin)
    where = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(where, bounds)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, in order; fewer words than that give none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles as sorted hashes, one text after the other, and where each text's begin.

    A text with fewer words than ``size`` has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words, first = hashed_words(data, bounds, SPACED)
    count = np.diff(first)
    full = windows(words, size)
    made = np.maximum(count - size + 1, 0)
    made[(count > 0) & (count < size)] = 1
    ends = np.cumsum(made)
    values = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for i in np.flatnonzero(made):
        own = values[ends[i] - made[i] : ends[i]]
        if count[i] >= size:
            own[:] = full[first[i] : first[i] + made[i]]
            own.sort()
        else:
            own[:] = windows(words[first[i] : first[i + 1]], int(count[i])) ^ np.uint64(count[i])
    text = np.repeat(np.arange(len(count)), made)
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(count) + 1))
