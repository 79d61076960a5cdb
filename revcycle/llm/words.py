"""Vectorised word, line and shingle hashing of Arrow text columns.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D, which is the same as the pattern ``[^\\x20\\x09-\\x0D]+`` on the text because
UTF-8 never uses those bytes inside a character. Words, lines and shingles are
represented by 64-bit hashes computed for a whole batch at once, so no Python
code runs per word. Equal words have equal hashes; two different ones among
``n`` collide with a chance of about ``n**2 / 2**65``.
"""

from __future__ import annotations

import ctypes
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

MAX_SLICE_BYTES = 1 << 20
WHITE_BYTES = [9, 10, 11, 12, 13, 32]

_random = np.random.default_rng(20240607)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES_LOWER = _BYTE_CODES.copy()
_BYTE_CODES_LOWER[65:91] = _BYTE_CODES[97:123]
_POSITION_BASE = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.zeros(256, bool)
_WHITE[WHITE_BYTES] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(string.punctuation.encode())] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``MAX_SLICE_BYTES`` of text (or one longer row), to bound memory."""
    # lengths alone, as filling the nulls of the whole column would copy its text
    offsets = np.append(0, np.cumsum(pa.compute.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64))
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + MAX_SLICE_BYTES, side="right")) - 1
        high = min(max(high, low + 1), len(column))
        yield low, high
        low = high


def release_memory() -> None:
    """Give the memory that this Python process has freed back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def sliced(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts whose column number ``text`` has at most ``MAX_SLICE_BYTES`` (or one longer row).

    Made for whole tasks: after the last part, freed memory goes back to the system.
    """
    for batch in batches:
        for low, high in slices(batch.column(text)):
            yield batch.slice(low, high - low)
    release_memory()


def run_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next one; bytes of code 0 do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _POSITION_BASE))
    return mix(np.add.reduceat(codes[data[starts[0]:]] * powers[place], starts - starts[0]))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where words begin; a word never crosses two rows."""
    dark = ~_WHITE[data]
    first = np.ones(len(data) + 1, bool)
    first[1:-1] = ~dark[:-1]
    first[offsets] = True
    return np.flatnonzero(dark & first[:-1])


def without_marks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The bytes with blanks for ASCII punctuation before and after words; words of nothing else stay."""
    if not len(starts):
        return data
    following = np.append(starts[1:], len(data))
    core = np.append(0, np.cumsum(~(_WHITE | _MARKS)[data]))
    at = starts[0] + np.flatnonzero(_MARKS[data[starts[0]:]])
    word = np.searchsorted(starts, at, side="right") - 1
    before, after = core[at] - core[starts[word]], core[following[word]] - core[at]
    data = data.copy()
    data[at[(before == 0) != (after == 0)]] = 32
    return data


def hash_words(column: pa.Array, lower: bool = True, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows in order, and per row where its words begin (one more entry at the end).

    ``lower`` treats A-Z as a-z; ``bare`` leaves out the marks around words.
    """
    data, offsets = text_bytes(column)
    starts = word_starts(data, offsets)
    if bare:
        data = without_marks(data, starts)
        starts = word_starts(data, offsets)
    codes = np.where(_WHITE, np.uint64(0), _BYTE_CODES_LOWER if lower else _BYTE_CODES)
    return run_hashes(data, starts, codes), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; a shorter sequence gives one hash of all of it."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        total = mix(total + words[k:len(words) - width + 1 + k])
    return total


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row, its distinct ``width``-word shingles as sorted hashes; empty without words."""
    for low, high in slices(column):
        words, bounds = hash_words(column[low:high])
        shingles = window_hashes(words, width) if len(words) >= width else words
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - begin >= width:
                yield distinct(shingles[begin:end - width + 1])
            else:
                yield window_hashes(words[begin:end], width)
