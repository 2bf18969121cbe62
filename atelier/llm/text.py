"""Words and shingles of UTF-8 texts as 64-bit hashes, computed on whole arrays.

Tasks see texts as Arrow columns.  A word is a run of bytes other than the six ASCII
white-space characters; its hash is a polynomial over per-byte random values, taken
from one pass over the text, so no Python object is made per word.  Texts longer than
a block are hashed block by block, cut at white space, so memory beyond the text itself
grows with the number of words only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _letter_values(skip: bytes = b"") -> np.ndarray:
    """A random value per byte, equal for A-Z and a-z, and 0 for white space and skipped bytes."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    values[np.frombuffer(WHITE_SPACE + skip, np.uint8)] = 0
    return values


EXACT_WORDS = _letter_values()
WORDS_WITHOUT_PUNCTUATION = _letter_values(PUNCTUATION)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 4096), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 2 * BLOCK_BYTES:
            _powers[base] = table
    return table[:size]


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """The first powers of the hashes' base, or of its inverse, modulo 2^64."""
    return _power_table(_BASE_INVERSE if inverse else _BASE, size)


def _next_space(data: np.ndarray, start: int) -> int:
    """Position of the first white space at or after ``start``, or the end."""
    while start < len(data):
        found = _IS_SPACE[data[start : start + 65536]]
        if found.any():
            return start + int(found.argmax())
        start += 65536
    return len(data)


def _hash_block(data: np.ndarray, letters: np.ndarray) -> np.ndarray:
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.add.reduceat(letters[data] * _power_table(_BASE, len(data)), starts)
    return mix(sums * _power_table(_BASE_INVERSE, len(data))[starts])


def word_hashes(data: np.ndarray, letters: np.ndarray = EXACT_WORDS) -> np.ndarray:
    """The hash of each word of a text, in order; ASCII case is ignored."""
    if len(data) <= BLOCK_BYTES:
        return _hash_block(data, letters)
    parts, start = [], 0
    while start < len(data):
        stop = _next_space(data, min(start + BLOCK_BYTES, len(data)))
        parts.append(_hash_block(data[start:stop], letters))
        start = stop
    return np.concatenate(parts)


def shingle_sequence(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, in order.

    A text with fewer words is one shingle as a whole, and one without words has none.
    """
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    count = len(words) - size + 1
    total = words[:count].copy()
    for k in range(1, size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[k : k + count]
    return mix(total + np.uint64(size))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return np.unique(shingle_sequence(words, size))


def lower_case(data: np.ndarray) -> np.ndarray:
    """The text in lower case, other letters than A-Z included."""
    if not len(data) or data.max() < 128:
        return data
    return np.frombuffer(data.tobytes().decode("utf-8", "replace").lower().encode(), np.uint8)


def byte_views(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copying; none for a null."""
    column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield data[start:stop]
