"""Vectorised word and word-window hashes over Arrow text batches.

A word is a run of characters other than space and ``\\t\\n\\v\\f\\r``. Words are hashed with a
multilinear hash (one fixed random coefficient per byte position), so equal words always get equal
64-bit hashes and different ones collide with probability below 2**-56. A batch is worked through in
slices of about a megabyte, which bounds memory however long its texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20
WINDOW = 5

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACE)] = False
_EXACT = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


_coefficients = mix(np.arange(256, dtype=np.uint64)) | np.uint64(1)


def _coefficient(longest: int) -> np.ndarray:
    global _coefficients
    if longest > len(_coefficients):
        _coefficients = mix(np.arange(2 * longest, dtype=np.uint64)) | np.uint64(1)
    return _coefficients


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for consecutive rows of a text column.

    A null text counts as empty. One very long text makes a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and the offsets of each row's words among them."""
    inside = _IS_WORD[data]
    if not inside.any():
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = offsets[1:-1]
    bounds = bounds[bounds < len(data)]
    begins[bounds] = inside[bounds]
    starts = np.flatnonzero(begins)
    rows = np.searchsorted(starts, offsets)
    letters = data[inside]
    at = np.flatnonzero(begins[inside])
    lengths = np.diff(at, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    values = (_FOLDED if fold_case else _EXACT)[letters] * _coefficient(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, at) + lengths.astype(np.uint64)), rows


def window_hashes(words: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    coefficient = mix(np.arange(1000, 1000 + width, dtype=np.uint64)) | np.uint64(1)
    total = words[:n] * coefficient[0]
    for k in range(1, width):
        total = total + words[k : k + n] * coefficient[k]
    return mix(total)


def shingle_sets(column: pa.Array, width: int = WINDOW) -> Iterator[np.ndarray]:
    """Each text's distinct word windows as sorted int64 hashes, letters A-Z in lower case.

    A text with fewer words than ``width`` has its whole word sequence as its only member; a text
    without words has none.
    """
    for _, data, offsets in text_slices(column):
        words, rows = word_hashes(data, offsets)
        windows = window_hashes(words, width).view(np.int64)
        for begin, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            if end - begin >= width:
                found = np.sort(windows[begin : end - width + 1])
                keep = np.empty(len(found), dtype=bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif end > begin:
                yield window_hashes(np.append(words[begin:end], np.uint64(end - begin)), end - begin + 1).view(np.int64)
            else:
                yield np.empty(0, dtype=np.int64)
