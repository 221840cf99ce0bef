"""Words of many texts at once, as 64-bit hashes.

A word is a run of characters other than space and the control characters
tab to carriage return.  All of these are single bytes in UTF-8, so texts are
cut on their encoded bytes, straight from the Arrow buffer, without making a
Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed in one pass; bounds the working memory, not the text length.
BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """``_ODD`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, _ODD, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offsets that part them
    (one more than texts).  A null text has no bytes."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z; other letters stay."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and the offsets that part them by text."""
    hashes, counts = [], np.zeros(len(offsets), dtype=np.int64)
    start, end = 0, len(data)
    while start < end:
        stop = min(end, start + BLOCK_BYTES)
        while stop < end:  # end the block at a space or between two texts
            spaces = np.flatnonzero(is_space(data[stop: stop + BLOCK_BYTES]))
            cut = offsets[np.searchsorted(offsets, stop)]
            stop = min(int(cut), stop + (int(spaces[0]) if len(spaces) else BLOCK_BYTES), end)
            if len(spaces) or stop == cut:
                break
        part = data[start: stop]
        solid = ~is_space(part)
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        inner = offsets[np.searchsorted(offsets, start): np.searchsorted(offsets, stop)] - start
        first[inner] = solid[inner]
        where = np.flatnonzero(first)
        if len(where):
            begins = np.flatnonzero(first[solid])
            lengths = np.diff(begins, append=int(solid.sum()))
            place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
            values = (part[solid].astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place]
            hashes.append(_mix(np.add.reduceat(values, begins)))
            counts += np.searchsorted(where + start, offsets)
        start = stop
    joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return joined, counts


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words of one text; of the whole text if it
    has fewer words; nothing if it has none."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k, factor in enumerate(powers(width + 1)[1:]):
        total += words[k: len(words) - width + 1 + k] * factor
    return _mix(total + np.uint64(width))


def texts_by_size(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``limit`` bytes of text, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
