"""Word and shingle hashes of Arrow text columns, computed with numpy over raw UTF-8 bytes.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters compare in lower
case. Texts are hashed a few megabytes at a time, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def _word_bytes() -> np.ndarray:
    """For each byte 0 if it separates words, else the byte in lower case."""
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low:high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


WORD_BYTES = _word_bytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and row offsets into them; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def row_slices(batch: pa.RecordBatch, text: str, limit: int = 4 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(group, prepend=-1)) if len(group) else []
    for start, end in zip(edges, [*edges[1:], len(group)]):
        yield batch.slice(start, end - start)


def _next_gap(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word is cut: a separator or the end of a text."""
    end = int(offsets[np.searchsorted(offsets, at)])
    while at < end:
        gaps = np.flatnonzero(WORD_BYTES[data[at:min(end, at + CHUNK_BYTES)]] == 0)
        if len(gaps):
            return at + int(gaps[0])
        at += CHUNK_BYTES
    return end


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and the number of words of each row."""
    data, offsets = text_bytes(column)
    counts = np.zeros(len(column), np.int64)
    hashes, low = [], 0
    while low < len(data):
        high = _next_gap(data, offsets, min(low + CHUNK_BYTES, len(data)))
        letters = WORD_BYTES[data[low:high]]
        inside = letters != 0
        first_row, last_row = np.searchsorted(offsets, [low, high], side="right") - 1
        rows = np.arange(first_row, min(last_row, len(counts) - 1) + 1)
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        begun = offsets[rows][(offsets[rows] >= low) & (offsets[rows] < high)] - low
        opens[begun] = inside[begun]
        letters = letters[inside].astype(np.uint64)
        first = np.flatnonzero(opens[inside])
        if len(first):
            lengths = np.diff(first, append=len(letters))
            place = np.arange(len(letters)) - np.repeat(first, lengths)
            values = letters * powers(_BASE, int(lengths.max()))[place]
            hashes.append(mix(np.add.reduceat(values, first)))
            bounds = np.searchsorted(np.flatnonzero(opens), np.append(offsets[rows], offsets[rows[-1] + 1]) - low)
            counts[rows] += np.diff(bounds)
        low = high
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``size`` consecutive words at each position, and where it is valid.

    A position is valid when its shingle lies within one text. Both arrays are as long as ``words``.
    """
    value, row = np.zeros(len(words), np.uint64), np.repeat(np.arange(len(counts)), counts)
    whole = max(len(words) - size + 1, 0)
    if whole:
        # Sums over 1, 2, ... words grow by doubling, along the binary digits of ``size``.
        weights, sums, span = powers(_SHINGLE_BASE, size), words, 1
        for digit in f"{size:b}"[1:]:
            sums, span = sums[:-span] + sums[span:] * weights[span], 2 * span
            if digit == "1":
                sums, span = words[:len(sums) - 1] + sums[1:] * weights[1], span + 1
        value[:whole] = sums
    valid = np.zeros(len(words), bool)
    valid[:whole] = row[:whole] == row[size - 1:size - 1 + whole]
    return mix(value + np.uint64(size)), valid


def sequence_hashes(words: np.ndarray, counts: np.ndarray, base: int = 0xA24BAED4963EE407) -> np.ndarray:
    """One hash per row over its whole word sequence; rows without words get 0."""
    out = np.zeros(len(counts), np.uint64)
    full = counts > 0
    if full.any():
        first = (np.cumsum(counts) - counts)[full]
        place = np.arange(len(words)) - np.repeat(first, counts[full])
        out[full] = mix(np.add.reduceat(words * powers(np.uint64(base), int(counts.max()))[place], first))
    return out


def word_shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingle, row) of each text's shingles, in row order; a shorter text is one shingle of all its words."""
    value, valid = shingle_hashes(words, counts, size)
    rows = np.repeat(np.arange(len(counts)), counts)[valid]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return value[valid], rows
    value = np.concatenate([value[valid], sequence_hashes(words, counts)[short]])
    rows = np.concatenate([rows, short])
    order = np.argsort(rows, kind="stable")
    return value[order], rows[order]
