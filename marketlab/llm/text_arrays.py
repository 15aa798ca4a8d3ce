"""Whole Arrow columns of text as NumPy arrays: words, word hashes and shingle sets.

Words are cut and hashed for many texts at once; no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: Every ASCII character that is neither letter nor digit; bytes of other characters belong to words.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
#: Bytes of text whose shingles are hashed together: every byte takes about 50 meanwhile.
SHINGLED_BYTES = 1 << 17
_LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], "u1")
_STEP = np.uint64(0x9E3779B97F4A7C17)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finishing steps of a common 64-bit hash)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype="u8") * np.uint64(0x9E3779B97F4A7C15))


def texts(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices ``(first row, bytes, offsets)`` of a string column, each of whole texts.

    A slice holds ``max_bytes`` at most, or one text.  Null counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, "i8")[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, "i8")
    data = np.frombuffer(data, "u1") if data is not None else np.zeros(0, "u1")
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE):
    """Word hashes, their first bytes and ends, and for each text where its words begin (n + 1 values).

    The letters A to Z count as lower case.
    """
    n = len(data)
    inner = ~separators[data]
    if not inner.any():
        none = np.zeros(0, "i8")
        return np.zeros(0, "u8"), none, none, np.zeros(len(offsets), "i8")
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~inner[:-1]
    after[:-1] |= ~inner[1:]
    starts, ends = np.flatnonzero(inner & before), np.flatnonzero(inner & after) + 1
    lengths = np.diff(np.append(starts, n))
    place = np.arange(starts[0], n) - np.repeat(starts, lengths)
    powers = np.concatenate([np.ones(1, "u8"), np.multiply.accumulate(np.full(int(lengths.max()), _STEP))])
    values = np.where(inner, _BYTE[_LOWER[data]], np.uint64(0))[starts[0]:] * powers[place]
    hashes = mix(np.add.reduceat(values, starts - starts[0]) + (ends - starts).astype("u8"))
    return hashes, starts, ends, np.searchsorted(starts, offsets, "left")


def shingle_sets(column: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``n_words`` words.

    A text of fewer words has one hash for all of them; one without words has none.
    """
    for _, data, offsets in texts(column, SHINGLED_BYTES):
        hashes, _, _, first = words(data, offsets)
        runs = hashes
        for k in range(1, n_words):
            runs = mix(runs[:-1] * np.uint64(3) + hashes[k:]) if len(runs) > 1 else runs[:0]
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= n_words:
                yield np.unique(runs[a:b - n_words + 1])
            elif b > a:
                whole = hashes[a:a + 1]
                for k in range(a + 1, b):
                    whole = mix(whole * np.uint64(3) + hashes[k:k + 1])
                yield mix(whole + np.uint64(b - a))
            else:
                yield hashes[:0]


def list_array(parts: list[np.ndarray]) -> pa.Array:
    """An Arrow column of 64-bit whole-number lists."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype("i4")
    values = np.concatenate(parts) if parts else np.zeros(0, "u8")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view("i8")))
