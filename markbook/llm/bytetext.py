"""Words, lines and hashes of UTF-8 text held in Arrow columns.

Tasks read the Arrow buffers as NumPy arrays, so a text never becomes a Python
string. A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
# Pieces hashed at a time, which bounds the memory for them.
STRIP = 1 << 17

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xBF58476D1CE4E5B9)
# Keeps the first n bytes of eight little-endian ones.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class Block(NamedTuple):
    """Whole texts of consecutive rows: row i holds data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Spans(NamedTuple):
    """Pieces of a block's texts: their row, first byte, byte length and hash."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _ODD2
    x = (x ^ (x >> np.uint64(27))) * _ODD
    return x ^ (x >> np.uint64(31))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about `size` bytes; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ofs, data = column.buffers()
    offsets = np.frombuffer(ofs, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first:last + 1]
        yield Block(first, data[own[0]:own[-1]], own - own[0])
        first = last


def spans(block: Block, separator: np.ndarray, lower: bool = False) -> Spans:
    """Runs of bytes that are no separators, hashed by content; `lower` folds A-Z."""
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Spans(none, none, none, none.astype(np.uint64))
    inside = ~separator[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~inside[:-1]
    edge[offsets] = True
    start = np.flatnonzero(inside & edge[:-1])
    edge[:-2] = ~inside[1:]
    edge[-2] = True
    ends = offsets[offsets > 0] - 1
    edge[ends] = True
    length = np.flatnonzero(inside & edge[:-1]) + 1 - start
    row = np.searchsorted(offsets, start, side="right") - 1
    return Spans(row, start, length, hash_spans(LOWER[data] if lower else data, start, length))


def hash_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:start + length], read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.empty(len(start), np.uint64)
    for i in range(0, len(start), STRIP):
        out[i:i + STRIP] = _hash_strip(padded, start[i:i + STRIP], length[i:i + STRIP])
    return out


def _hash_strip(padded: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    eight = np.arange(8)
    out = mix(length.astype(np.uint64) + _ODD)
    todo, done = np.arange(len(start)), 0
    while len(todo):
        at = (start if done == 0 else start[todo]) + done
        left = (length if done == 0 else length[todo]) - done
        part = padded[at[:, None] + eight].view("<u8").ravel() & _KEEP[np.minimum(left, 8)]
        out[todo] = mix((out[todo] ^ part) * _ODD + np.uint64(1))
        done += 8
        todo = todo[left > 8]
    return out


def runs(row: np.ndarray, rows: int) -> np.ndarray:
    """Where each row's pieces begin in arrays sorted by row; one more entry ends them."""
    return np.searchsorted(row, np.arange(rows + 1))


def windows(hashes: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `width` consecutive pieces of one row, and the index of each window's first."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(row[:n] == row[width - 1:])
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * _ODD + hashes[i:i + n]
    return mix(total[first]), first


def repeated(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per piece: whether its hash occurs twice or more in its row, and whether it came before."""
    key = mix(hashes + mix(row.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later
