"""Vectorised word hashing shared by the operators that compare texts word by word.

A word is a run of characters other than space and the control characters
9 to 13. Words are hashed straight from the UTF-8 bytes of an Arrow column, a
few hundred kilobytes at a time, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
BYTE_CODES = np.random.PCG64(20_240_229).random_raw(256)
STEP = 0x9E3779B97F4A7C1B
STEP_INVERSE = pow(STEP, -1, 1 << 64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Block:
    """The words of some consecutive rows.

    Row ``r`` of the block has bytes ``data[bounds[r]:bounds[r + 1]]`` and words
    ``offsets[r]`` to ``offsets[r + 1]``; word ``i`` has bytes
    ``data[starts[i]:ends[i]]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of STEP and of its inverse, extended to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = np.cumprod(np.full(n, STEP, np.uint64))
            self.down = np.cumprod(np.full(n, STEP_INVERSE, np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def byte_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the row bounds in them; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def word_blocks(texts: pa.Array, byte_map: np.ndarray | None = None) -> Iterator[Block]:
    """Blocks of whole rows, in order, covering every row once.

    ``byte_map`` replaces each byte before words are told apart, for instance to
    ignore case or to let signs end a word.
    """
    if not len(texts):
        return
    data, bounds = byte_rows(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        rows = bounds[first : last + 1]
        part = data[rows[0] : rows[-1]]
        yield _block(part if byte_map is None else byte_map[part], rows - rows[0])
        first = last


def _block(data: np.ndarray, bounds: np.ndarray) -> Block:
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    padded = np.ones(n + 2, bool)
    padded[1:-1] = IS_SPACE[data]
    inside = ~padded[1:-1]
    starts = np.flatnonzero(inside & (padded[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (padded[2:] | edge[1:])) + 1
    up, down = _POWERS.upto(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:n], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    hashes = mix(hashes + (ends - starts).astype(np.uint64))
    return Block(data, bounds, np.searchsorted(starts, bounds), starts, ends, hashes)


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, rows ignored."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for j in range(size):
        total = total * np.uint64(STEP) + hashes[j : j + count]
    return mix(total)


def window_starts(block: Block, size: int) -> np.ndarray:
    """First words of the runs of ``size`` words that lie within one row."""
    row_end = np.repeat(block.offsets[1:], np.diff(block.offsets))
    return np.flatnonzero(np.arange(len(row_end)) + size <= row_end)


def window_hashes(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one row, and its first word's index."""
    starts = window_starts(block, size)
    return rolling(block.hashes, size)[starts], starts


def by_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes made different for each row, to compare all rows of a block at once."""
    return hashes + rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Mask of the words that lie in a window of ``size`` words at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:-1]) > 0


def counts_by_row(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each row, as (row lengths, hashes, how often each occurs in its row)."""
    order = np.argsort(hashes)
    # Numbers of 16 bits, enough for most blocks, sort in linear time.
    order = order[np.argsort(rows[order].astype(np.min_scalar_type(n_rows)), kind="stable")]
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return np.bincount(rows[first], minlength=n_rows), hashes[first], np.diff(np.append(first, len(rows)))


def distinct_by_row(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each row, as (row lengths, hashes)."""
    return counts_by_row(rows, hashes, n_rows)[:2]


def hash_lists(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """Arrow lists of 64-bit hashes from (row lengths, hashes) of consecutive blocks."""
    lengths = np.concatenate([np.zeros(1, np.int64), *(n for n, _ in parts)])
    values = np.concatenate([np.empty(0, np.uint64), *(v for _, v in parts)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(values.view(np.int64)))


def row_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row bounds and contents of a column of lists of 64-bit hashes; NULL is empty."""
    lengths = np.asarray(column.value_lengths().fill_null(0)).astype(np.int64)
    return np.concatenate([[0], np.cumsum(lengths)]), np.asarray(column.flatten()).view(np.uint64)
