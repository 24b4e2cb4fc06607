"""Vectorised words and hashes over Arrow batches of texts.

The helpers take a batch's UTF-8 bytes as one array and work on blocks of half a
megabyte, so memory does not depend on the batch size (only on the
longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}

#: The six ASCII characters that separate words.
SPACES = b" \t\n\x0b\x0c\r"


class Block(NamedTuple):
    """Consecutive texts of a batch: rows ``first`` and on, text ``i`` in ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of a block's words; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null is empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def blocks(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[Block]:
    """The texts of a column in blocks of about ``max_bytes``; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def words(block: Block, inside: np.ndarray) -> Words:
    """Runs of bytes marked by ``inside``, never across two texts."""
    n = len(block.data)
    left, right = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    left[1:], right[:n] = inside, inside
    left[block.offsets[:-1]] = False
    right[block.offsets[1:]] = False
    starts = np.flatnonzero(inside & ~left[:n])
    ends = np.flatnonzero(inside & ~right[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(max(n, 1 << 19), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for many spans, from one running polynomial sum."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), n + 1)[starts])


def window_hashes(word_hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they all lie in that word's text."""
    n = len(word_hashes)
    at = np.arange(n)
    fits = at + size <= np.repeat(first[1:], np.diff(first))
    return span_hashes(word_hashes, at, np.minimum(at + size, n)), fits
