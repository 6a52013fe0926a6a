"""Whole Arrow batches of texts as NumPy byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINE_BREAK = 10


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and the ``rows + 1`` offsets that part them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    edges = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def byte_trigrams(data: np.ndarray, edges: np.ndarray, classes: np.ndarray, width: int,
                  chunk: int = 2_000_000) -> Iterator[tuple[int, np.ndarray]]:
    """Each byte with the two bytes before it in its row, as ``(first position, codes)`` of bounded chunks.

    ``classes`` maps a byte to a number below ``width``; a code is three such
    numbers in base ``width``. Every row begins as if after two line breaks.
    """
    starts = edges[:-1][np.diff(edges) > 0]
    seconds = starts[np.diff(np.append(starts, len(data))) > 1] + 1
    symbols = classes[data]
    last = np.empty_like(symbols)
    last[1:] = symbols[:-1]
    last[starts] = classes[LINE_BREAK]
    earlier = np.empty_like(symbols)
    earlier[2:] = symbols[:-2]
    earlier[starts] = earlier[seconds] = classes[LINE_BREAK]
    for at in range(0, len(data), chunk):
        part = slice(at, at + chunk)
        codes = earlier[part].astype(np.int32)
        codes *= width
        codes += last[part]
        codes *= width
        codes += symbols[part]
        yield at, codes


def sums_by_row(values: np.ndarray, at: int, edges: np.ndarray, totals: np.ndarray) -> None:
    """Add ``values``, which belong to the bytes from position ``at`` on, to the totals of their rows."""
    first = np.searchsorted(edges, at, side="right") - 1
    last = np.searchsorted(edges, at + len(values), side="left")
    rows = np.arange(first, last)
    rows = rows[edges[rows + 1] > edges[rows]]
    if len(rows):
        totals[rows] += np.add.reduceat(values, np.maximum(edges[rows] - at, 0), dtype=np.float64)
