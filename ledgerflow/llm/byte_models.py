"""Counts of byte trigrams by group, and frozen models that give each byte a code length.

A model gives the bits of every byte after every two bytes before it. Only the
pairs that a group has seen have a row of their own; after all others, the bits
depend on the last byte alone. Bytes that no group has seen share one class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.textbatches import byte_trigrams, sums_by_row, text_buffers

EVERY_BYTE = np.arange(256, dtype=np.uint8)


def count_trigrams(texts: DataFrame) -> DataFrame:
    """``(group_key, gram, n)`` over whole texts of ``texts(group_key, text)``; a gram is three bytes in base 256."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).dictionary_encode()
            data, edges = text_buffers(batch.column(1))
            group = np.repeat(keys.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(edges))
            for at, codes in byte_trigrams(data, edges, EVERY_BYTE, 256):
                grams, n = np.unique((group[at:at + len(codes)] << 24) | codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [keys.dictionary.take(pa.array(grams >> 24)), pa.array((grams & 0xFFFFFF).astype(np.int32)),
                     pa.array(n.astype(np.int64))], ["group_key", "gram", "n"])

    return (texts.mapInArrow(count, "group_key string, gram int, n long")
            .groupBy("group_key", "gram").agg(F.sum("n").alias("n")))


@dataclass
class ByteModels:
    """Code lengths of bytes: ``bits[row_of[g, pair]]`` holds them for each pair of bytes before, under the model of ``groups[g]``."""

    groups: list[str]
    classes: np.ndarray
    row_of: np.ndarray
    bits: np.ndarray

    @property
    def width(self) -> int:
        return int(self.classes.max()) + 1

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text under each group's model, as ``(rows, groups)``, and the bytes of each text."""
        data, edges = text_buffers(texts)
        totals = np.zeros((len(self.groups), len(edges) - 1))
        for at, codes in byte_trigrams(data, edges, self.classes, self.width):
            pairs, last = np.divmod(codes, self.width)
            for row, row_of in zip(totals, self.row_of):
                sums_by_row(self.bits[row_of[pairs], last], at, edges, row)
        return totals.T, np.diff(edges)


def fit_models(counts: DataFrame, bits_of: Callable[[np.ndarray, int], np.ndarray]) -> ByteModels:
    """Freeze one model a group from its trigram counts.

    The counts are aggregated, at most 256**3 a group and in practice a few
    thousand rows of bytes. ``bits_of(counts, unseen)`` turns a group's dense
    counts into bits, where ``unseen`` bytes share the last class.
    """
    rows = counts.toArrow()
    grams = rows.column("gram").to_numpy().astype(np.int64)
    n = rows.column("n").to_numpy()
    keys = rows.column("group_key").to_pylist()
    groups = sorted(set(keys))
    seen = np.unique(np.append(grams & 0xFF, 10))
    width = len(seen) + 1
    classes = np.full(256, width - 1, np.int16)
    classes[seen] = np.arange(len(seen))
    codes = (classes[grams >> 16].astype(np.int64) * width + classes[(grams >> 8) & 0xFF]) * width + classes[grams & 0xFF]
    place = {g: i for i, g in enumerate(groups)}
    group = np.fromiter((place[k] for k in keys), np.int64, len(keys))
    row_of = np.empty((len(groups), width ** 2), np.int32)
    tables, size = [np.empty((0, width), np.float32)], 0
    for g in range(len(groups)):
        dense = np.bincount(codes[group == g], n[group == g], width ** 3).reshape(width, width, width)
        bits = bits_of(dense, 256 - len(seen)).astype(np.float32)
        known = dense.sum(-1).ravel() > 0
        # No group has seen the last class, so the pairs that begin with it stand for all unseen ones.
        tables += [bits[-1], bits.reshape(-1, width)[known]]
        row_of[g] = size + np.where(known, width + np.cumsum(known) - 1, np.arange(width ** 2) % width)
        size += width + int(known.sum())
    return ByteModels(groups, classes, row_of, np.concatenate(tables))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
