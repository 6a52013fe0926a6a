"""Removal of passages of 20 words that occur earlier in the corpus, by recompression.

A text is rewritten in rounds: first every run of one symbol gets a name of its
own, then every pair of a left and a right symbol does; whether a symbol is left
or right is a bit of its name. Names depend on nothing but the words inside, so
equal passages are rewritten alike wherever they stand, except at their edges,
which the words outside may change. For each window of 20 words, the longest
symbol that the window itself settles is its anchor, named by the words that settle it, and windows that follow one
another under one anchor form a segment. Only segments whose anchor occurs
again are looked at further: those that are equal as a whole repeat the first of
them, and the windows of the others are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from ledgerflow.llm.work import written

WINDOW = 20
ROUNDS = 2
# Symbols of three words or more are preferred as anchors, then those of two, since short ones occur everywhere.
LONG = (3, 2)
_CHUNK = 1 << 20
_OUTSIDE = 1 << 40
# An odd number and its inverse modulo 2**64, whose powers place the words of a passage.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# An anchor's rank: whether it is short, a hash of its name, and its place among all symbols of a chunk.
_PLACE_BITS, _HASH_BITS = 24, 38


def _mixed(names: np.ndarray, salt: int = 0) -> np.ndarray:
    names = (names + np.uint64(salt * _BASE % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    names = (names ^ (names >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return names ^ (names >> np.uint64(29))


def _words(text: pa.Scalar) -> list[bytes]:
    """The words of a UTF-8 text, which ASCII white space parts; a null text has none."""
    return text.as_buffer().to_pybytes().split() if text.is_valid else []


def word_names(text: pa.Scalar) -> np.ndarray:
    """A hash of each word."""
    words = _words(text)
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


class Symbols:
    """Names of consecutive symbols, the words in each, and the words ``low`` to ``high`` (exclusive) that settle it.

    ``piece`` numbers the texts; symbols of different texts never join up.
    """

    def __init__(self, name: np.ndarray, words: np.ndarray, low: np.ndarray, high: np.ndarray, piece: np.ndarray):
        self.name, self.words, self.low, self.high, self.piece = name, words, low, high, piece

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the next symbol is of the same text; the ``low`` of each one before and the ``high`` of each one after."""
        joined = self.piece[1:] == self.piece[:-1]
        before, after = np.full_like(self.low, -_OUTSIDE), np.full_like(self.high, _OUTSIDE)
        before[1:][joined], after[:-1][joined] = self.low[:-1][joined], self.high[1:][joined]
        return joined, before, after

    def runs(self) -> Symbols:
        """Every run of one name becomes one symbol; a run is settled where its neighbours are."""
        joined, before, after = self._neighbours()
        first = np.flatnonzero(np.append(True, ~joined | (self.name[1:] != self.name[:-1])))
        last = np.append(first[1:], len(self.name)) - 1
        length = (last - first + 1).astype(np.uint64)
        name = np.where(length > 1, _mixed(self.name[first] ^ _mixed(length)), self.name[first])
        return Symbols(name, np.add.reduceat(self.words, first), before[first], after[last], self.piece[first])

    def pairs(self, salt: int) -> Symbols:
        """Every left symbol and the right one behind it become one; others are settled with the neighbour they lack."""
        joined, before, after = self._neighbours()
        right = (_mixed(self.name, salt) >> np.uint64(63)).astype(bool)
        paired = np.append(joined & ~right[:-1] & right[1:], False)
        second = np.append(False, paired[:-1])
        following = np.append(self.name[1:], np.uint64(0))
        name = np.where(paired, _mixed(_mixed(self.name) + following), self.name)
        words = self.words + np.where(paired, np.append(self.words[1:], 0), 0)
        low, high = np.where(right & ~second, before, self.low), np.where(right, self.high, after)
        return Symbols(name[~second], words[~second], low[~second], high[~second], self.piece[~second])


def anchors(names: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the window that begins at each word: the words ``low`` to ``high`` (exclusive) that settle its anchor."""
    at = np.arange(len(names))
    levels = [Symbols(names, np.ones_like(at), at, at + 1, piece)]
    for salt in range(1, ROUNDS + 1):
        levels.append(levels[-1].runs().pairs(salt))
    spans = [np.full(len(names) + 2 * WINDOW, np.iinfo(np.uint64).max, np.uint64) for _ in range(WINDOW.bit_length())]
    lows, highs, seen = [], [], 0
    for level in levels:
        inside = np.flatnonzero(level.high - level.low <= WINDOW)
        low, high = level.low[inside], level.high[inside]
        short = sum((level.words[inside] < words).astype(np.uint64) for words in LONG)
        rank = ((short << np.uint64(_PLACE_BITS + _HASH_BITS))
                | (_mixed(level.name[inside], 7) >> np.uint64(64 - _HASH_BITS) << np.uint64(_PLACE_BITS))
                | np.arange(seen, seen + len(inside), dtype=np.uint64))
        lows.append(low)
        highs.append(high)
        seen += len(inside)
        # Each symbol ranks for the windows from high - WINDOW to low: two spans of a power of two cover these.
        power = np.frexp(WINDOW + 1 - (high - low))[1] - 1
        for p in np.unique(power):
            now = power == p
            np.minimum.at(spans[p], high[now], rank[now])
            np.minimum.at(spans[p], low[now] + WINDOW + 1 - (1 << p), rank[now])
    for p in range(len(spans) - 1, 0, -1):
        half = 1 << (p - 1)
        np.minimum(spans[p - 1], spans[p], out=spans[p - 1])
        np.minimum(spans[p - 1][half:], spans[p][:-half], out=spans[p - 1][half:])
    place = spans[0][WINDOW:WINDOW + len(names)] & np.uint64((1 << _PLACE_BITS) - 1)
    return np.concatenate(lows)[place], np.concatenate(highs)[place]


def passage_hashes(names: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the words from ``low`` to ``high`` (exclusive), for any number of such passages."""
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(len(names), base, np.uint64))) for base in (_BASE, _INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(names * powers[:-1]))
    return lambda low, high: _mixed((sums[high] - sums[low]) * inverses[low] + (high - low).astype(np.uint64))


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(names, row, at)`` of all words with their places; long texts continue in a next chunk, with no window lost."""
    waiting, size = [], 0
    for row, text in enumerate(texts):
        names = word_names(text)
        for at in range(0, len(names) - WINDOW + 1, _CHUNK):
            waiting.append((names[at:at + _CHUNK + WINDOW - 1], row, at))
            size += len(waiting[-1][0])
            if size >= _CHUNK:
                yield _joined(waiting)
                waiting, size = [], 0
    if waiting:
        yield _joined(waiting)


def _joined(parts: list[tuple[np.ndarray, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = [len(names) for names, _, _ in parts]
    return (np.concatenate([names for names, _, _ in parts]), np.repeat([row for _, row, _ in parts], sizes),
            np.concatenate([np.arange(at, at + n) for (_, _, at), n in zip(parts, sizes)]))


def segments(texts: DataFrame) -> DataFrame:
    """``(anchor, whole, doc_id, first, n)`` of ``texts(doc_id, text)``: ``n`` windows from word ``first`` on share an anchor.

    ``whole`` is a hash of all words of the segment.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, row, at in _chunks(batch.column(1)):
                low, high = anchors(names, row)
                hashed = passage_hashes(names)
                n = len(names) - WINDOW + 1
                inside = row[:n] == row[WINDOW - 1:]
                begins = inside & np.append(True, (low[1:n] != low[:n - 1]) | (high[1:n] != high[:n - 1]) | ~inside[:-1])
                first, last = np.flatnonzero(begins), np.flatnonzero(inside & np.append(begins[1:] | ~inside[1:], True))
                anchor, whole = hashed(low[first], high[first]), hashed(first, last + WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), batch.column(0).take(pa.array(row[first])),
                     pa.array(at[first].astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
                    ["anchor", "whole", "doc_id", "first", "n"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", F.col("text").cast("binary")).mapInArrow(cut, f"anchor long, whole long, doc_id {id_type}, first int, n int")


def _single_windows(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``(anchor, whole, doc_id, first)`` of each window in ``places(anchor, doc_id, first, n)``; ``whole`` hashes its words."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    by_document = places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "n")).alias("places"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                hashed = passage_hashes(word_names(text))
                places = batch.column(2)[row].values
                first, n = places.field("first").to_numpy(), places.field("n").to_numpy()
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(places.field("anchor").to_numpy(), n)), pa.array(hashed(at, at + WINDOW).view(np.int64)),
                     batch.column(0).take(pa.array(np.full(len(at), row))), pa.array(at.astype(np.int32))], ["anchor", "whole", "doc_id", "first"])

    # Texts are joined as they are, so that Spark shuffles them once for all joins by document.
    return (texts.join(by_document, "doc_id").select("doc_id", F.col("text").cast("binary"), "places")
            .mapInArrow(windows, f"anchor long, whole long, doc_id {id_type}, first int"))


def _later_ones(places: DataFrame, firsts: DataFrame) -> DataFrame:
    """Those of ``places`` that have the anchor and words of an earlier one in ``firsts(anchor, whole, earliest, copies)``."""
    again = firsts.where("copies > 1").select("anchor", "whole", "earliest")
    return places.join(again, ["anchor", "whole"]).where(F.struct("doc_id", "first") != F.struct("earliest.doc_id", "earliest.first"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``(doc_id, first, n)``: the windows from word ``first`` to ``first + n - 1`` of a document also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    """
    found = segments(texts)
    # What is counted is a table of its own each time, so that Spark can split a join where very many segments are alike.
    shared = written(found.groupBy("anchor").agg(F.count("*").alias("met")).where("met > 1"), "shared-anchors")
    met = written(found.join(shared, "anchor"), "shared-segments")
    firsts = written(met.groupBy("anchor", "whole").agg(
        F.min(F.struct("doc_id", "first", "n")).alias("earliest"), F.count("*").alias("copies"), F.first("met").alias("met")), "first-segments")
    differing = firsts.where("copies < met").select("anchor", "earliest.*")
    windows = _single_windows(texts, differing)
    earliest = windows.groupBy("anchor", "whole").agg(F.min(F.struct("doc_id", "first")).alias("earliest"), F.count("*").alias("copies"))
    return (_later_ones(met, firsts).select("doc_id", "first", "n")
            .union(_later_ones(windows, earliest).select("doc_id", "first", F.lit(1).alias("n"))))


def _cut(texts: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
    """What is left of each text without the windows that begin at ``firsts`` and the ``counts`` words from there on."""
    found = []
    for text, first, count in zip(texts, firsts, counts):
        words = _words(text)
        cover = np.zeros(len(words) + 1, np.int64)
        if first.is_valid:
            first = first.values.to_numpy()
            np.add.at(cover, first, 1)
            np.add.at(cover, first + count.values.to_numpy() + WINDOW - 1, -1)
        keep = np.cumsum(cover)[:-1] == 0
        found.append({"n_words": len(words), "n_removed": int(len(words) - keep.sum()), "kept": b" ".join(compress(words, keep)).decode()})
    return pa.array(found, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs``.

    Every word in a window of ``WINDOW`` words that also starts earlier goes;
    ``kept`` holds the others, one space apart. Null texts have no words. Ids
    name documents: rows that repeat an id must repeat its text, and get the
    same result. Nothing is removed from rows without an id, and they are not
    searched.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    named = texts.where(F.col("doc_id").isNotNull())
    spans = repeated_windows(named).groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    cut = arrow_udf(_cut, "struct<n_words long, n_removed long, kept string>")(
        F.col("text").cast("binary"), F.col("spans.first"), F.col("spans.n"))
    nameless = texts.where(F.col("doc_id").isNull()).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return nameless.union(named.join(spans, "doc_id", "left")).select("doc_id", cut.alias("cut")).select("doc_id", "cut.*")
