"""Removal of byte strings that occur earlier in the corpus, by sorting suffixes.

A string of ``LENGTH`` bytes is led by the smallest of the hashed ``SEED``-byte
grams in it, so equal strings have equal leaders, wherever they are. The
strings that follow one another under the same leader form a segment. Segments
that are equal as a whole repeat the first of them. Where segments share a
leader but differ, their strings are sorted: a multikey quicksort with eight
bytes a character puts them in order to a shallow depth, then blind tries order
the groups with longer common prefixes, skipping to the bytes where they
branch. Strings that never part are equal. Where very many segments share a
leader, as around a line that countless documents have, each string is looked
up by itself instead, so that no task has to sort all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.textbatches import text_buffers
from ledgerflow.llm.work import written

LENGTH = 100
SEED = 32
SHALLOW_WORDS = 3
# The most segments with one leader that are sorted together.
SORTED_TOGETHER = 20_000
_WINDOW = LENGTH - SEED + 1
_CHUNK = 1 << 20
# An odd number and its inverse modulo 2**64, whose powers place the bytes of a rolling hash.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(4).integers(1, 1 << 63, 256, np.uint64)
# The word offsets that cover a string; the last one overlaps the one before.
_WORDS = np.array([*range(0, LENGTH - 7, 8), LENGTH - 8])


def _powers(base: int) -> np.ndarray:
    powers = np.full(_CHUNK + 2 * LENGTH, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def _leaders(hashes: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` strings, the first position of the smallest gram in it."""
    least, at, span = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while span < _WINDOW:
        step = min(span, _WINDOW - span)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        span += step
    return at[:n]


def _not_first(group: np.ndarray, document: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which places, given as (document, byte), come after the first one of their group; equal places are one."""
    by = np.lexsort((at, document, group))
    sorted_group, sorted_document, sorted_at = group[by], document[by], at[by]
    heads = np.flatnonzero(np.append(True, sorted_group[1:] != sorted_group[:-1])) if len(by) else by
    head = np.repeat(heads, np.diff(np.append(heads, len(by))))
    later = np.zeros(len(by), bool)
    later[by] = (sorted_document != sorted_document[head]) | (sorted_at != sorted_at[head])
    return later


def _ranks(ids: pa.Array) -> np.ndarray:
    return np.unique(np.array(ids.to_pylist()), return_inverse=True)[1] if len(ids) else np.empty(0, np.int64)


def segments(texts: DataFrame) -> DataFrame:
    """``(gram, whole, doc_id, first, n, copy)`` of ``texts(doc_id, text)``.

    The ``n`` strings from byte ``first`` on share a leader. ``gram`` hashes
    the leader, ``whole`` all bytes of the segment. A segment that repeats an
    earlier one of its own batch is a ``copy`` already; it gets a ``gram`` of
    its own, so that frequent segments don't meet in one task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, inverses = _powers(_BASE), _powers(_INVERSE)
        for batch in batches:
            data, edges = text_buffers(batch.column(1))
            order = _ranks(batch.column(0))
            for at in range(0, len(data) - LENGTH + 1, _CHUNK):
                part = data[at:at + _CHUNK + LENGTH - 1]
                n = len(part) - LENGTH + 1
                sums = np.zeros(len(part) + 1, np.uint64)
                np.cumsum(_CODES[part] * powers[:len(part)], out=sums[1:])
                grams = _mixed((sums[SEED:] - sums[:-SEED]) * inverses[:len(sums) - SEED])
                leaders = _leaders((grams >> np.uint64(32)).astype(np.uint32), n)
                inside = np.zeros(n + 1, np.int32)
                low, high = edges[:-1] - at, np.maximum(edges[1:] - at - LENGTH + 1, edges[:-1] - at)
                np.add.at(inside, low.clip(0, n), 1)
                np.add.at(inside, high.clip(0, n), -1)
                inside = np.cumsum(inside[:-1]) > 0
                begins = inside.copy()
                begins[1:] &= (leaders[1:] != leaders[:-1]) | ~inside[:-1]
                ends = inside.copy()
                ends[:-1] &= begins[1:] | ~inside[1:]
                first, last = np.flatnonzero(begins), np.flatnonzero(ends)
                whole = (sums[last + LENGTH] - sums[first]) * inverses[first] + (last - first).astype(np.uint64)
                rows = np.searchsorted(edges, first + at, side="right") - 1
                gram, whole, place = grams[leaders[first]], _mixed(whole), first + at - edges[rows]
                copy = _not_first(gram ^ (whole * np.uint64(_BASE)), order[rows], place)
                gram[copy] = _mixed(gram[copy] + np.flatnonzero(copy).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64)), batch.column(0).take(pa.array(rows)),
                     pa.array(place.astype(np.int32)), pa.array((last - first + 1).astype(np.int32)), pa.array(copy)],
                    ["gram", "whole", "doc_id", "first", "n", "copy"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"gram long, whole long, doc_id {id_type}, first int, n int, copy boolean")


def _split(order: np.ndarray, group: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of each group by ``keys`` and part those that differ; strings left alone go."""
    by = np.lexsort((keys, group))
    order, group, keys = order[by], group[by], keys[by]
    new = np.ones(len(order), bool)
    new[1:] = (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])
    alone = new & np.append(new[1:], True)
    return order[~alone], np.cumsum(new)[~alone]


def equal_strings(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the strings at ``starts`` that occur several times, as indexes, and the number of each one's group."""
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i:i + len(data)]
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for offset in _WORDS[:SHALLOW_WORDS]:
        order, group = _split(order, group, words[starts[order] + offset])
    done, groups = [(order[:0], group[:0])], 0
    while len(order):
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        sizes = np.diff(np.append(heads, len(order)))
        leader = np.repeat(starts[order[heads]], sizes)
        branch = np.full(len(order), len(_WORDS))
        for word in range(len(_WORDS) - 1, SHALLOW_WORDS - 1, -1):
            branch[words[starts[order] + _WORDS[word]] != words[leader + _WORDS[word]]] = word
        branch = np.repeat(np.minimum.reduceat(branch, heads), sizes)
        same = branch == len(_WORDS)
        done.append((order[same], group[same] + groups))
        groups += int(group[-1]) + 1
        order, group, branch = order[~same], group[~same], branch[~same]
        order, group = _split(order, group, words[starts[order] + _WORDS[branch]])
    return np.concatenate([o for o, _ in done]), np.concatenate([g for _, g in done])


def _strings_of(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All strings of the pieces that ``edges`` part: the piece of each, and where in it the string begins."""
    counts = np.diff(edges) - LENGTH + 1
    piece = np.repeat(np.arange(len(counts)), counts)
    return piece, np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)


def _later_copies(rows: pa.Table) -> pa.RecordBatch:
    """``(doc_id, first, n)`` of the strings in ``rows(gram, doc_id, first, piece)`` that an earlier one equals."""
    data, edges = text_buffers(rows["piece"])
    piece, within = _strings_of(edges)
    found, group = equal_strings(data, edges[piece] + within)
    ids = rows["doc_id"].combine_chunks()
    at = rows["first"].to_numpy()[piece[found]] + within[found]
    later = _not_first(group, _ranks(ids)[piece[found]], at)
    found, at = found[later], at[later]
    by = np.lexsort((at, piece[found]))
    found, at = found[by], at[by]
    new = np.ones(len(at), bool)
    new[1:] = (piece[found[1:]] != piece[found[:-1]]) | (at[1:] > at[:-1] + 1)
    begins = np.flatnonzero(new)
    last = np.append(begins[1:], len(at))[:len(begins)] - 1
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(piece[found[begins]])), pa.array(at[begins].astype(np.int32)),
         pa.array((at[last] - at[begins] + 1).astype(np.int32))], ["doc_id", "first", "n"])


def _single_strings(batches: Iterator[pa.RecordBatch], rows: int = 5000) -> Iterator[pa.RecordBatch]:
    """``(gram, whole, doc_id, first)`` of each string in pieces; ``whole`` hashes its bytes."""
    powers, inverses = _powers(_BASE), _powers(_INVERSE)
    for batch in batches:
        for part in (batch.slice(at, rows) for at in range(0, len(batch), rows)):
            data, edges = text_buffers(part.column("piece"))
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_CODES[data] * powers[:len(data)], out=sums[1:])
            piece, within = _strings_of(edges)
            at = edges[piece] + within
            whole = _mixed((sums[at + LENGTH] - sums[at]) * inverses[at])
            yield pa.RecordBatch.from_arrays(
                [part.column("gram").take(pa.array(piece)), pa.array(whole.view(np.int64)), part.column("doc_id").take(pa.array(piece)),
                 pa.array((part.column("first").to_numpy()[piece] + within).astype(np.int32))], ["gram", "whole", "doc_id", "first"])


def _sorted_groups(batches: Iterator[pa.RecordBatch], least: int = SORTED_TOGETHER) -> Iterator[pa.RecordBatch]:
    """Sort the strings of pieces that come ordered by gram, a bounded number of whole grams at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) < least:
            continue
        rows = pa.Table.from_batches(waiting).combine_chunks()
        grams = rows["gram"].to_numpy()
        whole = int(np.searchsorted(grams, grams[-1]))
        if whole:
            yield _later_copies(rows.slice(0, whole))
        waiting = rows.slice(whole).to_batches()
    if waiting:
        yield _later_copies(pa.Table.from_batches(waiting).combine_chunks())


def _pieces(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``(gram, doc_id, first, piece)``: the bytes of the segments ``places(gram, doc_id, first, n)``.

    Texts are joined as they are, so that Spark shuffles them once for all joins by document.
    """
    by_document = places.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "first", "n")).alias("places"))
    return (texts.join(by_document, "doc_id").select("doc_id", "text", F.explode("places").alias("at"))
            .select("at.gram", "doc_id", "at.first",
                    F.substring(F.col("text").cast("binary"), F.col("at.first") + 1, F.col("at.n") + LENGTH - 1).alias("piece")))


def repeated_strings(texts: DataFrame, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """``(doc_id, first, n)``: the strings from byte ``first`` to ``first + n - 1`` of a document also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    equal = Window.partitionBy("gram", "whole")
    led = Window.partitionBy("gram")
    known = (segments(texts.where(F.col("doc_id").isNotNull()))
             .withColumn("place", F.rank().over(equal.orderBy("doc_id", "first")))
             .withColumn("differ", F.min("whole").over(led) != F.max("whole").over(led))
             .withColumn("frequent", F.count(F.lit(1)).over(led) > sorted_together)
             .withColumn("copy", F.col("copy") | (F.col("place") > 1))
             .where(F.col("copy") | F.col("differ")))
    known = written(known.select("gram", "doc_id", "first", "n", "copy", "frequent"), "suffix-segments")
    later = (_pieces(texts, known.where("NOT copy AND NOT frequent")).repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_sorted_groups, f"doc_id {id_type}, first int, n int"))
    found = known.where("copy").select("doc_id", "first", "n").union(later)
    frequent = known.where("NOT copy AND frequent")
    if frequent.isEmpty():
        return found
    strings = _pieces(texts, frequent).mapInArrow(_single_strings, f"gram long, whole long, doc_id {id_type}, first int")
    firsts = (strings.groupBy("gram", "whole").agg(F.min(F.struct("doc_id", "first")).alias("earliest"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return found.union(strings.join(firsts, ["gram", "whole"]).where(F.struct("doc_id", "first") != F.col("earliest"))
                       .select("doc_id", "first", F.lit(1).alias("n")))


def _cut(texts: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
    """What is left of each text without the strings that begin at ``firsts`` and the ``counts`` places from there on."""
    found = []
    for text, first, count in zip(texts, firsts, counts):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
        cover = np.zeros(len(data) + 1, np.int32)
        if first.is_valid:
            first, count = first.values.to_numpy(), count.values.to_numpy()
            np.add.at(cover, first.clip(max=len(data)), 1)
            np.add.at(cover, (first + count + LENGTH - 1).clip(max=len(data)), -1)
        gone = np.cumsum(cover)[:-1] > 0
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        found.append({"n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
    return pa.array(found, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def without_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    Every byte that lies in a repeated string of ``LENGTH`` bytes goes; what is
    left, ``kept``, may end within a character. Null texts count as empty. Ids
    name documents: rows that repeat an id must repeat its text, and get the
    same result. Nothing is removed from rows without an id, and they are not
    searched.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    named = texts.where(F.col("doc_id").isNotNull())
    spans = repeated_strings(named).groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    cut = arrow_udf(_cut, "struct<n_removed long, n_spans long, kept binary>")(
        F.col("text").cast("binary"), F.col("spans.first"), F.col("spans.n"))
    nameless = texts.where(F.col("doc_id").isNull()).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return (named.join(spans, "doc_id", "left").union(nameless)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut.alias("cut"))
            .select("doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept"))
