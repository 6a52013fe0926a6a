"""Modified Kneser-Ney models of word pairs, whose counts are joined with texts by gram.

A gram is a word, or a word and the one after it; both ends of a text count as
one further word. Counts and texts are sharded by gram, so no task holds a
whole model. The cost of a text is a sum: what it costs if no model knows any of
its words, and a correction for every gram that the model of its language knows.
The most frequent grams make up much of every text. A bounded number of them is
looked up where the text is read, and a bitmap of fixed size tells most grams
that no model knows, so that only the others need the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.work import written

_GRAM = ("lang", "first", "second")
# Bytes of text that a task turns into grams at once, as these take many times the room.
_SLICE = 1 << 22
# Grams take several times the room of their texts, so they are shuffled in parts, one after the other.
COUNTED_PARTS, SCORED_PARTS = 5, 3
FREQUENT_GRAMS = 1 << 19
# Bits of the bitmap of known grams, 32 MB at any size of the model. Spark parts bitmaps into 4096 bytes each.
_BITMAP, _BITMAP_PART = 1 << 28, 4096


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches(text_key, lang, text)`` cut between texts, where about ``_SLICE`` bytes are full."""
    for batch in batches:
        full = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64)) // _SLICE
        edges = [0, *(np.flatnonzero(np.diff(full)) + 1), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(edges, edges[1:]) if end > start)


def _word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, first, second)`` for every word of ``texts`` and the one after it, as hashes.

    ASCII white space parts words; both ends of a text are word 0.
    """
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    # White space at the ends of a text leaves empty words.
    filled = pc.binary_length(words.dictionary).to_numpy(zero_copy_only=False) > 0
    distinct = pc.binary_join(pa.ListArray.from_arrays([0, len(filled)], words.dictionary), " ")[0].as_buffer().to_pybytes().split()
    names = np.zeros(len(filled), np.uint64)
    names[filled] = np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))
    place = words.indices.to_numpy()
    inside = filled[place]
    row = pc.list_parent_indices(split).to_numpy()[inside]
    # The end of a text is also the start of the next one.
    sequence = np.zeros(len(row) + len(texts) + 1, np.uint64)
    sequence[np.arange(len(row)) + row + 1] = names[place[inside]]
    return np.repeat(np.arange(len(texts)), np.bincount(row, minlength=len(texts)) + 1), sequence[:-1], sequence[1:]


def _gram_ids(langs: pa.Array, row: np.ndarray, first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """One number for each gram, as ``gram_id`` gives it; without ``second``, of single words."""
    found = pc.fill_null(langs, "").dictionary_encode()
    seeds = np.array([xxh64_intdigest(lang, 42) for lang in found.dictionary.to_pylist()], np.uint64)
    turned = first << np.uint64(1) | first >> np.uint64(63)
    return turned ^ (~np.uint64(0) if second is None else second) ^ seeds[found.indices.to_numpy()][row]


def gram_id(lang: str, first: str, second: str | None = None) -> Column:
    """One number for a gram, of the columns with its language and the hashes of its words."""
    turned = F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63))
    return turned.bitwiseXOR(F.col(second) if second else F.lit(-1).cast("long")).bitwiseXOR(F.xxhash64(lang))


def word_grams(texts: DataFrame, part: int = 0, parts: int = 1) -> DataFrame:
    """``(lang, first, second, n, texts)``: how often ``texts(text_key, lang, text)`` hold each gram, and how many of them do.

    Words are hashes, and ``second`` is null for single words. Of ``parts`` that
    the first words deal the grams to, only ``part`` is returned.
    """

    def tallied(langs: pa.Array, row: np.ndarray, first: np.ndarray, second: np.ndarray | None = None) -> pa.RecordBatch:
        mine = first % np.uint64(parts) == part
        row, first, second = row[mine], first[mine], None if second is None else second[mine]
        grams = _gram_ids(langs, row, first, second)
        order = np.argsort(grams, kind="stable")
        new = np.diff(grams[order], prepend=~grams[order[:1]]) != 0
        start = np.flatnonzero(new)
        held = np.cumsum(new | (np.diff(row[order], prepend=-1) != 0))
        kept = order[start]
        return pa.RecordBatch.from_arrays(
            [langs.take(pa.array(row[kept])), pa.array(first[kept].view(np.int64)),
             pa.nulls(len(kept), pa.int64()) if second is None else pa.array(second[kept].view(np.int64)),
             pa.array(np.diff(start, append=len(order))), pa.array(np.diff(held[start], append=held[-1:] + 1))],
            [*_GRAM, "n", "texts"])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            row, first, second = _word_pairs(batch.column(2))
            yield tallied(batch.column(1), row, first, second)
            yield tallied(batch.column(1), row, second)

    return (texts.select("text_key", "lang", "text").mapInArrow(grams, "lang string, first long, second long, n long, texts long")
            .groupBy(*_GRAM).agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))


def _counted(counts: DataFrame) -> DataFrame:
    """What a model needs of ``counts(lang, first, second, n, texts)``: a row for each word, and for each pair that two texts hold.

    For a word, ``n`` is how often another follows, ``n1`` to ``n4`` how many
    pairs it begins that often, ``after`` and ``before`` how many different
    words stand there, and ``texts`` how many texts hold it.
    """
    pair, none = F.col("second").isNotNull(), F.lit(0).cast("long")

    def row(first: str, second: Column, **values: Column) -> Column:
        names = ("n", "n1", "n2", "n3", "n4", "after", "before", "texts")
        return F.struct(F.col(first).alias("first"), second.alias("second"), *(values.get(k, none).cast("long").alias(k) for k in names))

    alone = F.lit(None).cast("long")
    rows = F.when(pair, F.array(
        row("first", alone, n=F.col("n"), after=F.lit(1), **{f"n{k}": F.col("n") == k for k in (1, 2, 3, 4)}),
        row("second", alone, before=F.lit(1)))).otherwise(F.array(row("first", alone, texts=F.col("texts"))))
    known = F.when(pair & (F.col("texts") > 1), F.array(row("first", F.col("second"), n=F.col("n")))).otherwise(F.array())
    return counts.select("lang", F.inline(F.concat(rows, known)))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_GRAM).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in _GRAM))


def _discounts(n: str) -> list[Column]:
    """The modified Kneser-Ney discounts of counts of 1, 2, and 3 or more, given how many are 1 to 4 in ``n1`` to ``n4``."""
    n1, n2 = F.col(f"{n}1"), F.col(f"{n}2")
    y = F.when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2)).otherwise(0.5)
    return [F.least(F.greatest(k - (k + 1) * y * F.col(f"{n}{k + 1}") / F.greatest(F.col(f"{n}{k}"), F.lit(1)), F.lit(0.1)),
                    F.lit(k - 0.1)) for k in (1, 2, 3)]


def _taken(n: str, discounts: str) -> Column:
    return F.col(discounts)[F.least(F.col(n), F.lit(3)).cast("int") - 1]


def fit_word_models(trusted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(gram, n, bits)``, the count of each known gram and its correction, and ``(lang, unknown_bits)``, what any other word costs.

    ``trusted(text_key, lang, text)`` has no nulls. A gram is known if two texts
    hold it: what a single text holds would only make that text look better than others.
    """
    parts = [written(_summed(_counted(word_grams(trusted, part, COUNTED_PARTS))), "gram-counts") for part in range(COUNTED_PARTS)]
    counts = reduce(DataFrame.union, parts)
    words = written(_summed(counts.where("second IS NULL")).drop("second").withColumnRenamed("first", "word"), "word-counts")
    sizes = words.groupBy("lang").agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in (1, 2, 3, 4)), F.sum("before").alias("pairs"),
                                      *(F.count_if(F.col("before") == k).alias(f"k{k}") for k in (1, 2, 3, 4)), F.count("*").alias("size"))
    sizes = sizes.select("lang", "pairs", "size", F.array(*_discounts("n")).alias("pair_discounts"),
                         F.array(*_discounts("k")).alias("word_discounts"))
    words = words.join(F.broadcast(sizes), "lang").withColumn("taken", _taken("before", "word_discounts"))
    unknown = written(words.groupBy("lang").agg((F.sum("taken") / F.first("pairs") / (F.first("size") + 1)).alias("unknown"),
                                                F.first("pair_discounts").alias("discounts")), "unknown-words")
    freed = (F.col("discounts")[0] * F.col("n1") + F.col("discounts")[1] * F.col("n2")
             + F.col("discounts")[2] * (F.col("after") - F.col("n1") - F.col("n2"))) / F.col("n")
    words = words.where("texts > 1").join(F.broadcast(unknown), "lang").select(
        "lang", "word", F.col("n").alias("total"), freed.alias("freed"),
        ((F.col("before") - F.col("taken")) / F.col("pairs") + F.col("unknown")).alias("alone"), "unknown")
    known = (counts.where("second IS NOT NULL").select(*_GRAM, "n").join(F.broadcast(unknown.select("lang", "discounts")), "lang")
             .join(words.select("lang", F.col("word").alias("first"), "freed", "total"), ["lang", "first"])
             .join(words.select("lang", F.col("word").alias("second"), "alone"), ["lang", "second"]))
    seen = (F.col("n") - _taken("n", "discounts")) / F.col("total")
    bits = (known.select(gram_id(*_GRAM).alias("gram"), "n", (-F.log2(1 + seen / (F.col("freed") * F.col("alone")))).alias("bits"))
            .union(words.select(gram_id("lang", "word"), "total", F.log2(F.col("unknown") / F.col("alone") / F.col("freed")))))
    return written(bits, "gram-bits"), unknown.select("lang", (-F.log2("unknown")).alias("unknown_bits"))


def frequent_grams(bits: DataFrame, most: int = FREQUENT_GRAMS) -> pa.Table:
    """The rows of ``bits(gram, n, bits)`` with the highest counts, as ``(gram, bits)``: at most ``most``, all of a count or none."""
    sizes = bits.groupBy("n").count().orderBy(F.desc("n")).limit(most).toArrow()
    fitting = sizes.column("n").to_numpy()[np.cumsum(sizes.column("count").to_numpy()) <= most]
    return bits.where(F.col("n") >= int(fitting[-1]) if len(fitting) else F.lit(False)).select("gram", "bits").toArrow()


def known_bitmap(bits: DataFrame) -> np.ndarray:
    """A bitmap of the last bits of every known gram: where its bit is 0, no model knows a gram."""
    place = F.col("gram").bitwiseAND(F.lit(_BITMAP - 1)) + 1
    rows = (bits.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")).repartition("part")
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bitmap")).toArrow())
    found = np.zeros((_BITMAP // 8 // _BITMAP_PART, _BITMAP_PART), np.uint8)
    for part, bitmap in zip(rows.column("part").to_pylist(), rows.column("bitmap")):
        found[part - 1] = np.frombuffer(bitmap.as_buffer(), np.uint8)
    return found.ravel()


def lookup(bits: DataFrame, most_frequent: int = FREQUENT_GRAMS) -> Broadcast:
    """What tasks look up without a join: the frequent grams, their bits, and the bitmap of known grams."""
    frequent = frequent_grams(bits, most_frequent)
    return bits.sparkSession.sparkContext.broadcast(
        (frequent.column("gram").to_numpy(), np.append(frequent.column("bits").to_numpy(), 0.0), known_bitmap(bits)))


def rare_grams(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """``(text_key, lang, gram, bits, words)``: a row for each gram of a text that needs the join, and one for the text itself.

    The latter has the number of words and the bits of all frequent grams, and
    its key as ``gram``; ``bits`` is null in the others. ``shared`` is a ``lookup``.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_ids, bits, bitmap = shared.value
        looked_up = pa.array(frequent_ids)
        for batch in _slices(batches):
            keys, langs, size = batch.column(0), batch.column(1), batch.num_rows
            row, first, second = _word_pairs(batch.column(2))
            found = np.concatenate([_gram_ids(langs, row, first, second), _gram_ids(langs, row, second)]).view(np.int64)
            place = pc.fill_null(pc.index_in(pa.array(found), looked_up), len(looked_up)).to_numpy()
            rare = np.flatnonzero(place == len(looked_up))
            bit = found[rare] & (_BITMAP - 1)
            rare = rare[(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1) > 0]
            both = np.append(row, row)
            source = pa.array(np.append(np.arange(size), both[rare]))
            own = np.arange(len(source)) >= size
            total, words = np.zeros(len(source)), np.zeros(len(source), np.int64)
            total[:size], words[:size] = np.bincount(both, bits[place], size), np.bincount(row, minlength=size)
            yield pa.RecordBatch.from_arrays(
                [keys.take(source), langs.take(source), pa.array(np.append(keys.to_numpy(), found[rare])),
                 pa.array(total, mask=own), pa.array(words)], ["text_key", "lang", "gram", "bits", "words"])

    return texts.select("text_key", "lang", "text").mapInArrow(grams, "text_key long, lang string, gram long, bits double, words long")


def word_perplexity(texts: DataFrame, bits: DataFrame, unknown: DataFrame, most_frequent: int = FREQUENT_GRAMS) -> DataFrame:
    """``(text_key, lang, perplexity)`` per word of ``texts(text_key, lang, text)``, which has no nulls.

    Texts that share a key must be equal; they get one row. Up to
    ``most_frequent`` grams are looked up without a join.
    """
    shared = lookup(bits, most_frequent)
    known = bits.select("gram", F.col("bits").alias("known_bits"))

    def scored(part: DataFrame) -> DataFrame:
        sums = (rare_grams(part, shared).join(known, "gram", "left").groupBy("text_key", "lang")
                .agg(F.sum(F.coalesce("bits", "known_bits")).alias("bits"), F.sum("words").alias("words")))
        return (sums.join(F.broadcast(unknown), "lang")
                .select("text_key", "lang", F.pow(F.lit(2.0), F.col("bits") / F.col("words") + F.col("unknown_bits")).alias("perplexity")))

    return reduce(DataFrame.union, [written(scored(texts.where(F.pmod("text_key", F.lit(SCORED_PARTS)) == part)), "word-perplexity")
                                    for part in range(SCORED_PARTS)])
