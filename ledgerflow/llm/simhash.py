"""Near-duplicate documents by SimHash fingerprints and the Hamming balls around them.

Each distinct fingerprint of 64 bits enumerates the small Hamming ball around
its whole value, and looks the results up in a table of all balls. Two fingerprints meet there exactly when
their distance is at most twice the balls' radius, and a table entry is met by
a ball's size of them at most, so large groups of near copies need no pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.work import written

BITS = 64
SEED = 42
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, size: int, piece: int = 1 << 20) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``size`` words, in bounded pieces; a shorter text is one run.

    Words are parted by ASCII white space, and A-Z count as a-z.
    """
    words: list[bytes] = []
    at, found = 0, False
    while at < len(text):
        space = _SPACE.search(text, at + piece)
        end = space.start() if space else len(text)
        words += text[at:end].lower().split()
        at = end
        if len(words) >= size:
            found = True
            runs = map(b" ".join, zip(*(words[i:] for i in range(size))))
            yield np.fromiter((xxh64_intdigest(run, SEED) for run in runs), np.uint64, len(words) - size + 1)
            words = words[len(words) - size + 1:]
    if words and not found:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def fingerprint_of(text: bytes, size: int) -> int:
    """The bits that more than half of the text's shingle hashes have set, as a signed number."""
    ones, n = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text, size):
        for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
            ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(ones * 2 > n).view(">i8")[0]) if n else 0


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a whole text as a long; null and blank texts give 0."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_buffer().to_pybytes(), shingle_words) if t.is_valid else 0 for t in texts],
                        pa.int64())

    return simhash(text.cast("binary"))


def _ball(value: Column, radius: int) -> Column:
    """All numbers that differ from ``value`` in ``radius`` bits or fewer."""
    flips = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(BITS), k)]
    signed = [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]
    return F.transform(F.array(*(F.lit(f).cast("long") for f in signed)), lambda flip: value.bitwiseXOR(flip))


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect every two of the distinct ``fingerprints(fp)`` within ``max_distance`` bits.

    Those that meet in an entry are linked to the smallest of them, after a
    check of the complete distance.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: two balls of half the distance meet in the middle")
    met = (fingerprints.select("fp", F.explode(_ball(F.col("fp"), max_distance // 2)).alias("entry"))
           .groupBy("entry").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1))
    links = met.select(F.array_min("fps").alias("b"), F.explode("fps").alias("a"))
    return links.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of
    ``max_distance`` bits or fewer, the row's own included. Texts that are
    null or blank have fingerprint 0 and link like any other. Repeated rows
    are kept; rows whose id is null count as copies of whatever they link to,
    and have a null component if only such rows are linked.
    """
    prints = written(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fp")),
                     "fingerprints")
    classes = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    components = connected_components(link_fingerprints(classes.select("fp"), max_distance))
    linked = classes.join(components.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    firsts = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(firsts, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest ``doc_id`` of each group stays, in one row.

    Rows whose id is null can't be told apart and are left out.
    """
    found = near_duplicates(docs, shingle_words=shingle_words, max_distance=max_distance)
    firsts = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
