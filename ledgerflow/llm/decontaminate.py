"""Passages of benchmark items in documents.

Each item has a SimHash fingerprint of its word shingles. Windows as long as an
item slide over a document, and their fingerprints are looked up in a
multi-index: fingerprints are cut into blocks, and one within ``RADIUS`` bits
of another must come close to it in some block. What is found that way is
checked against the complete distance and then the exact weighted similarity.
Windows without any shingle of an item have a similarity of 0 and are skipped.

Words are runs of letters and digits in any case; every character outside ASCII
counts as a letter.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.textbatches import text_buffers

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS = 8
# Windows of similarity 0.8 or more lie within 23 bits of their item but for
# about one in a million; the multi-index then asks for 23 // 8 = 2 bits a block.
RADIUS = 23
_FILTER_BITS = 22

_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_CODES = np.where(_WORD_BYTE, np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64), 0).astype(np.uint64)
_PLACES = np.random.default_rng(2).integers(0, 1 << 63, 4096, np.uint64) | np.uint64(1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(31))


def _word_bounds(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one positions of all words; no word goes on into the next text."""
    inside = _WORD_BYTE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = edges[:-1][np.diff(edges) > 0]
    first[begins] = inside[begins]
    last[begins[1:] - 1] = inside[begins[1:] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _word_hashes(data: np.ndarray, starts: np.ndarray, chunk: int = 300_000) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), chunk):
        begins = starts[at:at + chunk]
        end = starts[at + chunk] if at + chunk < len(starts) else len(data)
        begins = begins - begins[0]
        codes = _CODES[data[starts[at]:end]]
        within = np.arange(len(codes)) - np.repeat(begins, np.diff(np.append(begins, len(codes))))
        hashes[at:at + chunk] = np.add.reduceat(codes * _PLACES[within & 4095], begins)
    return _mixed(hashes)


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles of whole (lower-case) texts, and the offsets that part the texts.

    Texts with fewer words have none.
    """
    data, edges = text_buffers(texts)
    starts, _ = _word_bounds(data, edges)
    words = _word_hashes(data, starts) if len(starts) else np.empty(0, np.uint64)
    first_words = np.searchsorted(starts, edges)
    n = np.maximum(np.diff(first_words) - SHINGLE + 1, 0)
    if len(words) < SHINGLE:
        return np.empty(0, np.uint64), np.zeros(len(edges), np.int64)
    runs = sum(words[i:len(words) - SHINGLE + 1 + i] * _PLACES[i] for i in range(SHINGLE))
    keep = np.zeros(len(words) + 1, np.int8)
    np.add.at(keep, first_words[:-1][n > 0], 1)
    np.add.at(keep, (first_words[:-1] + n)[n > 0], -1)
    return _mixed(runs[np.cumsum(keep, dtype=np.int8)[:len(runs)] > 0]), np.append(0, np.cumsum(n))


def _fingerprints(shingles: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """SimHash, as 8 bytes, of the ``length`` shingles from each of ``starts`` on."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=ones[1:])
    return np.packbits((ones[starts + length] - ones[starts]) * 2 > length, axis=1)


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


class ItemIndex:
    """Fingerprints and shingles of a bounded block of benchmark items."""

    def __init__(self, ids: list, texts: pa.Array):
        shingles, edges = text_shingles(texts)
        bags = [(i, shingles[a:b]) for i, a, b in zip(ids, edges, edges[1:]) if b > a]
        self.ids = [i for i, _ in bags]
        self.bags = [Counter(bag.tolist()) for _, bag in bags]
        self.lengths = np.array([len(bag) for _, bag in bags], np.int64)
        self.prints = np.array([_fingerprints(bag, len(bag), np.zeros(1, np.int64))[0] for _, bag in bags],
                               np.uint8).reshape(-1, 8)
        apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None] ^ self.prints[None])
        self.close = np.moveaxis(apart <= RADIUS // BLOCKS, 2, 0)  # by block, byte and item
        self.items_of: dict[int, list[int]] = {}
        for item, bag in enumerate(self.bags):
            for shingle in bag:
                self.items_of.setdefault(shingle, []).append(item)
        self.known = np.array(sorted(self.items_of), np.uint64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.known & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def hits(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of the shingles that some item has."""
        at = np.flatnonzero(self.filter[shingles & np.uint64((1 << _FILTER_BITS) - 1)])
        if not len(at) or not len(self.known):
            return at[:0]
        found = np.searchsorted(self.known, shingles[at]).clip(max=len(self.known) - 1)
        return at[self.known[found] == shingles[at]]

    def passages(self, shingles: np.ndarray, hits: np.ndarray) -> list[dict]:
        """The best windows of one text for each item, those that overlap a better one left out."""
        by_item: dict[int, list[int]] = {}
        for at in hits.tolist():
            for item in self.items_of[int(shingles[at])]:
                by_item.setdefault(item, []).append(at)
        found = []
        for item, places in by_item.items():
            length = min(int(self.lengths[item]), len(shingles))
            touched = np.zeros(len(shingles) - length + 2, np.int64)
            np.add.at(touched, np.maximum(np.array(places) - length + 1, 0), 1)
            np.add.at(touched, np.minimum(np.array(places) + 1, len(touched) - 1), -1)
            windows = np.flatnonzero(np.cumsum(touched[:-1]) > 0)
            low, high = windows[0], windows[-1] + length
            prints = _fingerprints(shingles[low:high], length, windows - low)
            near = self.close[np.arange(BLOCKS), prints, item].any(axis=1)
            distance = np.bitwise_count(prints ^ self.prints[item]).sum(axis=1)
            scored = []
            for w in np.flatnonzero(near & (distance <= RADIUS)):
                score = similarity(Counter(shingles[windows[w]:windows[w] + length].tolist()), self.bags[item])
                if score >= SIMILARITY:
                    scored.append((-score, int(windows[w]), int(distance[w])))
            taken: list[int] = []
            for score, at, bits in sorted(scored):
                if all(abs(at - other) >= length for other in taken):
                    taken.append(at)
                    found.append({"item_id": self.ids[item], "first_word": at + 1, "n_words": length + SHINGLE - 1,
                                  "distance": bits, "similarity": -score})
        return sorted(found, key=lambda f: (f["first_word"], f["item_id"]))


def benchmark_passages(docs: DataFrame, items: DataFrame, text: Column, block_items: int = 4096) -> Column:
    """The passages of ``items(item_id, text)`` in a text: an array, empty where there are none.

    Items are taken in blocks of about ``block_items``, each of which every
    document is held against. Null texts have no passages; items with a null
    id or fewer than five words take no part, and repeated items count once.
    """
    spark = docs.sparkSession
    items = items.where(F.col("item_id").isNotNull()).select("item_id", F.lower("text").alias("text")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    blocks = max(1, -(-items.count() // block_items))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        shared = spark.sparkContext.broadcast(ItemIndex(rows["item_id"].to_pylist(), rows["text"].combine_chunks()))

        found.append(_search(shared, id_type)(F.lower(text)))
    return reduce(lambda a, b: F.concat(a, b), found)


def _search(shared, id_type: str):
    """A function of whole lower-case texts that finds the passages of one shared ``ItemIndex``."""

    @arrow_udf(f"array<struct<item_id {id_type}, first_word int, n_words int, distance int, similarity double>>")
    def search(texts: pa.Array) -> pa.Array:
        index = shared.value
        shingles, edges = text_shingles(texts)
        hits = index.hits(shingles)
        parts = np.searchsorted(hits, edges)
        results = [[]] * len(texts)
        for row in np.flatnonzero(np.diff(parts)):
            own = slice(edges[row], edges[row + 1])
            results[row] = index.passages(shingles[own], hits[parts[row]:parts[row + 1]] - edges[row])
        return pa.array(results, _arrow_type(id_type))

    return search


def _arrow_type(id_type: str) -> pa.DataType:
    ids = {"string": pa.string(), "int": pa.int32()}.get(id_type, pa.int64())
    return pa.list_(pa.struct([("item_id", ids), ("first_word", pa.int32()), ("n_words", pa.int32()),
                               ("distance", pa.int32()), ("similarity", pa.float64())]))


def without_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``items``."""
    return docs.where(F.size(benchmark_passages(docs, items, F.col(text))) == 0)
