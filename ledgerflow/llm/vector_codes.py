"""Product-quantised embeddings: each vector becomes a few small codes, one for each of its parts.

Codebooks are learned by Lloyd's rounds in whole numbers, so that every run
gives the same codes. Vectors are first put into cover trees, a thousand at a
time: a node stands for the vectors within a radius of its first one, and sums
over the order of the tree give the total of any node at once. Where one
codebook entry is nearest to a node's centre by more than twice the radius, it
is nearest to all vectors below it, and the whole subtree is assigned. Only the
other nodes are followed down, in the end to single vectors and exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from ledgerflow.llm.work import written

# A component x counts as floor(SCALE * x); beyond LARGEST, squared distances would no longer be exact.
SCALE = 1024
LARGEST = 1 << 20
TREE_SIZE = 1024
_TREE = StructType([StructField(name, ArrayType(DoubleType() if name == "radii" else IntegerType()))
                    for name in ("order", "points", "starts", "ends", "radii", "children")])


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact for whole numbers whose squares sum up to less than 2**53."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)


def cover_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """The tree of ``points``: an order in which every node is a range that begins with its centre.

    A node's children lie next to each other, cover half its radius each, and
    have centres further apart than that. Equal points share a leaf.
    """
    between = _squared_distances(points, points)
    order, starts, ends, reaches, children = np.arange(len(points)), [0], [len(points)], [], []
    for node, start in enumerate(starts):  # grows while nodes are split
        left = order[start:ends[node]]
        reach = between[left[0], left].max()
        reaches.append(reach)
        children.append(len(starts))
        groups = []
        while reach and len(left):
            near = between[left[0], left] <= reach / 4
            groups.append(left[near])
            left = left[~near]
        if groups:
            order[start:ends[node]] = np.concatenate(groups)
            edges = start + np.cumsum([0, *map(len, groups)])
            starts.extend(edges[:-1].tolist())
            ends.extend(edges[1:].tolist())
    return {"order": order, "points": points[order].ravel(), "starts": np.array(starts), "ends": np.array(ends),
            "radii": np.sqrt(reaches), "children": np.array([*children, len(starts)])}


def nearest_entries(tree: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(nodes, entry)``: nodes that part the tree's points, and the nearest of ``entries`` to all points of each.

    Of entries at equal distance, the first is taken.
    """
    points, children = tree["points"].reshape(-1, entries.shape[1]), tree["children"]
    nodes, done = np.zeros(1, np.int64), []
    while len(nodes):
        distances = _squared_distances(points[tree["starts"][nodes]], entries)
        rows, best = np.arange(len(nodes)), distances.argmin(1)
        nearest = distances[rows, best]
        distances[rows, best] = np.inf
        radii = tree["radii"][nodes]
        # The thousandth outweighs any rounding of the roots of whole numbers.
        sure = (radii == 0) | (np.sqrt(distances.min(1)) > np.sqrt(nearest) + 2 * radii + 1e-3)
        done.append((nodes[sure], best[sure]))
        first, count = children[nodes[~sure]], children[nodes[~sure] + 1] - children[nodes[~sure]]
        nodes = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.concatenate([n for n, _ in done]), np.concatenate([b for _, b in done])


def _part(codebooks: np.ndarray, part: int, parts: int) -> np.ndarray:
    return np.split(codebooks, parts, axis=1)[part]


def _as_whole_numbers(column: pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix of ``floor(SCALE * x)``."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(SCALE * values).reshape(len(column), -1)
    if np.abs(whole).max(initial=0) > LARGEST:
        raise ValueError(f"vectors must have components between {-LARGEST // SCALE} and {LARGEST // SCALE}")
    return whole.astype(np.int64)


def cover_trees(vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """``(rows, trees)``: up to ``TREE_SIZE`` rows without their vectors, and one cover tree for each part of these."""
    others = [c for c in vectors.columns if c != vector]
    row = StructType([StructField(f"c{i}", vectors.schema[c].dataType) for i, c in enumerate(others)])
    schema = StructType().add("rows", ArrayType(row)).add("trees", ArrayType(_TREE))
    packed = vectors.select(F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(others))).alias("row"),
                            F.col(vector).cast("array<double>").alias("vector"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(at, TREE_SIZE) for at in range(0, len(batch), TREE_SIZE)):
                points = _as_whole_numbers(block.column("vector"))
                trees = [cover_tree(part) for part in np.split(points, parts, axis=1)]
                rows = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([block.column("row")]))
                fields = pa.list_(pa.struct([(f.name, pa.list_(pa.float64() if f.name == "radii" else pa.int32())) for f in _TREE]))
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees], fields)], ["rows", "trees"])

    return packed.mapInArrow(build, schema)


def _trees(column: pa.Array, row: int) -> list[dict[str, np.ndarray]]:
    fields = column[row].values
    return [{f.name: fields.field(f.name)[part].values.to_numpy() for f in fields.type} for part in range(len(fields))]


def _next_codebooks(trees: DataFrame, codebooks: np.ndarray, parts: int) -> np.ndarray:
    """One round of Lloyd's: every entry becomes the mean of the parts nearest to it, rounded down."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((parts, len(codebooks)), np.int64)
        sums = np.zeros((parts, len(codebooks), codebooks.shape[1] // parts), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                for part, tree in enumerate(_trees(batch.column(0), row)):
                    nodes, entry = nearest_entries(tree, _part(codebooks, part, parts))
                    points = tree["points"].reshape(-1, sums.shape[2]).astype(np.int64)
                    running = np.concatenate([np.zeros_like(points[:1]), np.cumsum(points, axis=0)])
                    start, end = tree["starts"][nodes], tree["ends"][nodes]
                    np.add.at(counts[part], entry, end - start)
                    np.add.at(sums[part], entry, running[end] - running[start])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    found = (trees.select("trees").mapInArrow(totals, "part int, entry int, n long, sums array<long>")
             .select("part", "entry", "n", F.posexplode("sums").alias("at", "sum"))
             .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).toPandas())
    codebooks = codebooks.copy()
    codebooks[found["entry"], found["part"] * (codebooks.shape[1] // parts) + found["at"]] = found["sum"] // found["n"]
    return codebooks


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``codes`` and ``error`` in place of their vector, and the codebooks.

    ``codes`` has the number of the nearest entry for each part, and ``error``
    is the squared distance to them, on whole numbers ``floor(1024 * x)``. The
    codebooks are a matrix with one row an entry, in which the parts lie side by
    side. They start as the vectors with the smallest ids; an entry that is
    nearest to nothing stays as it is.

    Vectors that are null or hold null or non-finite components are left out;
    rows may repeat and then count repeatedly. Vectors of several lengths, or of
    one that ``parts`` doesn't divide, raise an error. A table without usable
    vectors gives no rows and no entries. Columns named ``codes`` or ``error``
    are replaced.
    """
    usable = vectors.where(is_usable(F.col(vector))).drop("codes", "error")
    first = pa.table(usable.select(F.col(vector).cast("array<double>").alias("v"), vec_id).orderBy(vec_id, "v").limit(entries)
                     .select("v").toArrow())["v"].combine_chunks()
    lengths = usable.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if lengths[0] != lengths[1] or (lengths[0] or 0) % parts:
        raise ValueError(f"vectors must have one length that {parts} divides, not {lengths[0]} to {lengths[1]}")
    others = [c for c in usable.columns if c != vector]
    if not len(first):
        return usable.select(*others, F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")), \
            np.empty((0, 0), np.int64)
    codebooks = _as_whole_numbers(first)
    trees = written(cover_trees(usable, vector, parts), "cover-trees")
    for _ in range(rounds):
        codebooks = _next_codebooks(trees, codebooks, parts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                members = batch.column(0)[row].values
                codes, errors = np.empty((len(members), parts), np.int32), np.zeros(len(members), np.int64)
                for part, tree in enumerate(_trees(batch.column(1), row)):
                    book = _part(codebooks, part, parts)
                    nodes, entry = nearest_entries(tree, book)
                    by = np.argsort(tree["starts"][nodes])
                    found = np.repeat(entry[by], (tree["ends"] - tree["starts"])[nodes[by]])
                    codes[tree["order"], part] = found
                    errors[tree["order"]] += ((tree["points"].reshape(-1, book.shape[1]) - book[found]) ** 2).sum(1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(members) + 1) * parts, pa.int32()), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([members, lists, pa.array(errors)], ["row", "codes", "error"])

    coded = trees.mapInArrow(encode, StructType().add("row", trees.schema["rows"].dataType.elementType)
                             .add("codes", ArrayType(IntegerType())).add("error", LongType()))
    return coded.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(others)), "codes", "error"), codebooks
