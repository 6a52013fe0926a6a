"""Vector compression held against Lloyd's rounds that compare every vector with every entry."""

import random

import numpy as np
import pytest

from ledgerflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain_codes(points, parts, entries, rounds):
    books = points[:entries].copy()
    width = points.shape[1] // parts
    for turn in range(rounds + 1):
        codes, error = [], 0
        for at in range(0, points.shape[1], width):
            part, book = points[:, at:at + width], books[:, at:at + width]
            distances = ((part[:, None] - book[None]) ** 2).sum(2)
            codes.append(distances.argmin(1))
            error = error + distances.min(1)
            if turn < rounds:
                for k in set(codes[-1]):
                    near = part[codes[-1] == k]
                    books[k, at:at + width] = near.sum(0) // len(near)
    return np.stack(codes, 1), error, books


def test_codes_equal_exhaustive_rounds(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.4, (12, 8))
    vectors = [(centres[i % 12] + rng.normal(0, 0.02 * (i % 5), 8)).tolist() for i in range(1500)]
    rows = [(i, v, i % 3, "replaced") for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[0], None, None) for i in range(200)]
    rows += [(-5, None, 1, None), (-4, [None, *vectors[0][1:]], 1, None), (-3, [float("nan"), *vectors[0][1:]], 1, None),
             (-2, [float("inf"), *vectors[0][1:]], 1, None)]
    random.Random(4).shuffle(rows)
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2, entries=20, rounds=3)
    found = sorted(found.collect(), key=lambda r: r.vec_id)
    kept = sorted((r for r in rows if r[0] >= 0), key=lambda r: r[0])
    points = np.floor(1024 * np.array([r[1] for r in kept], np.float32).astype(float)).astype(int)
    codes, error, expected = plain_codes(points, 2, 20, 3)
    assert [r.vec_id for r in found] == [r[0] for r in kept] and [r.label for r in found] == [r[2] for r in kept]
    assert (books == expected).all()
    assert (np.array([r.codes for r in found]) == codes).all() and [r.error for r in found] == error.tolist()


def test_tables_without_usable_vectors_and_ragged_ones(spark):
    found, books = vector_codes.compress(spark.createDataFrame([(1, None, 1, None)], SCHEMA))
    assert found.columns == ["vec_id", "label", "codes", "error"] and found.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 4, 1, None), (2, [0.5] * 8, 1, None)], SCHEMA))
