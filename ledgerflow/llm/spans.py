"""Positions of pattern matches in texts, and boosted or bagged trees over what is found, without Python on executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two code points that Unicode keeps free for use inside programs.
_OPEN, _CLOSE = "﷐", "﷑"
_SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
# Characters of context before and after a match.
BEFORE, AFTER = 32, 8


# Pieces of text that are counted one after the other; even, as matches are every second piece.
_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _located(pieces: Column) -> Column:
    """Every second piece of a text with its position, in blocks, so that the time grows with the number of pieces."""
    state = f"struct<at:int,inside:boolean,found:{_SPANS}>"

    def step(seen: Column, piece: Column) -> Column:
        end = seen["at"] + F.char_length(piece["value"])
        span = F.struct(seen["at"].alias("start"), end.alias("end"), piece["value"], piece["before"], piece["after"])
        return F.struct(end.alias("at"), (~seen["inside"]).alias("inside"),
                        F.when(seen["inside"], F.concat(seen["found"], F.array(span))).otherwise(seen["found"])
                        .alias("found")).cast(state)

    def within(block: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.lit(False).alias("inside"), F.array().cast(_SPANS).alias("found")).cast(state)
        return F.aggregate(block, start, step, lambda seen: seen["found"])

    def in_blocks(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda seen, block: F.concat(seen, F.array(
            F.element_at(seen, -1) + F.aggregate(block, F.lit(0), lambda n, piece: n + F.char_length(piece["value"])))))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), within))

    def described(piece: Column, i: Column) -> Column:
        # Only matches, at odd places, need their context.
        before = F.array_join(F.slice(pieces, F.greatest(i - 3, F.lit(1)), F.least(i, F.lit(4))), "")
        after = F.array_join(F.slice(pieces, i + 2, F.lit(3)), "")
        return F.struct(piece.alias("value"), F.when(i % 2 == 1, F.right(before, F.lit(BEFORE))).alias("before"),
                        F.when(i % 2 == 1, F.left(after, F.lit(AFTER))).alias("after"))

    numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / _BLOCK).cast("int"))
    return _let(F.transform(pieces, described), lambda known: _let(
        F.transform(numbers, lambda n: F.slice(known, n * _BLOCK + 1, _BLOCK)), in_blocks))


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost first and without overlaps, as ``array<struct<start, end, value, before, after>>``.

    Positions count code points from 0, ``end`` is exclusive. ``before`` and
    ``after`` are up to 32 and 8 characters next to a match; where matches crowd,
    they reach over two of them. A null text has
    no matches. Groups of the pattern must not need backtracking into a match.
    """
    own = F.when(text.contains(_OPEN) | text.contains(_CLOSE), F.translate(text, _OPEN + _CLOSE, "??")).otherwise(text)
    pieces = F.split(F.regexp_replace(F.coalesce(own, F.lit("")), pattern, f"{_OPEN}$0{_CLOSE}"),
                     f"[{_OPEN}{_CLOSE}]", -1)
    return _let(pieces, _located)


def trained(estimator, labelled: DataFrame, features: list[str], max_rows: int, seed: int = 5):
    """A function that adds ``probability`` to rows with ``features``, learned from ``labelled`` rows with a ``label``.

    At most about ``max_rows`` rows, drawn by ``seed``, are used. With labels
    of one kind only, nothing can be learned, and every probability is null.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return lambda rows: rows.withColumn("probability", F.lit(None).cast("double"))
    rows = labelled.sample(min(1.0, max_rows / sum(counts.values())), seed=seed) if sum(counts.values()) > max_rows else labelled
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    model = estimator.setFeaturesCol("_features").setLabelCol("label").fit(assembler.transform(rows))
    model.setProbabilityCol("_chances").setPredictionCol("_class").setRawPredictionCol("_raw")

    def score(rows: DataFrame) -> DataFrame:
        return (model.transform(assembler.transform(rows))
                .withColumn("probability", vector_to_array("_chances")[1])
                .drop("_features", "_raw", "_chances", "_class"))

    return score


def calibrated_threshold(scored: DataFrame, precision: float) -> Column:
    """The lowest probability, in hundredths and by ``kind``, from which on ``precision`` of the labelled rows are positive.

    Kinds that never reach it get a threshold no probability can pass.
    """
    bins = (scored.where(F.col("probability").isNotNull())
            .groupBy("kind", F.floor(F.col("probability") * 100).alias("bin"))
            .agg(F.sum("label").alias("hits"), F.count("*").alias("n")).orderBy("kind", F.desc("bin")).collect())
    limits: dict[str, float] = {}
    seen: dict[str, tuple[float, int]] = {}
    for row in bins:
        hits, n = seen.get(row["kind"], (0, 0))
        seen[row["kind"]] = hits, n = hits + row["hits"], n + row["n"]
        if hits >= precision * n:
            limits[row["kind"]] = row["bin"] / 100
    limit = F.lit(2.0)
    for kind, value in limits.items():
        limit = F.when(F.col("kind") == kind, value).otherwise(limit)
    return limit
