"""Heavy hitters in bounded memory: a frequent-items sketch names candidates, and a second pass counts them exactly.

The sketch tracks at least ``tracked`` items and never underestimates; over N
occurrences it overestimates by 3.5 N / ``tracked`` at most. All words that
hold a share s are therefore among the 1 / (s - 3.5 / tracked) words with the
greatest estimates. So few words fit into a filter of the second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def candidate_bound(share: float, tracked: int) -> int:
    """Most words whose estimate can reach ``share`` of all occurrences."""
    slack = share - 3.5 / tracked
    if slack <= 0:
        raise ValueError("too few tracked words for this share")
    return int(1.0 / slack) + 1


def heavy_hitters(words: DataFrame, share: float = 1 / 200, limit: int = 100, tracked: int = 10_000) -> DataFrame:
    """(word, est_count) for words holding at least ``share`` of all occurrences, the ``limit`` largest.

    ``words`` has one row per occurrence in a ``word`` column.
    """
    found = words.agg(F.count("word").alias("total"),
                      F.expr(f"approx_top_k(word, {candidate_bound(share, tracked)}, {tracked})").alias("top")).first()
    candidates = [item["item"] for item in found.top or []]
    return (words.filter(F.col("word").isin(candidates)).groupBy("word")
            .agg(F.count(F.lit(1)).cast("double").alias("est_count"))
            .filter(F.col("est_count") >= F.lit(share * found.total))
            .orderBy(F.col("est_count").desc(), "word").limit(limit))
