"""Phrases that dominate each community's talk of the day, counted in bounded memory.

There are too many distinct phrases to keep a count of each. A frequent-items
sketch of each community and day keeps the common ones. Sketches can be merged,
so every micro-batch adds its own to the newest snapshot of the days it touches.
Over N occurrences a sketch that tracks ``tracked`` phrases never underestimates
a count, and overestimates it by 3.5 N / ``tracked`` at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import word_tokens
from ..functions.time import SECONDS_PER_DAY
from ..operators.heavy_hitters import candidate_bound
from .days import changes, read_days, write_days

_SKETCHES = ("topic string, n bigint, "
             "sketch struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>")
TRACKED = 4000


def phrase_occurrences(comments: DataFrame) -> DataFrame:
    """``(topic, day, phrase)``: every two words that follow each other in a body, whatever stands between them.

    Comments without a time or a body have none; ``day`` counts from 1970 in UTC.
    """
    words = comments.select("topic", F.floor(F.col("timestamp") / SECONDS_PER_DAY).cast("int").alias("day"),
                            F.filter(word_tokens("body"), lambda word: word != "").alias("words"))
    others = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, others), F.slice("words", 2, others),
                       lambda first, second: F.concat_ws(" ", first, second))
    return (words.filter(F.col("day").isNotNull() & (F.size("words") > 1))
            .select("topic", "day", F.explode(pairs).alias("phrase")))


def _common(sketches: DataFrame, share: float, tracked: int) -> DataFrame:
    """``(topic, day, phrase, est_count)`` of the phrases estimated above ``share`` of their community's day."""
    top = F.expr(f"approx_top_k_estimate(sketch, {candidate_bound(share, tracked)})")
    return (sketches.select("topic", F.date_from_unix_date("day").alias("day"), "n", F.explode(top).alias("top"))
            .filter(F.col("top.count") > F.lit(share) * F.col("n"))
            .select("topic", "day", F.col("top.item").alias("phrase"), F.col("top.count").cast("double").alias("est_count")))


def phrase_batch(comments: DataFrame, batch_id: int, work: str, share: float = 1 / 200, tracked: int = TRACKED) -> None:
    """Add a micro-batch of comments, and publish under ``changes/batch=<id>`` which common phrases it changes."""
    spark = comments.sparkSession
    new = (phrase_occurrences(comments).groupBy("topic", "day")
           .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(phrase, {tracked})").alias("sketch")).persist())
    try:
        days = [r.day for r in new.select("day").distinct().collect()]
        known = read_days(spark, f"{work}/sketches", _SKETCHES, days, before=batch_id)
        merged = (new.unionByName(known).groupBy("topic", "day")
                  .agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")))
        write_days(merged, f"{work}/sketches", batch_id)
        now = _common(read_days(spark, f"{work}/sketches", _SKETCHES, days), share, tracked)
        (changes(now, _common(known, share, tracked), ["topic", "day", "phrase"])
         .write.mode("overwrite").parquet(f"{work}/changes/batch={batch_id}"))
    finally:
        new.unpersist()


def phrase_writer(comments: DataFrame, work: str, checkpoint: str, share: float = 1 / 200, tracked: int = TRACKED):
    """A stream writer that keeps the common phrases of a comment stream under ``work`` up to date."""
    return (comments.writeStream.foreachBatch(lambda batch, batch_id: phrase_batch(batch, batch_id, work, share, tracked))
            .option("checkpointLocation", checkpoint))


def top_phrases(spark: SparkSession, work: str, share: float = 1 / 200, tracked: int = TRACKED) -> DataFrame:
    """``(topic, day, phrase, est_count)``: all phrases above ``share`` of their community's day, and none far below it."""
    return _common(read_days(spark, f"{work}/sketches", _SKETCHES), share, tracked)
