"""Alerts for sudden price moves, kept right as ticks arrive in any order.

A pair's price in a minute is the mean of its ticks there, and it is compared
with the pair's latest earlier minute that has a tick. Late ticks change both,
so alerts are corrected and withdrawn. Totals by pair and minute are kept as
daily snapshots. Only the first and last minute of a pair's day matter to other
days; these edges form a small table, in which moves over the end of a day show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import nearest_bucket
from ..operators.ticks import valid_ticks
from ..sources.tables import read_newest
from .days import changes, read_days, write_days

PAIR = ["FROMSYMBOL", "TOSYMBOL"]
_PAIR_SCHEMA = "FROMSYMBOL string, TOSYMBOL string"
_TOTALS = f"{_PAIR_SCHEMA}, bucket bigint, s double, n bigint"
_ALERTS = f"{_PAIR_SCHEMA}, bucket bigint, previous_price double, price double, change double"
_EDGES = f"{_PAIR_SCHEMA}, first_bucket bigint, first_price double, last_bucket bigint, last_price double, day int"


def _moved(threshold: float) -> Column:
    return F.abs(F.col("price") - F.col("previous_price")) > threshold * F.col("previous_price")


def _alerts(rows: DataFrame, threshold: float) -> DataFrame:
    """The rows whose price is off ``previous_price`` by more than ``threshold`` of it, with the ``change``."""
    return (rows.filter(_moved(threshold)).withColumn("change", F.col("price") / F.col("previous_price") - 1)
            .select(*PAIR, "bucket", "previous_price", "price", "change", "day"))


def minute_alerts(prices: DataFrame, threshold: float) -> DataFrame:
    """Alerts of ``prices(pair, day, bucket, price)`` against the minute before on the same day."""
    by_day = Window.partitionBy(*PAIR, "day").orderBy("bucket")
    return _alerts(prices.withColumn("previous_price", F.lag("price").over(by_day)), threshold)


def edge_alerts(edges: DataFrame, threshold: float) -> DataFrame:
    """Alerts of each day's first minute against the last one of an earlier day; a pair has one row a day in ``edges``."""
    by_pair = Window.partitionBy(*PAIR).orderBy("day")
    firsts = edges.select(*PAIR, "day", F.col("first_bucket").alias("bucket"), F.col("first_price").alias("price"),
                          F.lag("last_price").over(by_pair).alias("previous_price"))
    return _alerts(firsts, threshold)


def current_alerts(spark: SparkSession, work: str, threshold: float, days: list[int] | None = None,
                   before: int | None = None) -> DataFrame:
    """All alerts as of the newest micro-batch (below ``before``): those within ``days``, and all over the ends of days."""
    inside = read_days(spark, f"{work}/alerts", _ALERTS, days, before)
    edges = read_newest(spark, f"{work}/edges", "batch", before)
    return inside if edges is None else inside.unionByName(edge_alerts(edges, threshold))


def alert_batch(ticks: DataFrame, batch_id: int, work: str, threshold: float = 0.1, width: int = 60) -> None:
    """Apply a micro-batch of ticks, and publish under ``changes/batch=<id>`` what it changes (see ``days.changes``)."""
    spark = ticks.sparkSession
    bucket = nearest_bucket("LASTUPDATE", width)
    new = (valid_ticks(ticks).groupBy(*PAIR, bucket.alias("bucket")).agg(F.sum("PRICE").alias("s"), F.count("*").alias("n"))
           .withColumn("day", F.floor(F.col("bucket") * width / 86400).cast("int")).persist())
    try:
        days = [r.day for r in new.select("day").distinct().collect()]
        totals = (new.unionByName(read_days(spark, f"{work}/totals", _TOTALS, days, before=batch_id))
                  .groupBy(*PAIR, "day", "bucket").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
        write_days(totals, f"{work}/totals", batch_id)
        prices = (read_days(spark, f"{work}/totals", _TOTALS, days)
                  .select(*PAIR, "day", "bucket", (F.col("s") / F.col("n")).alias("price")))
        # Days whose alerts are all withdrawn need an empty snapshot, so one row a day without a pair stays in each.
        marks = spark.createDataFrame([(day,) for day in days], "day int")
        write_days(minute_alerts(prices, threshold).unionByName(marks, allowMissingColumns=True), f"{work}/alerts", batch_id)
        edges = prices.groupBy(*PAIR, "day").agg(
            F.min(F.struct("bucket", "price")).alias("first"), F.max(F.struct("bucket", "price")).alias("last")).select(
            *PAIR, F.col("first.bucket").alias("first_bucket"), F.col("first.price").alias("first_price"),
            F.col("last.bucket").alias("last_bucket"), F.col("last.price").alias("last_price"), "day")
        known = read_newest(spark, f"{work}/edges", "batch", before=batch_id)
        if known is not None:
            edges = edges.unionByName(known.filter(~F.col("day").isin(days)))
        edges.coalesce(1).write.mode("overwrite").parquet(f"{work}/edges/batch={batch_id}")
        now, old = (current_alerts(spark, work, threshold, days, before).dropna(subset=PAIR).drop("day") for before in (None, batch_id))
        changes(now, old, [*PAIR, "bucket"]).write.mode("overwrite").parquet(f"{work}/changes/batch={batch_id}")
    finally:
        new.unpersist()


def alert_writer(ticks: DataFrame, work: str, checkpoint: str, threshold: float = 0.1):
    """A stream writer that keeps the alerts of a tick stream under ``work`` up to date."""
    return (ticks.writeStream.foreachBatch(lambda batch, batch_id: alert_batch(batch, batch_id, work, threshold))
            .option("checkpointLocation", checkpoint))


def price_alerts(spark: SparkSession, work: str, threshold: float = 0.1) -> DataFrame:
    """``(FROMSYMBOL, TOSYMBOL, bucket, previous_price, price, change)`` of all alerts that hold now."""
    return current_alerts(spark, work, threshold).dropna(subset=PAIR).drop("day")
