"""Pricing blocks by the ticks of their nearest minute.

A block is matched to every tick whose update second falls in the same
nearest-minute bucket (halves to even, see ``nearest_bucket``). Its price is
the mean PRICE over all matched (block row, tick row) pairs. Because every
copy of a block row matches the same ticks, that mean equals the bucket's tick
sum over its tick count, so the ticks are reduced to one (sum, count) row per
bucket before the join: the join never fans out, the bucket table is tiny
(one row per minute of data) and AQE can broadcast it once it has measured it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_to_timestamp, nearest_bucket
from .ticks import for_pair


def bucket_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
                width: int = 60) -> DataFrame:
    """Inner many-to-many equi-join of two frames on the nearest-``width`` bucket of their times.

    Adds ``bucket``. Right-side columns that clash with left ones are dropped.
    """
    lb = left.withColumn("bucket", nearest_bucket(left_time, width))
    keep = [c for c in right.columns if c not in lb.columns]
    rb = right.select(nearest_bucket(right_time, width).alias("bucket"), *keep)
    return lb.join(rb, "bucket", "inner")


def bucket_price_totals(rates: DataFrame, width: int = 60) -> DataFrame:
    """One row per bucket of LASTUPDATE: sum and count of PRICE."""
    return (rates.groupBy(nearest_bucket("LASTUPDATE", width).alias("bucket"))
            .agg(F.sum("PRICE").alias("price_sum"), F.count(F.lit(1)).alias("ticks")))


def block_prices(blocks: DataFrame, rates: DataFrame, symbol: str = "ETH", quote: str | None = None,
                 time_col: str = "timestamp", width: int = 60, as_epoch: bool = False,
                 ordered: bool = True) -> DataFrame:
    """Mean PRICE of the ``symbol`` ticks in each block's bucket, one row per (hash, time).

    ``rates`` must already be valid ticks. Blocks without a tick in their
    bucket are absent. Columns are (hash, block_time, avg_price), or
    (hash, <time_col>, avg_price) with ``as_epoch``; rows ascend by time.
    """
    totals = bucket_price_totals(for_pair(rates, symbol, quote), width)
    keyed = (blocks.select("hash", time_col).distinct()
             .withColumn("bucket", nearest_bucket(time_col, width)))
    priced = keyed.join(totals, "bucket", "inner")
    time_out = F.col(time_col) if as_epoch else epoch_to_timestamp(time_col).alias("block_time")
    out = priced.select("hash", time_out, (F.col("price_sum") / F.col("ticks")).alias("avg_price"))
    if ordered:
        out = out.orderBy(time_col if as_epoch else "block_time", "hash")
    return out


def unpriced_blocks(blocks: DataFrame, rates: DataFrame, symbol: str = "ETH",
                    quote: str | None = None, time_col: str = "timestamp", width: int = 60) -> DataFrame:
    """Distinct (hash, time, bucket) of blocks with no ``symbol`` tick in their bucket."""
    used = for_pair(rates, symbol, quote).select(
        nearest_bucket("LASTUPDATE", width).alias("bucket")).distinct()
    keyed = (blocks.select("hash", time_col).distinct()
             .withColumn("bucket", nearest_bucket(time_col, width)))
    return keyed.join(used, "bucket", "left_anti").select("hash", time_col, "bucket")
