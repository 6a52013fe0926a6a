"""Speed-layer aggregates kept up to date as ticks and blocks arrive.

These are streaming counterparts of batch questions. Late rows count like any
other, so no watermark bounds them; state is per key (pair or miner), which
grows with the number of keys, not with rows. Block prices keep totals by minute
and the blocks of each day in tables instead, so no key ever holds a collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import nearest_bucket
from ..operators.ticks import for_pair, running_price_by_pair, valid_ticks
from ..sources.tables import read_newest
from .days import read_days, write_days


def running_avg_price(ticks: DataFrame) -> DataFrame:
    """(FROMSYMBOL, TOSYMBOL, ticks, avg_price) over the valid ticks seen so far."""
    return running_price_by_pair(valid_ticks(ticks))


def miner_totals(blocks: DataFrame) -> DataFrame:
    """Per miner: block rows, transaction total and gas total seen so far.

    Summing the latest row of every miner gives the stream's block count,
    mean transactions and mean gas, and the number of miners is the number of
    keys, an exact distinct count without a distinct aggregate.
    """
    return (blocks.groupBy("miner")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("transactions")).cast("bigint").alias("txs"),
                 F.sum("gasUsed").cast("bigint").alias("gas")))


def stats_from_miner_totals(per_miner: DataFrame) -> DataFrame:
    """One row: block_count, avg_txs, avg_gas_used, miner_count from per-miner totals."""
    rows = F.sum("rows")
    return per_miner.agg(
        F.coalesce(rows, F.lit(0)).cast("bigint").alias("block_count"),
        (F.sum("txs") / rows).cast("double").alias("avg_txs"),
        (F.sum("gas") / rows).cast("double").alias("avg_gas_used"),
        F.count(F.lit(1)).cast("bigint").alias("miner_count"))


def roll_miner_snapshot(changed: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Write the per-miner totals as of ``batch_id``: the previous snapshot with the changed miners replaced.

    A snapshot has one row per miner ever seen, so reading it costs the
    number of miners, not the age of the stream; a retried batch rebuilds
    the same snapshot from the same predecessor.
    """
    spark = changed.sparkSession
    cols = ["miner", "rows", "txs", "gas"]
    previous = read_newest(spark, path, "batch", before=batch_id)
    snapshot = changed.select(*cols)
    if previous is not None:
        snapshot = previous.select(*cols).join(snapshot.select("miner"), "miner", "left_anti").unionByName(snapshot)
    snapshot.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return spark.read.parquet(f"{path}/batch={batch_id}")


def block_price_events(blocks: DataFrame, ticks: DataFrame, symbol: str = "ETH", width: int = 60) -> DataFrame:
    """One stream of block and tick events, each with its nearest-minute bucket and UTC day."""
    b = blocks.select(F.lit(False).alias("is_tick"), nearest_bucket("timestamp", width).alias("bucket"),
                      "hash", "timestamp", F.lit(None).cast("double").alias("price"))
    t = for_pair(valid_ticks(ticks), symbol).select(
        F.lit(True).alias("is_tick"), nearest_bucket("LASTUPDATE", width).alias("bucket"),
        F.lit(None).cast("string").alias("hash"), F.lit(None).cast("bigint").alias("timestamp"),
        F.col("PRICE").alias("price"))
    day = F.floor(F.col("bucket") * width / 86400).cast("int")
    return b.unionByName(t).withColumn("day", day)


_TOTALS = "bucket bigint, s double, n bigint"
_BLOCKS = "bucket bigint, hash string, timestamp bigint"


def price_blocks_batch(events: DataFrame, batch_id: int, work: str) -> None:
    """Apply one micro-batch of block and tick events and publish the prices it may change.

    ``work`` holds daily snapshots of ``totals`` (tick sum and count of each
    bucket) and ``blocks`` (each distinct (hash, timestamp) with its bucket),
    and under ``prices/batch=<id>`` what each batch published. A batch reads
    the newest snapshots of the days it touches, however many came before.
    """
    spark = events.sparkSession
    ev = events.persist()
    try:
        touched = ev.select("day", "bucket").distinct()
        days = [r.day for r in touched.select("day").distinct().collect()]
        totals = (ev.filter("is_tick").select("day", "bucket", F.col("price").alias("s"), F.lit(1).alias("n"))
                  .unionByName(read_days(spark, f"{work}/totals", _TOTALS, days, before=batch_id))
                  .groupBy("day", "bucket").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
        write_days(totals, f"{work}/totals", batch_id)
        blocks = (ev.filter(~F.col("is_tick")).select("day", "bucket", "hash", "timestamp")
                  .unionByName(read_days(spark, f"{work}/blocks", _BLOCKS, days, before=batch_id)).distinct())
        write_days(blocks, f"{work}/blocks", batch_id)
        _priced(spark, work, days).join(touched, ["day", "bucket"], "left_semi").select("hash", "timestamp", "avg_price") \
            .write.mode("overwrite").parquet(f"{work}/prices/batch={batch_id}")
    finally:
        ev.unpersist()


def _priced(spark: SparkSession, work: str, days: list[int] | None = None) -> DataFrame:
    """The price of every block with a tick in its bucket, by the newest snapshots."""
    totals, blocks = (read_days(spark, f"{work}/{name}", schema, days) for name, schema in (("totals", _TOTALS), ("blocks", _BLOCKS)))
    return blocks.join(totals, ["day", "bucket"]).select("day", "bucket", "hash", "timestamp", (F.col("s") / F.col("n")).alias("avg_price"))


def block_price_writer(blocks: DataFrame, ticks: DataFrame, work: str, checkpoint: str,
                       symbol: str = "ETH", width: int = 60):
    """A stream writer keeping block prices up to date as blocks and ticks arrive in any order."""
    events = block_price_events(blocks, ticks, symbol, width)
    return (events.writeStream.foreachBatch(lambda batch, batch_id: price_blocks_batch(batch, batch_id, work))
            .option("checkpointLocation", checkpoint))


def latest_block_prices(spark: SparkSession, work: str) -> DataFrame:
    """(hash, timestamp, avg_price): the current price of every priced block."""
    return _priced(spark, work).select("hash", "timestamp", "avg_price")
