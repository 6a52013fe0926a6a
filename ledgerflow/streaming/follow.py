"""Following announced blocks until they turn up in the archive.

Announcements and blocks are read as streams and meet in a running aggregate
by chain and hash, so either may come first and neither is given up. The
state lives in the checkpoint: a restarted job still waits for what it waited
for.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_exists
from .changelog import latest_values, publish_updates

# The column that holds a block's height, by chain.
HEIGHTS = {"eth": "number", "btc": "height"}


def announced_blocks(announcements: DataFrame, blocks: dict[str, DataFrame]) -> DataFrame:
    """Running ``(chain, hash, announcements, first_announced, found, height)`` over streams of announcements and blocks.

    ``blocks`` has a stream for each chain. Hashes that only blocks have are
    part of the state, with 0 announcements. Repeated blocks change nothing.
    """
    events = [announcements.filter(F.col("chain").isin(list(blocks)))
              .select("chain", "hash", "announced_at", F.lit(None).cast("bigint").alias("height"), F.lit(False).alias("is_block"))]
    events += [rows.select(F.lit(chain).alias("chain"), "hash", F.lit(None).cast("timestamp").alias("announced_at"),
                           F.col(HEIGHTS[chain]).cast("bigint").alias("height"), F.lit(True).alias("is_block"))
               for chain, rows in blocks.items()]
    return (reduce(DataFrame.unionByName, events).groupBy("chain", "hash")
            .agg(F.count(F.when(~F.col("is_block"), 1)).alias("announcements"), F.min("announced_at").alias("first_announced"),
                 F.max("is_block").alias("found"), F.max("height").alias("height")))


def follow_blocks(announcements: DataFrame, blocks: dict[str, DataFrame], read_blocks: Callable[[str], DataFrame],
                  work: str, checkpoint: str):
    """A stream writer that keeps ``work/status`` up to date and publishes found blocks under ``work/found/<chain>``.

    ``read_blocks(chain)`` opens the block table anew for every micro-batch
    that finds blocks. A block's record is published again when it is
    announced again.
    """

    def publish(changed: DataFrame, batch_id: int) -> None:
        found = changed.filter("found AND announcements > 0")
        for row in found.select("chain").distinct().collect():
            (read_blocks(row.chain).join(found.filter(F.col("chain") == row.chain).select("hash"), "hash", "left_semi")
             .dropDuplicates(["hash"]).write.mode("overwrite").parquet(f"{work}/found/{row.chain}/batch={batch_id}"))

    return publish_updates(announced_blocks(announcements, blocks), f"{work}/status", checkpoint, on_batch=publish, keys=["chain", "hash"])


def block_status(spark: SparkSession, work: str) -> DataFrame:
    """The latest status of every announced block."""
    return latest_values(spark, f"{work}/status", ["chain", "hash"]).filter("announcements > 0")


def found_blocks(spark: SparkSession, work: str, chain: str) -> DataFrame | None:
    """The full record of every announced block of ``chain`` that has turned up, or None before the first."""
    path = f"{work}/found/{chain}"
    return spark.read.parquet(path).drop("batch").dropDuplicates(["hash"]) if table_exists(spark, path) else None
