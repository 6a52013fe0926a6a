"""Looking up announced blocks in the block table as announcements stream in.

Adaptive execution is off inside streaming queries and a micro-batch carries
no size statistics, so a plain stream-static join would shuffle the whole
block table in every micro-batch. Here each micro-batch is counted first: up
to ``broadcast_rows`` announcements are broadcast and the block table is only
scanned, never shuffled; a larger batch takes an ordinary shuffle join. Up to
``pushed_hashes`` different hashes are looked for by the scan itself: in a table
sorted by hash, or with Bloom filters on it, most of the files are skipped. Every
micro-batch writes its own ``batch=<id>`` folder with overwrite, so a retried
batch replaces its output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.blocks import resolve_announced
from ..sources.tables import path_exists

# Largest micro-batch of announcements that is broadcast to the block scan.
BROADCAST_ROWS = 100_000
# Most hashes that are compared one by one in the scan of the block table.
PUSHED_HASHES = 100


def with_hashes(blocks: DataFrame, hashes: list[str]) -> DataFrame:
    """The rows of ``blocks`` with one of ``hashes``; files and row groups that can't hold any are not read.

    Single comparisons are used, as Spark turns a longer ``IN`` into a range.
    """
    return blocks.filter(reduce(or_, (F.col("hash") == value for value in hashes), F.lit(False)))


def resolve_stream(announcements: DataFrame, read_blocks: Callable[[], DataFrame], chain: str, out: str,
                   checkpoint: str, broadcast_rows: int = BROADCAST_ROWS, pushed_hashes: int = PUSHED_HASHES):
    """A stream writer that looks up each micro-batch of announcements in the block table.

    ``read_blocks`` opens the table anew for every micro-batch, so blocks that
    were archived meanwhile are found. Announcements without a block are kept
    beside the checkpoint and looked up again with every later micro-batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, waiting = batch.sparkSession, f"{checkpoint}-waiting"
        wanted = batch.filter(F.col("chain") == F.lit(chain)).select("chain", "hash", "announced_at")
        if batch_id and path_exists(spark, f"{waiting}/{batch_id - 1}"):
            wanted = wanted.unionByName(spark.read.schema(wanted.schema).parquet(f"{waiting}/{batch_id - 1}"))
        wanted = wanted.persist()
        side = F.broadcast(wanted) if wanted.count() <= broadcast_rows else wanted
        hashes = [r.hash for r in wanted.select("hash").distinct().limit(pushed_hashes + 1).collect()]
        blocks = read_blocks() if len(hashes) > pushed_hashes else with_hashes(read_blocks(), hashes)
        resolve_announced(side, blocks, chain).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        found = spark.read.parquet(f"{out}/batch={batch_id}").select("hash").distinct()
        wanted.join(found, "hash", "left_anti").select(wanted.columns).write.mode("overwrite").parquet(f"{waiting}/{batch_id}")
        wanted.unpersist()

    return (announcements.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint))
