"""Block statistics and block-table maintenance.

Archived block tables keep every delivery, so a block can appear in several
identical rows, and forks put several blocks at one height. Row-level
statistics count every row; "blocks" statistics count distinct hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_day
from .pointers import deepest_descendants


def _tx_count():
    return F.size("transactions")


def avg_transactions(blocks: DataFrame) -> DataFrame:
    """Mean number of transactions per block row (empty lists count 0)."""
    return blocks.agg(F.avg(_tx_count()).cast("double").alias("avg_txs"))


def avg_gas_used(blocks: DataFrame) -> DataFrame:
    return blocks.agg(F.avg("gasUsed").cast("double").alias("avg_gas_used"))


def block_count(blocks: DataFrame) -> DataFrame:
    return blocks.agg(F.count(F.lit(1)).alias("block_count"))


def distinct_miners(blocks: DataFrame) -> DataFrame:
    """Exact number of distinct miner strings (case-sensitive)."""
    return blocks.agg(F.count_distinct("miner").alias("miner_count"))


def block_stream_stats(blocks: DataFrame) -> DataFrame:
    """Block rows, mean transactions, mean gas used and distinct miners, in one row."""
    return blocks.agg(F.count(F.lit(1)).alias("block_count"),
                      F.avg(_tx_count()).cast("double").alias("avg_txs"),
                      F.avg("gasUsed").cast("double").alias("avg_gas_used"),
                      F.count_distinct("miner").alias("miner_count"))


def miner_block_stats(blocks: DataFrame) -> DataFrame:
    """Per miner: rows, distinct hashes, mean gas used and mean transactions."""
    return (blocks.groupBy("miner")
            .agg(F.count(F.lit(1)).alias("block_rows"), F.count_distinct("hash").alias("blocks"),
                 F.avg("gasUsed").cast("double").alias("avg_gas_used"),
                 F.avg(_tx_count()).cast("double").alias("avg_txs")))


def daily_block_stats(blocks: DataFrame) -> DataFrame:
    """Per UTC day of timestamp: rows, distinct hashes, mean gas, mean transactions, distinct miners."""
    return (blocks.withColumn("day", utc_day("timestamp")).groupBy("day")
            .agg(F.count(F.lit(1)).alias("block_rows"), F.count_distinct("hash").alias("blocks"),
                 F.avg("gasUsed").cast("double").alias("avg_gas_used"),
                 F.avg(_tx_count()).cast("double").alias("avg_txs"),
                 F.count_distinct("miner").alias("miners")))


def approx_miners_by_day(blocks: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct miners per UTC day from a theta sketch per day.

    The sketch keeps at most 2**lg_nom_entries hashes per group, is exact
    while a day has fewer distinct miners than that, and beyond it has a
    relative standard error of about 1 / sqrt(2**lg_nom_entries).
    """
    return (blocks.withColumn("day", utc_day("timestamp")).groupBy("day")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("miner", lg_nom_entries))
                 .cast("double").alias("miners_estimate")))


def duplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Hashes archived in two or more rows, with their number of copies."""
    return (blocks.groupBy("hash").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def fork_heights(blocks: DataFrame) -> DataFrame:
    """Heights with two or more distinct hashes, with miners and first/last timestamps."""
    return (blocks.groupBy("number")
            .agg(F.count_distinct("hash").alias("blocks"), F.count_distinct("miner").alias("miners"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .filter(F.col("blocks") >= 2))


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per hash; rows sharing a hash are copies of one block."""
    return blocks.dropDuplicates(["hash"])


def block_transactions(blocks: DataFrame) -> DataFrame:
    """One row per (distinct block, element of its transaction list) with its 0-based position."""
    slim = distinct_blocks(blocks.select("hash", "number", "timestamp", "transactions"))
    return slim.select("hash", "number", "timestamp",
                       F.posexplode("transactions").alias("position", "tx_hash"))


def resolve_announced(announcements: DataFrame, blocks: DataFrame, chain: str) -> DataFrame:
    """Full block rows for each announcement of ``chain``; repeats on either side multiply.

    Works with a streaming announcement frame against a static block table.
    """
    wanted = announcements.filter(F.col("chain") == F.lit(chain)).select("hash", "announced_at")
    joined = wanted.join(blocks, "hash", "inner")
    return joined.select("announced_at", *blocks.columns)


def block_intervals_by_day(blocks: DataFrame) -> DataFrame:
    """Seconds between consecutive archived heights, per UTC day of the later height.

    Each height's time is the earliest timestamp archived at it; a height
    and the next one are paired by an equi-join on number + 1, so the work
    spreads over all tasks instead of one global ordering. Gaps in the
    archive leave those pairs out.
    """
    heights = blocks.groupBy("number").agg(F.min("timestamp").alias("t"))
    nxt = heights.select((F.col("number") - 1).alias("number"), F.col("t").alias("t_next"))
    pairs = heights.join(nxt, "number", "inner")
    gap = F.col("t_next") - F.col("t")
    return (pairs.groupBy(utc_day("t_next").alias("day"))
            .agg(F.count(F.lit(1)).alias("intervals"), F.avg(gap).cast("double").alias("avg_seconds"),
                 F.max(gap).alias("max_seconds")))


def miner_daily_share(blocks: DataFrame) -> DataFrame:
    """Per UTC day and miner: distinct blocks mined and their share of the day's distinct blocks."""
    mined = (blocks.select(utc_day("timestamp").alias("day"), "miner", "hash").distinct())
    per_miner = mined.groupBy("day", "miner").agg(F.count(F.lit(1)).alias("blocks"))
    per_day = mined.groupBy("day").agg(F.count(F.lit(1)).alias("day_blocks"))
    return (per_miner.join(per_day, "day", "inner")
            .select("day", "miner", "blocks", (F.col("blocks") / F.col("day_blocks")).alias("share")))


def latest_block_per_miner(blocks: DataFrame) -> DataFrame:
    """Each miner's most recent block: greatest timestamp, ties to the greatest hash."""
    latest = blocks.groupBy("miner").agg(F.max(F.struct("timestamp", "hash", "number")).alias("b"))
    return latest.select("miner", F.col("b.hash").alias("hash"), F.col("b.number").alias("number"),
                         F.col("b.timestamp").alias("timestamp"))


def hourly_gas_by_miner(blocks: DataFrame) -> DataFrame:
    """Per UTC hour and miner: distinct blocks, gas used over them and share of the hour's gas.

    Repeated rows of a block count once: blocks are reduced to one row per
    hash before summing.
    """
    from ..functions.time import utc_hour_start
    distinct = distinct_blocks(blocks.select("hash", "miner", "timestamp", "gasUsed"))
    per_miner = (distinct.groupBy(utc_hour_start("timestamp").alias("hour"), "miner")
                 .agg(F.count(F.lit(1)).alias("blocks"), F.sum("gasUsed").alias("gas_used")))
    per_hour = per_miner.groupBy("hour").agg(F.sum("gas_used").alias("hour_gas"))
    share = F.when(F.col("hour_gas") != 0, F.col("gas_used") / F.col("hour_gas"))
    return (per_miner.join(per_hour, "hour", "inner")
            .select("hour", "miner", "blocks", "gas_used", share.alias("gas_share")))


def miner_fork_losses(blocks: DataFrame) -> DataFrame:
    """Per miner: blocks at fork heights and those among them that lost.

    A fork height has two or more distinct hashes. A block there lost when no
    archived block names it as parent while a sibling at its height is named:
    the chain went on from the sibling. Built from equi-joins and grouping only.
    """
    distinct = distinct_blocks(blocks.select("hash", "number", "miner", "parentHash"))
    forks = (distinct.groupBy("number").agg(F.count(F.lit(1)).alias("siblings"))
             .filter(F.col("siblings") >= 2).select("number"))
    at_forks = distinct.join(forks, "number", "left_semi")
    named = distinct.select(F.col("parentHash").alias("hash")).distinct().withColumn("has_child", F.lit(True))
    marked = at_forks.join(named, "hash", "left").withColumn("has_child", F.coalesce("has_child", F.lit(False)))
    continued = marked.groupBy("number").agg(F.max(F.col("has_child").cast("int")).alias("continued"))
    judged = marked.join(continued, "number", "inner")
    lost = (~F.col("has_child")) & (F.col("continued") == 1)
    return (judged.groupBy("miner")
            .agg(F.count(F.lit(1)).alias("fork_blocks"), F.count(F.when(lost, 1)).alias("lost_blocks")))


def lost_branches(headers: DataFrame) -> DataFrame:
    """``(hash, number, miner, depth)`` of every block that a sibling outgrew, with the blocks its own branch reached.

    A child names its parent's hash and is one higher, so a branch is as long
    as the heights from its first to its highest block. Siblings share parent
    and height; those that tie for the longest branch are not lost.
    """
    blocks = distinct_blocks(headers.select("hash", "number", "miner", "parentHash"))
    parents = blocks.select(F.col("hash").alias("parentHash"), (F.col("number") + 1).alias("number"),
                            F.col("hash").alias("parent"))
    tree = blocks.join(parents, ["parentHash", "number"], "left")
    deepest = deepest_descendants(tree.select(F.col("hash").alias("node"), "parent", F.col("number").alias("level")))
    reach = (blocks.join(deepest.withColumnRenamed("node", "hash"), "hash")
             .withColumn("depth", F.col("deepest") - F.col("number") + 1))
    longest = reach.groupBy("parentHash", "number").agg(F.max("depth").alias("longest"))
    return (reach.join(longest, ["parentHash", "number"]).filter(F.col("depth") < F.col("longest"))
            .select("hash", "number", "miner", "depth"))
