"""Where transactions settled once forks are resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import distinct_blocks, lost_branches
from .pointers import DEAD, PENDING, RESOLVED, resolve_chains


def abandoned_blocks(blocks: DataFrame) -> DataFrame:
    """``(hash)`` of every block that the chain left: those that a sibling outgrew, and all that follow them."""
    headers = distinct_blocks(blocks.select("hash", "number", "miner", "parentHash"))
    parents = headers.select(F.col("hash").alias("parentHash"), (F.col("number") + 1).alias("number"), F.col("hash").alias("parent"))
    lost = lost_branches(headers).select("hash", F.lit(True).alias("lost"))
    state = F.when(F.col("lost"), RESOLVED).when(F.col("parent").isNotNull(), PENDING).otherwise(DEAD)
    nodes = (headers.join(parents, ["parentHash", "number"], "left").join(lost, "hash", "left")
             .select(F.col("hash").alias("node"), state.alias("state"), F.when(state == PENDING, F.col("parent")).alias("next"),
                     F.when(state == RESOLVED, F.col("hash")).alias("label")))
    return resolve_chains(nodes).filter(F.col("label").isNotNull()).select(F.col("node").alias("hash"))


def settled_transactions(blocks: DataFrame) -> DataFrame:
    """``(tx_hash, hash, number, confirmations)``: the block that settled each transaction, and the blocks from it to the top.

    A transaction that no remaining block lists, or more than one, is not
    settled: it has no block and 0 confirmations. Few blocks are abandoned, so
    they are joined to the blocks before the transactions are taken apart.
    """
    abandoned = abandoned_blocks(blocks)
    top = blocks.join(abandoned, "hash", "left_anti").agg(F.max("number")).first()[0]
    marked = blocks.select("hash", "number", "transactions").join(abandoned.withColumn("abandoned", F.lit(True)), "hash", "left")
    block = F.when(F.col("abandoned").isNull(), F.struct("hash", "number"))
    listed = marked.select(block.alias("block"), F.explode("transactions").alias("tx_hash")).filter(F.col("tx_hash").isNotNull())
    found = listed.groupBy("tx_hash").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    only = F.when(F.col("first.hash") == F.col("last.hash"), F.col("first"))
    return (found.select("tx_hash", only.alias("block")).select("tx_hash", "block.hash", "block.number")
            .withColumn("confirmations", F.coalesce(F.lit(top).cast("bigint") - F.col("number") + 1, F.lit(0)).cast("bigint")))
