"""Walks over links: block chain depth, lost forks and settled transactions, comment threads and the influence of their authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.blocks import lost_branches
from ..operators.influence import author_influence
from ..operators.pointers import DEAD, PENDING, RESOLVED, resolve_chains
from ..operators.settlement import settled_transactions
from ..sources.tables import read_table

# Expected-result SQL (DuckDB dialect), used by the tests.
TRANSACTION_SETTLEMENT_SQL = """
WITH RECURSIVE b AS (SELECT hash, min(number) AS number, min(parentHash) AS parentHash FROM eth_blocks GROUP BY 1),
     line AS (SELECT hash, parentHash, number, number AS top FROM b
              UNION ALL SELECT b.hash, b.parentHash, b.number, top FROM line JOIN b ON b.hash = line.parentHash AND b.number = line.number - 1),
     reach AS (SELECT hash, parentHash, number, max(top) AS top FROM line GROUP BY 1, 2, 3),
     dropped AS (SELECT DISTINCT x.hash, x.number FROM reach x JOIN reach y ON x.parentHash = y.parentHash AND x.number = y.number AND y.top > x.top
                 UNION SELECT b.hash, b.number FROM dropped d JOIN b ON b.parentHash = d.hash AND b.number = d.number + 1),
     kept AS (SELECT hash, number FROM b WHERE hash NOT IN (SELECT hash FROM dropped)),
     listed AS (SELECT DISTINCT hash, unnest(transactions) AS tx_hash FROM eth_blocks),
     found AS (SELECT tx_hash, count(k.hash) AS n, max(k.hash) AS hash, max(k.number) AS number
               FROM listed LEFT JOIN kept k USING (hash) WHERE tx_hash IS NOT NULL GROUP BY 1)
SELECT tx_hash, CASE WHEN n = 1 THEN hash END AS hash, CASE WHEN n = 1 THEN number END AS number,
       CASE WHEN n = 1 THEN (SELECT max(number) FROM kept) - number + 1 ELSE 0 END AS confirmations
FROM found"""


def chain_nodes(blocks: DataFrame) -> DataFrame:
    """Pointer-walk input for blocks: a block whose parent is not archived is a root."""
    links = blocks.groupBy("hash").agg(F.min("parentHash").alias("parent"))
    archived = links.select(F.col("hash").alias("parent"), F.lit(True).alias("known"))
    with_known = links.join(archived, "parent", "left")
    known = F.col("known").isNotNull()
    return with_known.select(
        F.col("hash").alias("node"),
        F.when(known, F.col("parent")).alias("next"),
        F.when(known, F.lit(PENDING)).otherwise(F.lit(RESOLVED)).alias("state"),
        F.when(~known, F.col("hash")).alias("label"))


def chain_depth(blocks: DataFrame) -> DataFrame:
    """(hash, depth, root_hash): parent steps to the earliest archived ancestor, and that ancestor."""
    resolved = resolve_chains(chain_nodes(blocks))
    return resolved.select(F.col("node").alias("hash"), "depth", F.col("label").alias("root_hash"))


def thread_nodes(comments: DataFrame) -> DataFrame:
    """Pointer-walk input for comments.

    A comment whose rows disagree on ``parrent_id`` has an unknown link.
    ``t3_X`` puts it at the top of post X; ``t1_Y`` makes it a reply to Y when
    Y is archived; anything else ends its walk without a thread.
    """
    links = (comments.groupBy("id")
             .agg(F.min("parrent_id").alias("link"), F.count_distinct("parrent_id").alias("links")))
    link = F.when(F.col("links") == 1, F.col("link"))
    parsed = links.select(
        "id",
        F.when(link.startswith("t3_"), F.substring(link, 4, 1 << 30)).alias("post"),
        F.when(link.startswith("t1_"), F.substring(link, 4, 1 << 30)).alias("parent"))
    archived = links.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    # Only replies are joined: all other comments would meet in one task under a null parent.
    replies = parsed.where(F.col("parent").isNotNull()).join(archived, "parent", "left")
    joined = replies.unionByName(parsed.where(F.col("parent").isNull()), allowMissingColumns=True)
    top = F.col("post").isNotNull()
    reply = F.col("parent").isNotNull() & F.col("known").isNotNull()
    return joined.select(
        F.col("id").alias("node"),
        F.when(reply, F.col("parent")).alias("next"),
        F.when(top, F.lit(RESOLVED)).when(reply, F.lit(PENDING)).otherwise(F.lit(DEAD)).alias("state"),
        F.when(top, F.col("post")).alias("label"))


def thread_depth(comments: DataFrame) -> DataFrame:
    """(id, post_id, depth) of each distinct comment; null where its thread cannot be traced."""
    resolved = resolve_chains(thread_nodes(comments))
    return resolved.select(F.col("node").alias("id"), F.col("label").alias("post_id"),
                           F.col("depth").cast("int").alias("depth"))


def eth_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Chain depth and earliest archived ancestor of every archived Ethereum block."""
    return chain_depth(read_table(spark, folder, "eth_blocks"))


def comment_thread_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Post and nesting depth of every archived comment."""
    return thread_depth(read_table(spark, folder, "subreddit_comments"))


def miner_reorg_depth(spark: SparkSession, folder: str) -> DataFrame:
    """How many blocks each lost fork reached before the chain left it."""
    return lost_branches(read_table(spark, folder, "eth_headers"))


def transaction_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """The block in which every Ethereum transaction settled, with its confirmations: the lookup behind a payment check."""
    return settled_transactions(read_table(spark, folder, "eth_blocks"))


def comment_author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Influence of every comment author in the reply network; all add up to 1."""
    return author_influence(read_table(spark, folder, "subreddit_comments"))
