"""Block questions: prices at blocks, block statistics, forks, lookups and the merged block table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import blocks as ops
from ..operators.bucket_join import block_prices, bucket_join, unpriced_blocks
from ..operators.last_price import last_prices
from ..operators.ticks import for_pair, valid_ticks
from ..session import new_work_dir
from ..sources.tables import path_exists, read_table, table_exists
from .views import register_views

VALID = "PRICE > 0 AND LASTUPDATE > 0"

# Expected-result SQL (DuckDB dialect, tables as views under their names), used by the tests.
ETH_BLOCK_PRICES_SQL = f"""
SELECT b.hash, make_timestamp(CAST(b.timestamp AS BIGINT) * 1000000) AS block_time, avg(r.PRICE) AS avg_price
FROM eth_blocks b
JOIN (SELECT * FROM price_ticks WHERE {VALID}) r
  ON round_even(b.timestamp / 60, 0) = round_even(r.LASTUPDATE / 60, 0)
WHERE r.FROMSYMBOL = 'ETH'
GROUP BY b.hash, b.timestamp ORDER BY b.timestamp, b.hash"""

ETH_BLOCK_PRICES_EPOCH_SQL = f"""
SELECT b.hash, b.timestamp, avg(r.PRICE) AS avg_price
FROM eth_blocks b
JOIN (SELECT * FROM price_ticks WHERE {VALID}) r
  ON round_even(b.timestamp / 60, 0) = round_even(r.LASTUPDATE / 60, 0)
WHERE r.FROMSYMBOL = 'ETH'
GROUP BY b.hash, b.timestamp ORDER BY b.timestamp, b.hash"""

EARLIEST_BLOCK_PRICES_SQL = ETH_BLOCK_PRICES_SQL + "\nLIMIT 20"

ETH_BLOCK_PRICES_USD_SQL = f"""
SELECT b.hash, make_timestamp(CAST(b.timestamp AS BIGINT) * 1000000) AS block_time, avg(r.PRICE) AS avg_price
FROM eth_blocks b
JOIN (SELECT * FROM price_ticks WHERE {VALID}) r
  ON round_even(b.timestamp / 60, 0) = round_even(r.LASTUPDATE / 60, 0)
WHERE r.FROMSYMBOL = 'ETH' AND r.TOSYMBOL = 'USD'
GROUP BY b.hash, b.timestamp ORDER BY b.timestamp, b.hash"""

BTC_BLOCK_PRICES_SQL = f"""
SELECT b.hash, make_timestamp(CAST(b.time AS BIGINT) * 1000000) AS block_time, avg(r.PRICE) AS avg_price
FROM btc_blocks b
JOIN (SELECT * FROM price_ticks WHERE {VALID}) r
  ON round_even(b.time / 60, 0) = round_even(r.LASTUPDATE / 60, 0)
WHERE r.FROMSYMBOL = 'BTC' AND r.TOSYMBOL = 'USD' AND b.time <> 0
GROUP BY b.hash, b.time ORDER BY b.time, b.hash"""

BLOCK_TICK_MATCHES_SQL = f"""
SELECT b.hash, b.timestamp, CAST(round_even(b.timestamp / 60, 0) AS BIGINT) AS bucket,
       r.LASTUPDATE, r.TOSYMBOL, r.PRICE
FROM eth_blocks b
JOIN (SELECT * FROM price_ticks WHERE {VALID} AND FROMSYMBOL = 'ETH') r
  ON round_even(b.timestamp / 60, 0) = round_even(r.LASTUPDATE / 60, 0)"""

UNPRICED_ETH_BLOCKS_SQL = f"""
SELECT DISTINCT b.hash, b.timestamp, CAST(round_even(b.timestamp / 60, 0) AS BIGINT) AS bucket
FROM eth_blocks b
WHERE NOT EXISTS (SELECT 1 FROM price_ticks r
                  WHERE r.PRICE > 0 AND r.LASTUPDATE > 0 AND r.FROMSYMBOL = 'ETH'
                    AND round_even(r.LASTUPDATE / 60, 0) = round_even(b.timestamp / 60, 0))"""

AVG_TRANSACTIONS_PER_BLOCK_SQL = "SELECT avg(len(transactions)) AS avg_txs FROM eth_blocks"
AVG_GAS_USED_SQL = "SELECT avg(gasUsed) AS avg_gas_used FROM eth_blocks"
BLOCK_COUNT_SQL = "SELECT count(*) AS block_count FROM eth_blocks"
DISTINCT_MINERS_SQL = "SELECT count(DISTINCT miner) AS miner_count FROM eth_blocks"

MINER_BLOCK_STATS_SQL = """
SELECT miner, count(*) AS block_rows, count(DISTINCT hash) AS blocks,
       avg(gasUsed) AS avg_gas_used, avg(len(transactions)) AS avg_txs
FROM eth_blocks GROUP BY miner"""

DAILY_BLOCK_STATS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day,
       count(*) AS block_rows, count(DISTINCT hash) AS blocks, avg(gasUsed) AS avg_gas_used,
       avg(len(transactions)) AS avg_txs, count(DISTINCT miner) AS miners
FROM eth_blocks GROUP BY 1"""

DUPLICATE_BLOCKS_SQL = """
SELECT hash, count(*) AS copies FROM eth_blocks GROUP BY hash HAVING count(*) >= 2"""

FORK_HEIGHTS_SQL = """
SELECT number, count(DISTINCT hash) AS blocks, count(DISTINCT miner) AS miners,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM eth_blocks GROUP BY number HAVING count(DISTINCT hash) >= 2"""

BLOCK_TRANSACTIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (hash) hash, number, timestamp, transactions FROM eth_blocks)
SELECT hash, number, timestamp, CAST(i - 1 AS INTEGER) AS position, transactions[i] AS tx_hash
FROM d, range(1, len(transactions) + 1) AS t(i)"""

MERGE_ETH_BLOCKS_BY_HASH_SQL = "SELECT DISTINCT ON (hash) * FROM eth_blocks"

RESOLVE_ANNOUNCED_ETH_BLOCKS_SQL = """
SELECT timezone('UTC', a.announced_at) AS announced_at, b.*
FROM block_announcements a JOIN eth_blocks b ON a.hash = b.hash
WHERE a.chain = 'eth'"""

RESOLVE_ANNOUNCED_BTC_BLOCKS_SQL = """
SELECT timezone('UTC', a.announced_at) AS announced_at, b.*
FROM block_announcements a JOIN btc_blocks b ON a.hash = b.hash
WHERE a.chain = 'btc'"""


def _shared(spark: SparkSession, folder: str):
    views = register_views(spark, folder, ("rates", "blocks"))
    return views["blocks"], views["rates"]


def eth_block_prices(spark: SparkSession, folder: str, symbol: str = "ETH") -> DataFrame:
    """ETH price at each Ethereum block: mean of valid ETH ticks in the block's nearest minute."""
    blocks, rates = _shared(spark, folder)
    return block_prices(blocks, rates, symbol=symbol)


def eth_block_prices_epoch(spark: SparkSession, folder: str, symbol: str = "ETH") -> DataFrame:
    """As ``eth_block_prices`` with the block time kept as epoch seconds."""
    blocks, rates = _shared(spark, folder)
    return block_prices(blocks, rates, symbol=symbol, as_epoch=True)


def earliest_block_prices(spark: SparkSession, folder: str, n: int = 20, symbol: str = "ETH") -> DataFrame:
    """The ``n`` earliest priced blocks, the preview the batch report prints (a top-n by time)."""
    blocks, rates = _shared(spark, folder)
    return block_prices(blocks, rates, symbol=symbol).limit(n)


def eth_block_prices_usd(spark: SparkSession, folder: str, quote: str = "USD") -> DataFrame:
    """ETH price per block from ETH/``quote`` ticks only, so quote currencies are not mixed."""
    blocks, rates = _shared(spark, folder)
    return block_prices(blocks, rates, symbol="ETH", quote=quote)


def btc_block_prices(spark: SparkSession, folder: str, symbol: str = "BTC", quote: str = "USD") -> DataFrame:
    """BTC/USD price at each Bitcoin block with a known time."""
    views = register_views(spark, folder, ("rates", "btc_blocks"))
    blocks = views["btc_blocks"].filter(F.col("time") != 0)
    return block_prices(blocks, views["rates"], symbol=symbol, quote=quote, time_col="time")


def block_tick_matches(spark: SparkSession, folder: str, symbol: str = "ETH", width: int = 60) -> DataFrame:
    """Every (block row, valid tick row) pair sharing a nearest-``width`` bucket, before averaging."""
    blocks, rates = _shared(spark, folder)
    ticks = for_pair(rates, symbol).select("LASTUPDATE", "TOSYMBOL", "PRICE")
    matched = bucket_join(blocks.select("hash", "timestamp"), ticks, "timestamp", "LASTUPDATE", width)
    return matched.select("hash", "timestamp", "bucket", "LASTUPDATE", "TOSYMBOL", "PRICE")


def unpriced_eth_blocks(spark: SparkSession, folder: str, symbol: str = "ETH") -> DataFrame:
    """Blocks that the price report leaves out: no valid tick of ``symbol`` in their bucket."""
    blocks, rates = _shared(spark, folder)
    return unpriced_blocks(blocks, rates, symbol=symbol)


def avg_transactions_per_block(spark: SparkSession, folder: str) -> DataFrame:
    return ops.avg_transactions(read_table(spark, folder, "eth_blocks"))


def avg_gas_used(spark: SparkSession, folder: str) -> DataFrame:
    return ops.avg_gas_used(read_table(spark, folder, "eth_blocks"))


def block_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.block_count(read_table(spark, folder, "eth_blocks"))


def distinct_miners(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_miners(read_table(spark, folder, "eth_blocks"))


def miner_block_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.miner_block_stats(read_table(spark, folder, "eth_blocks"))


def daily_block_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_block_stats(read_table(spark, folder, "eth_blocks"))


def approx_distinct_miners_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_miners_by_day(read_table(spark, folder, "eth_blocks"))


def duplicate_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicate_blocks(read_table(spark, folder, "eth_blocks"))


def fork_heights(spark: SparkSession, folder: str) -> DataFrame:
    return ops.fork_heights(read_table(spark, folder, "eth_blocks"))


def block_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.block_transactions(read_table(spark, folder, "eth_blocks"))


def _resolve_stream(spark: SparkSession, folder: str, chain: str, table: str) -> DataFrame:
    from ..sources.tables import read_table_stream
    from ..streaming.lookup import resolve_stream
    from ..streaming.runner import drain

    work = new_work_dir(spark, f"resolve-{chain}")
    announcements = read_table_stream(spark, folder, "block_announcements")
    blocks = read_table(spark, folder, table)
    drain(resolve_stream(announcements, lambda: read_table(spark, folder, table), chain, f"{work}/out", f"{work}/checkpoint"))
    if not path_exists(spark, f"{work}/out"):
        return spark.createDataFrame([], ops.resolve_announced(
            read_table(spark, folder, "block_announcements"), blocks, chain).schema)
    return spark.read.parquet(f"{work}/out").drop("batch")


def resolve_announced_eth_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Full archived Ethereum block for each announced hash, run as a stream against the block table."""
    return _resolve_stream(spark, folder, "eth", "eth_blocks")


def resolve_announced_btc_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Full archived Bitcoin block for each announced hash, run as a stream against the block table."""
    return _resolve_stream(spark, folder, "btc", "btc_blocks")


def merge_blocks_by_hash(spark: SparkSession, incoming: DataFrame, target: str) -> None:
    """Upsert block rows into the Parquet table at ``target``, keyed by hash.

    Rows sharing a hash are copies of one block, so an upsert only has to add
    the hashes the table lacks: the incoming rows are reduced to one per hash
    and anti-joined against the table's hash column (a pruned scan), and the
    remainder is appended. Rerunning a merge, or merging batches in any order,
    leaves one row per hash. New rows are range-partitioned and sorted by
    hash, so each file and row group covers a narrow hash range and lookups
    by hash skip most of the table through Parquet statistics.
    """
    fresh = ops.distinct_blocks(incoming)
    if table_exists(spark, target):
        existing = spark.read.parquet(target).select("hash")
        fresh = fresh.join(existing, "hash", "left_anti").select(*incoming.columns)
    fresh.repartitionByRange("hash").sortWithinPartitions("hash").write.mode("append").parquet(target)


def merge_eth_blocks_by_hash(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert the Ethereum block archive into a hash-keyed block table and return the table."""
    target = target or new_work_dir(spark, "eth-blocks-by-hash")
    merge_blocks_by_hash(spark, read_table(spark, folder, "eth_blocks"), target)
    return spark.read.parquet(target)


BLOCK_INTERVALS_BY_DAY_SQL = """
WITH h AS (SELECT number, min(timestamp) AS t FROM eth_blocks GROUP BY number)
SELECT DATE '1970-01-01' + CAST(floor(n.t / 86400) AS INTEGER) AS day, count(*) AS intervals,
       avg(n.t - h.t) AS avg_seconds, max(n.t - h.t) AS max_seconds
FROM h JOIN h AS n ON n.number = h.number + 1 GROUP BY 1"""

MINER_DAILY_SHARE_SQL = """
WITH m AS (SELECT DISTINCT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day, miner, hash
           FROM eth_blocks)
SELECT day, miner, count(*) AS blocks,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM m GROUP BY day, miner"""


def block_intervals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, mean and maximum of the seconds between consecutive archived heights."""
    return ops.block_intervals_by_day(read_table(spark, folder, "eth_blocks"))


def miner_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each miner's distinct blocks per day and share of the day's blocks."""
    return ops.miner_daily_share(read_table(spark, folder, "eth_blocks"))


LATEST_BLOCK_PER_MINER_SQL = f"""
WITH l AS (SELECT miner, arg_max(hash, (timestamp, hash)) AS hash, max(timestamp) AS timestamp
           FROM eth_blocks GROUP BY miner),
     p AS (SELECT b.hash, b.timestamp, avg(r.PRICE) AS avg_price
           FROM (SELECT DISTINCT hash, timestamp FROM eth_blocks) b
           JOIN (SELECT * FROM price_ticks WHERE {VALID} AND FROMSYMBOL = 'ETH') r
             ON round_even(b.timestamp / 60, 0) = round_even(r.LASTUPDATE / 60, 0)
           GROUP BY b.hash, b.timestamp)
SELECT l.miner, l.hash, (SELECT max(number) FROM eth_blocks e WHERE e.hash = l.hash) AS number,
       l.timestamp, p.avg_price
FROM l LEFT JOIN p ON p.hash = l.hash AND p.timestamp = l.timestamp"""

HOURLY_GAS_BY_MINER_SQL = """
WITH d AS (SELECT DISTINCT ON (hash) hash, miner, timestamp, gasUsed FROM eth_blocks),
     m AS (SELECT make_timestamp(CAST(timestamp - (((timestamp % 3600) + 3600) % 3600) AS BIGINT) * 1000000) AS hour,
                  miner, count(*) AS blocks, sum(gasUsed) AS gas_used
           FROM d GROUP BY 1, 2)
SELECT hour, miner, blocks, gas_used,
       CASE WHEN sum(gas_used) OVER (PARTITION BY hour) <> 0
            THEN gas_used / sum(gas_used) OVER (PARTITION BY hour) END AS gas_share
FROM m"""


def latest_block_per_miner(spark: SparkSession, folder: str, symbol: str = "ETH") -> DataFrame:
    """Each miner's most recent block with the ETH price at it (null when no tick shares its minute)."""
    blocks, rates = _shared(spark, folder)
    latest = ops.latest_block_per_miner(blocks)
    prices = block_prices(latest.select("hash", "timestamp"), rates, symbol=symbol, as_epoch=True, ordered=False)
    return latest.join(prices, ["hash", "timestamp"], "left").select("miner", "hash", "number", "timestamp",
                                                                    "avg_price")


def hourly_gas_by_miner(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distinct blocks, gas used and share of the hour's gas per miner."""
    return ops.hourly_gas_by_miner(read_table(spark, folder, "eth_blocks"))


MINER_FORK_LOSSES_SQL = """
WITH d AS (SELECT DISTINCT ON (hash) hash, number, miner, parentHash FROM eth_blocks),
     f AS (SELECT number FROM d GROUP BY number HAVING count(*) >= 2),
     m AS (SELECT d.*, d.hash IN (SELECT parentHash FROM d) AS has_child
           FROM d WHERE d.number IN (SELECT number FROM f)),
     c AS (SELECT number, max(CAST(has_child AS INTEGER)) AS continued FROM m GROUP BY number)
SELECT miner, count(*) AS fork_blocks,
       count(*) FILTER (WHERE NOT has_child AND continued = 1) AS lost_blocks
FROM m JOIN c USING (number) GROUP BY miner"""


def miner_fork_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per miner, blocks mined at fork heights and how many of them the chain did not continue from."""
    return ops.miner_fork_losses(read_table(spark, folder, "eth_blocks"))


LAST_PRICE_AT_BLOCK_SQL = f"""
WITH b AS (SELECT DISTINCT 'eth' AS chain, hash, timestamp AS block_time FROM eth_blocks WHERE timestamp != 0
           UNION ALL SELECT DISTINCT 'btc', hash, time FROM btc_blocks WHERE time != 0),
     t AS (SELECT lower(FROMSYMBOL) AS chain, LASTUPDATE AS priced_at, avg(PRICE) AS price FROM price_ticks
           WHERE {VALID} AND TOSYMBOL = 'USD' AND FROMSYMBOL IN ('ETH', 'BTC') GROUP BY 1, 2)
SELECT b.chain, b.hash, b.block_time, t.price, t.priced_at
FROM b ASOF LEFT JOIN t ON b.chain = t.chain AND b.block_time >= t.priced_at"""


def last_price_at_block(spark: SparkSession, folder: str, quote: str = "USD") -> DataFrame:
    """Last known price of the coin at every Ethereum and Bitcoin block, however old it is."""
    rates = valid_ticks(read_table(spark, folder, "price_ticks"))
    blocks, ticks = [], []
    for chain, table, time in (("eth", "eth_blocks", "timestamp"), ("btc", "btc_blocks", "time")):
        blocks.append(read_table(spark, folder, table).filter(F.col(time) != 0)
                      .select(F.lit(chain).alias("chain"), "hash", F.col(time).alias("block_time")))
        ticks.append(for_pair(rates, chain.upper(), quote)
                     .select(F.lit(chain).alias("chain"), F.col("LASTUPDATE").alias("second"), F.col("PRICE").alias("price")))
    return last_prices(blocks[0].unionByName(blocks[1]), ticks[0].unionByName(ticks[1]))
