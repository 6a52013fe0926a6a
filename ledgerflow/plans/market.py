"""Price questions over the tick archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import forecast
from ..operators import ticks as ops
from ..schemas import TICK_SCHEMA
from ..session import new_work_dir
from ..sources.tables import read_newest, read_table, write_version
from .views import rates

VALID = "PRICE > 0 AND LASTUPDATE > 0"

# Expected-result SQL (DuckDB dialect, tables as views under their names), used by the tests.
VALID_TICKS_SQL = f"SELECT * FROM price_ticks WHERE {VALID}"

AVG_PRICE_BY_PAIR_SQL = f"""
SELECT FROMSYMBOL, TOSYMBOL, avg(PRICE) AS avg_price
FROM price_ticks WHERE {VALID} GROUP BY FROMSYMBOL, TOSYMBOL"""

TICKS_SINCE_CUTOFF_SQL = f"""
SELECT FROMSYMBOL, TOSYMBOL, PRICE, make_timestamp(CAST(LASTUPDATE AS BIGINT) * 1000000) AS datetime
FROM price_ticks WHERE {VALID} AND LASTUPDATE > 1591747200"""

DAILY_PRICE_BY_PAIR_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(LASTUPDATE / 86400) AS INTEGER) AS day, FROMSYMBOL, TOSYMBOL,
       count(*) AS ticks, avg(PRICE) AS avg_price, min(PRICE) AS min_price, max(PRICE) AS max_price
FROM price_ticks WHERE {VALID} GROUP BY 1, 2, 3"""

LATEST_PRICE_BY_PAIR_SQL = f"""
WITH r AS (SELECT * FROM price_ticks WHERE {VALID}),
     m AS (SELECT FROMSYMBOL, TOSYMBOL, max(LASTUPDATE) AS lu FROM r GROUP BY 1, 2)
SELECT r.FROMSYMBOL, r.TOSYMBOL, make_timestamp(CAST(m.lu AS BIGINT) * 1000000) AS last_update,
       avg(r.PRICE) AS last_price, count(*) AS ticks_at_last
FROM r JOIN m ON r.FROMSYMBOL = m.FROMSYMBOL AND r.TOSYMBOL = m.TOSYMBOL AND r.LASTUPDATE = m.lu
GROUP BY r.FROMSYMBOL, r.TOSYMBOL, m.lu"""

PARTITION_TICKS_BY_DAY_SQL = """
SELECT *, CASE WHEN LASTUPDATE > 0
               THEN DATE '1970-01-01' + CAST(floor(LASTUPDATE / 86400) AS INTEGER) END AS day
FROM price_ticks"""


def valid_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned tick relation (registered as ``rates``) that the price questions share."""
    return rates(spark, folder)


def avg_price_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price of every currency pair over all valid ticks."""
    return ops.avg_price_by_pair(rates(spark, folder))


def ticks_since_cutoff(spark: SparkSession, folder: str, cutoff: int = ops.DEFAULT_CUTOFF) -> DataFrame:
    """Valid ticks updated strictly after ``cutoff``, with their update instant."""
    return ops.ticks_since(rates(spark, folder), cutoff)


def daily_price_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Daily tick count, mean, minimum and maximum price per pair."""
    return ops.daily_price_by_pair(rates(spark, folder))


def latest_price_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Current price per pair: mean of the valid ticks at the pair's latest update second."""
    return ops.latest_price_by_pair(rates(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of price per pair."""
    return ops.price_quantiles(rates(spark, folder))


def partition_ticks_by_day(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rewrite the tick archive as Parquet partitioned by UTC day of update.

    Ticks without an update time land in the null-day partition. The write
    replaces the target table, so a rerun never appends; the returned frame
    reads the table back, so a date predicate on ``day`` prunes to its folders.
    """
    target = target or new_work_dir(spark, "ticks-by-day")
    # Rebalancing by day lets AQE cut each day into advisory-sized files and
    # split hot days, instead of every task writing a small file per day.
    # Within a day, rows are sorted by pair and time so pair and time filters
    # skip row groups too.
    ticks = (ops.with_update_day(read_table(spark, folder, "price_ticks")).hint("rebalance", "day")
             .sortWithinPartitions("day", "FROMSYMBOL", "TOSYMBOL", "LASTUPDATE"))
    ticks.write.mode("overwrite").partitionBy("day").parquet(target)
    schema = T.StructType(list(TICK_SCHEMA.fields) + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(target)


HOURLY_PRICE_CANDLES_SQL = f"""
WITH r AS (SELECT FROMSYMBOL, TOSYMBOL, PRICE, LASTUPDATE,
                  make_timestamp(CAST(LASTUPDATE - (((LASTUPDATE % 3600) + 3600) % 3600) AS BIGINT) * 1000000) AS hour
           FROM price_ticks WHERE {VALID}),
     b AS (SELECT FROMSYMBOL, TOSYMBOL, hour, min(LASTUPDATE) AS f, max(LASTUPDATE) AS l,
                  max(PRICE) AS high, min(PRICE) AS low, count(*) AS ticks
           FROM r GROUP BY 1, 2, 3)
SELECT b.FROMSYMBOL, b.TOSYMBOL, b.hour,
       (SELECT avg(PRICE) FROM r WHERE r.FROMSYMBOL = b.FROMSYMBOL AND r.TOSYMBOL = b.TOSYMBOL
                                   AND r.LASTUPDATE = b.f) AS open,
       b.high, b.low,
       (SELECT avg(PRICE) FROM r WHERE r.FROMSYMBOL = b.FROMSYMBOL AND r.TOSYMBOL = b.TOSYMBOL
                                   AND r.LASTUPDATE = b.l) AS close,
       b.ticks
FROM b"""


def hourly_price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly open, high, low and close price per pair, for candle charts."""
    return ops.hourly_candles(rates(spark, folder))


PRICE_GAPS_BY_PAIR_SQL = f"""
WITH s AS (SELECT DISTINCT FROMSYMBOL, TOSYMBOL, LASTUPDATE FROM price_ticks WHERE {VALID}),
     g AS (SELECT FROMSYMBOL, TOSYMBOL, LASTUPDATE,
                  LASTUPDATE - lag(LASTUPDATE) OVER (PARTITION BY FROMSYMBOL, TOSYMBOL ORDER BY LASTUPDATE) AS gap,
                  count(*) OVER (PARTITION BY FROMSYMBOL, TOSYMBOL) AS n
           FROM s),
     r AS (SELECT *, row_number() OVER (PARTITION BY FROMSYMBOL, TOSYMBOL
                                        ORDER BY gap DESC NULLS LAST, LASTUPDATE - gap) AS rn FROM g)
SELECT FROMSYMBOL, TOSYMBOL, n AS tick_seconds, gap AS gap_seconds,
       make_timestamp(CAST(LASTUPDATE - gap AS BIGINT) * 1000000) AS gap_start,
       CASE WHEN gap IS NOT NULL THEN make_timestamp(CAST(LASTUPDATE AS BIGINT) * 1000000) END AS gap_end
FROM r WHERE rn = 1"""


def price_gaps_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Longest stretch without a valid tick for each pair, to find feed outages."""
    return ops.longest_gap_by_pair(rates(spark, folder))


FEED_OUTAGES_SQL = f"""
WITH s AS (SELECT DISTINCT FROMSYMBOL, TOSYMBOL, LASTUPDATE FROM price_ticks WHERE {VALID}),
     g AS (SELECT FROMSYMBOL, TOSYMBOL, LASTUPDATE,
                  lag(LASTUPDATE) OVER (PARTITION BY FROMSYMBOL, TOSYMBOL ORDER BY LASTUPDATE) AS previous
           FROM s)
SELECT FROMSYMBOL, TOSYMBOL, make_timestamp(CAST(previous AS BIGINT) * 1000000) AS gap_start,
       make_timestamp(CAST(LASTUPDATE AS BIGINT) * 1000000) AS gap_end, LASTUPDATE - previous AS gap_seconds
FROM g WHERE LASTUPDATE - previous > 600"""


def feed_outages(spark: SparkSession, folder: str, threshold_seconds: int = 600) -> DataFrame:
    """Every stretch longer than ``threshold_seconds`` without a valid tick, per pair, for alerting."""
    return ops.pair_outages(rates(spark, folder), threshold_seconds)


def forecast_eth_price(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Forecasts of the next quarter hour's ETH price in US dollars, back-tested on the last fifth of the time.

    The fitted model and its errors are written to ``store``, as ``model`` and
    ``errors``, where ``read_newest`` finds the latest of each.
    """
    store = store or new_work_dir(spark, "eth-forecast")
    slots = forecast.price_slots(read_table(spark, folder, "price_ticks"))
    write_version(forecast.fit_follow_up(slots), f"{store}/model")
    found = forecast.forecasts(slots, read_newest(spark, f"{store}/model").first().follow_up)
    write_version(forecast.forecast_errors(found), f"{store}/errors")
    return found.drop("last")
