"""Questions over all feeds of a coin together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import overview as ops
from ..session import new_work_dir
from ..sources.tables import read_newest, read_table, write_version

# Expected-result SQL (DuckDB dialect), used by the tests.
HOURLY_COIN_OVERVIEW_SQL = """
WITH coins(coin, symbol, topic) AS (VALUES ('bitcoin', 'BTC', 'subreddit-Bitcoin'), ('ethereum', 'ETH', 'subreddit-ethereum')),
     feeds AS (
       SELECT coin, LASTUPDATE // 3600 AS h, avg(PRICE) AS price, count(*) AS ticks, 0 AS blocks, 0 AS comments, 0 AS tweets
       FROM price_ticks JOIN coins ON FROMSYMBOL = symbol
       WHERE PRICE > 0 AND LASTUPDATE > 0 AND TOSYMBOL = 'USD' GROUP BY 1, 2
       UNION ALL SELECT 'bitcoin', time // 3600, NULL, 0, count(DISTINCT hash), 0, 0 FROM btc_blocks WHERE time <> 0 GROUP BY 2
       UNION ALL SELECT 'ethereum', timestamp // 3600, NULL, 0, count(DISTINCT hash), 0, 0
       FROM eth_blocks WHERE timestamp <> 0 GROUP BY 2
       UNION ALL SELECT coin, CAST(floor(timestamp / 3600) AS BIGINT), NULL, 0, 0, count(DISTINCT id), 0
       FROM subreddit_comments JOIN coins USING (topic) GROUP BY 1, 2
       UNION ALL SELECT coin, TRY_CAST(timestamp_ms AS BIGINT) // 3600000, NULL, 0, 0, 0, count(DISTINCT id_str)
       FROM tweets JOIN coins ON regexp_matches(text, '(?i)(^|[^a-z0-9_])' || coin || '($|[^a-z0-9_])')
       WHERE id_str IS NOT NULL AND regexp_full_match(timestamp_ms, '[0-9]+') GROUP BY 1, 2)
SELECT coin, make_timestamp(h * 3600000000) AS hour, max(price) AS avg_price, CAST(sum(ticks) AS BIGINT) AS ticks,
       CAST(sum(blocks) AS BIGINT) AS blocks, CAST(sum(comments) AS BIGINT) AS comments, CAST(sum(tweets) AS BIGINT) AS tweets
FROM feeds GROUP BY 1, 2"""

CHATTER_PRICE_CORRELATION_SQL = f"""
WITH o AS ({HOURLY_COIN_OVERVIEW_SQL}),
     m AS (SELECT o.coin, o.hour, abs(o.avg_price / p.avg_price - 1) AS move
           FROM o JOIN o p ON p.coin = o.coin AND p.hour = o.hour - INTERVAL 1 HOUR
           WHERE o.avg_price IS NOT NULL AND p.avg_price IS NOT NULL),
     j AS (SELECT m.coin, CAST(lead AS INTEGER) AS lead, move, o.comments + o.tweets AS chatter
           FROM m, range(7) r(lead), o WHERE o.coin = m.coin AND o.hour = m.hour - to_hours(CAST(lead AS INTEGER)))
SELECT coin, lead, count(*) AS hours,
       CASE WHEN count(*) >= 3 AND min(move) < max(move) AND min(chatter) < max(chatter) THEN corr(chatter, move) END AS correlation
FROM j GROUP BY 1, 2"""


def hourly_coin_overview(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Price, ticks, blocks, comments and tweets of each followed coin by the hour, for dashboards.

    The overview is written to ``table`` as a new version, which replaces the
    one before for all who read it with ``read_newest``.
    """
    feeds = [read_table(spark, folder, t) for t in ("price_ticks", "btc_blocks", "eth_blocks", "subreddit_comments", "tweets")]
    table = table or new_work_dir(spark, "coin-overview")
    write_version(ops.hourly_overview(*feeds), table)
    return read_newest(spark, table)


def chatter_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether comments and tweets about a coin come before large moves of its price."""
    return ops.chatter_correlation(hourly_coin_overview(spark, folder))
