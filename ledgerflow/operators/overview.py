"""Hourly figures of each followed coin over all feeds, and whether chatter comes before price moves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_hour_start
from .social import tweet_track_counts
from .ticks import valid_ticks

# Each coin with its symbol in price ticks and the topic of its community. Tweets name coins in full.
COINS = {"bitcoin": ("BTC", "subreddit-Bitcoin"), "ethereum": ("ETH", "subreddit-ethereum")}
COUNTS = ["ticks", "blocks", "comments", "tweets"]


def _coin_of(column: str, place: int):
    """The coin whose entry in ``COINS`` has the column's value at ``place``; null for other values."""
    return reduce(lambda rest, coin: rest.when(F.col(column) == COINS[coin][place], coin), COINS, F).alias("coin")


def hourly_overview(ticks: DataFrame, btc_blocks: DataFrame, eth_blocks: DataFrame, comments: DataFrame,
                    tweets: DataFrame, quote: str = "USD") -> DataFrame:
    """``(coin, hour, avg_price, ticks, blocks, comments, tweets)`` of every UTC hour in which a coin shows up.

    Tick rows count with repeats; blocks, comments and tweets count once.
    Every feed is reduced to coins and hours before the feeds meet.
    """
    prices = (valid_ticks(ticks).filter(F.col("TOSYMBOL") == quote)
              .groupBy(_coin_of("FROMSYMBOL", 0), utc_hour_start("LASTUPDATE").alias("hour"))
              .agg(F.avg("PRICE").alias("avg_price"), F.count(F.lit(1)).alias("ticks")))
    blocks = (btc_blocks.select(F.lit("bitcoin").alias("coin"), F.col("time").alias("second"), "hash")
              .unionByName(eth_blocks.select(F.lit("ethereum").alias("coin"), F.col("timestamp").alias("second"), "hash"))
              .filter(F.col("second") != 0)
              .groupBy("coin", utc_hour_start("second").alias("hour")).agg(F.count_distinct("hash").alias("blocks")))
    posts = (comments.groupBy(_coin_of("topic", 1), utc_hour_start("timestamp").alias("hour"))
             .agg(F.count_distinct("id").alias("comments")))
    named = tweet_track_counts(tweets, tuple(COINS)).withColumnRenamed("track", "coin")
    feeds = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [prices, blocks, posts, named])
    return (feeds.filter(F.col("coin").isNotNull() & F.col("hour").isNotNull()).groupBy("coin", "hour")
            .agg(F.max("avg_price").alias("avg_price"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]))


def chatter_correlation(overview: DataFrame, max_lead: int = 6) -> DataFrame:
    """Per coin and lead of 0 to ``max_lead`` hours, how chatter correlates with the size of the price move that follows.

    Chatter is an hour's comments and tweets, a move the relative change of
    the mean price against the hour before. ``correlation`` is null for fewer
    than three hours and where either side never changes.
    """
    later = lambda hours: F.timestamp_seconds(F.unix_timestamp("hour") + hours * 3600)
    before = overview.select("coin", later(F.lit(1)).alias("hour"), F.col("avg_price").alias("previous"))
    moves = (overview.join(before, ["coin", "hour"])
             .select("coin", "hour", F.abs(F.col("avg_price") / F.col("previous") - 1).alias("move"))
             .filter(F.col("move").isNotNull()))
    chatter = (overview.withColumn("lead", F.explode(F.sequence(F.lit(0), F.lit(max_lead))))
               .select("coin", "lead", later(F.col("lead")).alias("hour"),
                       (F.col("comments") + F.col("tweets")).cast("double").alias("chatter")))
    varies = (F.min("chatter") < F.max("chatter")) & (F.min("move") < F.max("move"))
    return (moves.join(chatter, ["coin", "hour"]).groupBy("coin", "lead")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.when((F.count(F.lit(1)) >= 3) & varies,
                        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("chatter", "move")))).alias("correlation")))
