"""Comment and tweet operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ascii_word_runs, word_tokens
from ..functions.time import utc_day, utc_hour_start

# Keywords the tweet feed subscribes to.
DEFAULT_TRACKS = ("bitcoin", "ethereum")
# Author values that stand for a missing or deleted account.
NO_AUTHOR = ("", "[deleted]")


def comment_bodies(comments: DataFrame, topic: str = "subreddit-Bitcoin") -> DataFrame:
    """Body of every comment row archived under ``topic``, unchanged."""
    return comments.filter(F.col("topic") == F.lit(topic)).select("body")


def word_occurrences(texts: DataFrame, text_col: str) -> DataFrame:
    """One row (``word``) per token occurrence of each text."""
    return texts.select(F.explode(word_tokens(text_col)).alias("word"))


def word_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """Occurrences per distinct token over all texts (partial counts are combined map-side)."""
    return word_occurrences(texts, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def hashtag_counts(tweets: DataFrame) -> DataFrame:
    """Distinct tweets (by id_str) per lower-cased hashtag."""
    tags = (tweets.filter(F.col("id_str").isNotNull())
            .select("id_str", F.explode("entities.hashtags.text").alias("tag"))
            .filter(F.col("tag").isNotNull())
            .select(F.lower("tag").alias("hashtag"), "id_str"))
    return tags.groupBy("hashtag").agg(F.count_distinct("id_str").alias("tweets"))


def matching_tracks(runs_col: str, tracks: Sequence[str]):
    """array<string> of the configured tracks among a text's lower-cased ASCII word runs (see ``ascii_word_runs``)."""
    candidates = F.array(*[F.lit(t) for t in tracks])
    return F.filter(candidates, lambda t: F.array_contains(F.col(runs_col), F.lower(t)))


_YEARS_1_TO_9999 = (-62_135_596_800, 253_402_300_799)


def tweet_track_counts(tweets: DataFrame, tracks: Sequence[str] = DEFAULT_TRACKS) -> DataFrame:
    """Distinct tweets per (track, UTC hour of timestamp_ms).

    Tweets without a numeric ``timestamp_ms`` are left out; those whose time is
    outside the years 1 to 9999 count under a null hour.
    """
    rows = (tweets.filter(F.col("id_str").isNotNull())
            .filter(F.col("timestamp_ms").rlike("^-?[0-9]+$"))
            .select("id_str", F.floor(F.col("timestamp_ms").try_cast("bigint") / 1000).alias("second"),
                    ascii_word_runs("text").alias("runs"))
            .select("id_str", "second", matching_tracks("runs", tracks).alias("tracks")))
    hits = rows.select(F.explode("tracks").alias("track"),
                       utc_hour_start(F.when(F.col("second").between(*_YEARS_1_TO_9999), F.col("second"))).alias("hour"), "id_str")
    return hits.groupBy("track", "hour").agg(F.count_distinct("id_str").alias("tweets"))


def representative_comments(comments: DataFrame) -> DataFrame:
    """One row per (topic, id): greatest score, then least timestamp, then least author."""
    best = F.min(F.struct((-F.col("score")).alias("neg_score"), "timestamp", "author"))
    return (comments.groupBy("topic", "id").agg(best.alias("r"))
            .select("topic", "id", (-F.col("r.neg_score")).alias("score"),
                    F.col("r.timestamp").alias("timestamp"), F.col("r.author").alias("author")))


def community_daily_activity(comments: DataFrame) -> DataFrame:
    """Per (topic, UTC day): comments, distinct real authors and mean score of distinct comments."""
    reps = representative_comments(comments)
    real_author = F.when(~F.col("author").isin(*NO_AUTHOR), F.col("author"))
    return (reps.withColumn("day", utc_day("timestamp")).groupBy("topic", "day")
            .agg(F.count(F.lit(1)).alias("comments"), F.count_distinct(real_author).alias("authors"),
                 F.avg("score").cast("double").alias("avg_score")))


def _ids_by_day(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Distinct ids of each day as ``name``, and of all earlier days together as ``earlier_<name>``, by ``keys``."""
    first = F.min("day").over(Window.partitionBy(*keys, "id"))
    days = (rows.select(*keys, "day", "id").distinct().withColumn("is_new", (F.col("day") == first).cast("long"))
            .groupBy(*keys, "day").agg(F.count(F.lit(1)).alias(name), F.sum("is_new").alias("new")))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn(f"earlier_{name}", F.coalesce(F.sum("new").over(before), F.lit(0))).drop("new")


def trending_words(comments: DataFrame, top: int = 20) -> DataFrame:
    """Per topic and day, the ``top`` words whose share of comments rose most against all earlier days.

    A comment is an id; repeated rows and words count once. Equal rises go to
    the word that sorts first. A topic's first day has nothing to rise against.
    """
    dated = comments.select("topic", "id", utc_day("timestamp").alias("day"), "body")
    words = (dated.select("topic", "id", "day", F.explode(F.array_distinct(word_tokens("body"))).alias("word"))
             .filter(F.col("word") != ""))
    shares = (_ids_by_day(words, ["topic", "word"], "hits").join(_ids_by_day(dated, ["topic"], "ids"), ["topic", "day"])
              .filter(F.col("earlier_ids") > 0)
              .withColumn("share", F.col("hits") / F.col("ids"))
              .withColumn("earlier_share", F.col("earlier_hits") / F.col("earlier_ids"))
              .withColumn("rise", F.round(F.col("share") - F.col("earlier_share"), 9)))
    order = Window.partitionBy("topic", "day").orderBy(F.desc("rise"), "word")
    return (shares.filter(F.col("rise") > 0).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top)
            .select("topic", "day", "word", "share", "earlier_share", "rise"))
