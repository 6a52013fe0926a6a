"""Questions over archived comments and tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import social as ops
from ..sources.tables import read_table

BITCOIN_TOPIC = "subreddit-Bitcoin"

# Expected-result SQL (DuckDB dialect, tables as views under their names), used by the tests.
BITCOIN_COMMENT_BODIES_SQL = "SELECT body FROM subreddit_comments WHERE topic = 'subreddit-Bitcoin'"

TWEET_HASHTAG_COUNTS_SQL = """
WITH t AS (SELECT id_str, unnest(entities.hashtags) AS h FROM tweets WHERE id_str IS NOT NULL)
SELECT lower(h.text) AS hashtag, count(DISTINCT id_str) AS tweets
FROM t WHERE h.text IS NOT NULL GROUP BY 1"""

COMMUNITY_DAILY_ACTIVITY_SQL = """
WITH r AS (
  SELECT topic, id, score, timestamp, author,
         row_number() OVER (PARTITION BY topic, id ORDER BY score DESC, timestamp, author) AS rn
  FROM subreddit_comments)
SELECT topic, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day,
       count(*) AS comments,
       count(DISTINCT CASE WHEN author NOT IN ('', '[deleted]') THEN author END) AS authors,
       avg(score) AS avg_score
FROM r WHERE rn = 1 GROUP BY 1, 2"""

TWEET_TRACK_COUNTS_SQL = """
WITH t AS (
  SELECT id_str, floor(CAST(timestamp_ms AS BIGINT) / 1000) AS sec,
         list_transform(regexp_extract_all(text, '[A-Za-z0-9_]+'), lambda x: lower(x)) AS runs
  FROM tweets
  WHERE id_str IS NOT NULL AND regexp_full_match(timestamp_ms, '-?[0-9]{1,18}'))
SELECT k.track, make_timestamp(CAST(sec - (((sec % 3600) + 3600) % 3600) AS BIGINT) * 1000000) AS hour, count(DISTINCT id_str) AS tweets
FROM t, (VALUES ('bitcoin'), ('ethereum')) AS k(track)
WHERE list_contains(runs, k.track) GROUP BY 1, 2"""


def bitcoin_comment_bodies(spark: SparkSession, folder: str, topic: str = BITCOIN_TOPIC) -> DataFrame:
    """Text of every archived comment of one community, unchanged (repeats and blanks kept)."""
    return ops.comment_bodies(read_table(spark, folder, "subreddit_comments"), topic)


def comment_word_counts(spark: SparkSession, folder: str, topic: str = BITCOIN_TOPIC) -> DataFrame:
    """Token frequencies over the bodies of one community's comments."""
    bodies = ops.comment_bodies(read_table(spark, folder, "subreddit_comments"), topic)
    return ops.word_counts(bodies, "body")


def tweet_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tweets carrying each hashtag, case ignored."""
    return ops.hashtag_counts(read_table(spark, folder, "tweets"))


def tweet_track_counts(spark: SparkSession, folder: str, tracks=ops.DEFAULT_TRACKS) -> DataFrame:
    """Hourly distinct tweets matching each tracked keyword."""
    return ops.tweet_track_counts(read_table(spark, folder, "tweets"), tracks)


def community_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily comments, distinct authors and mean score per community topic."""
    return ops.community_daily_activity(read_table(spark, folder, "subreddit_comments"))


def trending_comment_words(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trending words of each community."""
    return ops.trending_words(read_table(spark, folder, "subreddit_comments"))
