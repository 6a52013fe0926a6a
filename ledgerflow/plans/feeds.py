"""Feed ingestion: captured objects become keyed messages on their topics.

Each ingest query returns the envelopes (topic, key, value). ``publish``
writes them to a message folder partitioned by topic, or to a broker with the
Kafka sink; the queries themselves stay independent of the transport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import feeds as ops
from ..operators.social import DEFAULT_TRACKS
from ..session import new_work_dir
from ..sources.tables import read_table
from ..sources.topics import read_message_folder, write_message_folder

ROUTE_COMMENT_TOPICS_SQL = """
SELECT 'subreddit-' || subreddit AS topic, count(*) AS messages FROM raw_comments
WHERE lower(subreddit) IN ('bitcoin', 'ethereum') GROUP BY 1"""


def publish(spark: SparkSession, envelopes: DataFrame, root: str | None = None) -> DataFrame:
    """Append envelopes to a message folder (one subfolder per topic) and read them back."""
    root = root or new_work_dir(spark, "messages")
    write_message_folder(envelopes, root)
    return read_message_folder(spark, root, schema=envelopes.schema).select("topic", "key", "value")


def ingest_eth_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Ethereum block objects as messages on the eth-block topic, published to a topic folder."""
    return publish(spark, ops.eth_block_messages(read_table(spark, folder, "eth_blocks")))


def ingest_btc_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Bitcoin block objects as messages on the btc-block topic, published to a topic folder."""
    return publish(spark, ops.btc_block_messages(read_table(spark, folder, "btc_blocks")))


def ingest_rate_frames(spark: SparkSession, folder: str, subscriptions=ops.DEFAULT_SUBSCRIPTIONS) -> DataFrame:
    """Subscribed price frames of the raw price stream, keyed by base symbol."""
    return publish(spark, ops.price_frame_messages(read_table(spark, folder, "rate_frames"), subscriptions))


def ingest_reddit_comments(spark: SparkSession, folder: str, communities=ops.DEFAULT_COMMUNITIES) -> DataFrame:
    """Followed-community comments flattened to the comment record, one topic per community."""
    return publish(spark, ops.comment_messages(read_table(spark, folder, "raw_comments"), communities))


def ingest_tweets(spark: SparkSession, folder: str, tracks=DEFAULT_TRACKS) -> DataFrame:
    """Tweets published once per tracked keyword they contain."""
    return publish(spark, ops.tweet_messages(read_table(spark, folder, "tweets"), tracks))


def route_comment_topics(spark: SparkSession, folder: str, communities=ops.DEFAULT_COMMUNITIES) -> DataFrame:
    """How many followed-community comments each community topic receives."""
    return ops.route_counts(read_table(spark, folder, "raw_comments"), communities)
