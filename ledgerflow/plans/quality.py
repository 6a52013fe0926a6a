"""Feed-quality questions over the raw message table.

Repeated deliveries of a (topic, partition, offset) are copies, so each
message is checked where it is read and only the small outcome rows are
deduplicated: the shuffle carries a few dozen bytes per message instead of
the message body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.conform import decode_report, quality_counts, validate_topics
from ..operators.lag import lag_by_topic
from ..sources.tables import read_table

MESSAGE_KEY = ["topic", "partition", "offset"]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Which distinct messages hold malformed JSON."""
    return decode_report(_raw(spark, folder)).dropDuplicates(MESSAGE_KEY)


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, or the first reason for rejection, of each archived-topic message."""
    return validate_topics(_raw(spark, folder)).dropDuplicates(MESSAGE_KEY)


def ingest_quality_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages per topic and outcome (accepted or rejection reason)."""
    return quality_counts(validate_messages(spark, folder))


def message_event_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, how late messages reach the broker after their event time."""
    return lag_by_topic(_raw(spark, folder), distinct=True)
