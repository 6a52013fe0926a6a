"""How late messages reach the broker after the event they carry."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import is_object, member_as_seconds
from .conform import with_document

# How topics begin, and the field that holds their event second; tweets carry epoch milliseconds as text.
EVENT_FIELDS = {
    "exchange-rates": ("LASTUPDATE", 1, False),
    "eth-block": ("timestamp", 1, False),
    "btc-block": ("time", 1, False),
    "subreddit-": ("timestamp", 1, False),
    "tweets-": ("timestamp_ms", 1000, True),
}
# Messages later than this many seconds count as late.
LATE_AFTER = 300
# Lags are exact up to this many seconds either way; event numbers beyond it count as this far off.
_FARTHEST = 1 << 60


def event_seconds(messages: DataFrame, event_fields: Mapping = EVENT_FIELDS) -> DataFrame:
    """Adds ``event_second`` (bigint, floored) from each topic's event field; null when unknown or 0."""
    decoded = with_document(messages)
    withdoc = decoded.withColumn("doc", F.when(is_object("doc"), F.col("doc")))
    expr = F.lit(None).cast("double")
    for topic, (name, per_second, numeric_string) in event_fields.items():
        raw = member_as_seconds("doc", name, numeric_string)
        of_topic = F.col("topic").startswith(topic) if topic.endswith("-") else F.col("topic") == topic
        expr = F.when(of_topic, F.when(raw != 0, raw / per_second)).otherwise(expr)
    within = F.greatest(F.least(expr, F.lit(float(_FARTHEST))), F.lit(-float(_FARTHEST)))
    return withdoc.withColumn("event_second", F.when(expr.isNotNull(), F.floor(within)).cast("bigint")).drop("doc")


def message_lags(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset, lag): broker time minus event second, floored; null when untimed."""
    lag = F.unix_seconds("timestamp") - F.col("event_second")
    return (event_seconds(messages)
            .select("topic", "partition", "offset", F.when(F.col("event_second").isNotNull(), lag).alias("lag")))


def lag_by_topic(messages: DataFrame, late_after: int = LATE_AFTER, distinct: bool = False) -> DataFrame:
    """Per topic: messages, messages with an event time, late ones and the greatest lag in seconds.

    With ``distinct``, repeated deliveries of a (topic, partition, offset) are
    counted once; the lag is computed first, so only small rows are shuffled.
    """
    timed = message_lags(messages)
    if distinct:
        timed = timed.dropDuplicates(["topic", "partition", "offset"])
    return (timed.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"), F.count("lag").alias("timed"),
                 F.count(F.when(F.col("lag") > late_after, 1)).alias("late"),
                 F.max("lag").alias("max_lag")))
