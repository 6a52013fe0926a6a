"""Keyed message streams: folders of envelopes, or a live broker.

An envelope row is ``topic, key, value, partition, offset, timestamp``. In a
message folder the envelopes are Parquet files partitioned by topic, so a
reader of one topic lists only that topic's files. A live broker is reached
through Spark's Kafka source and sink when the connector is on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import ENVELOPE_SCHEMA


def select_topics(messages: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    if topics is None:
        return messages
    topics = list(topics)
    return messages.filter(F.col("topic").isin(topics))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): repeated deliveries of a message are copies."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def write_message_folder(envelopes: DataFrame, root: str, mode: str = "append") -> None:
    """Publish envelopes (topic, key, value) to a folder per topic."""
    (envelopes.write.mode(mode).partitionBy("topic").parquet(root))


def read_message_folder(spark: SparkSession, root: str, topics: Iterable[str] | None = None,
                        schema: StructType | None = None) -> DataFrame:
    """Envelopes of a message folder as a batch, with the columns of ``schema`` where the folder may hold no file yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return select_topics(reader.parquet(root), topics)


def read_message_stream(spark: SparkSession, root: str, topics: Iterable[str] | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes of a message folder as a file stream; ``topic`` comes from the folder names."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return select_topics(reader.parquet(root), topics)


def read_broker(spark: SparkSession, servers: str, topics: Iterable[str],
                starting_offsets: str = "earliest", streaming: bool = True) -> DataFrame:
    """Envelopes from a Kafka cluster; offsets are tracked by the stream's checkpoint."""
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", servers)
          .option("subscribe", ",".join(topics))
          .option("startingOffsets", starting_offsets)
          .load())
    return df.select(*[c.name for c in ENVELOPE_SCHEMA.fields])


def broker_available(spark: SparkSession) -> bool:
    """True when the Kafka connector is on the classpath."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(
            "org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False
