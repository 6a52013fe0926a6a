"""Continuous archiving of a topic: decode, validate, conform and append.

One streaming query per topic reads keyed messages, drops repeated deliveries
of a (topic, partition, offset), and in every micro-batch writes the accepted
rows to the topic's archive folder and the rejected messages, with their
reason, to a rejects folder. Each micro-batch writes into its own
``batch-<id>`` subfolder with overwrite, so a retried batch replaces its own
output; together with the checkpoint this makes every message land exactly
once. Every micro-batch is written, however few rows it has, and
``maxRecordsPerFile`` caps the rows per archive file.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import field_values, with_default
from ..operators.conform import message_outcomes, with_document
from ..schemas import Field, MAX_RECORDS_PER_FILE, TOPIC_FIELDS, struct_of
from ..sources.tables import AVRO, table_exists
from ..sources.segments import batches_after, merge_batches, newest_manifest, segment_folders
from ..sources.topics import select_topics
from .repeats import distinct_messages_stream

_FORMATS = {"avro": AVRO, "parquet": "parquet"}
# The most rows and files that one write task handles. A micro-batch is
# dealt to so many tasks that neither is exceeded, so it writes few files
# however many shuffle partitions the deduplication state uses.
ROWS_PER_WRITE_TASK = 250_000
FILES_PER_WRITE_TASK = 200


def write_tasks(rows: int, max_records: int | None = None) -> int:
    """How many tasks write ``rows`` rows in files of at most ``max_records``."""
    per_task = min(ROWS_PER_WRITE_TASK, FILES_PER_WRITE_TASK * (max_records or ROWS_PER_WRITE_TASK))
    return max(1, math.ceil(rows / per_task))


def archive_batch(batch: DataFrame, batch_id: int, fields: Sequence[Field], archive: str, rejects: str,
                  fmt: str = "parquet", max_records: int | None = None, keep_topic: bool = False) -> None:
    """Write one micro-batch: accepted rows to ``archive``, rejected messages to ``rejects``."""
    checked = message_outcomes(with_document(batch), fields)
    values = F.when(F.col("accepted"), field_values("doc", fields))
    sent = [F.when(~F.col("accepted"), F.col(c)).alias(c) for c in ("key", "value")]
    flat = checked.select(values.alias("row"), "topic", "partition", "offset", *sent, "accepted", "reason", "field").persist()
    try:
        counts = {r.accepted: r["count"] for r in flat.groupBy("accepted").count().collect()}
        # Empty batches write no files.
        if counts.get(True, 0):
            accepted = (gathered(flat, True, counts[True], max_records)
                        .select(*[with_default("row", f) for f in fields], *["topic"] * keep_topic))
            writer = accepted.write.mode("overwrite").format(_FORMATS.get(fmt, fmt))
            if max_records:
                writer = writer.option("maxRecordsPerFile", int(max_records))
            writer.save(f"{archive}/batch-{batch_id:09d}")
        if counts.get(False, 0):
            (gathered(flat, False, counts[False])
             .select("topic", "partition", "offset", "key", "value", "reason", "field")
             .write.mode("overwrite").parquet(f"{rejects}/batch-{batch_id:09d}"))
    finally:
        flat.unpersist()


def gathered(flat: DataFrame, accepted: bool, count: int, max_records: int | None = None) -> DataFrame:
    """The ``count`` rows with this outcome, dealt evenly to the tasks that write them.

    Merging partitions instead would have the few tasks for a rare outcome read
    all the other rows too, and leave all files of a block of offsets to one task.
    """
    return flat.filter(F.col("accepted") == accepted).repartition(write_tasks(count, max_records))


def archive_topic(messages: DataFrame, topic: str, archive: str, rejects: str, checkpoint: str,
                  fields: Sequence[Field] | None = None, fmt: str = "parquet",
                  max_records: int | None = None, keep_topic: bool | None = None,
                  repeats: bool = True):
    """A stream writer archiving ``topic`` from a message stream; start it or ``drain`` it.

    ``fields`` defaults to the topic's schema, ``max_records`` to its file cap,
    and comment topics keep their topic name as a column. Repeated deliveries
    are dropped however late they arrive; pass ``repeats=False`` for a Kafka
    source, which never repeats an offset.
    """
    fields = tuple(fields or TOPIC_FIELDS[topic])
    max_records = max_records or MAX_RECORDS_PER_FILE.get(topic)
    if keep_topic is None:
        keep_topic = topic.startswith("subreddit-")
    stream = distinct_messages_stream(select_topics(messages, [topic]), repeats)

    def write(batch: DataFrame, batch_id: int) -> None:
        archive_batch(batch, batch_id, fields, archive, rejects, fmt, max_records, keep_topic)

    return (stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .queryName(f"archive-{topic}"))


def archive_schema(topic: str, fields: Sequence[Field] | None = None,
                   keep_topic: bool | None = None) -> T.StructType:
    """Row type of a topic's archive: its schema's fields, plus ``topic`` for comment topics."""
    fields = tuple(fields or TOPIC_FIELDS[topic])
    if keep_topic is None:
        keep_topic = topic.startswith("subreddit-")
    schema = struct_of(fields)
    if keep_topic:
        schema = schema.add("topic", T.StringType(), False)
    return schema


def read_archived(spark: SparkSession, archive: str, fmt: str = "parquet",
                  schema: T.StructType | None = None) -> DataFrame:
    """Every row archived under ``archive`` by ``archive_topic``, whether merged since or not.

    With ``schema``, a topic that has archived nothing yet reads as an empty table.
    """
    if schema is not None and not table_exists(spark, archive):
        return spark.createDataFrame([], schema)
    manifest = newest_manifest(spark, archive)
    folders = [archive]
    if manifest.segments:
        folders = segment_folders(archive, manifest) + list(batches_after(spark, archive, manifest.last).values())
    return _read_files(spark, folders, fmt, schema)


def _read_files(spark: SparkSession, folders: list[str], fmt: str, schema: T.StructType | None) -> DataFrame:
    reader = spark.read.format(_FORMATS.get(fmt, fmt)).option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("pathGlobFilter", "*." + ("avro" if fmt == "avro" else "parquet")).load(folders)


def append_batches(rows: DataFrame, archive: str, checkpoint: str, max_records: int):
    """A stream writer that archives ``rows`` as they are, in files of at most ``max_records`` rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            (batch.write.mode("overwrite").option("maxRecordsPerFile", max_records)
             .parquet(f"{archive}/batch-{batch_id:09d}"))

    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def merge_archive(spark: SparkSession, archive: str, fmt: str = "parquet", schema: T.StructType | None = None,
                  target_bytes: int = 128 << 20, lookup: str | None = None) -> bool:
    """Merge the archive's small files into files of about ``target_bytes``, while jobs go on reading and appending.

    Returns False when nothing was archived since the last merge. Only one merge
    may run at a time; a second one fails without harm. Parquet files get a
    Bloom filter on the column ``lookup``, by which a search for single values
    skips most of them.
    """

    def merge(segments: list[str], batches: list[str], size: int, path: str) -> None:
        # A file source packs small files into few tasks; the size on disk bounds the size after merging.
        rows = _read_files(spark, segments + batches, fmt, schema).coalesce(max(1, math.ceil(size / target_bytes)))
        writer = rows.write.format(_FORMATS.get(fmt, fmt))
        if lookup and fmt == "parquet":
            writer = (writer.option(f"parquet.bloom.filter.enabled#{lookup}", "true")
                      .option("parquet.bloom.filter.adaptive.enabled", "true"))
        writer.save(path)

    return merge_batches(spark, archive, merge, again=lambda segment, newer: segment < target_bytes)
