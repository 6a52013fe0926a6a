"""Update-mode aggregates published as a changelog, and the state they add up to.

A streaming aggregate in update mode emits, per micro-batch, the new value of
every key that changed. ``publish_updates`` writes those rows to
``<folder>/batch=<id>`` with overwrite, so a retried batch rewrites the same
records instead of adding conflicting ones. The latest record of each key is
the current value, which ``latest_values`` reads back. ``merge_changelog``
keeps only the latest record of each key, in segments of growing size, so that
reading the current values costs the number of keys and not the age of the
stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.segments import batches_after, merge_batches, newest_manifest, segment_folders


def publish_updates(updates: DataFrame, folder: str, checkpoint: str,
                    transform: Callable[[DataFrame], DataFrame] | None = None,
                    on_batch: Callable[[DataFrame, int], None] | None = None,
                    keys: Sequence[str] | None = None, merge_every: int = 50):
    """A stream writer (update mode) appending each micro-batch's changed rows under ``folder``.

    With ``keys``, the changelog is merged after every ``merge_every`` micro-batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        path = f"{folder}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        if on_batch is not None:
            # What was written is read back: using ``rows`` again would repeat the aggregation.
            on_batch(batch.sparkSession.read.schema(rows.schema).parquet(path), batch_id)
        if keys and batch_id and batch_id % merge_every == 0:
            merge_changelog(batch.sparkSession, folder, keys, before=batch_id)

    return (updates.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def read_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """All published records with their ``batch`` number."""
    return spark.read.parquet(folder)


def _records(spark: SparkSession, folder: str, segments: Sequence[str], batches: Sequence[str]) -> DataFrame:
    """The records of merged segments, which hold their ``batch`` as a column, and of batch folders."""
    parts = [spark.read.parquet(*segments)] if segments else []
    if batches:
        parts.append(spark.read.option("basePath", folder).parquet(*batches).withColumn("batch", F.col("batch").cast("bigint")))
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def merge_changelog(spark: SparkSession, folder: str, keys: Sequence[str], before: int | None = None) -> bool:
    """Merge the batches since the last merge into a segment with the latest record of every key.

    A segment is merged once more as soon as the newer records are half as
    large, so there are few segments, and each record is rewritten only a few times.
    """

    def merge(segments: list[str], batches: list[str], size: int, path: str) -> None:
        _latest(_records(spark, folder, segments, batches), keys).write.parquet(path)

    return merge_batches(spark, folder, merge, again=lambda segment, newer: segment <= 2 * newer, before=before)


def latest_values(spark: SparkSession, folder: str, keys: Sequence[str],
                  up_to_batch: int | None = None) -> DataFrame:
    """The latest record of every key (optionally as of a batch), without the batch number."""
    manifest = newest_manifest(spark, folder)
    if up_to_batch is not None:
        log = read_changelog(spark, folder).filter(F.col("batch") <= up_to_batch)
    elif manifest.segments:
        log = _records(spark, folder, segment_folders(folder, manifest), list(batches_after(spark, folder, manifest.last).values()))
    else:
        log = read_changelog(spark, folder)
    return _latest(log, keys).drop("batch")
