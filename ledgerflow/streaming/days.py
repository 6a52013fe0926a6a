"""Tables that a streaming job keeps as one snapshot for each day and micro-batch.

A micro-batch reads the newest snapshot of the days that it touches and writes
whole new ones, so it reads as many files in the first hour as after years. This
suits tables with a bounded number of rows a day, such as totals by minute. A
retried micro-batch starts from the same snapshots and replaces its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import numbers


def read_days(spark: SparkSession, path: str, schema: str, days: Iterable[int] | None = None,
              before: int | None = None) -> DataFrame:
    """The newest snapshots (of batches below ``before``) of ``days``, or of all days; ``schema`` is without ``day``."""
    newest = {day: max((b for b in numbers(spark, f"{path}/day={day}", "batch") if before is None or b < before), default=None)
              for day in (numbers(spark, path, "day") if days is None else days)}
    folders = [f"{path}/day={day}/batch={batch}" for day, batch in newest.items() if batch is not None]
    if not folders:
        return spark.createDataFrame([], f"{schema}, day int")
    return spark.read.schema(f"{schema}, day int, batch bigint").option("basePath", path).parquet(*folders).drop("batch")


def write_days(df: DataFrame, path: str, batch_id: int, split: bool = False) -> None:
    """Write the days in ``df`` as the snapshots of micro-batch ``batch_id``; other folders are left alone.

    A task writes a whole day. With ``split``, for days of many rows, adaptive execution shares out a
    large day among several tasks and gives small ones to the same task.
    """
    rows = df.withColumn("batch", F.lit(batch_id))
    dealt = rows.hint("rebalance", "day") if split else rows.repartition("day")
    (dealt.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(path))


def changes(now: DataFrame, old: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What differs between two versions of a table with one row for each of ``keys``.

    A row comes as it is ``now``, with ``status`` new or corrected, or as it was, with ``status`` withdrawn.
    """
    values = [c for c in now.columns if c not in keys]
    both = (now.select(*keys, F.struct(*values).alias("now"))
            .join(old.select(*keys, F.struct(*values).alias("old")), list(keys), "full"))
    status = F.when(F.col("now").isNull(), "withdrawn").when(F.col("old").isNull(), "new").otherwise("corrected")
    return (both.filter(~F.col("now").eqNullSafe(F.col("old")))
            .select(*keys, F.coalesce("now", "old").alias("value"), status.alias("status"))
            .select(*keys, "value.*", "status"))
