"""Describing the archived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

ARCHIVED_TABLES = ("eth_blocks", "btc_blocks", "price_ticks", "subreddit_comments")


def describe(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, position, column_name, data_type) of a frame, via DESCRIBE-style metadata."""
    spark = df.sparkSession
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString())
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def archive_schema_catalog(spark: SparkSession, folder: str, tables=ARCHIVED_TABLES) -> DataFrame:
    """Fields and types of each archived table, as stored."""
    parts = [describe(read_table(spark, folder, t), t) for t in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("table_name", F.col("position"))
