"""Named relations that the SQL questions share.

``rates`` is the valid-tick relation: it is filtered once, when registered,
so every question over it sees the same cleaned ticks. ``blocks`` and
``comments`` are the block and comment archives as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.ticks import valid_ticks
from ..sources.tables import read_table


_SOURCES = {
    "rates": ("price_ticks", valid_ticks),
    "blocks": ("eth_blocks", None),
    "btc_blocks": ("btc_blocks", None),
    "comments": ("subreddit_comments", None),
}


def register_views(spark: SparkSession, folder: str,
                   names=("rates", "blocks", "btc_blocks", "comments")) -> dict[str, DataFrame]:
    """Register the named views (by default all four) and return them."""
    views = {}
    for name in names:
        table, clean = _SOURCES[name]
        df = read_table(spark, folder, table)
        views[name] = clean(df) if clean else df
        views[name].createOrReplaceTempView(name)
    return views


def rates(spark: SparkSession, folder: str) -> DataFrame:
    """The shared valid-tick relation, registered as ``rates``."""
    return register_views(spark, folder, ("rates",))["rates"]
