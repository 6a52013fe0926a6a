"""The last known price at any moment, without putting the whole history of a coin in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_prices(blocks: DataFrame, ticks: DataFrame, width: int = 3600) -> DataFrame:
    """``(chain, hash, block_time, price, priced_at)``: the last price known at each of ``blocks(chain, hash, block_time)``.

    ``ticks(chain, second, price)`` may repeat a second, whose mean price counts.
    A tick at the very second of a block is known to it. Blocks before the first
    tick of their chain have no price. Time is cut into ranges of ``width``
    seconds: within one, blocks and ticks are put in order; a block before the
    first tick of its range takes the last price of an earlier range, and only
    these few last prices are in order over all time.
    """
    span = F.floor(F.col("at") / width)
    seconds = (ticks.groupBy("chain", F.col("second").alias("at")).agg(F.avg("price").alias("price"))
               .select("chain", span.alias("span"), "at", F.struct(F.col("at").alias("priced_at"), "price").alias("last")))
    asked = blocks.distinct().select("chain", F.col("block_time").alias("at"), "hash").withColumn("span", span)
    spans = asked.select("chain", "span").distinct().unionByName(
        seconds.groupBy("chain", "span").agg(F.max("last").alias("last")), allowMissingColumns=True)
    earlier = Window.partitionBy("chain").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spans.groupBy("chain", "span").agg(F.max("last").alias("last"))
               .select("chain", "span", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    # At an equal second, ticks come before blocks.
    so_far = Window.partitionBy("chain", "span").orderBy("at", F.col("last").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    ordered = (asked.unionByName(seconds, allowMissingColumns=True)
               .withColumn("known", F.last("last", ignorenulls=True).over(so_far)).filter(F.col("last").isNull()))
    found = F.coalesce("known", "carried")
    return (ordered.join(carried, ["chain", "span"])
            .select("chain", "hash", F.col("at").alias("block_time"), found["price"].alias("price"), found["priced_at"].alias("priced_at")))
