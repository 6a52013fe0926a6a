"""Exchange-rate tick operators.

A tick is valid when both PRICE and LASTUPDATE are positive: the archive stores
an absent field as 0, so these are presence tests, and they also drop the -1
prices some feeds send. Every price question starts from the valid ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_to_timestamp, utc_day

# Cutoff of the "ticks since" report: 2020-06-10 00:00:00 UTC.
DEFAULT_CUTOFF = 1591747200
PAIR = ["FROMSYMBOL", "TOSYMBOL"]


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a positive PRICE and LASTUPDATE; all columns kept, repeats kept."""
    return ticks.filter((F.col("PRICE") > 0) & (F.col("LASTUPDATE") > 0))


def for_pair(rates: DataFrame, symbol: str, quote: str | None = None) -> DataFrame:
    """Ticks of one base symbol (exact, case-sensitive), optionally of one quote currency."""
    cond = F.col("FROMSYMBOL") == F.lit(symbol)
    if quote is not None:
        cond = cond & (F.col("TOSYMBOL") == F.lit(quote))
    return rates.filter(cond)


def ticks_since(rates: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Ticks updated strictly after ``cutoff`` epoch seconds, with the update time as an instant."""
    return (rates.filter(F.col("LASTUPDATE") > F.lit(int(cutoff)))
            .select("FROMSYMBOL", "TOSYMBOL", "PRICE",
                    epoch_to_timestamp("LASTUPDATE").alias("datetime")))


def avg_price_by_pair(rates: DataFrame) -> DataFrame:
    """Plain mean PRICE per (FROMSYMBOL, TOSYMBOL); every tick row counts once."""
    return rates.groupBy(*PAIR).agg(F.avg("PRICE").alias("avg_price"))


def running_price_by_pair(rates: DataFrame) -> DataFrame:
    """Tick count and mean PRICE per pair, the form the speed layer keeps up to date."""
    return rates.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("ticks"), F.avg("PRICE").alias("avg_price"))


def daily_price_by_pair(rates: DataFrame) -> DataFrame:
    """Per UTC day of update and pair: tick count, mean, least and greatest PRICE."""
    return (rates.withColumn("day", utc_day("LASTUPDATE"))
            .groupBy("day", *PAIR)
            .agg(F.count(F.lit(1)).alias("ticks"), F.avg("PRICE").alias("avg_price"),
                 F.min("PRICE").alias("min_price"), F.max("PRICE").alias("max_price")))


def latest_price_by_pair(rates: DataFrame) -> DataFrame:
    """Per pair: the latest update second, the mean PRICE of the ticks at it and their number.

    Ticks are first summed per (pair, second), which collapses the hot seconds
    map-side; the latest second of each pair is then picked from those totals.
    """
    per_second = (rates.groupBy(*PAIR, "LASTUPDATE")
                  .agg(F.sum("PRICE").alias("price_sum"), F.count(F.lit(1)).alias("n")))
    latest = (per_second.groupBy(*PAIR)
              .agg(F.max(F.struct("LASTUPDATE", "price_sum", "n")).alias("last")))
    return latest.select(
        *PAIR,
        epoch_to_timestamp(F.col("last.LASTUPDATE")).alias("last_update"),
        (F.col("last.price_sum") / F.col("last.n")).alias("last_price"),
        F.col("last.n").alias("ticks_at_last"))


def price_quantiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of PRICE per pair (exact for small pairs).

    Uses a mergeable quantile summary per pair, so memory per group is bounded
    by ``accuracy`` and the rank error by n / accuracy.
    """
    return (rates.groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("PRICE", [0.5, 0.95], accuracy).alias("q"))
            .select(*PAIR, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def with_update_day(ticks: DataFrame) -> DataFrame:
    """All tick columns plus ``day``, the UTC date of LASTUPDATE (null when absent)."""
    return ticks.withColumn("day", F.when(F.col("LASTUPDATE") > 0, utc_day("LASTUPDATE")))


def hourly_candles(rates: DataFrame) -> DataFrame:
    """Per pair and UTC hour of update: open, high, low, close and tick count.

    Open and close are the mean PRICE of the ticks at the hour's first and
    last update second (several ticks can share a second). Ticks are first
    reduced per (pair, second), so a hot pair is combined map-side.
    """
    from ..functions.time import utc_hour_start
    per_second = (rates.groupBy(*PAIR, "LASTUPDATE")
                  .agg(F.sum("PRICE").alias("s"), F.count(F.lit(1)).alias("n"),
                       F.min("PRICE").alias("lo"), F.max("PRICE").alias("hi")))
    hourly = (per_second.groupBy(*PAIR, utc_hour_start("LASTUPDATE").alias("hour"))
              .agg(F.min(F.struct("LASTUPDATE", "s", "n")).alias("first"),
                   F.max(F.struct("LASTUPDATE", "s", "n")).alias("last"),
                   F.max("hi").alias("high"), F.min("lo").alias("low"), F.sum("n").alias("ticks")))
    return hourly.select(*PAIR, "hour",
                         (F.col("first.s") / F.col("first.n")).alias("open"), "high", "low",
                         (F.col("last.s") / F.col("last.n")).alias("close"), "ticks")


def _tick_seconds(rates: DataFrame) -> DataFrame:
    """Distinct (pair, LASTUPDATE) with the pair's ``previous`` tick second.

    Seconds are put in order within a pair's day, and days by their last
    second within the pair, so no task orders a pair's whole history.
    """
    day = F.floor(F.col("LASTUPDATE") / 86_400).alias("day")
    seconds = rates.select(*PAIR, "LASTUPDATE", day).distinct()
    earlier_days = (seconds.groupBy(*PAIR, "day").agg(F.max("LASTUPDATE").alias("last"))
                    .withColumn("before", F.lag("last").over(Window.partitionBy(*PAIR).orderBy("day"))).drop("last"))
    in_day = F.lag("LASTUPDATE").over(Window.partitionBy(*PAIR, "day").orderBy("LASTUPDATE"))
    return (seconds.withColumn("previous", in_day).join(earlier_days, [*PAIR, "day"])
            .select(*PAIR, "LASTUPDATE", F.coalesce("previous", "before").alias("previous")))


def longest_gap_by_pair(rates: DataFrame) -> DataFrame:
    """Per pair: the longest stretch between consecutive valid-tick seconds (earliest such stretch on ties)."""
    best = (_tick_seconds(rates).groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("tick_seconds"),
                 F.max(F.struct((F.col("LASTUPDATE") - F.col("previous")).alias("gap"),
                                (-F.col("previous")).alias("neg_start"))).alias("g")))
    return best.select(
        *PAIR, "tick_seconds", F.col("g.gap").alias("gap_seconds"),
        epoch_to_timestamp(-F.col("g.neg_start")).alias("gap_start"),
        epoch_to_timestamp(-F.col("g.neg_start") + F.col("g.gap")).alias("gap_end"))


def pair_outages(rates: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Every stretch longer than ``threshold_seconds`` between consecutive valid-tick seconds of a pair."""
    gap = F.col("LASTUPDATE") - F.col("previous")
    return (_tick_seconds(rates).filter(gap > threshold_seconds)
            .select(*PAIR, epoch_to_timestamp("previous").alias("gap_start"),
                    epoch_to_timestamp("LASTUPDATE").alias("gap_end"), gap.alias("gap_seconds")))
