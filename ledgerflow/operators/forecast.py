"""Short-term price forecasts: the last price, corrected by how moves have been followed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_to_timestamp
from .ticks import for_pair, valid_ticks

SLOT_SECONDS = 900


def price_slots(ticks: DataFrame, symbol: str = "ETH", quote: str = "USD") -> DataFrame:
    """``(slot, actual, last, move, next_move, held_out)``: mean price of each quarter hour that has ticks.

    ``last`` is the price of the slot before, ``move`` its change against its
    own predecessor. The last fifth of the slots is held out. Ticks are
    reduced to slots first, of which a year has 35,040, so one task can order
    them all.
    """
    second = F.col("LASTUPDATE")
    slots = (for_pair(valid_ticks(ticks), symbol, quote)
             .groupBy((second - second % SLOT_SECONDS).alias("second")).agg(F.avg("PRICE").alias("actual")))
    in_time = Window.partitionBy(F.lit(0)).orderBy("second")
    everything = Window.partitionBy(F.lit(0))
    n = F.count(F.lit(1)).over(everything)
    last = F.lag("actual").over(in_time)
    return slots.select(epoch_to_timestamp("second").alias("slot"), "actual", last.alias("last"),
                        (last - F.lag("actual", 2).over(in_time)).alias("move"), (F.col("actual") - last).alias("next_move"),
                        (F.row_number().over(in_time) > n - F.floor(n / 5)).alias("held_out"))


def fit_follow_up(slots: DataFrame) -> DataFrame:
    """One row with ``follow_up``: the part of a move that the next one repeats (negative: takes back).

    Least squares over the slots that are not held out, kept within -1 and 1; 0 where nothing can be learned.
    """
    slope = F.sum(F.col("move") * F.col("next_move")) / F.nullif(F.sum(F.col("move") * F.col("move")), F.lit(0.0))
    return (slots.filter(~F.col("held_out") & F.col("move").isNotNull())
            .agg(F.coalesce(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), slope)), F.lit(0.0)).alias("follow_up")))


def forecasts(slots: DataFrame, follow_up: float) -> DataFrame:
    """``(slot, actual, forecast, last)`` of the held-out slots; a forecast uses earlier slots only."""
    return slots.filter("held_out").select("slot", "actual", (F.col("last") + follow_up * F.col("move")).alias("forecast"), "last")


def forecast_errors(found: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts beside that of repeating the last price."""
    return found.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
                     F.avg(F.abs(F.col("last") - F.col("actual"))).alias("last_price_error"))
