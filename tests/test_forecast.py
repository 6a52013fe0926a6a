"""Price forecasts: what they may use, and how good they are beside repeating the last price."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import market
from ledgerflow.sources.tables import read_newest


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_forecasts_are_no_worse_than_the_last_price(spark, data_root, work, which):
    found = market.forecast_eth_price(spark, f"{data_root}/{which}", work).collect()
    errors = read_newest(spark, f"{work}/errors").first()
    level = sum(r.actual for r in found) / len(found)
    assert all(r.forecast is not None for r in found)
    assert errors.forecast_error <= 1.2 * errors.last_price_error + 0.001 * level


def test_forecasts_use_earlier_slots_only(spark, work):
    # Prices are made up: every rise is followed by half a fall.
    prices, move = [100.0, 108.0], 8.0
    for _ in range(18):
        move *= -0.5
        prices.append(prices[-1] + move)

    def run(name, values):
        rows = [("ETH", "USD", p, 900 * i + 5) for i, p in enumerate(values, 1)]
        ticks = spark.createDataFrame(rows, "FROMSYMBOL string, TOSYMBOL string, PRICE double, LASTUPDATE long")
        ticks.write.parquet(f"{work}/{name}/price_ticks.parquet")
        found = market.forecast_eth_price(spark, f"{work}/{name}").orderBy("slot").select(F.unix_timestamp("slot"), "actual", "forecast")
        return [tuple(r) for r in found.collect()]

    found = run("regular", prices)
    assert [r[0] for r in found] == [900 * i for i in range(17, 21)]
    assert [r[2] for r in found] == pytest.approx(prices[16:])
    changed = run("changed", prices[:18] + [500.0, 1.0])
    assert [r[2] for r in changed[:3]] == [r[2] for r in found[:3]] and changed[3][2] != found[3][2]
