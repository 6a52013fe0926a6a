"""Price alerts and last known prices held against plain versions, for any order of arrival. The ticks are made up for the tests."""

import random
from collections import defaultdict

import pytest

from ledgerflow.operators.last_price import last_prices
from ledgerflow.streaming.alerts import alert_writer, price_alerts
from ledgerflow.streaming.runner import drain

TICKS = "FROMSYMBOL string, TOSYMBOL string, PRICE double, LASTUPDATE bigint"


def plain_alerts(ticks):
    minutes = defaultdict(lambda: defaultdict(list))
    for coin, quote, price, second in ticks:
        if price > 0 and second > 0:
            minutes[coin, quote][round(second / 60)].append(price)
    for pair, prices in minutes.items():
        means = [(bucket, sum(p) / len(p)) for bucket, p in sorted(prices.items())]
        for (_, before), (bucket, price) in zip(means, means[1:]):
            if abs(price - before) > 0.1 * before:
                yield *pair, bucket, before, price, price / before - 1


def test_alerts_are_corrected_as_ticks_arrive_in_any_order(spark, work):
    rng = random.Random(10)
    ticks = [(coin, "USD", rng.choice([-1.0, 0.0, 100.0, 104.0, 109.0, 150.0]), day * 86400 + rng.choice([0, 29, 31, 43200, 43260, 86340, 86399]))
             for coin in ("ETH", "BTC", "XRP") for day in (0, 1, 5, 6) for _ in range(9)]
    rng.shuffle(ticks)
    changes = {}
    for part in range(3):
        spark.createDataFrame(ticks[part::3], TICKS).coalesce(1).write.mode("append").parquet(f"{work}/in")
        drain(alert_writer(spark.readStream.schema(TICKS).parquet(f"{work}/in"), f"{work}/out", f"{work}/checkpoint"))
        for r in spark.read.parquet(f"{work}/out/changes/batch={part}").collect():
            key = r.FROMSYMBOL, r.TOSYMBOL, r.bucket
            assert (r.status == "new") == (key not in changes)
            changes[key] = (r.previous_price, r.price, r.change)
            if r.status == "withdrawn":
                del changes[key]
    expected = sorted(plain_alerts(ticks))
    found = sorted(map(tuple, price_alerts(spark, f"{work}/out").collect()))
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [x for r in found for x in r[3:]] == pytest.approx([x for r in expected for x in r[3:]])
    assert sorted(changes) == [r[:3] for r in expected]


def test_last_prices_equal_a_search_through_all_ticks(spark):
    rng = random.Random(11)
    ticks = [(chain, rng.choice([5000, 5001, 9000, 40_000, 40_001, 500_000]), float(rng.randrange(1, 50)))
             for chain in ("eth", "btc") for _ in range(12)]
    blocks = [(rng.choice(["eth", "btc", "new"]), f"0x{i}", rng.choice([10, 5000, 5001, 7199, 7200, 39_999, 40_001, 450_000, 900_000]))
              for i in range(80)]
    found = last_prices(spark.createDataFrame(blocks * 2, "chain string, hash string, block_time bigint"),
                        spark.createDataFrame(ticks, "chain string, second bigint, price double")).collect()
    assert len(found) == len(blocks)
    for r in found:
        known = [second for chain, second, _ in ticks if chain == r.chain and second <= r.block_time]
        prices = [price for chain, second, price in ticks if chain == r.chain and second == max(known, default=None)]
        assert r.priced_at == max(known, default=None)
        assert r.price == (pytest.approx(sum(prices) / len(prices)) if prices else None)
