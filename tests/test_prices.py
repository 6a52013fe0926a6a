"""Hand-computed price cases: zero defaults, the strict cutoff, bucket ties and unmatched blocks."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.bucket_join import block_prices, unpriced_blocks
from ledgerflow.operators.ticks import avg_price_by_pair, latest_price_by_pair, ticks_since, valid_ticks
from ledgerflow.schemas import TICK_FIELDS

T = 1591747200  # an even minute: 2020-06-10 00:00:00 UTC


def make_ticks(spark, rows):
    """Ticks with only FROMSYMBOL, TOSYMBOL, PRICE and LASTUPDATE set; others take defaults."""
    full = []
    for sym, price, updated in rows:
        rec = {f.name: f.default for f in TICK_FIELDS}
        rec.update(FROMSYMBOL=sym, TOSYMBOL="USD", PRICE=float(price), LASTUPDATE=int(updated))
        full.append(tuple(rec[f.name] for f in TICK_FIELDS))
    ddl = ", ".join(f"{f.name} {f.ddl}" for f in TICK_FIELDS)
    return spark.createDataFrame(full, ddl)


@pytest.fixture()
def ticks(spark):
    # Made-up ticks around the cutoff, each placed to test one rounding or filtering rule.
    return make_ticks(spark, [
        ("ETH", 240, T - 30), ("ETH", 242, T), ("ETH", 247, T + 30), ("ETH", 250, T + 31),
        ("ETH", 260, T + 90), ("ETH", 0, T + 5), ("ETH", 999, 0), ("BTC", 9800, T + 10), ("BTC", -1, T + 11)])


@pytest.fixture()
def blocks(spark):
    # Made-up blocks: three priced by the ticks above and one with no tick in its minute.
    rows = [("0xa", T + 10, "m1", 100, ["x", "y"]), ("0xb", T + 89, "m2", 200, []),
            ("0xc", T + 150, "m1", 300, ["x", "y", "z"]), ("0xd", T + 600, "m3", 400, ["x"])]
    return spark.createDataFrame(rows, "hash string, timestamp bigint, miner string, gasUsed bigint, "
                                       "transactions array<string>")


def test_valid_ticks_drop_defaults_and_negatives(ticks):
    prices = sorted(r.PRICE for r in valid_ticks(ticks).collect())
    assert prices == [240, 242, 247, 250, 260, 9800]


def test_cutoff_is_strict(ticks):
    out = ticks_since(valid_ticks(ticks), T).collect()
    assert sorted(r.PRICE for r in out) == [247, 250, 260, 9800]
    assert {r.datetime.replace(tzinfo=None).isoformat() for r in out if r.PRICE == 247} == {"2020-06-10T00:00:30"}


def test_avg_price_by_pair(ticks):
    got = {(r.FROMSYMBOL, r.TOSYMBOL): r.avg_price for r in avg_price_by_pair(valid_ticks(ticks)).collect()}
    assert got == {("ETH", "USD"): pytest.approx(247.8), ("BTC", "USD"): pytest.approx(9800.0)}


def test_block_prices_use_nearest_minute_half_even(ticks, blocks):
    out = block_prices(blocks, valid_ticks(ticks), as_epoch=True).collect()
    assert [(r.hash, r.avg_price) for r in out] == [("0xa", 243.0), ("0xb", 250.0), ("0xc", 260.0)]


def test_block_prices_unchanged_by_repeated_blocks(ticks, blocks):
    twice = blocks.unionAll(blocks)
    out = block_prices(twice, valid_ticks(ticks)).collect()
    assert [(r.hash, r.avg_price) for r in out] == [("0xa", 243.0), ("0xb", 250.0), ("0xc", 260.0)]
    assert out[0].block_time.replace(tzinfo=None).isoformat() == "2020-06-10T00:00:10"


def test_repeated_ticks_count_twice(spark, blocks):
    ticks = make_ticks(spark, [("ETH", 100, T), ("ETH", 100, T), ("ETH", 400, T + 1)])
    out = block_prices(blocks, valid_ticks(ticks), as_epoch=True).collect()
    assert [(r.hash, r.avg_price) for r in out] == [("0xa", 200.0)]


def test_unpriced_blocks_are_the_rest(ticks, blocks):
    out = unpriced_blocks(blocks, valid_ticks(ticks)).collect()
    assert [(r.hash, r.bucket) for r in out] == [("0xd", T // 60 + 10)]


def test_latest_price_means_ticks_of_last_second(spark):
    ticks = make_ticks(spark, [("ETH", 10, T), ("ETH", 20, T + 5), ("ETH", 40, T + 5), ("ETH", 40, T + 5)])
    r = latest_price_by_pair(valid_ticks(ticks)).first()
    assert (r.last_price, r.ticks_at_last) == (pytest.approx(100 / 3), 3)
    assert r.last_update.replace(tzinfo=None).isoformat() == "2020-06-10T00:00:05"


def test_empty_inputs_give_null_means_and_zero_counts(spark, blocks):
    from ledgerflow.operators.blocks import avg_gas_used, avg_transactions, block_count, distinct_miners
    empty = blocks.filter(F.lit(False))
    assert avg_transactions(empty).first().avg_txs is None
    assert avg_gas_used(empty).first().avg_gas_used is None
    assert block_count(empty).first().block_count == 0
    assert distinct_miners(empty).first().miner_count == 0


def test_block_stats(blocks):
    from ledgerflow.operators.blocks import avg_gas_used, avg_transactions, block_count, distinct_miners
    assert avg_transactions(blocks).first().avg_txs == 1.5
    assert avg_gas_used(blocks).first().avg_gas_used == 250.0
    assert block_count(blocks).first().block_count == 4
    assert distinct_miners(blocks).first().miner_count == 3


def test_sql_over_registered_views_matches_operators(spark, sf001):
    from ledgerflow.plans.market import avg_price_by_pair as avg_query
    from ledgerflow.plans.views import register_views
    register_views(spark, sf001)
    by_sql = {(r.FROMSYMBOL, r.TOSYMBOL): r.p for r in spark.sql(
        "SELECT FROMSYMBOL, TOSYMBOL, avg(PRICE) AS p FROM rates GROUP BY FROMSYMBOL, TOSYMBOL").collect()}
    by_api = {(r.FROMSYMBOL, r.TOSYMBOL): r.avg_price for r in avg_query(spark, sf001).collect()}
    assert by_sql.keys() == by_api.keys()
    assert all(by_sql[k] == pytest.approx(by_api[k], rel=1e-12) for k in by_sql)
    assert spark.sql("SELECT count(*) AS n FROM rates WHERE PRICE <= 0 OR LASTUPDATE <= 0").first().n == 0
    assert spark.sql("SELECT count(*) AS n FROM blocks").first().n == spark.read.parquet(f"{sf001}/eth_blocks.parquet").count()


def test_schema_catalog(spark, sf001):
    from ledgerflow.plans.catalog import archive_schema_catalog
    rows = archive_schema_catalog(spark, sf001).collect()
    per_table = {}
    for r in rows:
        per_table.setdefault(r.table_name, []).append((r.position, r.column_name, r.data_type))
    assert {t: len(c) for t, c in per_table.items()} == {
        "eth_blocks": 20, "btc_blocks": 18, "price_ticks": 29, "subreddit_comments": 9}
    assert (4, "parrent_id", "string") in per_table["subreddit_comments"]
    assert (18, "transactions", "array<string>") in per_table["eth_blocks"]
    assert (5, "FLAGS", "int") in per_table["price_ticks"]
    assert all([p for p, _, _ in cols] == list(range(1, len(cols) + 1)) for cols in per_table.values())


def test_fork_losses(spark):
    from ledgerflow.operators.blocks import miner_fork_losses
    # Made-up chain: height 2 forks into b (continued by c) and b2 (not continued).
    rows = [("a", 1, "m1", "z"), ("b", 2, "m1", "a"), ("b2", 2, "m2", "a"), ("b2", 2, "m2", "a"),
            ("c", 3, "m3", "b"), ("d", 4, "m1", "c"), ("d2", 4, "m2", "c")]
    blocks = spark.createDataFrame(rows, "hash string, number bigint, miner string, parentHash string")
    got = {r.miner: (r.fork_blocks, r.lost_blocks) for r in miner_fork_losses(blocks).collect()}
    # Height 4 forks too, but neither side is continued yet, so neither has lost.
    assert got == {"m1": (2, 0), "m2": (2, 1)}


def test_gaps_reach_over_days_without_ticks(spark):
    from ledgerflow.operators.ticks import longest_gap_by_pair, pair_outages
    day = 86_400
    # Made-up ticks: two on the first day, none for two days, then one just before and one after midnight.
    seconds = [10 * day + 5, 10 * day + 700, 13 * day + day - 1, 14 * day + 1, 14 * day + 1]
    rates = spark.createDataFrame([("ETH", "USD", s) for s in seconds], "FROMSYMBOL string, TOSYMBOL string, LASTUPDATE bigint")
    longest = longest_gap_by_pair(rates).collect()
    assert [(r.tick_seconds, r.gap_seconds) for r in longest] == [(4, 4 * day - 701)]
    assert sorted(r.gap_seconds for r in pair_outages(rates).collect()) == [695, 4 * day - 701]
