"""Plan shape: filters and column pruning reach the scan, no cartesian products, no row-at-a-time Python."""

import pytest

from ledgerflow.plans import chain, market, quality, social


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("query", [
    market.avg_price_by_pair, market.latest_price_by_pair, market.daily_price_by_pair,
    chain.eth_block_prices, chain.block_tick_matches, chain.unpriced_eth_blocks, chain.btc_block_prices,
    chain.miner_block_stats, chain.fork_heights, social.tweet_track_counts, social.community_daily_activity,
    quality.validate_messages, quality.message_event_lag,
], ids=lambda q: q.__name__)
def test_no_cartesian_or_python(spark, sf001, query):
    plan = executed(query(spark, sf001))
    assert not any(word in plan for word in FORBIDDEN), plan


def test_tick_filters_and_pruning_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        df = chain.eth_block_prices(spark, sf001)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(PRICE,0.0)" in plan and "GreaterThan(LASTUPDATE,0)" in plan
    assert "EqualTo(FROMSYMBOL,ETH)" in plan
    assert "ReadSchema: struct<FROMSYMBOL:string,PRICE:double,LASTUPDATE:bigint>" in plan
    assert "ReadSchema: struct<hash:string,timestamp:bigint>" in plan


def test_ticks_are_aggregated_before_the_join(spark, sf001):
    plan = chain.eth_block_prices(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [_groupingexpression" in plan[join_at:] or "sum(PRICE" in plan[join_at:]


def test_messages_are_checked_before_the_shuffle(spark, sf001):
    plan = executed(quality.validate_messages(spark, sf001))
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "value" not in line


def test_date_questions_prune_day_partitions(spark, sf001):
    table = market.partition_ticks_by_day(spark, sf001)
    one_day = table.filter("day = date'2020-06-10'")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    midnight = 1_591_747_200
    ticks = spark.read.parquet(f"{sf001}/price_ticks.parquet").filter(f"LASTUPDATE >= {midnight} AND LASTUPDATE < {midnight + 86_400}")
    assert one_day.count() == ticks.count() > 0


def test_block_lookups_prune_the_merged_table(spark, sf001, work):
    import pyarrow.parquet as pq
    import glob
    from ledgerflow.plans.chain import merge_blocks_by_hash
    from ledgerflow.sources.tables import read_table
    merge_blocks_by_hash(spark, read_table(spark, sf001, "eth_blocks"), work)
    for path in glob.glob(f"{work}/*.parquet"):
        hashes = pq.read_table(path, columns=["hash"]).column("hash").to_pylist()
        assert hashes == sorted(hashes)


def test_earliest_blocks_is_a_top_k(spark, sf001):
    plan = executed(chain.earliest_block_prices(spark, sf001))
    assert "TakeOrderedAndProject" in plan
