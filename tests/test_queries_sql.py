"""Every query that has reference SQL returns what the SQL returns, on a regular and an odd table set."""

import pytest

from ledgerflow.plans import chain, feeds, graphs, market, overview, social, streams

from .helpers import duck, rows, same_rows

CASES = [
    (market.valid_ticks, market.VALID_TICKS_SQL),
    (market.avg_price_by_pair, market.AVG_PRICE_BY_PAIR_SQL),
    (market.ticks_since_cutoff, market.TICKS_SINCE_CUTOFF_SQL),
    (market.daily_price_by_pair, market.DAILY_PRICE_BY_PAIR_SQL),
    (market.latest_price_by_pair, market.LATEST_PRICE_BY_PAIR_SQL),
    (market.partition_ticks_by_day, market.PARTITION_TICKS_BY_DAY_SQL),
    (chain.eth_block_prices, chain.ETH_BLOCK_PRICES_SQL),
    (chain.eth_block_prices_epoch, chain.ETH_BLOCK_PRICES_EPOCH_SQL),
    (chain.earliest_block_prices, chain.EARLIEST_BLOCK_PRICES_SQL),
    (chain.eth_block_prices_usd, chain.ETH_BLOCK_PRICES_USD_SQL),
    (chain.btc_block_prices, chain.BTC_BLOCK_PRICES_SQL),
    (chain.block_tick_matches, chain.BLOCK_TICK_MATCHES_SQL),
    (chain.unpriced_eth_blocks, chain.UNPRICED_ETH_BLOCKS_SQL),
    (chain.avg_transactions_per_block, chain.AVG_TRANSACTIONS_PER_BLOCK_SQL),
    (chain.avg_gas_used, chain.AVG_GAS_USED_SQL),
    (chain.block_count, chain.BLOCK_COUNT_SQL),
    (chain.distinct_miners, chain.DISTINCT_MINERS_SQL),
    (chain.miner_block_stats, chain.MINER_BLOCK_STATS_SQL),
    (chain.daily_block_stats, chain.DAILY_BLOCK_STATS_SQL),
    (chain.duplicate_blocks, chain.DUPLICATE_BLOCKS_SQL),
    (chain.fork_heights, chain.FORK_HEIGHTS_SQL),
    (chain.block_transactions, chain.BLOCK_TRANSACTIONS_SQL),
    (chain.merge_eth_blocks_by_hash, chain.MERGE_ETH_BLOCKS_BY_HASH_SQL),
    (chain.last_price_at_block, chain.LAST_PRICE_AT_BLOCK_SQL),
    (streams.compact_block_archive, streams.COMPACT_BLOCK_ARCHIVE_SQL),
    (streams.streaming_price_alerts, streams.STREAMING_PRICE_ALERTS_SQL),
    (streams.comment_sessions, streams.COMMENT_SESSIONS_SQL),
    (chain.resolve_announced_eth_blocks, chain.RESOLVE_ANNOUNCED_ETH_BLOCKS_SQL),
    (chain.resolve_announced_btc_blocks, chain.RESOLVE_ANNOUNCED_BTC_BLOCKS_SQL),
    (graphs.transaction_settlement, graphs.TRANSACTION_SETTLEMENT_SQL),
    (social.bitcoin_comment_bodies, social.BITCOIN_COMMENT_BODIES_SQL),
    (social.tweet_hashtag_counts, social.TWEET_HASHTAG_COUNTS_SQL),
    (social.tweet_track_counts, social.TWEET_TRACK_COUNTS_SQL),
    (social.community_daily_activity, social.COMMUNITY_DAILY_ACTIVITY_SQL),
    (feeds.route_comment_topics, feeds.ROUTE_COMMENT_TOPICS_SQL),
    (streams.streaming_avg_price_by_pair, streams.STREAMING_AVG_PRICE_BY_PAIR_SQL),
    (streams.streaming_block_stats, streams.STREAMING_BLOCK_STATS_SQL),
    (streams.streaming_eth_block_prices, streams.STREAMING_ETH_BLOCK_PRICES_SQL),
    (streams.stream_archive_replay, streams.STREAM_ARCHIVE_REPLAY_SQL),
    (market.hourly_price_candles, market.HOURLY_PRICE_CANDLES_SQL),
    (chain.block_intervals_by_day, chain.BLOCK_INTERVALS_BY_DAY_SQL),
    (chain.miner_daily_share, chain.MINER_DAILY_SHARE_SQL),
    (chain.latest_block_per_miner, chain.LATEST_BLOCK_PER_MINER_SQL),
    (chain.hourly_gas_by_miner, chain.HOURLY_GAS_BY_MINER_SQL),
    (market.price_gaps_by_pair, market.PRICE_GAPS_BY_PAIR_SQL),
    (market.feed_outages, market.FEED_OUTAGES_SQL),
    (chain.miner_fork_losses, chain.MINER_FORK_LOSSES_SQL),
    (overview.hourly_coin_overview, overview.HOURLY_COIN_OVERVIEW_SQL),
    (overview.chatter_price_correlation, overview.CHATTER_PRICE_CORRELATION_SQL),
    (streams.follow_announced_blocks, streams.FOLLOW_ANNOUNCED_BLOCKS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, which, query, sql):
    folder = f"{data_root}/{which}"
    got = query(spark, folder).toPandas()
    want = duck(folder).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert same_rows(rows(got), rows(want))


def test_block_prices_come_in_time_order(spark, sf001):
    times = [r.block_time for r in chain.eth_block_prices(spark, sf001).collect()]
    assert times == sorted(times)
