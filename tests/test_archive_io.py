"""Archive round trips: Avro and Parquet archives give back the rows and the answers."""

import math

from ledgerflow.operators.bucket_join import block_prices
from ledgerflow.operators.ticks import valid_ticks
from ledgerflow.sources.tables import read_archive, read_table, write_archive


def test_block_prices_unchanged_after_avro_round_trip(spark, sf001, work):
    blocks = read_table(spark, sf001, "eth_blocks")
    ticks = read_table(spark, sf001, "price_ticks")
    write_archive(blocks, work, "eth-block", fmt="avro", max_records=20)
    write_archive(ticks, work, "exchange-rates", fmt="avro", max_records=200)
    blocks_back = read_archive(spark, work, "eth-block", fmt="avro")
    ticks_back = read_archive(spark, work, "exchange-rates", fmt="avro")
    assert blocks_back.schema.simpleString() == blocks.schema.simpleString()
    before = block_prices(blocks, valid_ticks(ticks)).collect()
    after = block_prices(blocks_back, valid_ticks(ticks_back)).collect()
    assert [(r.hash, r.block_time) for r in after] == [(r.hash, r.block_time) for r in before]
    assert all(math.isclose(a.avg_price, b.avg_price, rel_tol=1e-12) for a, b in zip(after, before))


def test_file_cap_is_respected(spark, sf001, work):
    import glob
    ticks = read_table(spark, sf001, "price_ticks")
    write_archive(ticks, work, "exchange-rates", fmt="parquet", max_records=200)
    back = read_archive(spark, work, "exchange-rates", fmt="parquet")
    assert back.count() == ticks.count()
    import pyarrow.parquet as pq
    sizes = [pq.read_metadata(f).num_rows for f in glob.glob(f"{work}/exchange-rates/*.parquet")]
    assert max(sizes) <= 200 and sum(sizes) == ticks.count()
