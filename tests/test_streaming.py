"""Streaming jobs: restarts from checkpoints, changelog records and archive file caps.

Message values here are made up for the tests.
"""

import datetime
import glob
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.codec import big_endian_long
from ledgerflow.schemas import ENVELOPE_SCHEMA, TICK_FIELDS
from ledgerflow.sources.tables import read_newest
from ledgerflow.streaming import words
from ledgerflow.streaming.archive import archive_topic, read_archived
from ledgerflow.streaming.changelog import latest_values, publish_updates, read_changelog
from ledgerflow.streaming.runner import drain

BASE = datetime.datetime(2020, 6, 10, tzinfo=datetime.timezone.utc)


def envelopes(spark, topic, values, start_offset=0, partition=0):
    rows = [(topic, b"k", v.encode() if isinstance(v, str) else v, partition, start_offset + i,
             BASE + datetime.timedelta(seconds=start_offset + i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def stream_of(spark, folder):
    return spark.readStream.schema(ENVELOPE_SCHEMA).parquet(folder)


def word_count_run(spark, source, work):
    counts = words.word_counts(stream_of(spark, source), "eth-block")
    drain(publish_updates(counts, f"{work}/log", f"{work}/ckpt", transform=words.changelog_records))


def test_word_count_survives_restart(spark, work):
    source = f"{work}/src"
    envelopes(spark, "eth-block", ["a b a"]).write.mode("append").parquet(source)
    word_count_run(spark, source, work)
    first = {r.key.decode(): r.value for r in
             latest_values(spark, f"{work}/log", ["key"]).select("key", big_endian_long("value").alias("value")).collect()}
    assert first == {"a": 2, "b": 1}
    # A repeated delivery (same partition and offset) and a new message arrive after a restart.
    envelopes(spark, "eth-block", ["a b a"]).write.mode("append").parquet(source)
    envelopes(spark, "eth-block", ["b c"], start_offset=1).write.mode("append").parquet(source)
    word_count_run(spark, source, work)
    final = {r.key.decode(): r.value for r in
             latest_values(spark, f"{work}/log", ["key"]).select("key", big_endian_long("value").alias("value")).collect()}
    assert final == {"a": 2, "b": 2, "c": 1}
    later = read_changelog(spark, f"{work}/log").filter(F.col("batch") > 0)
    assert {r.key.decode() for r in later.collect()} == {"b", "c"}


def test_changelog_value_is_big_endian(spark, work):
    source = f"{work}/src"
    envelopes(spark, "eth-block", [" " + " ".join(["w"] * 258)]).write.parquet(source)
    word_count_run(spark, source, work)
    rows = {r.key: bytes(r.value) for r in latest_values(spark, f"{work}/log", ["key"]).collect()}
    assert rows[b"w"] == bytes([0, 0, 0, 0, 0, 0, 1, 2])
    assert rows[b""] == bytes([0, 0, 0, 0, 0, 0, 0, 1])


def test_archive_restart_caps_files_and_keeps_rejects(spark, work):
    source = f"{work}/src"
    good = [json.dumps({"FROMSYMBOL": "ETH", "PRICE": i + 1, "LASTUPDATE": 1591747200 + i}) for i in range(7)]
    envelopes(spark, "exchange-rates", good[:4] + ["{bad"]).write.mode("append").parquet(source)

    def run():
        drain(archive_topic(stream_of(spark, source), "exchange-rates", f"{work}/archive", f"{work}/rejects",
                            f"{work}/ckpt", max_records=2))

    run()
    # After the restart: the rest, plus a repeated delivery of offset 0.
    envelopes(spark, "exchange-rates", good[4:], start_offset=5).write.mode("append").parquet(source)
    envelopes(spark, "exchange-rates", good[:1]).write.mode("append").parquet(source)
    run()
    archived = read_archived(spark, f"{work}/archive")
    assert archived.columns == [f.name for f in TICK_FIELDS]
    assert sorted(r.PRICE for r in archived.collect()) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    files = glob.glob(f"{work}/archive/**/*.parquet", recursive=True)
    assert max(pq.read_metadata(f).num_rows for f in files) <= 2
    rejects = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/rejects").collect()
    assert [(r.offset, r.reason) for r in rejects] == [(4, "malformed")]


def test_hash_monitor_reports_and_fails_strictly(spark, work):
    ok = envelopes(spark, "eth-block", ['{"hash": "0xa"}', '{"hash": 5}'])
    assert [(r.key, r.hash) for r in words.block_hashes(ok).collect()] == [("k", "0xa"), ("k", "5")]
    source = f"{work}/src"
    envelopes(spark, "eth-block", ['{"hash": "0xa"}', "{bad"]).write.parquet(source)
    sink = words.block_hashes(stream_of(spark, source)).writeStream.format("parquet") \
        .option("path", f"{work}/out").option("checkpointLocation", f"{work}/ckpt")
    with pytest.raises(Exception):
        drain(sink)


def test_strict_decode_raises(spark):
    from ledgerflow.functions.json import decode_value_strict
    ok = envelopes(spark, "eth-block", ['{"a": 1}'])
    assert ok.select(decode_value_strict("value").isNotNull().alias("x")).first().x
    bad = envelopes(spark, "eth-block", ["{bad"])
    with pytest.raises(Exception):
        bad.select(decode_value_strict("value")).collect()


def test_merge_is_idempotent_and_order_free(spark, sf001, work):
    from ledgerflow.plans.chain import merge_blocks_by_hash
    from ledgerflow.sources.tables import read_table
    blocks = read_table(spark, sf001, "eth_blocks")
    first, second = blocks.randomSplit([1.0, 1.0], seed=3)
    merge_blocks_by_hash(spark, second, f"{work}/a")
    merge_blocks_by_hash(spark, first, f"{work}/a")
    merge_blocks_by_hash(spark, blocks, f"{work}/a")
    merge_blocks_by_hash(spark, blocks, f"{work}/b")
    a = spark.read.parquet(f"{work}/a")
    b = spark.read.parquet(f"{work}/b")
    distinct = blocks.select("hash").distinct().count()
    assert a.count() == b.count() == distinct
    assert a.exceptAll(b).count() == 0


def test_block_stats_of_empty_stream(spark, work):
    from ledgerflow.plans.streams import streaming_block_stats
    import os
    os.makedirs(f"{work}/tables")
    empty = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "eth_blocks.parquet")).limit(0)
    empty.write.parquet(f"{work}/tables/eth_blocks.parquet")
    row = streaming_block_stats(spark, f"{work}/tables").first()
    assert (row.block_count, row.avg_txs, row.avg_gas_used, row.miner_count) == (0, None, None, 0)


def test_speed_layer_equals_batch_across_restarts(spark, sf001, work):
    from ledgerflow.operators.bucket_join import block_prices
    from ledgerflow.operators.ticks import avg_price_by_pair, valid_ticks
    from ledgerflow.sources.tables import read_table
    from ledgerflow.streaming import speed

    ticks = read_table(spark, sf001, "price_ticks")
    blocks = read_table(spark, sf001, "eth_blocks")
    t1, t2 = ticks.randomSplit([1.0, 1.0], seed=11)
    b1, b2 = blocks.randomSplit([1.0, 1.0], seed=12)

    def run_prices():
        writer = speed.block_price_writer(spark.readStream.schema(blocks.schema).parquet(f"{work}/blocks"),
                                          spark.readStream.schema(ticks.schema).parquet(f"{work}/ticks"),
                                          f"{work}/prices", f"{work}/ckpt-prices")
        drain(writer)

    def run_avg():
        running = speed.running_avg_price(spark.readStream.schema(ticks.schema).parquet(f"{work}/ticks"))
        drain(publish_updates(running, f"{work}/avg", f"{work}/ckpt-avg"))

    # Ticks arrive before their blocks for one half and after them for the other.
    t1.write.parquet(f"{work}/ticks")
    b2.write.parquet(f"{work}/blocks")
    run_prices()
    run_avg()
    t2.write.mode("append").parquet(f"{work}/ticks")
    b1.write.mode("append").parquet(f"{work}/blocks")
    run_prices()
    run_avg()

    streamed = {(r.hash, r.timestamp): r.avg_price for r in speed.latest_block_prices(spark, f"{work}/prices").collect()}
    batch = {(r.hash, r.timestamp): r.avg_price for r in block_prices(blocks, valid_ticks(ticks), as_epoch=True).collect()}
    assert streamed.keys() == batch.keys()
    assert all(abs(streamed[k] - batch[k]) <= 1e-9 * abs(batch[k]) for k in batch)

    running = {(r.FROMSYMBOL, r.TOSYMBOL): r.avg_price for r in latest_values(spark, f"{work}/avg", ["FROMSYMBOL", "TOSYMBOL"]).collect()}
    expected = {(r.FROMSYMBOL, r.TOSYMBOL): r.avg_price for r in avg_price_by_pair(valid_ticks(ticks)).collect()}
    assert running.keys() == expected.keys()
    assert all(abs(running[k] - expected[k]) <= 1e-9 * abs(expected[k]) for k in expected)


def test_message_folder_round_trip_and_query_lifecycle(spark, work):
    from ledgerflow.sources.topics import read_message_stream, write_message_folder
    from ledgerflow.streaming.runner import append_to_parquet, print_stream, start, stop

    sent = envelopes(spark, "eth-block", ['{"hash": "0xa"}', '{"hash": "0xb"}']).unionByName(
        envelopes(spark, "btc-block", ['{"hash": "b1"}'], start_offset=5))
    write_message_folder(sent.select("topic", "key", "value", "partition", "offset", "timestamp"), f"{work}/topics")
    stream = read_message_stream(spark, f"{work}/topics", ["eth-block"])
    query = start(append_to_parquet(stream, f"{work}/out", f"{work}/ckpt"), name="copy", interval="1 second")
    query.processAllAvailable()
    stop(query)
    assert not query.isActive
    got = spark.read.parquet(f"{work}/out").collect()
    assert sorted(bytes(r.value).decode() for r in got) == ['{"hash": "0xa"}', '{"hash": "0xb"}']
    assert {r.topic for r in got} == {"eth-block"}
    drain(print_stream(stream, rows=5, checkpoint=f"{work}/ckpt-console"))


def test_archive_writes_avro(spark, work):
    source = f"{work}/src"
    blocks = [json.dumps({"tx": [f"t{i}"], "hash": f"h{i}", "height": i}) for i in range(3)]
    envelopes(spark, "btc-block", blocks + ['{"hash": "no-tx"}']).write.parquet(source)
    drain(archive_topic(stream_of(spark, source), "btc-block", f"{work}/archive", f"{work}/rejects",
                        f"{work}/ckpt", fmt="avro"))
    rows = read_archived(spark, f"{work}/archive", fmt="avro").collect()
    assert sorted((r.hash, r.height, r.tx) for r in rows) == [("h0", 0, ["t0"]), ("h1", 1, ["t1"]), ("h2", 2, ["t2"])]
    assert len(glob.glob(f"{work}/archive/**/*.avro", recursive=True)) == 3
    rejects = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/rejects").collect()
    assert [(r.reason, r.field) for r in rejects] == [("missing_required", "tx")]


def test_all_topic_archives_agree_with_validation(spark, odd):
    import math
    from ledgerflow.plans import quality, streams
    summary = {r.topic: r for r in streams.archive_all_topics(spark, odd).collect()}
    outcomes = quality.ingest_quality_by_topic(spark, odd).collect()
    accepted = {r.topic: r.messages for r in outcomes if r.outcome == "accepted"}
    rejected = {}
    for r in outcomes:
        if r.outcome != "accepted":
            rejected[r.topic] = rejected.get(r.topic, 0) + r.messages
    assert set(summary) == {"btc-block", "eth-block", "exchange-rates", "subreddit-Bitcoin", "subreddit-ethereum"}
    for topic, row in summary.items():
        assert row.archived == accepted.get(topic, 0)
        assert row.rejected == rejected.get(topic, 0)
        assert row.largest_file <= row.file_cap
        assert row.files >= math.ceil(row.archived / row.file_cap)


def test_block_price_batches_are_retry_safe(spark, work):
    from ledgerflow.streaming import speed
    from ledgerflow.schemas import TICK_FIELDS
    t0 = 1591747200

    def ticks(rows):
        full = []
        for price, updated in rows:
            rec = {f.name: f.default for f in TICK_FIELDS}
            rec.update(FROMSYMBOL="ETH", TOSYMBOL="USD", PRICE=float(price), LASTUPDATE=updated)
            full.append(tuple(rec[f.name] for f in TICK_FIELDS))
        return spark.createDataFrame(full, ", ".join(f"{f.name} {f.ddl}" for f in TICK_FIELDS))

    # Made-up blocks and ticks: block 0xa arrives before any tick of its minute.
    blocks = spark.createDataFrame([("0xa", t0 + 10), ("0xa", t0 + 10)], "hash string, timestamp bigint")
    first = speed.block_price_events(blocks, ticks([(100, t0 + 40)]))     # tick in the next minute only
    speed.price_blocks_batch(first, 0, work)
    speed.price_blocks_batch(first, 0, work)                               # a retried batch
    assert speed.latest_block_prices(spark, work).collect() == []
    second = speed.block_price_events(blocks.limit(0), ticks([(200, t0), (400, t0 + 20)]))
    speed.price_blocks_batch(second, 1, work)
    speed.price_blocks_batch(second, 1, work)
    assert [(r.hash, r.avg_price) for r in speed.latest_block_prices(spark, work).collect()] == [("0xa", 300.0)]
    third = speed.block_price_events(blocks.limit(0), ticks([(600, t0 - 29)]))
    speed.price_blocks_batch(third, 2, work)
    assert [(r.hash, r.avg_price) for r in speed.latest_block_prices(spark, work).collect()] == [("0xa", 400.0)]


def test_block_stats_snapshots_across_restart(spark, sf001, work):
    from ledgerflow.operators.blocks import block_stream_stats
    from ledgerflow.sources.tables import read_table
    from ledgerflow.streaming import speed
    blocks = read_table(spark, sf001, "eth_blocks")
    first, second = blocks.randomSplit([1.0, 1.0], seed=5)

    def run():
        per_miner = speed.miner_totals(spark.readStream.schema(blocks.schema).parquet(f"{work}/src"))

        def emit(changed, batch_id):
            snap = speed.roll_miner_snapshot(changed, batch_id, f"{work}/snapshots")
            speed.stats_from_miner_totals(snap).write.mode("overwrite").parquet(f"{work}/totals/batch={batch_id}")

        drain(publish_updates(per_miner, f"{work}/changes", f"{work}/ckpt", on_batch=emit))

    first.write.parquet(f"{work}/src")
    run()
    second.write.mode("append").parquet(f"{work}/src")
    run()
    final = speed.stats_from_miner_totals(read_newest(spark, f"{work}/snapshots", "batch")).first()
    want = block_stream_stats(blocks).first()
    assert (final.block_count, final.miner_count) == (want.block_count, want.miner_count)
    assert final.avg_txs == pytest.approx(want.avg_txs) and final.avg_gas_used == pytest.approx(want.avg_gas_used)
    counts = [r.block_count for r in spark.read.parquet(f"{work}/totals").orderBy("batch").collect()]
    assert counts == sorted(counts) and counts[-1] == want.block_count
