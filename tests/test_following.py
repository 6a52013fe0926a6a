"""Jobs that wait, are interrupted, or meet messages they can't read. All rows are made up for these tests."""

import datetime

import pytest

from ledgerflow.plans import streams
from ledgerflow.schemas import ENVELOPE_SCHEMA
from ledgerflow.sources.tables import read_newest, write_version
from ledgerflow.streaming import days, follow
from ledgerflow.streaming.runner import drain

NOW = datetime.datetime(2020, 6, 10, 12)


def test_announced_blocks_are_followed_across_restarts(spark, work):
    schemas = {"announced": "chain string, hash string, announced_at timestamp", "eth": "hash string, number long, miner string",
               "btc": "hash string, height long"}

    def add(table, *rows):
        spark.createDataFrame(list(rows), schemas[table]).write.mode("append").parquet(f"{work}/{table}")

    def run():
        stream = lambda table: spark.readStream.schema(schemas[table]).parquet(f"{work}/{table}")
        drain(follow.follow_blocks(stream("announced"), {c: stream(c) for c in ("eth", "btc")},
                                   lambda chain: spark.read.parquet(f"{work}/{chain}"), f"{work}/out", f"{work}/state"))
        return {(r.chain, r.hash): (r.announcements, r.found, r.height) for r in follow.block_status(spark, f"{work}/out").collect()}

    add("eth", ("early", 1, "m"), ("early", 1, "m"))
    add("btc", ("other", 7))
    add("announced", ("eth", "late", NOW), ("eth", "other", NOW), ("doge", "early", NOW))
    assert run() == {("eth", "late"): (1, False, None), ("eth", "other"): (1, False, None)}
    assert follow.found_blocks(spark, f"{work}/out", "eth") is None
    add("eth", ("late", 2, "m"))
    add("announced", ("eth", "early", NOW), ("eth", "late", NOW))
    assert run() == {("eth", "late"): (2, True, 2), ("eth", "other"): (1, False, None), ("eth", "early"): (1, True, 1)}
    assert sorted(map(tuple, follow.found_blocks(spark, f"{work}/out", "eth").collect())) == [("early", 1, "m"), ("late", 2, "m")]


def test_monitor_reports_what_it_can_and_cannot_read(spark, work):
    values = ['{"hash": "0xa"}', "{bad", '{"hash": null}', "[1]", '{"other": 1}']
    rows = [("eth-block", b"k", v.encode(), 0, i, NOW) for i, v in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{work}/topic_messages.parquet")
    assert sorted(map(tuple, streams.block_hash_reports(spark, work).collect())) == [("k", "0xa"), ("k", "null")]
    with pytest.raises(Exception, match="undecodable message"):
        streams.block_hash_monitor(spark, work)


def test_interrupted_replay_of_many_files_keeps_every_tick_once(spark, work):
    spark.range(400).repartition(6).write.parquet(f"{work}/price_ticks.parquet")
    assert sorted(r.id for r in streams.stream_archive_replay(spark, work).collect()) == list(range(400))


def test_newest_version_is_read_and_unfinished_ones_are_not(spark, work):
    assert read_newest(spark, f"{work}/none") is None
    for n in (3, 5):
        write_version(spark.range(n), f"{work}/table")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{work}/table/version={1 << 62}")
    assert read_newest(spark, f"{work}/table").count() == 5


def test_speed_layer_reads_one_snapshot_of_touched_days(spark, work):
    for batch in range(12):
        days.write_days(spark.range(6).selectExpr("cast(id as int) day", f"id * 100 + {batch} id"), f"{work}/t", batch)
    found = days.read_days(spark, f"{work}/t", "id bigint", [2, 4, 9], before=11)
    assert sorted(r.id for r in found.collect()) == [210, 410] and len(found.inputFiles()) == 2
    assert sorted(r.id for r in days.read_days(spark, f"{work}/t", "id bigint").collect()) == [i * 100 + 11 for i in range(6)]
