"""Messages that come late, carry odd event times, match nothing, or announce blocks that are archived afterwards.

All messages are made up for these tests.
"""

import datetime
import json

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerflow.operators.lag import lag_by_topic
from ledgerflow.operators.social import tweet_track_counts
from ledgerflow.plans.feeds import publish
from ledgerflow.schemas import ENVELOPE_SCHEMA, ETH_BLOCK_FIELDS
from ledgerflow.streaming import words
from ledgerflow.streaming.archive import archive_topic, gathered, write_tasks
from ledgerflow.streaming.lookup import resolve_stream
from ledgerflow.streaming.runner import await_all, drain

NOW = datetime.datetime(2020, 6, 10, 12)


def envelopes(spark, rows):
    return spark.createDataFrame([(topic, None, value.encode(), 0, offset, at) for topic, value, offset, at in rows], ENVELOPE_SCHEMA)


def test_messages_days_late_are_archived_rejected_and_counted_after_a_restart(spark, work):
    source = f"{work}/messages"
    stream = lambda: spark.readStream.schema(ENVELOPE_SCHEMA).parquet(source)
    block = {f.name: {"string": "a", "array<string>": []}.get(f.ddl, 1) for f in ETH_BLOCK_FIELDS}
    archive = lambda: drain(archive_topic(stream(), "eth-block", f"{work}/blocks", f"{work}/rejects", f"{work}/archive-state"))
    counts = lambda: drain(words.word_counts(stream()).writeStream.outputMode("update").option("checkpointLocation", f"{work}/count-state")
                           .foreachBatch(lambda batch, i: batch.write.mode("overwrite").parquet(f"{work}/counts/{i}")))
    for day, offset in ((0, 0), (3, 10)):
        at = NOW - datetime.timedelta(days=day)
        envelopes(spark, [("eth-block", json.dumps(block), offset, at), ("eth-block", "zebra {", offset + 1, at)]) \
            .write.mode("append").parquet(source)
        archive()
        counts()
    read = lambda path: spark.read.option("recursiveFileLookup", "true").parquet(path)
    assert read(f"{work}/blocks").count() == 2 and read(f"{work}/rejects").count() == 2
    found = read(f"{work}/counts")
    assert found.where("word = 'zebra'").agg(F.max(found.columns[1])).first()[0] == 2


def test_event_times_of_any_topic_and_size(spark):
    second = int(NOW.replace(tzinfo=datetime.UTC).timestamp())
    rows = [("subreddit-BitCoin", json.dumps({"timestamp": second - 5}), 0, NOW),
            ("tweets-litecoin", json.dumps({"timestamp_ms": str((second - 7) * 1000)}), 0, NOW),
            ("eth-block", json.dumps({"timestamp": 10 ** 16}), 0, NOW), ("btc-block", json.dumps({"time": 1e300}), 0, NOW),
            ("btc-block", json.dumps({"time": 0}), 1, NOW), ("other", json.dumps({"time": 1}), 0, NOW)]
    found = {r.topic: (r.timed, r.max_lag) for r in lag_by_topic(envelopes(spark, rows)).collect()}
    assert found["subreddit-BitCoin"] == (1, 5) and found["tweets-litecoin"] == (1, 7)
    assert found["eth-block"] == (1, second - 10 ** 16) and found["btc-block"][0] == 1 and found["other"] == (0, None)


def test_tweets_with_times_no_timestamp_can_hold(spark):
    tweets = spark.createDataFrame([(str(i), "Bitcoin", ms) for i, ms in enumerate(
        ["1591790400000", "1" * 17, "1" * 19, "9" * 40, "soon", None])], "id_str string, text string, timestamp_ms string")
    found = {r.hour: r.tweets for r in tweet_track_counts(tweets, ["bitcoin"]).collect()}
    assert len(found) == 2 and found.pop(None) == 3 and list(found.values()) == [1]


def test_publishing_nothing_gives_no_rows(spark, work):
    nothing = spark.createDataFrame([], "topic string, key binary, value binary")
    found = publish(spark, nothing, f"{work}/topics")
    assert found.columns == ["topic", "key", "value"] and found.count() == 0


def test_blocks_archived_after_their_announcement_are_found(spark, work):
    def announce(name):
        spark.createDataFrame([("eth", name, NOW)], "chain string, hash string, announced_at timestamp") \
            .write.mode("append").parquet(f"{work}/announced")

    def block(name):
        spark.createDataFrame([(name, 1)], "hash string, number long").write.mode("append").parquet(f"{work}/blocks")

    def follow():
        stream = spark.readStream.schema("chain string, hash string, announced_at timestamp").parquet(f"{work}/announced")
        drain(resolve_stream(stream, lambda: spark.read.parquet(f"{work}/blocks"), "eth", f"{work}/out", f"{work}/state"))
        return sorted(r.hash for r in spark.read.parquet(f"{work}/out").collect())

    block("known")
    announce("late")
    announce("known")
    assert follow() == ["known"]
    block("late")
    announce("unknown")
    assert follow() == ["known", "late"]


def test_a_failing_job_stops_its_siblings(spark, work):
    rate = spark.readStream.format("rate").load()
    good = rate.writeStream.format("noop").option("checkpointLocation", f"{work}/good").start()
    bad = rate.select(F.raise_error(F.lit("made to fail"))).writeStream.format("noop").option("checkpointLocation", f"{work}/bad").start()
    with pytest.raises(Exception, match="made to fail"):
        await_all([bad, good])
    assert not good.isActive and not bad.isActive


def test_small_files_are_written_by_many_tasks():
    assert write_tasks(0) == write_tasks(200, 1) == write_tasks(250_000) == 1
    assert write_tasks(201, 1) == 2 and write_tasks(1_000_000, 1) == 5_000 and write_tasks(1_000_000) == 4


def test_no_task_reads_or_writes_everything(spark):
    reader = F.udf(lambda _: TaskContext.get().partitionId(), "int").asNondeterministic()
    flat = spark.range(0, 800, 1, 8).select((F.col("id") % 10 > 0).alias("accepted"), "id").withColumn("task", reader("id"))
    rejected = gathered(flat, False, 80)
    assert rejected.rdd.getNumPartitions() == 1
    assert {(r.id, r.task) for r in rejected.collect()} == {(n, n // 100) for n in range(0, 800, 10)}
    one_block = gathered(flat.coalesce(1), True, 720, max_records=1)
    written = [r["count"] for r in one_block.groupBy(F.spark_partition_id()).count().collect()]
    assert len(written) == 4 and sum(written) == 720 and max(written) <= 200
