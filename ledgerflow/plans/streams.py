"""Streaming questions, replayed over the archived tables.

Each function runs its streaming job over everything available in the given
folder (an available-now trigger), under a fresh work folder below the
session's checkpoint directory, and returns the job's output read back as a
batch DataFrame. The same jobs run continuously when started on a live
source instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import big_endian_long
from ..schemas import BTC_BLOCK_TOPIC, COMMENT_TOPICS, ETH_BLOCK_TOPIC, MAX_RECORDS_PER_FILE, TICK_TOPIC
from ..session import new_work_dir, use_rocksdb_state
from ..sources.tables import read_newest, read_table, read_table_stream, table_exists
from ..sources.topics import broker_available, read_broker, read_message_stream, write_message_folder
from ..streaming import alerts, follow, phrases, sessions, speed, words
from ..streaming.archive import append_batches, archive_schema, archive_topic, merge_archive, read_archived
from ..streaming.changelog import latest_values, publish_updates
from ..streaming.runner import append_to_parquet, await_all, drain, interrupt, read_sink

# Expected-result SQL (DuckDB dialect) for the final state of the streaming jobs, used by the tests.
STREAMING_AVG_PRICE_BY_PAIR_SQL = """
SELECT FROMSYMBOL, TOSYMBOL, count(*) AS ticks, avg(PRICE) AS avg_price
FROM price_ticks WHERE PRICE > 0 AND LASTUPDATE > 0 GROUP BY 1, 2"""

STREAMING_BLOCK_STATS_SQL = """
SELECT count(*) AS block_count, avg(len(transactions)) AS avg_txs, avg(gasUsed) AS avg_gas_used,
       count(DISTINCT miner) AS miner_count
FROM eth_blocks"""

STREAMING_ETH_BLOCK_PRICES_SQL = """
SELECT b.hash, b.timestamp, avg(r.PRICE) AS avg_price
FROM eth_blocks b
JOIN (SELECT * FROM price_ticks WHERE PRICE > 0 AND LASTUPDATE > 0 AND FROMSYMBOL = 'ETH') r
  ON round_even(b.timestamp / 60, 0) = round_even(r.LASTUPDATE / 60, 0)
GROUP BY b.hash, b.timestamp"""

STREAM_ARCHIVE_REPLAY_SQL = "SELECT * FROM price_ticks"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, folder, "topic_messages")


def _archive(spark: SparkSession, folder: str, topic: str, work: str, fmt: str = "parquet") -> DataFrame:
    writer = archive_topic(_messages(spark, folder), topic, f"{work}/archive/{topic}",
                           f"{work}/rejects/{topic}", f"{work}/checkpoints/{topic}", fmt=fmt)
    drain(writer)
    return read_archived(spark, f"{work}/archive/{topic}", fmt, archive_schema(topic))


def archive_price_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the exchange-rate topic into the tick table (200 rows per file at most)."""
    work = new_work_dir(spark, "archive-ticks")
    return _archive(spark, folder, TICK_TOPIC, work)


def archive_eth_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the Ethereum block topic into the block table (20 rows per file at most)."""
    work = new_work_dir(spark, "archive-eth")
    return _archive(spark, folder, ETH_BLOCK_TOPIC, work)


def archive_btc_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the Bitcoin block topic into the block table (one row per file)."""
    work = new_work_dir(spark, "archive-btc")
    return _archive(spark, folder, BTC_BLOCK_TOPIC, work)


def archive_reddit_comments(spark: SparkSession, folder: str, topics=COMMENT_TOPICS) -> DataFrame:
    """Archive each community topic into its own folder; rows carry their topic."""
    work = new_work_dir(spark, "archive-comments")
    parts = [_archive(spark, folder, t, work) for t in topics]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def archive_all_topics(spark: SparkSession, folder: str, fmt: str = "avro") -> DataFrame:
    """The ingest layer: one archive query per topic, run together, with per-topic file caps.

    Returns per topic the rows archived and rejected, the number of archive
    files and the largest file's row count next to the topic's cap.
    """
    work = new_work_dir(spark, "archive-all")
    messages = _messages(spark, folder)
    queries = []
    for topic in MAX_RECORDS_PER_FILE:
        writer = archive_topic(messages, topic, f"{work}/archive/{topic}", f"{work}/rejects/{topic}",
                               f"{work}/checkpoints/{topic}", fmt=fmt)
        queries.append(writer.trigger(availableNow=True).start())
    await_all(queries)
    # One row per configured topic, so a topic that archived nothing still shows up.
    parts = [spark.createDataFrame([(t, cap, 0, "topic") for t, cap in MAX_RECORDS_PER_FILE.items()],
                                   "topic string, cap int, n bigint, kind string")]
    for topic, cap in MAX_RECORDS_PER_FILE.items():
        files = (read_archived(spark, f"{work}/archive/{topic}", fmt, archive_schema(topic))
                 .groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("n"))
                 .select(F.lit(topic).alias("topic"), F.lit(cap).alias("cap"), "n", F.lit("file").alias("kind")))
        parts.append(files)
        if table_exists(spark, f"{work}/rejects/{topic}"):
            rejects = (spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/rejects/{topic}")
                       .select(F.lit(topic).alias("topic"), F.lit(cap).alias("cap"),
                               F.lit(1).cast("bigint").alias("n"), F.lit("reject").alias("kind")))
            parts.append(rejects)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    is_file, is_reject = F.col("kind") == "file", F.col("kind") == "reject"
    return (out.groupBy("topic", "cap")
            .agg(F.coalesce(F.sum(F.when(is_file, F.col("n"))), F.lit(0)).cast("bigint").alias("archived"),
                 F.count(F.when(is_reject, 1)).alias("rejected"),
                 F.count(F.when(is_file, 1)).alias("files"),
                 F.coalesce(F.max(F.when(is_file, F.col("n"))), F.lit(0)).cast("bigint").alias("largest_file"))
            .select("topic", "archived", "rejected", "files", "largest_file", F.col("cap").alias("file_cap")))


def _word_changelog(spark: SparkSession, folder: str, topic: str) -> str:
    use_rocksdb_state(spark)
    work = new_work_dir(spark, "word-count")
    counts = words.word_counts(_messages(spark, folder), topic)
    drain(publish_updates(counts, f"{work}/changelog", f"{work}/checkpoint",
                          transform=words.changelog_records, keys=["key"]))
    return f"{work}/changelog"


def word_count_changelog(spark: SparkSession, folder: str, topic: str = ETH_BLOCK_TOPIC) -> DataFrame:
    """Latest changelog record per word of the running block word count: (key, value) bytes."""
    return latest_values(spark, _word_changelog(spark, folder, topic), ["key"])


def block_word_counts(spark: SparkSession, folder: str, topic: str = ETH_BLOCK_TOPIC) -> DataFrame:
    """Running count of every word of the block stream, as of the end of the stream."""
    latest = latest_values(spark, _word_changelog(spark, folder, topic), ["key"])
    return latest.select(F.col("key").cast("string").alias("word"), big_endian_long("value").alias("count"))


def message_tokens(spark: SparkSession, folder: str, topic: str = ETH_BLOCK_TOPIC) -> DataFrame:
    """Every token occurrence of every distinct message of a topic, with its position."""
    work = new_work_dir(spark, "tokens")
    tokens = words.message_tokens(_messages(spark, folder), topic)
    drain(append_to_parquet(tokens, f"{work}/out", f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/out")


def streaming_avg_price_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Running tick count and mean price per pair over the tick stream."""
    use_rocksdb_state(spark)
    work = new_work_dir(spark, "stream-avg-price")
    running = speed.running_avg_price(read_table_stream(spark, folder, "price_ticks"))
    drain(publish_updates(running, f"{work}/changelog", f"{work}/checkpoint", keys=["FROMSYMBOL", "TOSYMBOL"]))
    return latest_values(spark, f"{work}/changelog", ["FROMSYMBOL", "TOSYMBOL"])


def streaming_block_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running block count, mean transactions, mean gas and distinct miners of the block stream.

    Per-miner totals are the stream's state. After every micro-batch the
    changed miners are rolled into a snapshot of all miners' totals, and the
    stream's totals as of that batch are published under ``totals/batch=<id>``.
    """
    use_rocksdb_state(spark)
    work = new_work_dir(spark, "stream-block-stats")
    per_miner = speed.miner_totals(read_table_stream(spark, folder, "eth_blocks"))

    def emit_totals(changed: DataFrame, batch_id: int) -> None:
        snapshot = speed.roll_miner_snapshot(changed, batch_id, f"{work}/snapshots")
        speed.stats_from_miner_totals(snapshot).write.mode("overwrite").parquet(f"{work}/totals/batch={batch_id}")

    drain(publish_updates(per_miner, f"{work}/changes", f"{work}/checkpoint", on_batch=emit_totals))
    current = read_newest(spark, f"{work}/snapshots", "batch")
    if current is None:
        current = spark.createDataFrame([], "miner string, rows bigint, txs bigint, gas bigint")
    return speed.stats_from_miner_totals(current)


def streaming_eth_block_prices(spark: SparkSession, folder: str, symbol: str = "ETH") -> DataFrame:
    """ETH price per block with blocks and ticks both arriving as streams, in any order."""
    work = new_work_dir(spark, "stream-block-prices")
    writer = speed.block_price_writer(read_table_stream(spark, folder, "eth_blocks"),
                                      read_table_stream(spark, folder, "price_ticks"), f"{work}/tables",
                                      f"{work}/checkpoint", symbol)
    drain(writer)
    return speed.latest_block_prices(spark, f"{work}/tables")


STREAMING_PRICE_ALERTS_SQL = """
WITH p AS (SELECT FROMSYMBOL, TOSYMBOL, CAST(round_even(LASTUPDATE / 60, 0) AS BIGINT) AS bucket, avg(PRICE) AS price
           FROM price_ticks WHERE PRICE > 0 AND LASTUPDATE > 0 GROUP BY 1, 2, 3),
     l AS (SELECT *, lag(price) OVER (PARTITION BY FROMSYMBOL, TOSYMBOL ORDER BY bucket) AS previous_price FROM p)
SELECT FROMSYMBOL, TOSYMBOL, bucket, previous_price, price, price / previous_price - 1 AS change
FROM l WHERE abs(price - previous_price) > 0.1 * previous_price"""


def streaming_price_alerts(spark: SparkSession, folder: str, threshold: float = 0.1) -> DataFrame:
    """Minutes in which a pair's price is more than a tenth off its previous one, whatever order the ticks came in."""
    work = new_work_dir(spark, "price-alerts")
    drain(alerts.alert_writer(read_table_stream(spark, folder, "price_ticks"), work, f"{work}/checkpoint", threshold))
    return alerts.price_alerts(spark, work, threshold)


COMMENT_SESSIONS_SQL = """
WITH r AS (SELECT * FROM subreddit_comments WHERE author NOT IN ('', '[deleted]') AND timestamp <> 0),
     c AS (SELECT author, id, min(timestamp) AS t FROM r GROUP BY 1, 2),
     g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY author ORDER BY t) > 1800, true) AS starts FROM c),
     s AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY author ORDER BY t) AS session FROM g)
SELECT author, min(t) AS started, max(t) AS ended, count(DISTINCT id) AS comments, count(DISTINCT topic) AS topics
FROM s JOIN r USING (author, id) GROUP BY author, session"""


def comment_sessions(spark: SparkSession, folder: str, pause: int = 1800) -> DataFrame:
    """How long authors stay in the discussion: their comments without a pause of more than half an hour."""
    use_rocksdb_state(spark)
    work = new_work_dir(spark, "comment-sessions")
    drain(sessions.session_writer(read_table_stream(spark, folder, "subreddit_comments"), work, f"{work}/checkpoint", pause))
    return sessions.comment_sessions(spark, work)


def streaming_top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Two-word phrases that make up more than 1/200 of a community's day, with counts estimated in bounded memory."""
    work = new_work_dir(spark, "top-phrases")
    drain(phrases.phrase_writer(read_table_stream(spark, folder, "subreddit_comments"), work, f"{work}/checkpoint"))
    return phrases.top_phrases(spark, work)


def stream_archive_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the tick files as a stream into a fresh archive, interrupting the job and starting it again.

    The job is stopped in its first micro-batch, one file long, and then picks
    up from its checkpoint, so the archive must hold every tick exactly once.
    """
    work = new_work_dir(spark, "replay")

    def copy_job():
        return append_to_parquet(read_table_stream(spark, folder, "price_ticks", max_files_per_trigger=1),
                                 f"{work}/archive", f"{work}/checkpoint")

    interrupt(copy_job())
    drain(copy_job())
    return read_sink(spark, f"{work}/archive")


COMPACT_BLOCK_ARCHIVE_SQL = "SELECT * FROM eth_blocks"


def compact_block_archive(spark: SparkSession, folder: str, target_bytes: int = 128 << 20) -> DataFrame:
    """The block archive after its files of 20 rows were merged into large ones."""
    archive = f"{(work := new_work_dir(spark, 'compact-blocks'))}/archive"
    blocks = read_table_stream(spark, folder, "eth_blocks")
    drain(append_batches(blocks, archive, f"{work}/checkpoint", MAX_RECORDS_PER_FILE[ETH_BLOCK_TOPIC]))
    merge_archive(spark, archive, schema=blocks.schema, target_bytes=target_bytes, lookup="hash")
    return read_archived(spark, archive, schema=blocks.schema)


def block_hash_monitor(spark: SparkSession, folder: str, topic: str = ETH_BLOCK_TOPIC, strict: bool = True) -> DataFrame:
    """Key and block hash of every message of the block stream.

    Undecodable messages end a ``strict`` job with an error; otherwise they
    are written beside the others, under ``decodable=false``, with their
    partition and offset (see ``block_hash_reports``).
    """
    work = new_work_dir(spark, "hashes")
    if strict:
        drain(append_to_parquet(words.block_hashes(_messages(spark, folder), topic), f"{work}/out", f"{work}/checkpoint"))
        return read_sink(spark, f"{work}/out")
    reports = words.hash_reports(_messages(spark, folder), topic)
    drain(append_to_parquet(reports, f"{work}/out", f"{work}/checkpoint").partitionBy("decodable"))
    return spark.read.schema(reports.schema).parquet(f"{work}/out").filter("decodable").select("key", "hash")


def block_hash_reports(spark: SparkSession, folder: str) -> DataFrame:
    """``block_hash_monitor`` that goes on after undecodable messages."""
    return block_hash_monitor(spark, folder, strict=False)


FOLLOW_ANNOUNCED_BLOCKS_SQL = """
WITH b AS (SELECT 'eth' AS chain, hash, max(number) AS height FROM eth_blocks GROUP BY hash
           UNION ALL SELECT 'btc', hash, max(height) FROM btc_blocks GROUP BY hash)
SELECT chain, hash, count(*) AS announcements, timezone('UTC', min(announced_at)) AS first_announced,
       bool_or(b.hash IS NOT NULL) AS found, max(height) AS height
FROM block_announcements LEFT JOIN b USING (chain, hash) WHERE chain IN ('eth', 'btc') GROUP BY 1, 2"""


def follow_announced_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Which announced blocks turned up in the archive, however late, and which never did."""
    use_rocksdb_state(spark)
    work = new_work_dir(spark, "follow-blocks")
    tables = {"eth": "eth_blocks", "btc": "btc_blocks"}
    drain(follow.follow_blocks(read_table_stream(spark, folder, "block_announcements"),
                               {chain: read_table_stream(spark, folder, table) for chain, table in tables.items()},
                               lambda chain: read_table(spark, folder, tables[chain]), work, f"{work}/checkpoint"))
    return follow.block_status(spark, work)


def broker_transport_adapter(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """Publish the message table through a transport and read it back as a stream.

    With a broker address (argument or ``ledgerflow.broker.servers``) and the
    Kafka connector present, messages go to the broker and are read back with
    offsets tracked by the stream checkpoint; otherwise the message-folder
    transport is used. Returns the envelopes received.
    """
    servers = servers or spark.conf.get("ledgerflow.broker.servers", None)
    work = new_work_dir(spark, "transport")
    envelopes = read_table(spark, folder, "topic_messages").select("topic", "key", "value")
    if servers and broker_available(spark):
        topics = [r.topic for r in envelopes.select("topic").distinct().collect()]
        (envelopes.write.format("kafka").option("kafka.bootstrap.servers", servers).save())
        received = read_broker(spark, servers, topics)
    else:
        write_message_folder(envelopes, f"{work}/topics")
        received = read_message_stream(spark, f"{work}/topics")
    drain(append_to_parquet(received.select("topic", "key", "value"), f"{work}/received",
                            f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/received")


def approx_top_block_words(spark: SparkSession, folder: str, topic: str = ETH_BLOCK_TOPIC) -> DataFrame:
    """Heavy-hitter words of the block stream (at least 1/200 of all tokens), at most 100."""
    from ..operators.heavy_hitters import heavy_hitters
    tokens = words.message_tokens(read_table(spark, folder, "topic_messages"), topic).select("word")
    return heavy_hitters(tokens)
