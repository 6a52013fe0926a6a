"""The running word count of a topic's raw text, its changelog, and the hash monitor.

Every message is decoded as UTF-8 text (bad bytes read as U+FFFD) and split
by the project's tokenizer, so JSON field names, numbers and hashes are all
words. Counts are kept per word in the state store with no expiry: every word
ever seen stays counted, which is why the state store should be RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codec import long_big_endian, utf8_bytes
from ..functions.json import bytes_as_text, field_of, is_object, json_type
from ..functions.text import word_tokens
from ..operators.conform import with_document
from ..schemas import ETH_BLOCK_TOPIC
from ..sources.topics import distinct_messages, select_topics
from .repeats import distinct_messages_stream


def _distinct(messages: DataFrame, repeats: bool) -> DataFrame:
    return distinct_messages_stream(messages, repeats) if messages.isStreaming else distinct_messages(messages)


def message_tokens(messages: DataFrame, topic: str = ETH_BLOCK_TOPIC, repeats: bool = True) -> DataFrame:
    """(partition, offset, position, word) for every token of every distinct message of ``topic``."""
    chosen = _distinct(select_topics(messages, [topic]), repeats)
    return chosen.select("partition", "offset",
                         F.posexplode(word_tokens(bytes_as_text("value"))).alias("position", "word"))


def word_counts(messages: DataFrame, topic: str = ETH_BLOCK_TOPIC, repeats: bool = True) -> DataFrame:
    """Running (word, count) over the distinct messages of ``topic``."""
    tokens = message_tokens(messages, topic, repeats)
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def changelog_records(counts: DataFrame) -> DataFrame:
    """(key, value) records: the word's UTF-8 bytes and its total as an 8-byte big-endian long."""
    return counts.select(utf8_bytes("word").alias("key"), long_big_endian("count").alias("value"))


def hash_reports(messages: DataFrame, topic: str = ETH_BLOCK_TOPIC, repeats: bool = True) -> DataFrame:
    """``(partition, offset, key, hash, decodable)`` of every distinct message of ``topic``.

    A message is decodable when its value is UTF-8 JSON holding an object with
    a ``hash`` member. A string hash is given bare, any other JSON value as
    its JSON text; undecodable messages have none.
    """
    chosen = _distinct(select_topics(messages, [topic]), repeats)
    member = field_of("doc", "hash")
    text = F.when(json_type(member) == "STRING", F.try_variant_get(member, "$", "string")).otherwise(
        F.to_json(member))
    decodable = F.coalesce(F.col("doc").isNotNull() & is_object("doc") & member.isNotNull(), F.lit(False))
    return with_document(chosen).select("partition", "offset", F.col("key").cast("string").alias("key"),
                                        F.when(decodable, text).alias("hash"), decodable.alias("decodable"))


def block_hashes(messages: DataFrame, topic: str = ETH_BLOCK_TOPIC, repeats: bool = True) -> DataFrame:
    """(key, hash) of every distinct message of ``topic``; strict: any undecodable message raises an error."""
    problem = F.concat(F.lit("undecodable message at partition "), F.col("partition").cast("string"),
                       F.lit(" offset "), F.col("offset").cast("string"))
    return hash_reports(messages, topic, repeats).select(
        "key", F.when(F.col("decodable"), F.col("hash")).otherwise(F.raise_error(problem).cast("string")).alias("hash"))
