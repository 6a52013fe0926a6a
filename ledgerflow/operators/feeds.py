"""Turning captured feed objects into keyed messages (envelopes).

Every producer publishes ``topic, key, value``: the key as UTF-8 bytes, the
value as UTF-8 JSON of the object. Binary values inside objects are written as
0x-prefixed lower-case hex and decimals are narrowed to doubles before
serialising, as the block feeds have always done.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.codec import hex_prefixed, utf8_bytes
from ..functions.json import is_object, string_member
from ..functions.text import ascii_word_runs
from ..schemas import BTC_BLOCK_TOPIC, ETH_BLOCK_TOPIC, TICK_TOPIC
from .conform import with_document
from .social import DEFAULT_TRACKS, matching_tracks

# Price subscriptions of the exchange-rate feed: (market, base, quote).
DEFAULT_SUBSCRIPTIONS = (("CCCAGG", "BTC", "USD"), ("CCCAGG", "ETH", "USD"))
# Communities the comment feed follows (matched ignoring case).
DEFAULT_COMMUNITIES = ("bitcoin", "ethereum")
# Type code of a price update frame on the exchange-rate stream.
PRICE_FRAME_TYPE = "5"


def _json_ready(col: Column, dtype: T.DataType) -> Column:
    """Binary as 0x-hex (also inside arrays), decimals as doubles; other values unchanged."""
    if isinstance(dtype, T.BinaryType):
        return hex_prefixed(col)
    if isinstance(dtype, T.DecimalType):
        return col.cast("double")
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.BinaryType, T.DecimalType)):
        return F.transform(col, lambda e: _json_ready(e, dtype.elementType))
    return col


def json_value(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """UTF-8 JSON bytes of the named columns (all by default) as one object, nulls kept."""
    names = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [_json_ready(F.col(n), types[n]).alias(n) for n in names]
    return F.encode(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), "UTF-8")


def envelopes(df: DataFrame, topic, key: Column, value: Column) -> DataFrame:
    topic_col = topic if isinstance(topic, Column) else F.lit(topic)
    return df.select(topic_col.alias("topic"), key.alias("key"), value.alias("value"))


def eth_block_messages(blocks: DataFrame, topic: str = ETH_BLOCK_TOPIC) -> DataFrame:
    """One message per block row, keyed by the hex hash."""
    return envelopes(blocks, topic, utf8_bytes(_json_ready(F.col("hash"), blocks.schema["hash"].dataType)),
                     json_value(blocks))


def btc_block_messages(blocks: DataFrame, topic: str = BTC_BLOCK_TOPIC) -> DataFrame:
    """One message per block row, keyed by hash, decimals narrowed to doubles."""
    return envelopes(blocks, topic, utf8_bytes("hash"), json_value(blocks))


def price_frame_messages(frames: DataFrame, subscriptions=DEFAULT_SUBSCRIPTIONS,
                         frame_col: str = "frame", topic: str = TICK_TOPIC) -> DataFrame:
    """Subscribed price frames, forwarded unchanged and keyed by base symbol.

    A frame is kept when it is a JSON object whose TYPE is the string "5" and
    whose MARKET, FROMSYMBOL and TOSYMBOL strings match a subscription.
    Anything unparseable is dropped, never raised.
    """
    parsed = with_document(frames.select(F.col(frame_col).alias("frame")), F.encode(F.col("frame"), "UTF-8"))
    def triple(market, base, quote):
        return F.struct(market.alias("market"), base.alias("base"), quote.alias("quote"))

    wanted = F.array(*[triple(F.lit(m), F.lit(b), F.lit(q)) for m, b, q in subscriptions])
    market, base, quote = (string_member("doc", n) for n in ("MARKET", "FROMSYMBOL", "TOSYMBOL"))
    kept = parsed.filter(
        F.col("doc").isNotNull() & is_object("doc")
        & (string_member("doc", "TYPE") == F.lit(PRICE_FRAME_TYPE))
        & market.isNotNull() & base.isNotNull() & quote.isNotNull()
        & F.array_contains(wanted, triple(market, base, quote)))
    return envelopes(kept, topic, utf8_bytes(string_member("doc", "FROMSYMBOL")),
                     F.encode(F.col("frame"), "UTF-8"))


def followed_comments(raw: DataFrame, communities: Sequence[str] = DEFAULT_COMMUNITIES) -> DataFrame:
    """Comment objects of the followed communities (subreddit matched ignoring case)."""
    names = [c.lower() for c in communities]
    return raw.filter(F.lower("subreddit").isin(names))


def comment_topic(prefix: str = "subreddit") -> Column:
    """Topic of a comment: prefix, a dash and the community name as stored."""
    return F.concat_ws("-", F.lit(prefix), F.col("subreddit"))


def comment_record(raw: DataFrame) -> DataFrame:
    """The 8-field comment record of raw comment objects, plus their community."""
    return raw.select(
        "subreddit", "id",
        F.coalesce(F.col("author.name"), F.lit("")).alias("author"),
        F.col("created_utc").cast("double").alias("timestamp"),
        F.col("parent_id").alias("parrent_id"),
        F.coalesce(F.size("replies"), F.lit(0)).cast("bigint").alias("replies"),
        "score", "permalink", "body")


def comment_messages(raw: DataFrame, communities: Sequence[str] = DEFAULT_COMMUNITIES) -> DataFrame:
    """Flattened comments of the followed communities, each routed to its community topic."""
    records = comment_record(followed_comments(raw, communities))
    fields = ["id", "author", "timestamp", "parrent_id", "replies", "score", "permalink", "body"]
    return envelopes(records, comment_topic(), utf8_bytes("id"), json_value(records, fields))


def route_counts(raw: DataFrame, communities: Sequence[str] = DEFAULT_COMMUNITIES) -> DataFrame:
    """Messages each community topic receives from comment ingestion."""
    return (followed_comments(raw, communities).groupBy(comment_topic().alias("topic"))
            .agg(F.count(F.lit(1)).alias("messages")))


def tweet_messages(tweets: DataFrame, tracks: Sequence[str] = DEFAULT_TRACKS, prefix: str = "tweets") -> DataFrame:
    """One message per (tweet row, matching track), on topic ``<prefix>-<track>``, keyed by id."""
    usable = tweets.filter(F.col("id").isNotNull() & F.col("text").isNotNull())
    value = json_value(usable)
    keyed = usable.select(ascii_word_runs("text").alias("runs"), utf8_bytes("id").alias("key"), value.alias("value"))
    hits = keyed.select(F.explode(matching_tracks("runs", tracks)).alias("track"), "key", "value")
    return hits.select(F.concat_ws("-", F.lit(prefix), F.col("track")).alias("topic"), "key", "value")
