import re
from fractions import Fraction

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.codec import big_endian_long, long_big_endian
from ledgerflow.functions.text import word_tokens
from ledgerflow.functions.time import nearest_bucket, utc_day


def test_nearest_minute_halves_go_to_even(spark):
    secs = [30, 31, 89, 90, 150, 151, -30, -90, 0, 59, 1591747230]
    got = [r.b for r in spark.createDataFrame([(s,) for s in secs], "t bigint")
           .select(nearest_bucket("t").alias("b")).collect()]
    assert got == [0, 1, 1, 2, 2, 3, 0, -2, 0, 1, 26529120]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=-(10 ** 12), max_value=10 ** 12), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=3600))
def test_nearest_bucket_matches_exact_rational_rounding(spark, secs, width):
    df = spark.createDataFrame([(s,) for s in secs], "t bigint")
    got = [r.b for r in df.select(nearest_bucket("t", width).alias("b")).collect()]
    assert got == [round(Fraction(s, width)) for s in secs]


def java_split_tokens(text: str) -> list[str]:
    """Tokens as the JVM's String.split on non-word runs gives them (trailing empties dropped)."""
    low = text.lower()
    if low == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens_of(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r.t for r in df.select(word_tokens("s").alias("t")).collect()]


def test_tokenizer_table(spark):
    texts = ['{"a": 1.5}', "{}", "", "café a_b", "ABC", "  x  ", "\n"]
    assert tokens_of(spark, texts) == [["", "a", "1", "5"], [], [""], ["caf", "a_b"], ["abc"], ["", "x"], []]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet='ab_Z9 {}":,.é😀İ\n-', max_size=12), min_size=1, max_size=20))
def test_tokenizer_matches_jvm_split(spark, texts):
    assert tokens_of(spark, texts) == [java_split_tokens(t) for t in texts]


def test_big_endian_long_round_trip(spark):
    df = spark.createDataFrame([(258,), (0,), (-2,), (2 ** 63 - 1,)], "n bigint")
    rows = df.select(long_big_endian("n").alias("b")).select("b", big_endian_long("b").alias("n")).collect()
    assert bytes(rows[0].b) == bytes([0, 0, 0, 0, 0, 0, 1, 2])
    assert [r.n for r in rows] == [258, 0, -2, 2 ** 63 - 1]


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        day = spark.range(1).select(utc_day(F.lit(1591747199)).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(day) == "2020-06-09"


def test_json_value_renders_binary_as_hex_and_narrows_decimals(spark):
    import json
    from decimal import Decimal
    from ledgerflow.operators.feeds import json_value
    # A made-up block object as a node client would hand it over: bytes and decimals.
    df = spark.createDataFrame(
        [(bytearray(b"\xab\x01"), [bytearray(b"\x00\xff")], Decimal("12345.678"), None)],
        "hash binary, transactions array<binary>, difficulty decimal(20,3), extra string")
    doc = json.loads(bytes(df.select(json_value(df).alias("v")).first().v).decode())
    assert doc == {"hash": "0xab01", "transactions": ["0x00ff"], "difficulty": 12345.678, "extra": None}


def test_buckets_are_exact_beyond_double_precision(spark):
    from ledgerflow.functions.time import nearest_bucket
    minute = 2 ** 56 + 1
    row = spark.range(1).select(F.lit(minute * 60 + 29).alias("t")).select(nearest_bucket("t")).first()
    assert row[0] == minute
