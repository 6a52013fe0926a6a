"""Message conformance: each case is a made-up message value, not captured data."""

import json
import math

import pandas as pd
import pytest

from ledgerflow.operators.conform import conformed, decode_report, validate_topics, message_outcomes, with_document
from ledgerflow.schemas import BTC_BLOCK_FIELDS, ETH_BLOCK_FIELDS, TICK_FIELDS, TOPIC_FIELDS
from ledgerflow.sources.topics import distinct_messages

ETH_COMPLETE = {
    "difficulty": 2.3e15, "extraData": "0x", "gasLimit": 12, "gasUsed": 5, "hash": "0xa", "logsBloom": "0x0",
    "miner": "0xM", "mixHash": "0x1", "nonce": "0x2", "number": 7, "parentHash": "0x9", "receiptsRoot": "0x3",
    "sha3Uncles": "0x4", "size": 100, "stateRoot": "0x5", "timestamp": 1591747200,
    "totalDifficulty": 15800000000000000000123, "transactions": ["t1"], "transactionsRoot": "0x6", "uncles": []}


def check_values(spark, fields, values):
    rows = [(v.encode("utf-8") if isinstance(v, str) else v,) for v in values]
    df = with_document(spark.createDataFrame(rows, "value binary"))
    return message_outcomes(df, fields)


def outcome(spark, fields, value):
    r = check_values(spark, fields, [value]).first()
    return r.reason, r.field


@pytest.mark.parametrize("value, expected", [
    ("{}", (None, None)),
    ('{"PRICE": 3, "other": 1}', (None, None)),
    ('{"price": 3}', (None, None)),
    ('{"PRICE": null}', ("null_field", "PRICE")),
    ('{"PRICE": "1.5"}', ("wrong_type", "PRICE")),
    ('{"LASTTRADEID": 12}', ("wrong_type", "LASTTRADEID")),
    ('{"FLAGS": 1.0}', ("wrong_type", "FLAGS")),
    ('{"FLAGS": 4294967296}', ("wrong_type", "FLAGS")),
    ('{"PRICE": NaN}', ("malformed", None)),
    ('{"a": 1, "a": 2}', ("malformed", None)),
    ("{'PRICE': 1}", ("malformed", None)),
    ('{"PRICE": 1} x', ("malformed", None)),
    ('{"PRICE": 1}]', ("malformed", None)),
    ("{bad", ("malformed", None)),
    ("", ("malformed", None)),
    ("[1]", ("not_object", None)),
    ("null", ("not_object", None)),
    (b"\xff\xfe{}", ("malformed", None)),
])
def test_tick_conformance(spark, value, expected):
    assert outcome(spark, TICK_FIELDS, value) == expected


def test_tick_values_and_defaults(spark):
    df = check_values(spark, TICK_FIELDS, ['{"PRICE": 3, "other": 1}', '{"price": 3}'])
    rows = conformed(df, TICK_FIELDS).collect()
    assert rows[0].PRICE == 3.0 and rows[0].TYPE == "" and rows[0].LASTUPDATE == 0
    assert rows[1].PRICE == 0.0


@pytest.mark.parametrize("value, expected", [
    ('{"tx": []}', (None, None)),
    ('{"hash": "a"}', ("missing_required", "tx")),
    ('{"tx": ["a", null]}', ("wrong_type", "tx")),
    ('{"tx": ["a", 1]}', ("wrong_type", "tx")),
    ('{"tx": [null]}', ("wrong_type", "tx")),
    ('{"tx": null}', ("null_field", "tx")),
])
def test_bitcoin_conformance(spark, value, expected):
    assert outcome(spark, BTC_BLOCK_FIELDS, value) == expected


def test_ethereum_requires_every_field(spark):
    missing = {k: v for k, v in ETH_COMPLETE.items() if k != "miner"}
    assert outcome(spark, ETH_BLOCK_FIELDS, json.dumps(missing)) == ("missing_required", "miner")
    df = check_values(spark, ETH_BLOCK_FIELDS, [json.dumps(ETH_COMPLETE)])
    row = conformed(df, ETH_BLOCK_FIELDS).first()
    assert row.totalDifficulty == 1.58e22 and row.transactions == ["t1"] and row.uncles == []


# Brute-force check: Python's strict JSON reader plus the schema rules.
def _strict_load(raw: bytes):
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated name")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    return json.loads(raw.decode("utf-8"), object_pairs_hook=no_dupes, parse_constant=no_constants)


def _python_outcome(raw, fields):
    try:
        doc = _strict_load(bytes(raw))
    except Exception:
        return "malformed", None
    if not isinstance(doc, dict):
        return "not_object", None
    for f in fields:
        if f.name not in doc:
            if f.has_default:
                continue
            return "missing_required", f.name
        v = doc[f.name]
        if v is None:
            return "null_field", f.name
        if f.ddl == "string":
            ok = isinstance(v, str)
        elif f.ddl in ("bigint", "int"):
            bound = 2 ** 31 if f.ddl == "int" else 2 ** 63
            ok = isinstance(v, int) and not isinstance(v, bool) and -bound <= v < bound
        elif f.ddl == "double":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool) and not (
                isinstance(v, float) and math.isinf(v))
        else:
            ok = isinstance(v, list) and all(isinstance(e, str) for e in v)
        if not ok:
            return "wrong_type", f.name
    return None, None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_validation_matches_brute_force(spark, data_root, which):
    path = f"{data_root}/{which}/topic_messages.parquet"
    got = validate_topics(distinct_messages(spark.read.parquet(path))).toPandas()
    raw = pd.read_parquet(path).drop_duplicates(["topic", "partition", "offset"])
    raw = raw[raw.topic.isin(list(TOPIC_FIELDS))]
    expected = {(r.topic, r.partition, r.offset): _python_outcome(r.value, TOPIC_FIELDS[r.topic])
                for r in raw.itertuples()}
    actual = {(r.topic, r.partition, r.offset): (r.reason, r.field) for r in got.itertuples()}
    assert actual == expected
    assert all(r.accepted == (r.reason is None) for r in got.itertuples())


def test_decode_report_flags_malformed(spark, odd):
    path = f"{odd}/topic_messages.parquet"
    got = {(r.topic, r.partition, r.offset): r.malformed
           for r in decode_report(distinct_messages(spark.read.parquet(path))).collect()}
    raw = pd.read_parquet(path).drop_duplicates(["topic", "partition", "offset"])
    for r in raw.itertuples():
        try:
            _strict_load(bytes(r.value))
            bad = False
        except Exception:
            bad = True
        assert got[(r.topic, r.partition, r.offset)] == bad


def _python_conform(raw, fields):
    doc = _strict_load(bytes(raw))
    out = []
    for f in fields:
        v = doc.get(f.name, f.default)
        if f.ddl == "double":
            v = float(v)
        elif f.ddl == "array<string>":
            v = tuple(v)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("topic", ["exchange-rates", "eth-block", "btc-block", "subreddit-Bitcoin"])
def test_archive_matches_brute_force(spark, odd, topic):
    from ledgerflow.plans import streams
    query = {"exchange-rates": streams.archive_price_ticks, "eth-block": streams.archive_eth_blocks,
             "btc-block": streams.archive_btc_blocks, "subreddit-Bitcoin": streams.archive_reddit_comments}[topic]
    fields = TOPIC_FIELDS[topic]
    raw = pd.read_parquet(f"{odd}/topic_messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    raw = raw[raw.topic == topic]
    want = sorted((_python_conform(r.value, fields) for r in raw.itertuples()
                   if _python_outcome(r.value, fields) == (None, None)), key=repr)
    got_df = query(spark, odd)
    if topic.startswith("subreddit-"):
        got_df = got_df.filter(got_df.topic == topic).drop("topic")
    got = sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in got_df.collect()), key=repr)
    assert got == want
