"""Strict decoding agrees with Python's strict JSON reader on random documents and damaged copies.

All documents here are generated for the test.
"""

import json

from hypothesis import given, settings, strategies as st

from ledgerflow.operators.conform import decode_report

from .test_conform import _strict_load

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10 ** 20, 10 ** 20),
                    st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.text(alphabet="ab\"\\]}[{ ,:é😀\n", max_size=6))
documents = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(alphabet="abk", max_size=3), inner, max_size=3)),
    max_leaves=8)
damage = st.sampled_from(["", " ", "]", "}", ",1", " x", "]{\"b\":2}", "}, {\"z\": 1", "NaN", "'q'", "/*c*/"])


def _malformed(text: str) -> bool:
    try:
        _strict_load(text.encode("utf-8"))
        return False
    except Exception:
        return True


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(documents, st.integers(0, 3), damage), min_size=1, max_size=12))
def test_decode_matches_python(spark, cases):
    texts = []
    for doc, cut, suffix in cases:
        text = json.dumps(doc, ensure_ascii=False)
        if cut == 1 and len(text) > 1:
            text = text[: len(text) // 2]
        elif cut == 2:
            text = text + suffix
        elif cut == 3 and text.startswith("{") and len(text) > 2:
            text = '{"k": 1, "k": 2, ' + text[1:] if doc else '{"k": 1, "k": 2}'
        texts.append(text)
    rows = [("t", i, 0, t.encode("utf-8")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    got = {r.partition: r.malformed for r in decode_report(df).collect()}
    assert [got[i] for i in range(len(texts))] == [_malformed(t) for t in texts], texts


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dictionaries(
    st.sampled_from(["PRICE", "FLAGS", "LASTUPDATE", "TYPE", "tx", "hash", "time", "nTx", "difficulty", "x"]),
    st.one_of(scalars, st.lists(st.one_of(st.none(), st.text(max_size=3), st.integers(0, 9)), max_size=3),
              st.integers(-(2 ** 64), 2 ** 64), st.floats(allow_nan=False, allow_infinity=False)),
    max_size=6), min_size=1, max_size=10))
def test_field_checks_match_python(spark, docs):
    from ledgerflow.operators.conform import message_outcomes, with_document
    from ledgerflow.schemas import BTC_BLOCK_FIELDS, TICK_FIELDS

    from .test_conform import _python_outcome
    texts = [json.dumps(d) for d in docs]
    rows = [(t.encode("utf-8"),) for t in texts]
    for fields in (TICK_FIELDS, BTC_BLOCK_FIELDS):
        df = message_outcomes(with_document(spark.createDataFrame(rows, "value binary")), fields)
        got = [(r.reason, r.field) for r in df.collect()]
        assert got == [_python_outcome(t.encode("utf-8"), fields) for t in texts], texts
