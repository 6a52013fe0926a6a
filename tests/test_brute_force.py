"""Queries without SQL, checked against plain-Python computations over the same tables."""

import json
import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ledgerflow.plans import chain, feeds, graphs, market, quality, social, streams

from .test_functions import java_split_tokens


def _depth_walk(parent_of, start, terminal, label_of):
    seen, node, steps = set(), start, 0
    while True:
        if node in seen:
            return None, None
        seen.add(node)
        kind = terminal(node)
        if kind == "root":
            return steps, label_of(node)
        if kind == "dead":
            return None, None
        node = parent_of[node]
        steps += 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_chain_depth(spark, data_root, which):
    blocks = pd.read_parquet(f"{data_root}/{which}/eth_blocks.parquet")
    parent = blocks.groupby("hash").parentHash.min().to_dict()
    want = {h: _depth_walk(parent, h, lambda n: "root" if parent[n] not in parent else "step", lambda n: n)
            for h in parent}
    got = {r.hash: (r.depth, r.root_hash) for r in graphs.eth_chain_depth(spark, f"{data_root}/{which}").collect()}
    assert got == want


def test_chain_depth_cycle_gives_nulls(spark):
    rows = [("a", "b"), ("b", "a"), ("c", "a"), ("d", "x"), ("e", "d")]
    blocks = spark.createDataFrame(rows, "hash string, parentHash string")
    got = {r.hash: (r.depth, r.root_hash) for r in graphs.chain_depth(blocks).collect()}
    assert got == {"a": (None, None), "b": (None, None), "c": (None, None), "d": (0, "d"), "e": (1, "d")}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_thread_depth(spark, data_root, which):
    comments = pd.read_parquet(f"{data_root}/{which}/subreddit_comments.parquet")
    links = comments.groupby("id").parrent_id.agg(lambda s: s.iloc[0] if s.nunique() == 1 else None).to_dict()

    def kind(n):
        link = links[n]
        if link is not None and link.startswith("t3_"):
            return "root"
        if link is not None and link.startswith("t1_") and link[3:] in links:
            return "step"
        return "dead"

    parent = {n: (l[3:] if l else None) for n, l in links.items()}
    want = {n: _depth_walk(parent, n, kind, lambda m: links[m][3:]) for n in links}
    got = {r.id: (r.depth, r.post_id) for r in graphs.comment_thread_depth(spark, f"{data_root}/{which}").collect()}
    assert got == want


def test_comment_word_counts(spark, odd):
    comments = pd.read_parquet(f"{odd}/subreddit_comments.parquet")
    want = Counter()
    for body in comments[comments.topic == "subreddit-Bitcoin"].body:
        want.update(java_split_tokens(body))
    got = {r.word: r["count"] for r in social.comment_word_counts(spark, odd).collect()}
    assert got == dict(want)


def test_block_word_counts_and_tokens(spark, odd):
    msgs = pd.read_parquet(f"{odd}/topic_messages.parquet")
    msgs = msgs[msgs.topic == "eth-block"].drop_duplicates(["partition", "offset"])
    want = Counter()
    places = Counter()
    for m in msgs.itertuples():
        toks = java_split_tokens(bytes(m.value).decode("utf-8", errors="replace"))
        want.update(toks)
        places.update((m.partition, m.offset, position, word) for position, word in enumerate(toks))
    got = {r.word: r["count"] for r in streams.block_word_counts(spark, odd).collect()}
    assert got == dict(want)
    tokens = streams.message_tokens(spark, odd).select("partition", "offset", "position", "word")
    assert Counter(map(tuple, tokens.collect())) == places


def test_ingest_round_trips(spark, odd):
    out = feeds.ingest_eth_blocks(spark, odd).toPandas()
    blocks = pd.read_parquet(f"{odd}/eth_blocks.parquet")
    assert len(out) == len(blocks) and set(out.topic) == {"eth-block"}
    first = json.loads(bytes(out.value.iloc[0]).decode())
    assert set(first) == set(blocks.columns)
    assert bytes(out.key.iloc[0]).decode() == first["hash"]
    by_hash = {h: r for h, r in zip(blocks.hash, blocks.itertuples())}
    for key, value in zip(out.key, out.value):
        doc = json.loads(bytes(value).decode())
        row = by_hash[bytes(key).decode()]
        assert doc["gasUsed"] == row.gasUsed and doc["transactions"] == list(row.transactions)
        assert math.isclose(doc["totalDifficulty"], row.totalDifficulty)


def test_ingest_rate_frames_keeps_subscribed_price_frames(spark, odd):
    frames = pd.read_parquet(f"{odd}/rate_frames.parquet")
    want = []
    for text in frames.frame:
        try:
            doc = json.loads(text)
        except Exception:
            continue
        if (isinstance(doc, dict) and doc.get("TYPE") == "5"
                and (doc.get("MARKET"), doc.get("FROMSYMBOL"), doc.get("TOSYMBOL"))
                in {("CCCAGG", "BTC", "USD"), ("CCCAGG", "ETH", "USD")}):
            want.append((doc["FROMSYMBOL"], text))
    got = [(bytes(r.key).decode(), bytes(r.value).decode()) for r in feeds.ingest_rate_frames(spark, odd).collect()]
    assert sorted(got) == sorted(want)


def test_ingest_tweets_once_per_track(spark, odd):
    tweets = pd.read_parquet(f"{odd}/tweets.parquet")
    want = Counter()
    for r in tweets.itertuples():
        if pd.isna(r.id) or r.text is None:
            continue
        runs = {w.lower() for w in re.findall(r"[A-Za-z0-9_]+", r.text)}
        for track in ("bitcoin", "ethereum"):
            if track in runs:
                want[(f"tweets-{track}", str(int(r.id)))] += 1
    got = Counter((r.topic, bytes(r.key).decode()) for r in feeds.ingest_tweets(spark, odd).collect())
    assert got == want


def test_ingest_comments_flatten(spark, odd):
    raw = pd.read_parquet(f"{odd}/raw_comments.parquet")
    raw = raw[raw.subreddit.str.lower().isin(["bitcoin", "ethereum"])]
    got = feeds.ingest_reddit_comments(spark, odd).toPandas()
    assert len(got) == len(raw)
    doc = json.loads(bytes(got.value.iloc[0]).decode())
    assert set(doc) == {"id", "author", "timestamp", "parrent_id", "replies", "score", "permalink", "body"}
    assert set(got.topic) <= {"subreddit-" + s for s in raw.subreddit}


def test_price_quantiles_rank_rule(spark, sf001):
    ticks = pd.read_parquet(f"{sf001}/price_ticks.parquet")
    ticks = ticks[(ticks.PRICE > 0) & (ticks.LASTUPDATE > 0)]
    got = {(r.FROMSYMBOL, r.TOSYMBOL): r for r in market.approx_price_quantiles(spark, sf001).collect()}
    for (base, quote), g in ticks.groupby(["FROMSYMBOL", "TOSYMBOL"]):
        prices = np.sort(g.PRICE.to_numpy())
        n = len(prices)
        r = got[(base, quote)]
        assert r.n == n
        for p, value in ((0.5, r.p50), (0.95, r.p95)):
            if n < 100:
                assert value == prices[math.ceil(p * n) - 1]
            else:
                lo = np.searchsorted(prices, value, "left") + 1
                hi = np.searchsorted(prices, value, "right")
                assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_distinct_miners(spark, sf001):
    exact = {r.day: r.miners for r in chain.daily_block_stats(spark, sf001).collect()}
    est = {r.day: r.miners_estimate for r in chain.approx_distinct_miners_by_day(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert est[day] == n if n < 20 else abs(est[day] - n) <= 0.05 * n


def test_event_lag(spark, odd):
    got = {r.topic: r for r in quality.message_event_lag(spark, odd).collect()}
    msgs = pd.read_parquet(f"{odd}/topic_messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    assert {t: got[t].messages for t in got} == msgs.topic.value_counts().to_dict()
    for t, r in got.items():
        assert r.late <= r.timed <= r.messages


def test_heavy_hitters_small_summaries(spark):
    from ledgerflow.operators.heavy_hitters import heavy_hitters
    # A skewed made-up word stream: one word holds a third of all rows.
    words = ["hot"] * 3000 + ["warm"] * 400 + ["cool"] * 30 + [f"w{i}" for i in range(2000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r.word: r.est_count for r in heavy_hitters(df, share=1 / 200, tracked=1024).collect()}
    assert got == {"hot": 3000.0, "warm": 400.0, "cool": 30.0}


def test_top_block_words(spark, odd):
    msgs = pd.read_parquet(f"{odd}/topic_messages.parquet")
    msgs = msgs[msgs.topic == "eth-block"].drop_duplicates(["partition", "offset"])
    counts = Counter()
    for v in msgs.value:
        counts.update(java_split_tokens(bytes(v).decode("utf-8", errors="replace")))
    n = sum(counts.values())
    got = {r.word: r.est_count for r in streams.approx_top_block_words(spark, odd).collect()}
    assert len(got) <= 100
    assert {w for w, c in counts.items() if c > n / 100} <= set(got)
    assert all(counts[w] >= n / 200 and abs(c - counts[w]) <= 0.01 * counts[w] for w, c in got.items())


def test_approx_miners_within_band_beyond_exact_range(spark):
    from pyspark.sql import functions as F
    from ledgerflow.operators.blocks import approx_miners_by_day
    # Made-up miners: day one has 40,000 distinct addresses (sketch in estimation mode),
    # day two has 7 (exact mode), each address repeated to check repeats do not count.
    big = spark.range(80_000).select((F.lit(1591747200) + F.col("id") % 1000).alias("timestamp"),
                                     F.concat(F.lit("0xM"), (F.col("id") % 40_000).cast("string")).alias("miner"))
    small = spark.range(21).select((F.lit(1591833600) + F.col("id")).alias("timestamp"),
                                   F.concat(F.lit("0xm"), (F.col("id") % 7).cast("string")).alias("miner"))
    got = {str(r.day): r.miners_estimate for r in approx_miners_by_day(big.unionByName(small)).collect()}
    assert abs(got["2020-06-10"] - 40_000) <= 0.05 * 40_000
    assert got["2020-06-11"] == 7


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_event_lag_matches_python(spark, data_root, which):
    from .test_conform import _strict_load
    fields = {"exchange-rates": ("LASTUPDATE", 1), "eth-block": ("timestamp", 1), "btc-block": ("time", 1),
              "subreddit": ("timestamp", 1), "tweets": ("timestamp_ms", 1000)}
    msgs = pd.read_parquet(f"{data_root}/{which}/topic_messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    want = {}
    for r in msgs.itertuples():
        lag = None
        try:
            doc = _strict_load(bytes(r.value))
        except Exception:
            doc = None
        field = fields.get(r.topic) or fields.get(r.topic.split("-")[0])
        if isinstance(doc, dict) and field:
            name, per = field
            raw = doc.get(name)
            if isinstance(raw, str) and per == 1000 and re.fullmatch(r"\s*-?[0-9]+(\.[0-9]+)?\s*", raw):
                raw = float(raw)
            if isinstance(raw, (int, float)) and not isinstance(raw, bool) and raw != 0 and abs(raw) < 1e15:
                event = math.floor(raw / per)
                micros = int(r.timestamp.value // 1000)
                lag = (micros - event * 1_000_000) // 1_000_000
        m = want.setdefault(r.topic, [0, 0, 0, None])
        m[0] += 1
        if lag is not None:
            m[1] += 1
            m[2] += lag > 300
            m[3] = lag if m[3] is None else max(m[3], lag)
    got = {r.topic: [r.messages, r.timed, r.late, r.max_lag] for r in quality.message_event_lag(spark, f"{data_root}/{which}").collect()}
    assert got == want


def test_ingested_comment_values(spark, odd):
    raw = pd.read_parquet(f"{odd}/raw_comments.parquet")
    raw = raw[raw.subreddit.str.lower().isin(["bitcoin", "ethereum"])]
    want = Counter()
    for r in raw.itertuples():
        author = r.author["name"] if r.author is not None and r.author["name"] is not None else ""
        want[(f"subreddit-{r.subreddit}", r.id, author, r.created_utc, r.parent_id, len(r.replies), r.score,
              r.permalink, r.body)] += 1
    got = Counter()
    for r in feeds.ingest_reddit_comments(spark, odd).collect():
        d = json.loads(bytes(r.value).decode())
        assert bytes(r.key).decode() == d["id"]
        got[(r.topic, d["id"], d["author"], d["timestamp"], d["parrent_id"], d["replies"], d["score"],
             d["permalink"], d["body"])] += 1
    assert got == want


def test_ingested_bitcoin_block_values(spark, odd):
    blocks = pd.read_parquet(f"{odd}/btc_blocks.parquet")
    want = Counter()
    for r in blocks.itertuples(index=False):
        want[json.dumps({k: (list(v) if hasattr(v, "tolist") else v) for k, v in r._asdict().items()},
                        sort_keys=True, default=lambda x: x.item())] += 1
    got = Counter()
    for r in feeds.ingest_btc_blocks(spark, odd).collect():
        d = json.loads(bytes(r.value).decode())
        assert r.topic == "btc-block" and bytes(r.key).decode() == d["hash"]
        got[json.dumps(d, sort_keys=True)] += 1
    assert got == want


def test_transport_delivers_every_envelope(spark, odd):
    sent = pd.read_parquet(f"{odd}/topic_messages.parquet")
    want = Counter((r.topic, None if r.key is None else bytes(r.key), bytes(r.value)) for r in sent.itertuples())
    got = Counter((r.topic, None if r.key is None else bytes(r.key), bytes(r.value))
                  for r in streams.broker_transport_adapter(spark, odd).collect())
    assert got == want


def test_trending_words(spark, odd):
    comments = pd.read_parquet(f"{odd}/subreddit_comments.parquet")
    comments["day"] = pd.to_datetime(comments.timestamp, unit="s").dt.date
    want = {}
    for topic, rows in comments.groupby("topic"):
        for day in sorted(set(rows.day))[1:]:
            counts = []
            for part in (rows[rows.day == day], rows[rows.day < day]):
                pairs = {(i, w) for i, body in zip(part.id, part.body) for w in java_split_tokens(body) if w}
                counts.append((Counter(w for _, w in pairs), part.id.nunique()))
            (now, n), (before, m) = counts
            rises = sorted((-round(now[w] / n - before[w] / m, 9), w) for w in now)
            want.update({(topic, day, w): -r for r, w in [x for x in rises if x[0] < 0][:20]})
    got = {(r.topic, r.day, r.word): r.rise for r in social.trending_comment_words(spark, odd).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 2e-9 for k in want)
