"""Removal of repeated passages held against a set of all windows seen so far."""

import random

import numpy as np
import pyarrow as pa

from ledgerflow.llm import passage_dedup
from ledgerflow.llm.passage_dedup import WINDOW


def plain_removal(texts):
    seen, found = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = [w.decode() for w in (text or "").encode().split()]
        keep = [True] * len(words)
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at:at + WINDOW])
            if window in seen:
                keep[at:at + WINDOW] = [False] * WINDOW
            seen.add(window)
        found[doc_id] = len(words), len(words) - sum(keep), " ".join(w for w, k in zip(words, keep) if k)
    return found


def made_up_texts():
    rng = random.Random(6)

    def words(n, of=400):
        return [f"w{rng.randrange(of)}" for _ in range(n)]

    shared = [words(n) for n in (19, 20, 21, 60, 300)]
    texts = {0: None, 1: "", 2: " \t\n", 3: "one two", 4: " ".join(["again"] * 90), 5: "x " + " ".join(["again"] * 40),
             6: "a b " * 60, 7: "b a " * 35, 8: "a b c " * 30, 9: "no break   " * 20}
    for i in range(10, 60):
        parts = []
        for _ in range(rng.randrange(4)):
            parts += words(rng.randrange(30)) + rng.choice(shared)
            if rng.random() < 0.3:
                parts += words(rng.randrange(40), of=2)
        texts[i] = " ".join(parts)
    texts[60] = texts[59] = texts[20]
    return texts


def test_removal_equals_all_windows(spark):
    texts = made_up_texts()
    rows = [(i, t, "other") for i, t in texts.items()] + [(20, texts[20], "repeated row"), (None, texts[20], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = passage_dedup.without_repeated_passages(docs).collect()
    assert len(found) == len(rows)
    expected = plain_removal(texts)
    assert {r.doc_id: tuple(r)[1:] for r in found if r.doc_id is not None} == expected
    assert [r.n_removed for r in found if r.doc_id is None] == [0]
    assert passage_dedup.without_repeated_passages(docs.limit(0)).count() == 0


def test_equal_windows_have_equal_anchors_whatever_surrounds_them():
    rng = np.random.default_rng(7)
    for alphabet in (1, 2, 3, 50):
        window = rng.integers(0, alphabet, WINDOW).astype(np.uint64)
        found = set()
        for _ in range(40):
            before, after = (rng.integers(0, alphabet, rng.integers(0, 40)).astype(np.uint64) for _ in range(2))
            names = np.concatenate([before, window, after])
            low, high = passage_dedup.anchors(names, np.zeros(len(names), int))
            found.add((low[len(before)] - len(before), high[len(before)] - len(before)))
        (low, high), = found
        assert 0 <= low < high <= WINDOW


def test_long_texts_lose_no_window_between_chunks(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "_CHUNK", 64)
    texts = pa.array([" ".join(map(str, range(500))).encode(), b"short", None, b"x " * 30])
    windows = [(int(r[at]), int(place[at])) for names, r, place in passage_dedup._chunks(texts)
               for at in range(len(names) - WINDOW + 1) if r[at] == r[at + WINDOW - 1] and place[at + WINDOW - 1] == place[at] + WINDOW - 1]
    assert sorted(windows) == [(0, i) for i in range(481)] + [(3, i) for i in range(11)]
