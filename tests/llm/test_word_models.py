"""Word models, held against a plain version on texts that the tests make up."""

import math
import random
from collections import Counter

import pytest

from ledgerflow.llm import word_models
from ledgerflow.llm.queries import document_quality
from ledgerflow.llm.word_models import fit_word_models, word_perplexity

SCHEMA = "text_key long, lang string, text string"


def pairs_of(text):
    words = ["", *text.split(), ""]
    return list(zip(words, words[1:]))


def discount(counts):
    n1, n2, n3, n4 = (sum(c == k for c in counts) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    raw = [1 - 2 * y * n2 / max(n1, 1), 2 - 3 * y * n3 / max(n2, 1), 3 - 4 * y * n4 / max(n3, 1)]
    return lambda c: min(max(raw[min(c, 3) - 1], 0.1), min(c, 3) - 0.1)


def plain_perplexity(trusted, text):
    n = Counter(p for t in trusted for p in pairs_of(t))
    before = Counter(b for _, b in n)
    held = Counter(g for t in trusted for g in {*pairs_of(t), *(b for _, b in pairs_of(t))})
    of_pair, of_word = discount(n.values()), discount(before.values())
    unknown = sum(map(of_word, before.values())) / len(n) / (len(before) + 1)
    bits = 0
    for a, b in pairs_of(text):
        chance = unknown + ((before[b] - of_word(before[b])) / len(n) if held[b] > 1 else 0)
        if held[a] > 1:
            follow = [c for (first, _), c in n.items() if first == a]
            chance *= sum(map(of_pair, follow)) / sum(follow)
            chance += (n[a, b] - of_pair(n[a, b])) / sum(follow) if held[a, b] > 1 else 0
        bits -= math.log2(chance)
    return 2 ** (bits / len(pairs_of(text)))


def test_perplexity_of_words_as_in_a_plain_model(spark):
    rng = random.Random(5)
    texts = {lang: [" ".join(rng.choice(words) * rng.randint(1, 2) for _ in range(rng.randint(1, 30))) for _ in range(25)]
             for lang, words in (("en", ["a", "the", "of", "word"]), ("de", ["a", "der", "und", "wort", "ein"]))}
    trusted = spark.createDataFrame([(i, lang, t) for lang in texts for i, t in enumerate(texts[lang])], SCHEMA)
    asked = [*texts["en"][:3], "the of never seen", " \n", "der und a", "the  the\tthe"]
    rows = [(10 * i + j, lang, t) for i, t in enumerate(asked) for j, lang in enumerate(texts)]
    found = {r.text_key: r for r in word_perplexity(spark.createDataFrame(rows + rows[:2], SCHEMA), *fit_word_models(trusted)).collect()}
    assert len(found) == len(rows)
    for key, lang, text in rows:
        assert found[key].lang == lang and found[key].perplexity == pytest.approx(plain_perplexity(texts[lang], text))


def test_only_rare_known_grams_are_joined(spark, monkeypatch):
    monkeypatch.setattr(word_models, "COUNTED_PARTS", 2)
    monkeypatch.setattr(word_models, "SCORED_PARTS", 1)
    trusted = ["a b a b a b", "a b a b", "a c", "a c d"]
    bits, unknown = fit_word_models(spark.createDataFrame([(i, "en", t) for i, t in enumerate(trusted)], SCHEMA))
    asked = ["a b a b", "never seen", "a c", " c  b\n"]
    texts = spark.createDataFrame([(i, "en", t) for i, t in enumerate(asked)] + [(9, None, "a b")], SCHEMA)
    for most_frequent in (0, 4, 1000):
        found = {r.text_key: r.perplexity for r in word_perplexity(texts, bits, unknown, most_frequent).collect()}
        assert found == {i: pytest.approx(plain_perplexity(trusted, t)) for i, t in enumerate(asked)}
    assert word_models.rare_grams(texts, word_models.lookup(bits)).count() == 5
    # Of "never seen", only the end of the text is a known word.
    joined = word_models.rare_grams(texts, word_models.lookup(bits, 0)).where("bits IS NULL")
    assert joined.where("text_key = 1").count() == 1 and joined.where("text_key = 0").count() == 10


def test_words_in_an_order_that_no_trusted_text_has_fail(spark, work):
    """Every made-up text has the same words, so that only their order tells the bad one."""
    rng = random.Random(6)
    lines = ["the old house stands by the river", "a small boat goes down to the sea", "many people walk along this road"]
    good = [" ".join(rng.choices(lines, k=12)) for _ in range(40)]
    mixed = good[0].split()
    rng.shuffle(mixed)
    docs = [(i, t, "en") for i, t in enumerate([*good, " ".join(mixed), None, ""])]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(f"{work}/labels.parquet")
    found = {r.doc_id: r for r in document_quality(spark, work).collect()}
    assert len(found) == 43 and not any(found[i].keep for i in (40, 41, 42))
    assert all(found[i].keep for i in range(30)) and found[40].perplexity > 3 * max(found[i].perplexity for i in range(40))
