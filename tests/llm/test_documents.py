"""Operators on documents, held against plain versions on small rows that the tests make up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm import (decontaminate, language_id, line_dedup, mixing, neighbours, personal_data, quality, secret_scan,
                            simhash, suffix_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the and of to in is that it was for with as on be at by this have from".split(),
         "de": "der die und das ist nicht ein eine zu den mit von auf für im dem sich auch".split()}


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "er", "ing", "ung"]) for _ in range(n))


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "made-up", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls in every column, empty and long texts, and a repeated row."""
    rng = random.Random(1)
    long = "\n".join(sentence(rng, "en", 12) for _ in range(3000))
    rows = [(0, None, None, None, None), (1, "", "en", "a", 0), (2, " \n\t ", None, "a", 4), (3, "12 34 !", "en", None, 7),
            (4, long, "en", "a", len(long)), (5, long, "de", "b", len(long)), (6, "one", "en", "a", 3),
            (7, "the same row", "en", "a", 12), (7, "the same row", "en", "a", 12), (None, "no id at all", "en", "a", 12)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bits_of", [language_id.ppm_bits, quality.kneser_ney_bits])
def test_models_are_probability_distributions(bits_of):
    counts = np.random.default_rng(0).poisson(0.4, (6, 6, 6)).astype(float)
    counts[-1], counts[:, -1], counts[..., -1] = 0, 0, 0
    counts[2, 3] = 0
    chances = 2.0 ** -bits_of(counts, 251)
    assert np.allclose(chances[..., :-1].sum(-1) + 251 * chances[..., -1], 1)


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, 25), lang, "x", 0) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("replaced"))
    models = language_id.learn_languages(docs.where("doc_id < 80"))
    found = language_id.identify_languages(docs.where("doc_id >= 80"), models).collect()
    assert len(found) == 40 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)


def test_language_of_odd_rows(odd_documents, no_documents):
    models = language_id.learn_languages(odd_documents)
    found = {(r.doc_id, r.text): r.lang_pred for r in language_id.identify_languages(odd_documents, models).collect()}
    assert [found[i, t] for i, t in ((0, None), (1, ""), (3, "12 34 !"))] == ["und"] * 3
    assert found[6, "one"] in ("en", "de")
    untrained = language_id.learn_languages(no_documents)
    assert {r.lang_pred for r in language_id.identify_languages(odd_documents, untrained).collect()} == {"und"}
    assert language_id.in_known_language(no_documents, models).count() == 0


def test_quality_tells_prose_from_noise(spark, odd_documents, no_documents):
    rng = random.Random(3)
    texts = [sentence(rng, "en", 60) for _ in range(60)] + ["".join(rng.choices("#%&xqz19", k=200)) for _ in range(5)]
    docs = documents(spark, texts).union(odd_documents)
    models = quality.learn_trusted(docs.where("doc_id < 60 and source = 'made-up'"))
    found = quality.perplexity(models, docs, F.col("text"))
    scores = docs.select("doc_id", "source", found.alias("f")).select("*", F.col("f.lang").alias("model_lang"), "f.perplexity")
    limits = quality.thresholds(scores.where("doc_id < 60 and source = 'made-up'"), 1.0)
    keep = {(r.source, r.doc_id): r.keep for r in quality.classify(scores, limits).collect()}
    assert all(keep["made-up", i] == (i < 60) for i in range(65))
    assert not keep[None, 0] and not keep["a", 1]
    assert quality.learn_trusted(no_documents).groups == []


def plain_fingerprint(text, size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, odd_documents):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        words = sentence(rng, "en", 400).split()
        for _ in range(8):
            texts.append(" ".join(words))
            words = words.copy()
            words[rng.randrange(len(words))] = "changed"
    texts += [None, "", "One\tTWO", "one two"]
    prints = [plain_fingerprint(t) for t in texts]
    first = list(range(len(texts)))
    for _ in texts:
        first = [min(first[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].fp % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == first
    assert len(set(first)) < len(set(prints)) < len(texts)
    kept = simhash.first_of_each_group(odd_documents).collect()
    assert sorted(r.doc_id for r in kept) == [0, 3, 4, 6, 7]


def test_shingles_do_not_depend_on_pieces():
    text = " ".join(map(str, range(500))).encode()
    whole = np.concatenate(list(simhash.shingle_hashes(text, 3)))
    assert (np.concatenate(list(simhash.shingle_hashes(text, 3, piece=7))) == whole).all()


def test_repeated_chunks_go_and_the_rest_stays(spark, odd_documents, no_documents):
    rng = random.Random(5)
    shared = [sentence(rng, "en", 9) for _ in range(30)]
    own = [[sentence(rng, "en", 9) for _ in range(5)] for _ in range(4)]
    texts = ["\n".join(lines + shared + lines[::-1]) for lines in own]
    found = line_dedup.drop_repeated_lines(documents(spark, texts).withColumn("dropped_lines", F.lit(1)))
    assert found.columns == [*SCHEMA.replace(",", "").split()[::2], "dropped_lines"]
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[0].text == texts[0] and rows[0].dropped_lines is None
    for i in range(1, 4):
        lines, gone = texts[i].split("\n"), set()
        for at, n in rows[i].dropped_lines:
            assert n >= 2 and "\n".join(lines[at - 1:at - 1 + n]) in texts[0]
            gone |= set(range(at - 1, at - 1 + n))
        assert rows[i].text == "\n".join(x for k, x in enumerate(lines) if k not in gone)
        assert len(gone) >= 20 and set(own[i]) <= set(rows[i].text.split("\n"))
    odd = {(r.doc_id, r.lang): r.text for r in line_dedup.drop_repeated_lines(odd_documents).collect()}
    before = {(r.doc_id, r.lang): r.text for r in odd_documents.collect()}
    assert odd.pop((5, "de")) == "" and before.pop((5, "de")) and odd == before
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def test_short_repeated_passages_and_runs_of_one_line_go(spark):
    rng = random.Random(10)
    own = iter([sentence(rng, "en", 9) + f" {i}" for i in range(60)])
    passages = [[next(own) for _ in range(n)] for n in (2, 3, 4, 5, 9)]
    texts, kept = [], []
    for copy in range(3):
        text, rest = [], []
        for passage in passages[::-1 if copy else 1]:
            around = [next(own)]
            text += passage + around
            rest += around if copy else passage + around
        texts.append("\n".join(text))
        kept.append("\n".join(rest))
    texts += ["\n".join(["head"] + ["again and again"] * 92 + ["tail"])] + ["}\n}\n}", "one line", "one line"]
    kept += ["head\nagain and again\nagain and again\ntail", "}\n}\n}", "one line", "one line"]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == kept


def test_benchmark_passages(spark, odd_documents, no_documents):
    rng = random.Random(6)
    item = sentence(rng, "en", 40).split()
    edited = item.copy()
    edited[0] = "changed"
    before, after = sentence(rng, "de", 30), sentence(rng, "de", 30)
    texts = [f"{before} {' '.join(item).upper()}!! {after}", f"{before} {'-- '.join(edited)}", f"{before} {' '.join(item[:20])}",
             before, None, ""]
    items = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, "too few words"), (9, None), (None, before)],
                                  "item_id long, text string")
    docs = documents(spark, texts)
    for block in (4096, 1):
        found = docs.select("doc_id", F.inline(decontaminate.benchmark_passages(docs, items, F.col("text"), block)))
        rows = {r.doc_id: r for r in found.collect()}
        assert set(rows) == {0, 1} and {(r.item_id, r.first_word, r.n_words) for r in rows.values()} == {(7, 31, 40)}
        assert rows[0].similarity == 1 and rows[1].similarity == pytest.approx(35 / 37)
    assert decontaminate.without_benchmark_passages(odd_documents, items).count() == odd_documents.count()
    assert decontaminate.without_benchmark_passages(docs, no_documents.selectExpr("doc_id item_id", "text")).count() == 6


def test_raking_meets_margins_within_bounds():
    places = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    tokens = np.array([100.0, 200.0, 300.0, 400.0])
    weight = mixing.rake(places, tokens, [np.array([200.0, 300.0]), np.array([250.0, 250.0])])
    assert np.allclose(np.bincount(places[0], weight), [200, 300]) and np.allclose(np.bincount(places[1], weight), 250)
    assert (weight <= tokens).all()


def test_mixture_draws_what_it_aims_at(spark, odd_documents, no_documents):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("en").alias("lang"),
                                    F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("source"), F.lit(1).alias("tokens"))
    found = mixing.with_probabilities(docs, share=0.4, targets={"source": {"small": 0.5, "large": 0.5}})
    drawn = {r.source: r["count"] for r in found.where("sampled").groupBy("source").count().collect()}
    assert drawn["small"] == pytest.approx(800, rel=0.1) and drawn["large"] == pytest.approx(800, rel=0.1)
    odd = mixing.with_probabilities(odd_documents).collect()
    assert len(odd) == 10 and not any(r.sampled for r in odd if r.tokens == 0)
    assert mixing.with_probabilities(no_documents).count() == 0


def test_every_source_has_its_own_target(spark):
    rows = [(f"s{i:03}", lang, "prose", 1000 + 10 * i) for i in range(150) for lang in ("en", "de")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    found = {}
    for most in (1000, 10):
        given = {"source": {"s000": 0.5, "s149": 0.5}}
        chances = mixing.cell_probabilities(cells, 0.002, 0.7, given, most).collect()
        assert {r.source for r in chances if r.probability > 0} == {"s000", "s149"}
        found[most] = {(r.source, r.lang): r.probability for r in mixing.cell_probabilities(cells, 0.3, 0.5, {}, most).collect()}
    assert found[10] == pytest.approx(found[1000])
    drawn = [found[10][f"s{i:03}", "en"] * (1000 + 10 * i) for i in (0, 149)]
    assert drawn[1] / drawn[0] == pytest.approx((2490 / 1000) ** 0.5)


def test_nearest_finds_most_of_the_nearest(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[0] *= 12 / np.linalg.norm(vectors[0])
    vectors[700:720] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (2004, [float("inf")] * 16)]
    usable = neighbours.usable_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"))
    found = neighbours.nearest(usable, usable.where("vec_id % 20 = 0")).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    best = {(20 * q, int(v)) for q, row in enumerate(scores) for v in np.lexsort((np.arange(1500), -row.round(9)))[:20]}
    assert len({(r.query_id, r.vec_id) for r in found} & best) >= 0.9 * len(best)
    assert all(r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id]) for r in found)
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(700, 720))
    assert neighbours.nearest(usable.limit(0), usable.limit(0)).count() == 0


def test_repeated_strings_equal_brute_force(spark, odd_documents, no_documents):
    rng = random.Random(8)
    base = ["".join(rng.choices("abé", k=400)) for _ in range(4)]
    texts = [rng.choice(base)[rng.randrange(200):] + rng.choice(["", "x" * 250, "ab" * 90]) + rng.choice(base)[:rng.randrange(400)]
             for _ in range(60)] + [None, "", "short"]
    seen, expected = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone |= set(range(at, at + 100))
            seen.add(data[at:at + 100])
        expected.append((len(data), len(gone), sum(b - 1 not in gone for b in gone), bytes(x for b, x in enumerate(data) if b not in gone)))
    found = {r.doc_id: tuple(r)[1:] for r in suffix_dedup.without_repeated_strings(documents(spark, texts)).collect()}
    assert [(*found[i][:3], bytes(found[i][3])) for i in range(len(texts))] == expected
    texts = documents(spark, texts).select("doc_id", "text")
    starts = [{(r.doc_id, at) for r in suffix_dedup.repeated_strings(texts, most).collect() for at in range(r.first, r.first + r.n)}
              for most in (20_000, 3, 0)]
    assert starts[0] == starts[1] == starts[2]
    odd = suffix_dedup.without_repeated_strings(odd_documents).collect()
    assert len(odd) == 10 and {r.doc_id for r in odd if r.n_removed == r.n_bytes > 0} == {5}
    assert suffix_dedup.without_repeated_strings(no_documents).count() == 0


def test_personal_data(spark, odd_documents, no_documents):
    # All addresses and numbers are made up.
    texts = ["é write to a.b@mail.example.org.x@y.z, or call +1 (555) 010-9999 now", "at 10.0.0.255 and 10.0.0.256 or 1.2.3.4.5.6.7.8",
             "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "1 2 3 " * 3000, "x" * 50_000 + "@", None, ""]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    spans = {i: [(s.kind, (texts[i] or "")[s.start:s.end]) for s in r.strict] for i, r in found.items()}
    assert spans == {0: [("email", "a.b@mail.example.org.x"), ("phone", "+1 (555) 010-9999")],
                     1: [("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")], 2: [("card", "4111 1111 1111 1111")],
                     3: [], 4: [], 5: [], 6: []}
    assert personal_data.find_personal_data(odd_documents).count() == 10
    assert personal_data.find_personal_data(no_documents).count() == 0


def test_personal_data_in_other_spellings_is_added(spark):
    rng = random.Random(12)
    # All addresses and numbers are made up.
    texts, expected = [], {}
    for i in range(240):
        name, number = "".join(rng.choices("abcdefgh", k=6)), f"{rng.randrange(1000):03}-{rng.randrange(10000):04}"
        forms = [f"{name}@host.example", f"+1 (555) {number}", f"{name} (at) host (dot) example", f"(555) {number}",
                 f"{name}@host", f"2024-01-{i % 28 + 1:02} 10", f"10.0.{i}.7", f"{rng.randrange(10 ** 9, 10 ** 10)}"]
        form = forms[i % 8]
        texts.append(f"{sentence(rng, 'en', 6)} {form} {sentence(rng, 'en', 6)}")
        expected[i] = [form] if i % 8 in (2, 3) else []
    found = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.added] for r in found} == expected


def test_secrets_without_false_positives(spark, odd_documents, no_documents):
    rng = random.Random(9)
    # Tokens are random strings made up for this test.
    tokens = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    texts = [f'so token = "{t}" and more' for t in tokens] + [f"see /archive/report/example-file-{i}-version2.html there" for i in range(60)]
    docs = documents(spark, texts)
    found = secret_scan.scan(docs).collect()
    assert {r.doc_id: r.value for r in found} == dict(enumerate(tokens))
    assert all(texts[r.doc_id][r.start:r.end] == r.value for r in found)
    assert secret_scan.scan(odd_documents).count() == 0 and secret_scan.scan(no_documents).count() == 0


def test_secrets_in_every_common_form(spark):
    rng = random.Random(11)

    def made_up(n, signs="0123456789abcdef"):
        return "".join(rng.choices(signs, k=n))

    # All names, tokens and passwords are made up for this test.
    letters = "abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"
    forms = [("API_KEY={}", 32, letters[:6] + "0123456789"), ("see https://host.example/a?token={}&page=2", 40, "0123456789abcdef"),
             ("Authorization: Bearer {}", 36, letters + "0123456789"), ("it prints {} once", 36, letters + "0123456789"),
             ("password: {}", 10, letters + "23456789"), ("DB_PASSWORD={}.", 14, letters), ("'secret': '{}'", 24, letters)]
    values = [("ghp_" if "prints" in form else "") + made_up(n, signs) for form, n, signs in forms * 12]
    texts = [form.format(value) for (form, *_), value in zip(forms * 12, values)]
    texts += [f"see /archive/report/example-file-{i}-version2.html there" for i in range(60)]
    texts += ["token = self.token_value", "password = read_password(name)", "MY_LONG_SETTING_NAME_2=yes"] * 5
    found = secret_scan.scan(documents(spark, texts)).collect()
    assert {r.doc_id: r.value for r in found} == dict(enumerate(values))


def test_short_lines_that_meet_by_chance_stay(spark):
    # Made-up source files and prose; each later text repeats small pieces of the first, and one a whole passage.
    body = "\n".join(f"    total_{i} = total_{i - 1} + weights[{i}] * rates[{i}]" for i in range(1, 9))
    texts = [f"def first(weights):\n{body}\n    return None\n\n\nprint(1)\n}}\n", "def other():\n    pass\n    return None\n\n\nprint(2)\n}\n",
             f"import this\n{body}\n# the end", "A.\n\n\nB.\n\n\nC."]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [found[i] for i in range(4)] == [texts[0], texts[1], "import this\n# the end", texts[3]]


def test_lines_keep_columns_with_any_name(spark):
    docs = documents(spark, ["a", "b"]).withColumns({c: F.lit("mine") for c in ("_id", "_key", "lines", "text_key", "drop")})
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "dropped_lines"] and sorted(found.drop("dropped_lines").collect()) == sorted(docs.collect())


def test_sixty_languages_in_several_scripts(spark):
    starts = [0x61, 0x3B1, 0x430, 0x5D0, 0x627, 0x905, 0xE01, 0x10D0, 0x1200, 0x3042, 0x4E00, 0xAC00]
    rng = random.Random(12)
    rows = []
    for number in range(60):
        letters = [chr(starts[number % 12] + i) for i in rng.sample(range(26), 9)]
        rows += [(number * 10 + i, " ".join("".join(rng.choices(letters, k=5)) for _ in range(40)), f"l{number:02}", None, 0) for i in range(6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    models = language_id.learn_languages(docs.where("doc_id % 10 < 5"))
    found = language_id.identify_languages(docs.where("doc_id % 10 = 5"), models).collect()
    assert len(models.groups) == 60 and sum(r.lang == r.lang_pred for r in found) >= 57


def test_small_tables_lose_no_neighbours(spark):
    rng = np.random.default_rng(13)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(14)]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest(vectors, vectors.where("vec_id in (0, 7)"), k=20).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(q, i) for q in (0, 7) for i in range(14) if i != q]
