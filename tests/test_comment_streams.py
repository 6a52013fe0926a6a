"""Comment sessions and common phrases held against plain versions, for any order of arrival. All comments are made up for the tests."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from ledgerflow.streaming.phrases import phrase_writer, top_phrases
from ledgerflow.streaming.runner import drain
from ledgerflow.streaming.sessions import comment_sessions, session_writer

COMMENTS = "author string, id string, timestamp double, topic string, body string"
DAY = 86400


def arriving(spark, work, comments, parts, writer):
    """Let ``comments`` arrive in ``parts``, with a restart before each, and give what every part changed."""
    for part in range(parts):
        spark.createDataFrame(comments[part::parts], COMMENTS).coalesce(1).write.mode("append").parquet(f"{work}/in")
        drain(writer(spark.readStream.schema(COMMENTS).parquet(f"{work}/in"), f"{work}/out", f"{work}/checkpoint"))
        yield spark.read.parquet(f"{work}/out/changes/batch={part}").collect()


def plain_sessions(comments, pause=1800):
    times, topics = {}, defaultdict(set)
    for author, comment, time, topic, _ in comments:
        if author not in ("", "[deleted]", None) and time:
            times[author, comment] = min(time, times.get((author, comment), time))
            topics[author, comment].add(topic)
    sessions = []
    for (author, comment), time in sorted(times.items(), key=lambda item: (item[0][0], item[1])):
        if not sessions or sessions[-1][0] != author or time - sessions[-1][2] > pause:
            sessions.append([author, time, time, 0, set()])
        sessions[-1][2] = time
        sessions[-1][3] += 1
        sessions[-1][4] |= topics[author, comment]
    return sorted((*s[:4], len(s[4])) for s in sessions)


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_are_right_after_every_part_of_a_shuffled_stream(spark, work, seed):
    rng = random.Random(seed)
    comments = [(rng.choice(["ann", "bob", "", "[deleted]"]), f"c{i}", DAY * 10 + 1500.25 * rng.randrange(250), f"t{i % 3}", "") for i in range(250)]
    # A bot that never pauses for days, comments that come again with other times, and pauses of exactly and just over half an hour.
    comments += [("bot", f"b{i}", DAY * 10 + 1700.0 * i, "t1", "") for i in range(150)]
    comments += [(author, comment, time + rng.choice([-2.0, 0.0, 3.0]) * DAY, "t9", "") for author, comment, time, *_ in rng.sample(comments, 25)]
    comments += [("eve", f"e{i}", time, "t1", "") for i, time in enumerate([DAY - 900.0, DAY + 900.0, DAY + 2700.5, 0.0])]
    rng.shuffle(comments)
    seen = {}
    for part, changed in enumerate(arriving(spark, work, comments, 4, session_writer)):
        for r in changed:
            key = r.author, r.started
            assert (r.status == "new") == (key not in seen)
            seen[key] = (*key, r.ended, r.comments, r.topics)
            if r.status == "withdrawn":
                del seen[key]
        expected = plain_sessions([c for p in range(part + 1) for c in comments[p::4]])
        assert sorted(map(tuple, comment_sessions(spark, f"{work}/out").collect())) == expected
        assert sorted(seen.values()) == expected


def test_odd_comments_count_and_sessions_are_read_without_sorting(spark, work):
    comments = [("ann", f"c{i}", DAY * (1 + i % 3) + 60.0 * i, "t1", "") for i in range(300)]
    comments += [("bob", None, DAY + 5.0, None, ""), ("bob", None, DAY + 9.0, "t1", ""), ("bob", "x", DAY + 7.0, None, ""), ("eve", "y", DAY + 1.0, None, ""),
                 ("joe", "a", DAY + 100.0, "t1", ""), ("joe", "b", DAY + 100.0, "t2", ""), ("joe", "c", DAY + 1750.0, "t1", ""), ("joe", "d", DAY + 1900.0, "t2", ""),
                 (None, "z", DAY + 1.0, "t1", ""), ("ann", "n", None, "t1", "")]
    list(arriving(spark, work, comments, 1, session_writer))
    assert "SortAggregate" not in comment_sessions(spark, f"{work}/out")._jdf.queryExecution().executedPlan().toString()
    found = {tuple(r) for r in comment_sessions(spark, f"{work}/out").where("author <> 'ann'").collect()}
    assert found == {("bob", DAY + 5.0, DAY + 7.0, 2, 1), ("eve", DAY + 1.0, DAY + 1.0, 1, 0), ("joe", DAY + 100.0, DAY + 1900.0, 4, 2)}


def test_a_day_with_few_comments_is_one_file(spark, work):
    comments = [("ann", f"c{i}", DAY * (1 + i % 3) + 60.0 * i, "t1", "") for i in range(300)]
    list(arriving(spark, work, comments, 1, session_writer))
    for table in ("comments", "sessions"):
        assert [len(list(day.rglob("*.parquet"))) for day in sorted(Path(work, "out", table).glob("day=*"))] == [1, 1, 1]


def test_common_phrases_are_found_and_their_counts_are_close(spark, work):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    comments = []
    for i in range(1500):
        body = [rng.choice(words) for _ in range(40)]
        body[5:5] = ["to", "the", "moon"] if i % 3 else ["Hodl,", "hodl", "HODL"]
        comments.append(("ann", f"c{i}", DAY * (1 + i % 2) + 5.0, "t1" if i % 5 else "t2", " ".join(body)))
    comments += [("ann", "x", DAY + 1.0, "t3", body) for body in ("", "one", " -- ", None, "a a a")]
    counts = defaultdict(Counter)
    for _, _, time, topic, body in comments:
        tokens = (body or "").lower().replace(",", "").replace("-", "").split()
        counts[topic, int(time // DAY)].update(map(" ".join, zip(tokens, tokens[1:])))
    seen = {}
    for changed in arriving(spark, work, comments, 3, phrase_writer):
        for r in changed:
            seen[r.topic, r.day, r.phrase] = r.est_count
            if r.status == "withdrawn":
                del seen[r.topic, r.day, r.phrase]
    found = {(r.topic, r.day, r.phrase): r.est_count for r in top_phrases(spark, f"{work}/out").collect()}
    assert seen == found
    by_group = {(topic, (day.toordinal() - 719163), phrase): n for (topic, day, phrase), n in found.items()}
    for group, phrases in counts.items():
        total = sum(phrases.values())
        assert {p for p, n in phrases.items() if n > total / 200} <= {p for *g, p in by_group if tuple(g) == group}
    for (topic, day, phrase), estimate in by_group.items():
        total, true = sum(counts[topic, day].values()), counts[topic, day][phrase]
        assert true >= total / 400 and abs(estimate - true) <= total / 1000
    assert by_group["t3", 1, "a a"] == 2
