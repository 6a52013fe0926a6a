"""Lost forks and the influence of authors, held against plain computations."""

import random

import numpy as np
import pandas as pd
import pytest

from ledgerflow.operators.blocks import lost_branches
from pyspark.sql import DataFrame

from ledgerflow.operators.influence import author_influence
from ledgerflow.operators.pointers import PENDING, RESOLVED, deepest_descendants, resolve_chains
from ledgerflow.plans import graphs


def plain_lost_branches(blocks):
    blocks = {b[0]: b for b in blocks}
    children = {}
    for name, number, _, parent in blocks.values():
        if parent in blocks and blocks[parent][1] + 1 == number:
            children.setdefault(parent, []).append(name)
    reach = {}
    for name in sorted(blocks, key=lambda b: -blocks[b][1]):
        reach[name] = 1 + max((reach[c] for c in children.get(name, [])), default=0)
    siblings = {}
    for name, number, _, parent in blocks.values():
        siblings.setdefault((parent, number), []).append(reach[name])
    return {(h, n, m, reach[h]) for h, n, m, p in blocks.values() if reach[h] < max(siblings[p, n])}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_lost_branches_of_headers(spark, data_root, which):
    headers = pd.read_parquet(f"{data_root}/{which}/eth_headers.parquet")
    want = plain_lost_branches(headers[["hash", "number", "miner", "parentHash"]].itertuples(index=False, name=None))
    found = graphs.miner_reorg_depth(spark, f"{data_root}/{which}").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_lost_branches_of_random_trees(spark):
    rng = random.Random(1)
    blocks = [("0", 5, "m", "unknown"), ("0b", 5, "m", "unknown"), ("skips", 9, "m", "0")]
    for i in range(1, 300):
        _, number, _, _ = parent = rng.choice(blocks[-4:])
        blocks.append((str(i), number + 1, rng.choice("xyz"), parent[0]))
    found = lost_branches(spark.createDataFrame(blocks + blocks[:50], "hash string, number long, miner string, parentHash string"))
    assert set(map(tuple, found.collect())) == plain_lost_branches(blocks)


def exact_influence(comments):
    comments = comments[~comments.author.isin(["", "[deleted]"])]
    names = sorted(comments.author.unique())
    place = {a: i for i, a in enumerate(names)}
    writers = comments.groupby("id").author.unique().to_dict()
    replies = {(a, b, i) for a, i, p in comments.itertuples(index=False, name=None) if p.startswith("t1_")
               for b in writers.get(p[3:], []) if a != b}
    weight = np.zeros((len(names), len(names)))
    for a, b, _ in replies:
        weight[place[a], place[b]] += 1
    total = weight.sum(1, keepdims=True)
    passed = np.where(total > 0, weight / np.maximum(total, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * passed.T, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, want))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_author_influence_solves_its_equation(spark, data_root, which):
    comments = pd.read_parquet(f"{data_root}/{which}/subreddit_comments.parquet")[["author", "id", "parrent_id"]].drop_duplicates()
    found = {r.author: r.influence for r in graphs.comment_author_influence(spark, f"{data_root}/{which}").collect()}
    assert sum(found.values()) == pytest.approx(1)
    assert found == pytest.approx(exact_influence(comments), rel=1e-4)


def test_author_influence_of_groups_that_only_talk_to_each_other(spark, monkeypatch):
    rounds, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *a, **k: rounds.append(1) or checkpoint(df, *a, **k))
    replies = [("a", "b"), ("b", "a"),
               ("c", "d"), ("c", "e"), ("d", "c"), ("e", "c"),
               *((f"x{i}", f"x{(i + 1) % 10}") for i in range(10)), ("x3", "x7"), ("x7", "x3")]
    authors = sorted({a for pair in replies for a in pair})
    rows = [(a, f"first-{a}", "t3_post") for a in authors] + [(a, f"reply-{i}", f"t1_first-{b}") for i, (a, b) in enumerate(replies)]
    found = author_influence(spark.createDataFrame(rows, "author string, id string, parrent_id string"))
    expected = exact_influence(pd.DataFrame(rows, columns=["author", "id", "parrent_id"]))
    assert {r.author: r.influence for r in found.collect()} == pytest.approx(expected, rel=1e-4)
    assert len(rounds) < 100


def test_size_estimates_stay_small_over_long_lines(spark, capsys):
    """An estimate that multiplies from round to round is written with an exponent, and ends up filling the memory."""
    line = spark.range(100)
    levels = deepest_descendants(line.selectExpr("id AS node", "nullif(id - 1, -1) AS parent", "id AS level"))
    depths = resolve_chains(line.selectExpr("id AS node", "nullif(id - 1, -1) AS next", "'top' AS label",
                                            f"if(id = 0, {RESOLVED}, {PENDING}) AS state"))
    assert {tuple(r) for r in levels.collect()} == {(n, 99) for n in range(100)}
    assert {tuple(r) for r in depths.collect()} == {(n, n, "top") for n in range(100)}
    for found in levels, depths:
        found.explain("cost")
        shown = capsys.readouterr().out
        assert "sizeInBytes=" in shown and "E+" not in shown
