"""Conversation repair held against a search through all edits. The turns are made up for the tests."""

import heapq
import random
import re

from ledgerflow.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def searched_repair(turns):
    """The cheapest and then alphabetically first edits of ``(role, text, fault)``, found by trying the cheapest first."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, kept = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, kept
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        options = [(3, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            extra = 3 * (fault == "t")
            options.append((4, "D", at + 1, None, None))
            if fault in "-t":
                options.append((extra, "K", at + 1, role, text))
                options += [(3 + extra, "R", at + 1, other, text) for other in ("user", "assistant")]
        for price, edit, after, role, text in options:
            if role is None:
                heapq.heappush(waiting, (cost + price, edits + edit, after, roles, kept))
            elif re.fullmatch("s?(ua)*u?", roles + (role[:1] or "-")):
                heapq.heappush(waiting, (cost + price, edits + edit, after, roles + role[:1], kept + ((role, text),)))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(8)
    for _ in range(800):
        turns = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), "", rng.choice("---bdt"))
                 for _ in range(rng.randrange(12))]
        letters = "".join(conversation_repair._LETTERS[(r[0] if r[0] in "sua" else "-") + fault] for r, _, fault in turns)
        assert conversation_repair.cheapest_edits(letters) == searched_repair(turns)[:2]


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind.", None), (1, 1, "user", "Hello.", None), (1, 2, "assistant", "Hello!", None),
            (2, 0, "user", "Why?", None), (2, 1, "user", "  \n", None), (2, 4, "assistant", "It is", None),
            (3, 0, "assistant", "Yes.", None), (3, None, None, None, None), (4, 0, "", "Odd role.", None),
            (5, 3, "user", "Twice.", None), (5, 3, "user", "Twice.", None), (5, 4, "assistant", "Done.", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = conversation_repair.audit_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 0, 1, 1, 7, "KDK"), 3: (0, 1, 0, 0, 1, 7, "DIK"),
                     4: (0, 0, 0, 0, 0, 4, "D"), 5: (0, 0, 1, 0, 1, 4, "KDK")}
    repaired = conversation_repair.repaired_turns(turns, audits)
    kept = sorted(tuple(r) for r in repaired.where("conv_id in (3, 5)").collect())
    assert kept == [(3, 1, "user", "", "I"), (3, 2, "assistant", "Yes.", "K"),
                    (5, 1, "user", "Twice.", "K"), (5, 2, "assistant", "Done.", "K")]
    assert {r.conv_id for r in conversation_repair.conversation_digests(repaired).collect()} == {1, 2, 3, 5}
    assert conversation_repair.audit_conversations(turns.limit(0)).count() == 0


def test_texts_are_hashed_once_for_an_audit(spark):
    rows = [(1, None, "user", "Hm.", None), (1, 2, "user", "Hm.", None), (1, None, "user", None, None), (None, 1, None, "Hm.", None), (None, 1, "user", "Hm.", None)]
    audits = conversation_repair.audit_conversations(spark.createDataFrame(rows, SCHEMA))
    assert "sha2" not in audits._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r)[:6] for r in audits.collect()} == {(1, 0, 1, 1, 0, 2), (None, 0, 0, 0, 0, 1)}


def test_a_long_conversation_over_many_batches(spark):
    turns = spark.range(30_001).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                           "concat(id, '.') AS text")
    audits = conversation_repair.audit_conversations(turns)
    assert audits.first().audit in ("K" * 30_001 + "I", "D" + "K" * 30_000) and audits.first().cost == 3
    assert conversation_repair.repaired_turns(turns, audits).count() == 30_002
