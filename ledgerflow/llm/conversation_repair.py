"""Cheapest repair of conversations, so that user and assistant take turns.

A conversation may open with a system turn; then user and assistant alternate,
and the assistant has the last word. Turns can be kept, given another role,
deleted or inserted, at a price. The cheapest edits follow from costs per state
("who spoke last"), computed from the end. As in the method of the Four
Russians, these cost vectors are reduced by their smallest element, which leaves
few different ones, and the step over every block of a fixed number of turns is
looked up in a table. Blocks are only expanded to tell the edits in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .work import written

SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
RE_ROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 3
# A state is the initial of the last role so far. These roles may follow it, and a conversation may end in "" or "a".
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_STATES = tuple(_FOLLOWS)
_OPEN_ENDED = 1 << 20
# A turn's letter for each role's initial (s, u, a, another) and fault (none, blank, duplicate, truncated).
_LETTERS = {initial + fault: chr(65 + i) for i, (initial, fault) in enumerate(product("sua-", "-bdt"))}
_TURNS = {letter: turn for turn, letter in _LETTERS.items()}

Costs = tuple[int, int, int, int]


def _edits(turn: str | None, state: str) -> Iterator[tuple[str, int, str]]:
    """``(edit, cost, next state)`` of a turn, or of what may be inserted before it, in alphabetical order."""
    other = _FOLLOWS[state][-1]
    if turn:
        yield "D", DELETE, state
    yield "I", INSERT, other
    if turn and turn[1] not in "bd":
        extra = TRUNCATED if turn[1] == "t" else 0
        if turn[0] in _FOLLOWS[state]:
            yield "K", extra, turn[0]
        yield "R", RE_ROLE + extra, other


def _before(turn: str | None, after: Costs) -> Costs:
    """The cost of all that is left from each state on, given the costs ``after`` the turn."""
    costs = dict.fromkeys(_STATES, _OPEN_ENDED) if turn else dict(zip(_STATES, after))
    later = dict(zip(_STATES, after))
    for _ in _STATES:  # inserted turns lead from state to state
        for state in _STATES:
            for edit, cost, following in _edits(turn, state):
                costs[state] = min(costs[state], cost + (costs if edit == "I" else later)[following])
    return tuple(costs.values())


_END = _before(None, (0, _OPEN_ENDED, _OPEN_ENDED, 0))


def _reduced(costs: Costs) -> tuple[Costs, int]:
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def _step(letter: str, after: Costs) -> tuple[Costs, int]:
    return _reduced(_before(_TURNS[letter], after))


@cache
def block_table() -> dict[tuple[str, Costs], tuple[Costs, int]]:
    """The reduced costs before every block of ``BLOCK`` turns, and what was taken off, for all costs that can follow it."""
    known, new = set(), {_reduced(_END)[0]}
    while new:
        known |= new
        new = {_step(letter, after)[0] for letter in _TURNS for after in new} - known
    table = {("", after): (after, 0) for after in known}
    for _ in range(BLOCK):
        longer = {}
        for (block, after), (costs, off) in table.items():
            for letter in _TURNS:
                before, more = _step(letter, costs)
                longer[letter + block, after] = before, off + more
        table = longer
    return table


@cache
def _traced(block: str, state: str, after: Costs) -> tuple[str, str]:
    """The cheapest edits of a block from ``state`` on, the alphabetically first of them, and the state they lead to."""
    costs = [after]
    for letter in reversed(block):
        costs.append(_before(_TURNS[letter], costs[-1]))
    edits = ""
    for letter in block:
        here, later = dict(zip(_STATES, costs.pop())), dict(zip(_STATES, costs[-1]))
        edit = "I"
        while edit == "I":
            edit, state = next((e, s) for e, cost, s in _edits(_TURNS[letter], state)
                               if here[state] == cost + (here if e == "I" else later)[s])
            edits += edit
    return edits, state


def cheapest_edits(letters: str) -> tuple[int, str]:
    """The least cost of repairing a conversation given by its turns' letters, and the edits' initials.

    K keeps a turn, R gives it the role that is due, D deletes it and I inserts
    an empty turn. Of equally cheap repairs, the alphabetically first counts.
    """
    table, odd = block_table(), len(letters) % BLOCK
    blocks = [letters[:odd], *(letters[at:at + BLOCK] for at in range(odd, len(letters), BLOCK))]
    costs, total = _reduced(_END)
    after = []
    for block in reversed(blocks[1:]):
        after.append(costs)
        costs, off = table[block, costs]
        total += off
    after.append(costs)
    for letter in reversed(blocks[0]):
        costs, off = _step(letter, costs)
        total += off
    edits, state = [], ""
    for block in blocks:
        found, state = _traced(block, state, after.pop())
        edits.append(found)
    while state not in ("", "a"):
        edits.append("I")
        state = _FOLLOWS[state]
    return total + costs[0], "".join(edits)


def _audit(conversations: pa.Array) -> pa.Array:
    """Faults and cheapest repair of conversations given by their turns' letters."""
    found = []
    for letters in conversations.to_pylist():
        roles, faults = ("".join(_TURNS[letter][i] for letter in letters) for i in (0, 1))
        cost, audit = cheapest_edits(letters)
        found.append({"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                      "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost, "audit": audit})
    numbers = [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.array(found, pa.struct([*numbers, ("audit", pa.string())]))


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, and a digest of both by which turns of equal number are in order."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("said"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letters of consecutive turns of one conversation as one text each; copies of a turn are duplicates."""
    for batch in batches:
        ids, places, letters, last = [], [], [], object()
        for conv_id, place, letter, copies in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != last:
                ids.append(conv_id)
                places.append(place)
                letters.append([])
                last = conv_id
            turn = _TURNS[letter]
            letters[-1].append(letter + _LETTERS[turn[0] + ("b" if turn[1] == "b" else "d")] * (copies - 1))
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(places, pa.int64()),
                                          pa.array(map("".join, letters), pa.string())], ["conv_id", "place", "letters"])


def _letter(initial: Column, fault: Column) -> Column:
    table = F.create_map(*(F.lit(x) for pair in _LETTERS.items() for x in pair))
    return F.element_at(table, F.concat(initial, fault))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns(conv_id, turn, role, text)``.

    Returns ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``.
    ``gaps`` are numbers missing between the first and last turn. A turn is blank
    without anything but white space, a duplicate if role and text were there
    before, and truncated unless it ends in ``.``, ``!`` or ``?``; the first
    fault counts. ``illegal`` counts neighbours whose roles may not follow each
    other. ``audit`` has the initials of the edits (see ``cheapest_edits``).

    Turns are taken by number, those without one first, and turns of one number
    in a fixed order. Null roles and texts count as a space. Rows that repeat
    are duplicates. A role is known by its first letter; an unknown or empty one
    can't be kept. Rows without ``conv_id`` form one conversation.
    """
    said = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = F.when(said == "", "b").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "t").otherwise("-")
    initial = F.substring("role", 1, 1)
    facts = _prepared(turns).select("conv_id", "turn", "said", fault.alias("fault"),
                                    F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"))
    # Three steps need these few bytes a turn. Each would read and hash all texts again.
    copies = written(facts.groupBy(*facts.columns).agg(F.count("*").alias("copies")), "turn-facts")
    firsts = copies.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = firsts.select(F.col("conv_id").alias("in_conv"), F.col("said").alias("again"), "first")
    marked = copies.join(firsts, copies["conv_id"].eqNullSafe(F.col("in_conv")) & (copies["said"] == F.col("again")), "left")
    repeated = F.col("first").isNotNull() & ~F.struct("turn").eqNullSafe(F.col("first")) & (F.col("fault") != "b")
    order = ["conv_id", "turn", "said"]
    letters = (marked.select(*order, _letter(F.col("initial"), F.when(repeated, "d").otherwise(F.col("fault"))).alias("letter"), "copies")
               .repartitionByRange(*order).sortWithinPartitions(*order)
               .select("conv_id", F.monotonically_increasing_id().alias("place"), "letter", "copies")
               .mapInArrow(_pieces, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, letters string")
               .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "letters"))).alias("pieces")))
    audit = arrow_udf(_audit, "struct<blank long, duplicate long, truncated long, illegal long, cost long, audit string>")
    numbers = copies.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    found = letters.select("conv_id", audit(F.array_join("pieces.letters", "")).alias("found"))
    return (found.join(numbers.withColumnRenamed("conv_id", "in_conv"), F.col("conv_id").eqNullSafe(F.col("in_conv")))
            .select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "found.*"))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text, edit)``: the turns that the ``audits`` of ``turns`` leave, change or insert.

    A conversation's turns stay together and in order. They pass one at a time,
    so that a conversation of any length needs little memory.
    """
    told = _prepared(turns).select("conv_id", F.lit(1).alias("part"), "turn", "said", "role", "text")
    plans = audits.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                          F.lit(b"").alias("said"), F.lit("").alias("role"), F.col("audit").alias("text"))
    order = ["conv_id", "part", "turn", "said"]
    conv_type = turns.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, plan, at, position, role = None, "", 0, 0, ""
        for batch in batches:
            rows = []

            def due(edit: str, text: str) -> None:
                nonlocal role, position
                role = ROLES[_FOLLOWS[role[:1]][-1]]
                position += 1
                rows.append((conversation, position, role, text, edit))

            for conv_id, part, old, text in zip(*(column.to_pylist() for column in batch.columns)):
                if part == 0:
                    conversation, plan, at, position, role = conv_id, text, 0, 0, ""
                else:
                    edit = plan[at]
                    at += 1
                    if edit == "R":
                        due(edit, text)
                    elif edit == "K":
                        role, position = old, position + 1
                        rows.append((conversation, position, role, text, edit))
                while at < len(plan) and plan[at] == "I":
                    due("I", "")
                    at += 1
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                batch.column(0).type, pa.int64(), pa.string(), pa.string(), pa.string()))], ["conv_id", "position", "role", "text", "edit"])

    return (told.union(plans).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "part", "role", "text")
            .mapInArrow(repair, f"conv_id {conv_type}, position long, role string, text string, edit string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the lines ``role:text`` of each conversation, for turns as ``repaired_turns`` gives them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, seen = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 1:
                    if seen:
                        done.append((conversation, seen.hexdigest()))
                    conversation, seen = conv_id, sha256()
                else:
                    seen.update(b"\n")
                seen.update(f"{role}:{text}".encode())
            yield _digests(done, batch.column(0).type)
        if seen:
            yield _digests([(conversation, seen.hexdigest())], batch.column(0).type)

    conv_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digest, f"conv_id {conv_type}, sha256 string")


def _digests(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], id_type), pa.array([r[1] for r in rows], pa.string())],
                                      ["conv_id", "sha256"])
