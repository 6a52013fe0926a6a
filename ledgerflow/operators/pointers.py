"""Following parent pointers to the end of each chain, by pointer jumping.

Each node points at its parent. A node whose walk ends is *resolved* at a
terminal node that carries a label (and the walk's length is the depth); a
walk can also end *dead* (a link that cannot be followed), and a walk that
enters a cycle never ends. Instead of one join per step, every round replaces
each unresolved node's pointer with its target's pointer and adds the
target's distance, so a chain of length d is resolved in about log2(d)
rounds. Each round is a shuffle join of the pending nodes against the node
table, and its result is written as a table under the session's checkpoint
folder so the lineage stays one round deep and a lost executor costs one
round. The pending count of each round is observed while its table
is written, so a round costs one job. A round that resolves no node means
only cycles are left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import filesystem

PENDING, RESOLVED, DEAD = 0, 1, 2


class _Rounds:
    """Keeps the state of a walk as a table; the table of the round before is removed once the next is written.

    A checkpoint would keep the size that Spark estimates for the joins behind
    it. That estimate multiplies with each join, so after a dozen rounds the
    number alone fills the memory. A table has the size of its files.
    """

    def __init__(self, nodes: DataFrame) -> None:
        self.spark = nodes.sparkSession
        self.folder = new_work_dir(self.spark, "walk")
        self.written = 0

    def keep(self, state: DataFrame) -> DataFrame:
        path = f"{self.folder}/round-{self.written}"
        state.write.parquet(path)
        if self.written:
            fs, before = filesystem(self.spark, f"{self.folder}/round-{self.written - 1}")
            fs.delete(before, True)
        self.written += 1
        return self.spark.read.schema(state.schema).parquet(path)


def resolve_chains(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Resolve parent chains.

    ``nodes`` has one row per node: ``node`` (key), ``next`` (key of the node
    it points at; must exist in ``nodes`` when ``state`` is pending),
    ``state`` (PENDING, RESOLVED or DEAD) and ``label`` (for resolved nodes).
    Returns ``node, depth, label``: for nodes whose walk reaches a resolved
    node, depth is the number of steps and label is that node's label; for
    walks that reach a dead node or a cycle, both are null.
    """
    rounds = _Rounds(nodes)

    def materialise(df: DataFrame) -> tuple[DataFrame, int]:
        # One job per round: the state is written and the observation
        # counts the nodes still pending meanwhile.
        seen = Observation(f"pending-{uuid.uuid4().hex[:8]}")
        observed = df.observe(seen, F.count(F.when(F.col("state") == PENDING, 1)).alias("pending"))
        saved = rounds.keep(observed)
        return saved, int(seen.get["pending"])

    # dist: steps from the node to ``next`` (pending) or to its terminal (resolved).
    first = F.when(F.col("state") == PENDING, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    state, pending = materialise(nodes.select("node", "next", "state", "label", first.alias("dist")))
    for _ in range(max_rounds):
        if pending == 0:
            break
        target = state.select(F.col("node").alias("t_node"), F.col("next").alias("t_next"),
                              F.col("state").alias("t_state"), F.col("label").alias("t_label"),
                              F.col("dist").alias("t_dist"))
        open_ = state.filter(F.col("state") == PENDING)
        done = state.filter(F.col("state") != PENDING)
        jumped = (open_.join(target, open_["next"] == target["t_node"], "inner")
                  .select("node",
                          F.when(F.col("t_state") == PENDING, F.col("t_next")).alias("next"),
                          F.col("t_state").alias("state"),
                          F.col("t_label").alias("label"),
                          (F.col("dist") + F.col("t_dist")).alias("dist")))
        state, still = materialise(done.unionByName(jumped))
        if still == pending:
            break
        pending = still
    return state.select(
        "node",
        F.when(F.col("state") == RESOLVED, F.col("dist")).alias("depth"),
        F.when(F.col("state") == RESOLVED, F.col("label")).alias("label"))


def deepest_descendants(nodes: DataFrame) -> DataFrame:
    """``(node, deepest)``: the greatest ``level`` among a node and all nodes below it.

    ``nodes`` has one row per node with its ``parent`` (the key of another
    node, or null) and ``level``; levels grow from parents to children. In
    each round a node hands what it knows to the ancestor it points at and
    then points twice as far up, so a line of n nodes takes log2(n) rounds.
    Nodes that point past the top are left out of the joins.
    """
    rounds = _Rounds(nodes)
    state = rounds.keep(nodes.select("node", F.col("parent").alias("up"), F.col("level").alias("deepest")))
    while not (climbing := state.filter(F.col("up").isNotNull())).isEmpty():
        known = climbing.groupBy(F.col("up").alias("node")).agg(F.max("deepest").alias("below"))
        further = (climbing.select(F.col("node").alias("from"), F.col("up").alias("node"))
                   .join(climbing.select("node", F.col("up").alias("next")), "node")
                   .select(F.col("from").alias("node"), "next"))
        state = rounds.keep(state.select("node", "deepest").join(known, "node", "left").join(further, "node", "left")
                            .select("node", F.col("next").alias("up"), F.greatest("deepest", "below").alias("deepest")))
    return state.select("node", "deepest")
