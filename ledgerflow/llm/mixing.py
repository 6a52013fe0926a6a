"""Sampling of documents so that sources, languages and topics meet target weights.

Iterative proportional fitting (raking) scales the token weight of every cell
(source, language, topic) to one margin after the other until all of them hold.
No cell gets more tokens than it has, so a document's weight is the probability
of drawing it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.work import written
from ledgerflow.session import checkpoint_root

MARGINS = ["source", "lang", "topic"]
NONE = "(none)"


def topic_of(text: Column) -> Column:
    """What a text is about, by the forms it shows: a licence, contact data, a table, or prose."""
    return (F.when(text.rlike("(?i)licen[cs]ed? |all rights reserved"), "licence").when(text.contains("@"), "contact")
            .when(text.contains(" | "), "table").otherwise("prose"))


def tokens_of(text: Column) -> Column:
    """White-space separated words of a text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def rake(places: np.ndarray, tokens: np.ndarray, targets: list[np.ndarray], rounds: int = 500) -> np.ndarray:
    """Token weight of each cell so that the margins sum to ``targets``, within 0 and the cell's own ``tokens``.

    ``places[m, cell]`` is the cell's value of margin ``m``. Targets out of
    reach are met as closely as the bounds allow.
    """
    weight = tokens * (targets[0].sum() / max(tokens.sum(), 1))
    for _ in range(rounds):
        before = weight
        for place, target in zip(places, targets):
            total = np.bincount(place, weight, len(target))
            weight = np.minimum(weight * (target / np.maximum(total, 1e-12))[place], tokens)
        if np.allclose(before, weight, rtol=1e-9, atol=0):
            break
    return weight


def margin_goals(cells: DataFrame, margin: str, wanted: float, temper: float, given: dict[str, float] | None) -> DataFrame:
    """``(margin, goal)``: how many of the ``wanted`` tokens each value of a margin shall get."""
    sizes = cells.groupBy(margin).agg(F.pow(F.sum("tokens").cast("double"), F.lit(temper)).alias("goal"))
    if given is not None:
        named = cells.sparkSession.createDataFrame([(v, float(w)) for v, w in given.items()], f"{margin} string, goal double")
        sizes = sizes.drop("goal").join(named, margin, "left").select(margin, F.coalesce("goal", F.lit(0.0)).alias("goal"))
    whole = sizes.agg(F.sum("goal")).first()[0] or 0.0
    return sizes.withColumn("goal", F.col("goal") / max(whole, 1e-12) * wanted)


def rake_table(cells: DataFrame, wanted: float, rounds: int = 500) -> DataFrame:
    """``cells`` with the ``weight`` that ``rake`` finds, for more cells than the driver should hold.

    ``cells`` has ``tokens`` and a column ``<margin>_goal`` for each margin.
    Every round is checkpointed.
    """
    checkpoint_root(cells.sparkSession)
    size = cells.agg(F.sum("tokens")).first()[0] or 0
    weights = cells.withColumn("weight", F.col("tokens") * F.lit(wanted / max(size, 1))).checkpoint()
    for _ in range(rounds):
        weights = weights.withColumn("before", F.col("weight"))
        for margin in MARGINS:
            totals = weights.groupBy(margin).agg(F.greatest(F.sum("weight"), F.lit(1e-12)).alias("total"))
            scaled = F.col("weight") * (F.col(f"{margin}_goal") / F.col("total"))
            weights = (weights.join(totals, margin)
                       .withColumn("weight", F.least(scaled, F.col("tokens").cast("double"))).drop("total").checkpoint())
        settled = weights.where(F.abs(F.col("before") - F.col("weight")) > 1e-9 * F.col("weight")).isEmpty()
        weights = weights.drop("before")
        if settled:
            break
    return weights


def cell_probabilities(cells: DataFrame, share: float, temper: float, targets: dict[str, dict[str, float]],
                       max_local_cells: int = 100_000) -> DataFrame:
    """``cells`` with the probability of drawing a document of each.

    Every value of a margin has a target of its own. Up to ``max_local_cells``
    cells are fitted on the driver, more of them as a table, with equal results.
    """
    spark = cells.sparkSession
    wanted = float(cells.agg(F.sum("tokens")).first()[0] or 0) * share
    aimed = cells
    for margin in MARGINS:
        goals = margin_goals(cells, margin, wanted, temper, targets.get(margin))
        aimed = aimed.join(goals.withColumnRenamed("goal", f"{margin}_goal"), margin)
    aimed = written(aimed, "mixing-goals")
    if aimed.count() > max_local_cells:
        fitted = rake_table(aimed, wanted)
        return fitted.select(*MARGINS, (F.col("weight") / F.greatest("tokens", F.lit(1))).alias("probability"))
    rows = aimed.orderBy(*MARGINS).collect()
    tokens = np.array([r["tokens"] for r in rows], np.float64)
    places, sums = [], []
    for margin in MARGINS:
        _, first, place = np.unique([r[margin] for r in rows], return_index=True, return_inverse=True)
        places.append(place.astype(np.int64))
        sums.append(np.array([rows[i][f"{margin}_goal"] for i in first]))
    weight = rake(np.array(places), tokens, sums) if rows else tokens
    return spark.createDataFrame([(*(r[m] for m in MARGINS), float(w / max(t, 1))) for r, w, t in zip(rows, weight, tokens)],
                                 ", ".join(f"{m} string" for m in MARGINS) + ", probability double")


def with_probabilities(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                       lang: str = "lang", topic: Column | None = None, share: float = 0.5, temper: float = 0.7,
                       targets: dict[str, dict[str, float]] | None = None, seed: int = 7) -> DataFrame:
    """``docs`` with ``topic``, ``tokens``, ``probability`` and ``sampled``; columns of these names are replaced.

    ``share`` of all tokens is drawn. ``targets`` gives the wanted proportions
    of a margin's values; values it leaves out are not drawn. Other margins aim
    at the values' tokens to the power ``temper``, which lifts small ones. A
    null source or language is a value of its own. The draw depends on the id
    and ``seed`` alone, so repeated rows are drawn together, and rows without
    an id too. Documents without tokens are never drawn.
    """
    named = docs.drop("topic", "tokens", "probability", "sampled").withColumns(
        {"_source": F.coalesce(F.col(source), F.lit(NONE)), "_lang": F.coalesce(F.col(lang), F.lit(NONE)),
         "topic": F.coalesce(topic if topic is not None else topic_of(F.col(text)), F.lit(NONE)),
         "tokens": tokens_of(F.col(text))})
    keys = [F.col("_source").alias("source"), F.col("_lang").alias("lang"), "topic"]
    cells = written(named.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    chances = written(cell_probabilities(cells, share, temper, targets or {}), "mixing-weights")
    chances = chances.select(*[F.col(m).alias(f"_to_{m}") for m in MARGINS], "probability")
    same = reduce(Column.__and__, [F.col(f"_to_{m}") == F.col(c) for m, c in zip(MARGINS, ["_source", "_lang", "topic"])])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) / F.lit(float(1 << 53))
    return (named.join(chances, same, "left")
            .withColumn("sampled", F.coalesce((F.col("tokens") > 0) & (draw < F.col("probability")), F.lit(False)))
            .select(*[c for c in docs.columns if c not in ("topic", "tokens", "probability", "sampled")],
                    "topic", "tokens", "probability", "sampled"))
