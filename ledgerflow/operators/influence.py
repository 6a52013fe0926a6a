"""Influence of comment authors: PageRank over who replies to whom."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .social import NO_AUTHOR


def reply_weights(comments: DataFrame) -> DataFrame:
    """``(a, b, share)``: the share of author ``a``'s replies to others that go to ``b``; repeated rows count once."""
    named = comments.filter(~F.col("author").isin(*NO_AUTHOR))
    replies = (named.filter(F.col("parrent_id").startswith("t1_"))
               .select(F.col("author").alias("a"), "id", F.substring("parrent_id", 4, 1 << 30).alias("parent")).distinct())
    written = named.select(F.col("author").alias("b"), F.col("id").alias("parent")).distinct()
    links = (replies.join(written, "parent").filter(F.col("a") != F.col("b"))
             .groupBy("a", "b").agg(F.count_distinct("id").alias("replies")))
    totals = links.groupBy("a").agg(F.sum("replies").alias("total"))
    return links.join(totals, "a").select("a", "b", (F.col("replies") / F.col("total")).alias("share"))


def author_influence(comments: DataFrame, damping: float = 0.85, tolerance: float = 2e-5) -> DataFrame:
    """``(author, influence)`` of every author: positive, and 1 in total.

    Each author passes ``damping`` of their influence on to those they reply
    to; the rest, and all that authors without replies would pass on, goes to
    everybody alike. As that part is equal for all, it is enough to add up
    what one unit from each author becomes along the replies, and to scale the
    sums. Every round adds one step. Authors who answer each other make the
    steps swing, so a step is compared with the last but one: from the least
    and greatest ratio follow bounds for all later steps, and the middle is
    added at the end. The rounds end when no author's sum can be off by more
    than about ``tolerance``, at the latest when all later steps together are
    below it, as each is at most ``damping`` times the one before.
    """
    spark = comments.sparkSession
    checkpoint_root(spark)
    links = reply_weights(comments).checkpoint()
    state = (comments.filter(~F.col("author").isin(*NO_AUTHOR)).select("author").distinct()
             .select("author", F.lit(1.0).alias("total"), F.lit(None).cast("double").alias("before"), F.lit(1.0).alias("step")))
    later = 0.0
    while True:
        passed = (links.join(state.filter(F.col("step") > 0).select(F.col("author").alias("a"), "step"), "a")
                  .groupBy(F.col("b").alias("author")).agg((damping * F.sum(F.col("share") * F.col("step"))).alias("next")))
        moved = (state.join(passed, "author", "left").withColumn("next", F.coalesce("next", F.lit(0.0)))
                 .select("author", (F.col("total") + F.col("next")).alias("total"), F.col("step").alias("before"),
                         F.col("next").alias("step"), F.when(F.col("before") > 0, F.col("next") / F.col("before")).alias("ratio")))
        seen = Observation(f"influence-{uuid.uuid4().hex[:8]}")
        state = (moved.observe(seen, F.min("ratio").alias("least"), F.max("ratio").alias("greatest"), F.sum("step").alias("moving"),
                               F.max((F.col("before") + F.col("step")) / F.col("total")).alias("largest")).drop("ratio").checkpoint())
        bounds = seen.get
        if damping / (1 - damping) * (bounds["moving"] or 0.0) <= tolerance:
            break
        if bounds["greatest"] is not None and bounds["greatest"] < 1:
            low, high = (bounds[k] / (1 - bounds[k]) for k in ("least", "greatest"))
            if (high - low) / 2 * bounds["largest"] <= tolerance:
                later = (high + low) / 2
                break
    sums = state.select("author", (F.col("total") + later * (F.coalesce("before", F.lit(0.0)) + F.col("step"))).alias("influence"))
    everything = sums.agg(F.sum("influence")).first()[0]
    return sums.select("author", (F.col("influence") / F.lit(everything)).alias("influence"))
