"""Sessions of comment authors: runs of comments without a long pause, kept right for any order of arrival.

The stream's state knows each comment's least time, so repeated rows count once.
Comments and sessions are kept as daily snapshots. A day's sessions start from
those still open at the end of the day before, and hold what they have gathered
by the end of their own day. So a micro-batch works on the days that it touches,
and goes on to the next day only while late comments change an open session.

Comments of one author that fall in the same stretch of ``pause`` seconds are
always in the same session. They are added up first, so that an author with a
large share of all comments has only a few dozen rows a day and topic to sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import SECONDS_PER_DAY
from ..operators.social import NO_AUTHOR
from ..sources.tables import numbers
from .days import changes, read_days, write_days

_COMMENTS = "author string, id string, time double, topics array<string>"
_SESSIONS = "author string, started double, ended double, comments bigint, topics array<string>"
KEY = ["author", "started"]


def _day(seconds: str):
    return F.floor(F.col(seconds) / SECONDS_PER_DAY).cast("int")


def distinct_comments(comments: DataFrame) -> DataFrame:
    """Each author's comments once, with their least ``time``, their topics and all days on which one of their rows falls."""
    return (comments.filter(~F.col("author").isin(*NO_AUTHOR) & (F.col("timestamp") != 0))
            .groupBy("author", "id").agg(F.min("timestamp").alias("time"), F.collect_set("topic").alias("topics"),
                                         F.collect_set(_day("timestamp")).alias("days")))


def day_sessions(comments: DataFrame, opened: DataFrame, pause: int) -> DataFrame:
    """Sessions of successive days, as they stand at the end of each day that has a comment of theirs.

    ``comments`` are distinct, with their ``day``, and ``opened`` are the sessions that the day before left open.
    """
    stretch = F.floor(F.floor("time") / pause)
    pieces = (comments.groupBy("author", "day", stretch.alias("stretch"), "topics")
              .agg(F.min("time").alias("started"), F.max("time").alias("ended"), F.count(F.lit(1)).alias("comments"))
              .drop("stretch").withColumn("is_open", F.lit(False))
              .unionByName(opened.withColumn("is_open", F.lit(True))))
    by_author = Window.partitionBy("author").orderBy("started")
    last_ended = F.max("ended").over(by_author.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("started") - last_ended > pause, F.lit(True))
    numbered = (pieces.withColumn("starts", starts.cast("int"))
                .withColumn("session", F.sum("starts").over(by_author)))
    in_session = Window.partitionBy("author", "session").orderBy("started")
    so_far = in_session.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (numbered.select("author", "day", "is_open", F.min("started").over(so_far).alias("started"), F.max("ended").over(so_far).alias("ended"),
                            F.sum("comments").over(so_far).alias("comments"), F.collect_set("topics").over(so_far).alias("topics"),
                            F.lead("day").over(in_session).alias("next_day"))
            .filter(~F.col("is_open") & ~F.col("day").eqNullSafe(F.col("next_day")))
            .select("author", "day", "started", "ended", "comments", F.array_sort(F.array_distinct(F.flatten("topics"))).alias("topics")))


def _left_open(spark: SparkSession, work: str, day: int, pause: int, before: int | None = None) -> DataFrame:
    """The sessions that a comment on the day after ``day`` can still extend, one an author at most."""
    return (read_days(spark, f"{work}/sessions", _SESSIONS, [day], before)
            .filter(F.col("ended") >= (day + 1) * SECONDS_PER_DAY - pause))


def _visible(sessions: DataFrame) -> DataFrame:
    """Each session as of its last day, where it has gathered the most."""
    return (sessions.dropna(subset=["author"]).groupBy(*KEY)
            .agg(F.max("ended").alias("ended"), F.max("comments").alias("comments"), F.max(F.size("topics")).cast("bigint").alias("topics")))


def session_batch(spark: SparkSession, changed: DataFrame, batch_id: int, work: str, pause: int = 1800) -> None:
    """Apply new and corrected ``distinct_comments``, and publish under ``changes/batch=<id>`` which sessions they change.

    ``spark`` is the session that started the stream. Plans can adapt to their data there, but not in the stream's own session.
    """
    changed = changed.persist()
    try:
        days = sorted(r.day for r in changed.select(F.explode("days").alias("day")).distinct().collect())
        # A day that loses all its comments needs an empty snapshot, so one row without an author stays in each.
        marks = spark.createDataFrame([(day,) for day in days], "day int")
        known = read_days(spark, f"{work}/comments", _COMMENTS, days, before=batch_id).dropna(subset=["author"])
        comments = (known.join(changed, ["author", "id"], "left_anti")
                    .unionByName(changed.select("author", "id", "time", "topics", _day("time").alias("day")))
                    .unionByName(marks, allowMissingColumns=True))
        write_days(comments, f"{work}/comments", batch_id, split=True)
    finally:
        changed.unpersist()
    existing = set(numbers(spark, f"{work}/comments", "day"))
    seen = set()
    while days:
        run = [days.pop(0)]
        while days and days[0] == run[-1] + 1:
            run.append(days.pop(0))
        comments = read_days(spark, f"{work}/comments", _COMMENTS, run).dropna(subset=["author"])
        marks = spark.createDataFrame([(day,) for day in run], "day int")
        sessions = day_sessions(comments, _left_open(spark, work, run[0] - 1, pause), pause)
        write_days(sessions.unionByName(marks, allowMissingColumns=True), f"{work}/sessions", batch_id, split=True)
        seen.update([run[0] - 1, *run])
        if run[-1] + 1 in existing:
            now, old = (_left_open(spark, work, run[-1], pause, before) for before in (None, batch_id))
            if not now.exceptAll(old).unionAll(old.exceptAll(now)).isEmpty():
                days.insert(0, run[-1] + 1)
    now, old = (_visible(read_days(spark, f"{work}/sessions", _SESSIONS, seen, before)) for before in (None, batch_id))
    changes(now, old, KEY).write.mode("overwrite").parquet(f"{work}/changes/batch={batch_id}")


def session_writer(comments: DataFrame, work: str, checkpoint: str, pause: int = 1800):
    """A stream writer that keeps the sessions of a comment stream under ``work`` up to date."""
    return (distinct_comments(comments).writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: session_batch(comments.sparkSession, batch, batch_id, work, pause))
            .option("checkpointLocation", checkpoint))


def comment_sessions(spark: SparkSession, work: str) -> DataFrame:
    """``(author, started, ended, comments, topics)`` of all sessions as they stand now."""
    return _visible(read_days(spark, f"{work}/sessions", _SESSIONS))
