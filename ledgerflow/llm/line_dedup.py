"""Removal of multi-line passages that other documents, or earlier lines, already hold.

Every two neighbouring lines of all documents are compared by a digest of their
bytes. Pairs that follow one another both here and in an earlier document are an
earlier passage. Short ones occur by chance, such as blank lines and closing
brackets, and stay; one with enough text goes, along with repeated lines next to
it. So a passage of any length goes from its first to its last line, wherever it
stands and whatever surrounds it. The first of all equal passages always stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _neighbours(column: str, combine) -> Column:
    """``combine`` of each two neighbouring elements of an array column."""
    rest = F.greatest(F.size(column) - 1, F.lit(0))
    return F.zip_with(F.slice(column, 1, rest), F.slice(column, 2, rest), combine)


# The fewest characters, white space at the ends of lines aside, that make an earlier passage more than chance.
LEAST_TEXT = 100


def line_pairs(docs: DataFrame) -> DataFrame:
    """``(pair, place, text)`` of every two neighbouring lines.

    ``pair`` is their SHA-256, ``place`` a struct ``(doc_id, text_key, line)``,
    and ``text`` has the number of characters in both, and whether they are equal.
    """

    def described(a: Column, b: Column) -> Column:
        return F.struct(F.unhex(F.sha2(F.concat(a, F.lit("\n"), b), 256)).alias("pair"),
                        F.struct(F.char_length(F.trim(a)).alias("first"), F.char_length(F.trim(b)).alias("second"),
                                 (a == b).alias("equal")).alias("text"))

    pairs = (docs.where(F.col("text").contains("\n"))
             .select("doc_id", "text_key", F.split("text", "\n", -1).alias("lines"))
             .select("doc_id", "text_key", F.posexplode(_neighbours("lines", described)).alias("at", "found")))
    return pairs.select("found.pair", F.struct("doc_id", "text_key", (F.col("at") + 1).alias("line")).alias("place"), "found.text")


def repeated_lines(docs: DataFrame, least_text: int = LEAST_TEXT) -> DataFrame:
    """``(doc_id, text_key, drop)``: the line ranges of each document that repeat earlier passages of two lines or more.

    Earlier means a smaller id, or a line further up. Ranges without a passage
    of ``least_text`` characters stay. In a run of one equal line a pair overlaps
    the one before it, and only the line that is new goes; such a run needs as
    many characters in all.
    """
    pairs = line_pairs(docs)
    repeated = pairs.groupBy("pair").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = pairs.join(repeated, "pair").where(F.col("place") != F.col("first"))
    line = F.col("place.line")
    overlaps = ((F.col("place.doc_id") == F.col("first.doc_id")) & (F.col("place.text_key") == F.col("first.text_key"))
                & (line == F.col("first.line") + 1))
    # All that follows is about one document at a time, so rows are shuffled once.
    document = ["doc_id", "text_key"]
    again = again.select("place.doc_id", "place.text_key", F.struct("first.doc_id", "first.text_key").alias("earlier"),
                         (line - F.col("first.line")).alias("distance"), "text",
                         F.when(overlaps, F.array(line + 1)).otherwise(F.array(line, line + 1)).alias("lines")).repartition(*document)
    # Pairs of one earlier document at one distance belong to one passage of it.
    passage = Window.partitionBy(*document, "earlier", "distance")
    lines = (again.withColumn("size", F.sum("text.first").over(passage) + F.max("text.second").over(passage))
             .select(*document, F.explode("lines").alias("line"), "size", F.when(F.col("text.equal"), F.col("text.first")).alias("run"))
             .groupBy(*document, "line").agg(F.max("size").alias("size"), F.max("run").alias("run")))
    neighbours = F.col("line") - F.row_number().over(Window.partitionBy(*document).orderBy("line"))
    ranges = (lines.withColumn("neighbours", neighbours).groupBy(*document, "neighbours")
              .agg(F.min("line").alias("first_line"), F.count("*").cast("int").alias("n_lines"), F.max("size").alias("size"), F.sum("run").alias("run"))
              .where((F.col("size") >= least_text) | (F.col("run") >= least_text)))
    return ranges.groupBy(*document).agg(F.array_sort(F.collect_list(F.struct("first_line", "n_lines"))).alias("drop"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every repeated multi-line passage cut out of its text, and a column ``dropped_lines``.

    ``dropped_lines`` lists the ranges ``(first_line, n_lines)`` that went, in
    the text's own numbering from 1; a column of that name is replaced. Rows
    that are equal in id and text are one document. Null texts, texts of one
    line, and rows whose id is null stay as they are. A text whose lines all
    repeat becomes empty.
    """
    others = [c for c in docs.columns if c not in (text, "dropped_lines")]
    keyed = docs.select(F.struct(*others).alias("others"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.xxhash64(text).alias("text_key"))
    drops = repeated_lines(keyed.where(F.col("doc_id").isNotNull()).drop("others"))
    joined = keyed.join(drops, ["doc_id", "text_key"], "left").withColumn(
        "lines", F.when(F.col("drop").isNotNull(), F.split("text", "\n", -1)))
    ends = F.concat(F.array(F.lit(1)), F.transform("drop", lambda d: d["first_line"] + d["n_lines"]))
    begins = F.concat(F.transform("drop", lambda d: d["first_line"]), F.array(F.size("lines") + 1))
    kept = F.flatten(F.transform(F.arrays_zip(ends.alias("end"), begins.alias("begin")),
                                 lambda gap: F.slice("lines", gap["end"], gap["begin"] - gap["end"])))
    left = F.when(F.col("lines").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text"))
    return joined.select(*(left.alias(c) if c == text else F.col("others")[c].alias(c) for c in docs.columns if c != "dropped_lines"),
                         F.col("drop").alias("dropped_lines"))
