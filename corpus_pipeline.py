"""Turns raw documents into a training corpus, one stage after the other.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the other
tables, and returns what it keeps of ``docs``. Each result is written and read
back before the next stage begins, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontaminate, language_id, line_dedup, mixing, simhash
from ledgerflow.llm.work import written
from ledgerflow.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the documents themselves state; text without letters goes."""
    return language_id.in_known_language(docs, language_id.learn_languages(docs), min_score=0.4)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the multi-line chunks that occur earlier; those of which nothing is left go."""
    found = line_dedup.drop_repeated_lines(docs)
    changed = F.col("dropped_lines").isNotNull()
    return (found.where(~changed | (F.col("text") != ""))
            .withColumn("n_chars", F.when(changed, F.char_length("text").cast(docs.schema["n_chars"].dataType))
                        .otherwise(F.col("n_chars")))
            .select(docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near copies."""
    return simhash.first_of_each_group(docs, shingle_words=3, max_distance=2).select(docs.columns)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontaminate.without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def balanced_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Half of the tokens, drawn so that small sources, languages and topics weigh more than before."""
    return mixing.with_probabilities(docs).where("sampled").drop("sampled")


STAGES = [
    ("language ID", known_languages),
    ("line dedup", new_lines),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", unseen_benchmarks),
    ("mixing", balanced_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus that all stages make of table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
