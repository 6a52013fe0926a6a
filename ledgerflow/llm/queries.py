"""Queries over the document tables: one function per job, taking (spark, folder) and returning a DataFrame."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (decontaminate, language_id, line_dedup, mixing, neighbours, passage_dedup, personal_data, quality,
                            secret_scan, simhash, suffix_dedup, vector_codes, word_models)
from ledgerflow.llm.work import shuffles_removed, written
from ledgerflow.sources.tables import read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    The remaining quarter, chosen by a checksum of the id, is marked
    ``held_out`` and measures the accuracy.
    """
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    models = language_id.learn_languages(docs.where(~F.col("held_out")))
    return (language_id.identify_languages(docs, models)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document's words under text labelled as good, and whether it passes its language's threshold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", F.xxhash64("doc_id", "text").alias("text_key"))
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    with shuffles_removed(spark):
        # Labels grow with the documents, so texts are merged with them at every size.
        trusted = written(docs.join(good.hint("merge"), "doc_id", "left_semi").where("lang IS NOT NULL AND text IS NOT NULL"),
                          "trusted", compression="zstd")
        language = quality.perplexity(quality.learn_trusted(trusted), docs, F.col("text"))["lang"]
        found = word_models.word_perplexity(docs.where("text != ''").select("text_key", language.alias("lang"), "text"),
                                            *word_models.fit_word_models(trusted))
        scores = written(docs.select("doc_id", "text_key").join(found, "text_key", "left")
                         .select("doc_id", F.col("lang").alias("model_lang"), "perplexity"), "perplexity")
    return quality.classify(scores, quality.thresholds(scores.join(good, "doc_id", "left_semi")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the first document of its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the multi-line chunks that occur earlier, and the lines that went."""
    found = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.coalesce(F.aggregate("dropped_lines", F.lit(0), lambda n, d: n + d["n_lines"]),
                                             F.lit(0)).alias("n_dropped"), "dropped_lines", "text")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of drawing each document into a balanced half of all tokens, and whether it is drawn."""
    return mixing.with_probabilities(read_table(spark, folder, "documents")).drop("text", "n_chars")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passages of benchmark items, and how similar these are."""
    docs = read_table(spark, folder, "documents")
    found = decontaminate.benchmark_passages(docs, read_table(spark, folder, "benchmark"), F.col("text"))
    return docs.select("doc_id", F.inline(found))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = neighbours.usable_vectors(read_table(spark, folder, "embeddings"))
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold secrets such as access tokens; the secret itself is given as a digest."""
    found = secret_scan.scan(read_table(spark, folder, "documents"))
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "probability")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    counts = [personal_data.count_of(F.col("strict"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.in_order(F.col("strict")), 256).alias("base_sha256"),
                        personal_data.in_order(F.concat("strict", "added")).alias("spans"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier, as counts and a digest."""
    found = suffix_dedup.without_repeated_strings(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier, as counts and a digest."""
    found = passage_dedup.without_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four one-byte codes, how far these are off, and how far those of its label are in all."""
    coded, codebooks = vector_codes.compress(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = written(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    entries = ",".join(str(x) for part in (range(0, codebooks.shape[1], codebooks.shape[1] // 4) if codebooks.size else ())
                       for x in codebooks[:, part:part + codebooks.shape[1] // 4].ravel())
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return (coded.join(labels, coded["label"].eqNullSafe(F.col("of_label")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(sha256(entries.encode()).hexdigest()).alias("codebooks_sha256")))
