"""Text quality by perplexity under a model of trusted text.

An interpolated, modified Kneser-Ney model over byte trigrams is trained on the
trusted texts of each language. The counts are aggregated by (language, gram)
and frozen into one shard a language, in which each document looks up its own
grams. A document passes when its perplexity stays within what a given share
of the trusted documents of its language reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.byte_models import ByteModels, count_trigrams, fit_models


def _discounts(counts: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discounts of grams counted 0, 1, 2, and 3 or more times."""
    n1, n2, n3, n4 = ((counts == k).sum() for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    raw = [0.0, 1 - 2 * y * n2 / max(n1, 1), 2 - 3 * y * n3 / max(n2, 1), 3 - 4 * y * n4 / max(n3, 1)]
    return np.array([0.0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw[1:], start=1))])


def _interpolated(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted share of each byte in its context, with the freed mass spread as ``lower`` says."""
    taken = _discounts(counts)[np.minimum(counts, 3).astype(np.int64)]
    total = counts.sum(-1, keepdims=True)
    shares = (counts - taken) / np.maximum(total, 1)
    freed = np.where(total > 0, taken.sum(-1, keepdims=True) / np.maximum(total, 1), 1.0)
    return shares + freed * lower


def kneser_ney_bits(counts: np.ndarray, unseen: int) -> np.ndarray:
    """Bits of every byte class after every two-byte context; ``counts[a, b, s]`` are the trigram counts.

    Shorter contexts count in how many longer ones a gram occurs, not how
    often. The last class stands for each of the ``unseen`` bytes.
    """
    after_one = (counts > 0).sum(0).astype(np.float64)
    alone = (after_one > 0).sum(0).astype(np.float64)
    uniform = np.full(counts.shape[-1], 1 / 256)
    return -np.log2(_interpolated(counts, _interpolated(after_one, _interpolated(alone, uniform))))


def learn_trusted(trusted: DataFrame, text: str = "text", lang: str = "lang") -> ByteModels:
    """One model a language from the whole texts of ``trusted``; rows without text or language are left out."""
    known = trusted.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    return fit_models(count_trigrams(known.select(F.col(lang).alias("group_key"), F.col(text).alias("text"))),
                      kneser_ney_bits)


def perplexity(models: ByteModels, docs: DataFrame, text: Column) -> Column:
    """``struct(lang, perplexity)``: the model that fits a text best and the text's perplexity per byte under it.

    Stated languages are not used, as a wrong one would fail a good text. An
    empty or null text, and any text without models, gives nulls.
    """
    if not models.groups:
        return F.struct(F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("perplexity"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @arrow_udf("struct<lang string, perplexity double>")
    def score(texts: pa.Array) -> pa.Array:
        found = shared.value
        bits, size = found.code_lengths(texts)
        best = pa.array(bits.argmin(1), mask=size == 0)
        return pa.StructArray.from_arrays(
            [pa.array(found.groups).take(best), pa.array(np.exp2(bits.min(1) / np.maximum(size, 1)), mask=size == 0)],
            ["lang", "perplexity"])

    return score(text)


def thresholds(scores: DataFrame, share: float = 0.999) -> DataFrame:
    """``(model_lang, threshold)``: what ``share`` of the trusted ``scores`` of a language stay within."""
    return (scores.where(F.col("perplexity").isNotNull()).groupBy("model_lang")
            .agg(F.percentile_approx("perplexity", share, 100_000).alias("threshold")))


def classify(scores: DataFrame, limits: DataFrame) -> DataFrame:
    """``scores`` with ``threshold`` and ``keep``; texts without a score or threshold are not kept.

    ``limits`` has a row for each model, so it is broadcast.
    """
    return (scores.join(F.broadcast(limits), "model_lang", "left")
            .withColumn("keep", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))))
