"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to two bytes deep. A byte is coded
in the longest context that has seen it; each context passed on the way down
costs an escape, and the bytes it has seen are excluded below it (PPM method
C). With the statistics frozen, the code length of a text is exact, and the
language with the shortest one wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.byte_models import ByteModels, count_trigrams, fit_models, has_letter

UNKNOWN = "und"


def _level(counts: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each counted byte when ``mass`` reaches this context, and the mass that escapes it."""
    total = counts.sum(-1, keepdims=True)
    distinct = (counts > 0).sum(-1, keepdims=True)
    all_in = np.maximum(total + distinct, 1)
    return mass * counts / all_in, mass * np.where(total > 0, distinct / all_in, 1.0)


def ppm_bits(counts: np.ndarray, unseen: int) -> np.ndarray:
    """Code length in bits of every byte class after every two-byte context.

    ``counts[a, b, s]`` says how often ``s`` followed ``a, b``. The last class
    stands for each of the ``unseen`` bytes that no language has seen.
    """
    pairs, singles = counts.sum(0), counts.sum((0, 1))
    here, mass = _level(counts, np.ones(counts.shape[:2] + (1,)))
    probability = here
    here, mass = _level(pairs[None] * (counts == 0), mass)
    probability = probability + here
    here, mass = _level(singles[None] * (pairs == 0), mass)
    probability = probability + here
    never = unseen + int((singles[:-1] == 0).sum())
    probability = np.where(singles > 0, probability, mass / max(never, 1))
    return -np.log2(probability)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> ByteModels:
    """Context trees of every language in ``lang``, from the whole texts of all rows that state one."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    return fit_models(count_trigrams(known.select(F.col(lang).alias("group_key"), F.col(text).alias("text"))), ppm_bits)


def language_of(models: ByteModels, docs: DataFrame, text: Column) -> Column:
    """``struct(lang, score)`` for a text: the language that codes it shortest, and its posterior probability.

    A text that is null or has no letter, and any text when no language was
    learned, gives ``und`` with score 0. Equal code lengths go to the language
    first in alphabetical order.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not models.groups:
        return unknown
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @arrow_udf("struct<lang string, score double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = shared.value
        bits, _ = found.code_lengths(texts)
        best = bits.argmin(1)
        score = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
        return pa.StructArray.from_arrays([pa.array(found.groups).take(pa.array(best)), pa.array(score)],
                                          ["lang", "score"])

    return F.when(has_letter(text), identify(text)).otherwise(unknown)


def identify_languages(docs: DataFrame, models: ByteModels, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced.

    Rows are kept as they are, also repeated ones and those with nulls.
    """
    found = docs.withColumn("lang_pred", language_of(models, docs, F.col(text)))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))


def in_known_language(docs: DataFrame, models: ByteModels, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language with a probability of ``min_score`` or more."""
    return docs.where(language_of(models, docs, F.col(text))["score"] >= min_score)
