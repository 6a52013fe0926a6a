"""The project's word tokenizer.

A text is lower-cased (Unicode full case mapping), then every maximal run of
ASCII letters, digits and underscore is a token. One empty token is put first
when the text is empty, or when it starts with another character and has at
least one run; this is how a regex split on non-word characters behaves on the
JVM, and it is what the running word count has always counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of ASCII word characters.
WORD_RUN = "[A-Za-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text) -> Column:
    """array<string> of the tokens of a text, in text order; null for null text."""
    low = F.lower(_col(text))
    runs = F.regexp_extract_all(low, F.lit(WORD_RUN), 0)
    leading_empty = (low == F.lit("")) | (~low.rlike("^[A-Za-z0-9_]") & (F.size(runs) > 0))
    return F.when(leading_empty, F.concat(F.array(F.lit("")), runs)).otherwise(runs)


def ascii_word_runs(text) -> Column:
    """array<string> of the maximal ASCII word runs of a text, each lower-cased."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(WORD_RUN), 0), lambda r: F.lower(r))
