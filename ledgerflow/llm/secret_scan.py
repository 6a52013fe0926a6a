"""Secrets in texts: long random strings, with false positives removed by a random forest.

A generous pattern proposes strings. The forest judges them by length, changes
between kinds of characters, how much of them dictionary words cover, whether
they are part of a path, and the words next to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.spans import matches, trained
from ledgerflow.llm.work import written

CREDENTIAL = r"(?i:token|secret|passw(?:or)?d|api.?key|access.?key|private.?key|credential|bearer|auth)"
# Forms that issuers give their tokens, so that these can be told without any context.
KNOWN = (r"^(?:gh[pousr]_[A-Za-z0-9]{30,}|github_pat_\w{30,}|glpat-[\w-]{20,}|(?:AKIA|ASIA)[A-Z0-9]{16}$|AIza[\w-]{35}$"
         r"|[sr]k_(?:live|test)_[A-Za-z0-9]{16,}|xox[abprs]-[A-Za-z0-9-]{16,}|npm_[A-Za-z0-9]{36}|eyJ[\w-]{10,}\.eyJ[\w-]+)")
_WORD = "A-Za-z0-9+/_~@-"
# After the name of a credential and '=' or ':', or after 'Bearer', any value of six characters counts.
_VALUE = r"\s\"'`,;&<>(){}\[\]"
_NAMED = (rf"(?:(?<=[=:>]\x20{{0,2}}[\"']?)(?<={CREDENTIAL}[A-Za-z0-9_-]{{0,16}}[\"']?\x20{{0,2}}[=:]>?\x20{{0,2}}[\"']?)"
          rf"|(?<=(?i:bearer)\x20))(?![=:])(?>[^{_VALUE}]{{5,}}[^{_VALUE}.:!?])(?![(\[{{])")
# Elsewhere a value is long and has a digit. A name that '=' follows is none, but '=' may fill up its end.
_LONG = (rf"(?<![.{_WORD}])(?=[A-Za-z+/_.~@-]{{0,200}}+[0-9])(?=[.{_WORD}]{{16}})[{_WORD}]*+(?:\.++[{_WORD}]++)*+"
         rf"(?:={{1,2}}+(?![.={_WORD}]))?+(?!=)")
CANDIDATE = f"{_NAMED}|{_LONG}"
# Words that names, addresses and placeholders are made of, but random strings are not.
DICTIONARY = ("account", "admin", "archive", "asset", "build", "client", "config", "content", "data", "default", "demo",
              "document", "download", "dummy", "example", "file", "home", "html", "http", "image", "index", "local", "mail",
              "media", "member", "name", "package", "page", "password", "path", "photo", "place", "public", "report",
              "sample", "server", "service", "source", "static", "temp", "test", "update", "upload", "user", "version", "your",
              "change", "false", "none", "null", "param", "require", "secret", "self", "string", "token", "true", "value")
FEATURES = ["length", "transitions", "covered", "digit_share", "upper_share", "distinct_share", "in_path", "named", "assigned",
            "address"]


def findings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
             dictionary: Sequence[str] = DICTIONARY) -> DataFrame:
    """``(doc_id, start, end, value)`` and the features of every string that might be a secret.

    Positions count code points from 0. Null texts have none; repeated rows
    and rows without an id are searched like any other.
    """
    near = docs.select(F.col(doc_id).alias("doc_id"), F.inline(matches(F.col(text), CANDIDATE)))
    value, length = F.col("value"), F.char_length("value")

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    changes = r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
    uncovered = F.char_length(F.regexp_replace(F.lower(value), "|".join(dictionary), ""))
    numbers = {
        "length": length, "transitions": count(changes) / length, "covered": 1 - uncovered / length,
        "digit_share": count("[0-9]") / length, "upper_share": count("[A-Z]") / length,
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(40)),
        "in_path": value.rlike(r"/.*/|\.[a-z]{2,4}$"),
        "named": F.col("before").rlike(rf"{CREDENTIAL}[^&;,\n]*$") | value.rlike(KNOWN),
        "assigned": F.col("before").rlike("(?:[=:]>?\\s*|(?i:bearer)\\s)[\"']?$") | value.rlike(KNOWN),
        "address": value.contains("@"),
    }
    return near.select("doc_id", "start", "end", "value",
                       *[F.coalesce(numbers[f].cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def likely_labels(found: DataFrame) -> DataFrame:
    """``found`` with a ``label`` for training where nobody has checked findings by hand.

    A string counts as a secret when it has a token's known form, or follows
    the name of a credential or 'Bearer' and is neither made of dictionary
    words nor of few characters. One that follows such a name and is a plain
    word may be a password or prose, and has no label.
    """
    given = (F.col("named") == 1) & (F.col("assigned") == 1)
    own = F.col("covered") < 0.3
    random = (F.col("distinct_share") > 0.2) & (F.col("transitions") > 0.1)
    return found.withColumn("label", F.when(given & own & ~random, None).otherwise(given & own).cast("double"))


def secrets(found: DataFrame, labelled: DataFrame, least: float = 0.5, max_training_rows: int = 50_000) -> DataFrame:
    """The rows of ``found`` that a forest trained on ``labelled`` findings takes for secrets, with ``probability``.

    At most ``max_training_rows`` labelled rows are used. With labels of one
    kind only there is nothing to tell apart, and all findings are returned.
    """
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=3)
    scored = trained(forest, labelled, FEATURES, max_training_rows)(found)
    return scored.where(F.coalesce(F.col("probability") >= least, F.lit(True)))


def scan(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end, value, probability)`` of every secret in ``docs``, learned from ``likely_labels``."""
    found = written(findings(docs), "secret-findings")
    return secrets(found, likely_labels(found).where(F.col("label").isNotNull())).select("doc_id", "start", "end", "value", "probability")
