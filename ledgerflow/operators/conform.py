"""Validating messages against a topic's schema and conforming them to rows.

A message is accepted when its value is UTF-8 JSON text holding one object
whose members fit the schema: each field present with the right JSON type, or
absent where the field has a default. Unknown members are ignored. A rejected
message keeps the reason, and the field, of its first failure in schema
order, so nothing is dropped silently.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import decode_value, field_value, first_problem, is_object
from ..schemas import Field, TOPIC_FIELDS

MALFORMED = "malformed"
NOT_OBJECT = "not_object"
REASONS = (MALFORMED, NOT_OBJECT, "missing_required", "null_field", "wrong_type")


def with_document(messages: DataFrame, value_col="value", name: str | None = None) -> DataFrame:
    """Adds ``doc``: the decoded VARIANT of the value (binary), null when malformed.

    The decode is followed by an observation of how many values were read and
    how many decoded (visible in a stream's progress as ``name``). Besides
    reporting feed quality, the observation keeps the optimizer from copying
    the decode into every later predicate on ``doc``, so each value is parsed
    once however many checks read it.
    """
    name = name or f"decoded-{uuid.uuid4().hex[:8]}"
    decoded = messages.withColumn("doc", decode_value(value_col))
    return decoded.observe(name, F.count(F.lit(1)).alias("values"), F.count("doc").alias("documents"))


def decode_report(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset, malformed) for each message."""
    return (with_document(messages)
            .select("topic", "partition", "offset", F.col("doc").isNull().alias("malformed")))


def _with_outcome(documents: DataFrame, first) -> DataFrame:
    outcome = (F.when(F.col("doc").isNull(), F.struct(F.lit(MALFORMED).alias("reason"),
                                                      F.lit(None).cast("string").alias("field")))
               .when(~is_object("doc"), F.struct(F.lit(NOT_OBJECT).alias("reason"),
                                                 F.lit(None).cast("string").alias("field")))
               .otherwise(first))
    return (documents.withColumn("_outcome", outcome)
            .withColumn("reason", F.col("_outcome.reason"))
            .withColumn("field", F.col("_outcome.field"))
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_outcome"))


def message_outcomes(documents: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Adds ``accepted``, ``reason`` and ``field`` to rows that carry ``doc``."""
    return _with_outcome(documents, first_problem("doc", fields))


def conformed(accepted: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """The schema's fields, in schema order, of accepted rows (defaults filled in)."""
    return accepted.select(*[field_value("doc", f) for f in fields], *keep)


def validate_topics(messages: DataFrame, topic_fields: Mapping[str, Sequence[Field]] = TOPIC_FIELDS) -> DataFrame:
    """(topic, partition, offset, accepted, reason, field) for messages of the archived topics.

    The messages are read once: each row's checks are those of its topic's
    schema, chosen by a CASE on topic, so only one schema's checks run per row.
    """
    by_schema: dict[tuple[Field, ...], list[str]] = {}
    for topic, fields in topic_fields.items():
        by_schema.setdefault(tuple(fields), []).append(topic)
    first = None
    for fields, topics in by_schema.items():
        in_group = F.col("topic").isin(topics)
        check = first_problem("doc", fields)
        first = F.when(in_group, check) if first is None else first.when(in_group, check)
    documents = with_document(messages.filter(F.col("topic").isin(list(topic_fields))))
    return (_with_outcome(documents, first)
            .select("topic", "partition", "offset", "accepted", "reason", "field"))


def quality_counts(outcome_rows: DataFrame) -> DataFrame:
    """Messages per (topic, outcome), outcome being 'accepted' or the rejection reason."""
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    return outcome_rows.groupBy("topic", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))
