"""Strict JSON decoding and per-field schema checks on VARIANT values.

``try_parse_json`` already rejects NaN, Infinity, single quotes, comments and
repeated names, but it stops after the first JSON value and ignores whatever
follows. A message must be exactly one JSON text, so the text is parsed twice
more inside two different wrappers, ``[text]`` and ``{"k":text}``: trailing
content after the value can close at most one of them, so both succeed with a
single element only when nothing follows the value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import Field


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_as_text(value) -> Column:
    """UTF-8 bytes read as a string; invalid sequences read as U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_utf8(value) -> Column:
    """True when binary ``value`` is valid UTF-8."""
    return F.is_valid_utf8(_col(value).cast("string"))


def parse_document(text) -> Column:
    """VARIANT of a string holding exactly one JSON text; SQL null when malformed.

    JSON ``null`` and non-object values parse; use ``is_object`` to test the top level.
    """
    t = _col(text)
    as_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}")))
    first = F.try_variant_get(as_array, "$[0]", "variant")
    second = F.try_variant_get(as_array, "$[1]", "variant")
    whole = first.isNotNull() & second.isNull() & as_member.isNotNull()
    return F.when(whole, first)


def decode_value(value) -> Column:
    """VARIANT of a binary message value, or null when it is not UTF-8 JSON text.

    Other bytes become a null text instead of a branch without a parse: Spark
    repeats expressions inside a branch, and so would parse the text four times.
    """
    v = _col(value)
    return parse_document(F.when(is_utf8(v), v.cast("string")))


def json_type(doc) -> Column:
    """Type name of a VARIANT value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN or VOID."""
    return F.schema_of_variant(_col(doc))


def is_object(doc) -> Column:
    """True when a VARIANT holds a JSON object.

    A try-cast to a one-field struct succeeds only for objects and reads one
    member at most, where naming the full type would walk the whole document.
    """
    return F.try_variant_get(_col(doc), "$", "struct<k:variant>").isNotNull()


def field_of(doc, name: str) -> Column:
    """VARIANT of a top-level member (SQL null when absent)."""
    return F.try_variant_get(_col(doc), f"$['{name}']", "variant")


def string_member(doc, name: str) -> Column:
    """A member's value when it is a JSON string, else null (numbers are not turned into text)."""
    member = field_of(doc, name)
    return F.when(json_type(member) == F.lit("STRING"), F.try_variant_get(member, "$", "string"))


def member_as_seconds(doc, name: str, numeric_string: bool = False) -> Column:
    """A member read as a double, or null when absent or not a JSON number.

    With ``numeric_string`` a JSON string holding a decimal number is accepted
    too, as event times in milliseconds are often sent as text.
    """
    member = field_of(doc, name)
    kind = json_type(member)
    numeric = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    as_number = F.when(numeric, F.try_variant_get(member, "$", "double"))
    if numeric_string:
        text = F.when(kind == "STRING", F.try_variant_get(member, "$", "string"))
        as_text = F.when(text.rlike(r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"), F.trim(text).cast("double"))
        as_number = F.coalesce(as_number, as_text)
    return as_number


_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1
_SQL_DEFAULTS = {"string": "''", "int": "0", "bigint": "0L", "double": "0.0D"}


def _member_sql(doc: str, name: str) -> str:
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        path = f"$.{name}"
    else:
        path = "$[\\'" + name.replace("\\", "\\\\").replace("'", "\\'") + "\\']"
    return f"try_variant_get({doc}, '{path}')"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _members_sql(doc: str, types: dict[str, str]) -> str:
    """SQL expression: a struct of the named members of ``doc``, all read in one pass; NULL where absent or of another type."""
    row = ", ".join(f"{_quoted(name)}: {ddl}" for name, ddl in types.items())
    return f"try_variant_get({doc}, '$', 'struct<" + row.replace("\\", "\\\\").replace("'", "\\'") + ">')"


def field_problem_sql(doc: str, field: Field) -> str:
    """SQL expression: why column ``doc``'s member fails a schema field, or NULL when it conforms."""
    return _member_problem_sql(_member_sql(doc, field.name), field)


def _member_problem_sql(m: str, field: Field) -> str:
    """SQL expression: why member ``m`` fails a schema field, or NULL when it conforms.

    Reasons: missing_required (absent without default), null_field (explicit
    null) and wrong_type. Double fields take any JSON number; integer fields
    take integral literals in range; arrays take strings with no null element.
    """
    kind = f"schema_of_variant({m})"
    if field.ddl == "string":
        ok = f"{kind} = 'STRING'"
    elif field.ddl == "bigint":
        ok = f"{kind} = 'BIGINT'"
    elif field.ddl == "int":
        ok = (f"{kind} = 'BIGINT' AND try_variant_get({m}, '$', 'bigint') "
              f"BETWEEN {_INT_MIN} AND {_INT_MAX}")
    elif field.ddl == "double":
        ok = f"(startswith({kind}, 'DECIMAL') OR {kind} IN ('BIGINT', 'DOUBLE'))"
    elif field.ddl == "array<string>":
        ok = (f"({kind} IN ('ARRAY<STRING>', 'ARRAY<VOID>') "
              f"AND NOT exists(try_variant_get({m}, '$', 'array<string>'), e -> e IS NULL))")
    else:
        raise ValueError(f"unsupported field type {field.ddl}")
    missing = "NULL" if field.has_default else "'missing_required'"
    return (f"CASE WHEN {m} IS NULL THEN {missing} WHEN is_variant_null({m}) THEN 'null_field' "
            f"WHEN NOT ({ok}) THEN 'wrong_type' END")


def field_problem(doc: str, field: Field) -> Column:
    """Column form of ``field_problem_sql`` for a document column named ``doc``."""
    return F.expr(field_problem_sql(doc, field))


def first_problem(doc: str, fields) -> Column:
    """struct<reason, field> of the first field, in schema order, that fails; null when all conform.

    The members are read in one pass, and the checks end at the first failure.
    A lambda gives the members a name, as Spark would otherwise read them again for each check.
    """
    if not fields:
        return F.lit(None).cast("struct<reason:string,field:string>")
    members = _members_sql(doc, {f.name: "variant" for f in fields})
    checks = ", ".join(f"transform(array({_member_problem_sql('m.' + _quoted(f.name), f)}), "
                       f"r -> if(r IS NULL, NULL, named_struct('reason', r, 'field', '{f.name}')))[0]" for f in fields)
    return F.expr(f"transform(array({members}), m -> coalesce({checks}))[0]")


def field_value(doc: str, field: Field) -> Column:
    """The member converted to the field's type, or the default when absent."""
    value = f"try_variant_get({_member_sql(doc, field.name)}, '$', '{field.ddl}')"
    if field.has_default:
        value = f"coalesce({value}, {_SQL_DEFAULTS[field.ddl]})"
    return F.expr(f"CAST({value} AS {field.ddl})").alias(field.name)


def field_values(doc: str, fields) -> Column:
    """Struct of all fields' members, read in one pass and converted to their types; null where absent."""
    return F.expr(_members_sql(doc, {f.name: f.ddl for f in fields}))


def with_default(members: str, field: Field) -> Column:
    """One field of the struct column ``members`` that ``field_values`` made, or the default when absent."""
    value = f"{members}.{_quoted(field.name)}"
    return F.expr(f"coalesce({value}, {_SQL_DEFAULTS[field.ddl]})" if field.has_default else value).alias(field.name)


def decode_value_strict(value) -> Column:
    """VARIANT of a binary message value; raises an error on a value that is not UTF-8 JSON text."""
    v = _col(value)
    doc = decode_value(v)
    return F.when(doc.isNull(), F.raise_error(F.lit("undecodable message value"))).otherwise(doc)
