"""Spans of personal data in texts.

Strict patterns with checks find addresses, card and phone numbers. Beside
them, generous generators propose overlapping spans of similar forms. Gradient
boosted trees, which learn from the strict findings and from spans that can't be
personal data, judge these by format and context, and a threshold calibrated for
each kind selects which to add.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.spans import calibrated_threshold, matches, trained
from ledgerflow.llm.work import written

KINDS = ["email", "ip", "card", "phone"]

# The possessive forms match what the plain ones do, in linear time and without recursion.
_LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENEROUS = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)*+",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:[.,\x20][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![A-Za-z0-9])[0-9]{4}(?:[\x20._-]?[0-9]){8,15}(?![A-Za-z0-9])",
    "phone": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20()./-]{0,3}[0-9]){7,14}(?![A-Za-z0-9])",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT = {"email": "mail|contact|write|@", "ip": "ip|host|server|address", "card": "card|visa|pay|account",
            "phone": "tel|phone|call|mobile|fax"}
_SPANS = "array<struct<kind:string,start:int,end:int>>"
# None of them tells by which spelling the strict patterns accept a span, or the trees would only repeat these.
FEATURES = ["length", "digits", "letters", "separators", "dots", "groups", "keyword", "joined_before", "joined_after", "digit_near"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    n = F.char_length(_digits(value))
    if kind == "card":
        return n.between(13, 19) & F.call_function("luhn_check", _digits(value))
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _of(kind: str):
    """Names the kind of a span."""
    return lambda s: F.struct(F.lit(kind).alias("kind"), *(s[f].alias(f) for f in ("start", "end", "value", "before", "after")))


def strict_spans(text: Column, kind: str) -> Column:
    """The matches of one kind's pattern that pass its checks."""
    return F.filter(matches(text, STRICT[kind]), lambda s: _valid(kind, s["value"]))


def _plain(kind: Column, value: Column) -> Column:
    """A span as the strict patterns would have it: addresses with '@' and dots, numbers without country code or odd separators."""
    address = F.regexp_replace(F.regexp_replace(value, r"\x20?[(\[]at[)\]]\x20?|\x20?@\x20?", "@"), r"\x20?[(\[]dot[)\]]\x20?", ".")
    return (F.when(kind == "email", address).when(kind == "ip", F.regexp_replace(value, "[,\x20]", "."))
            .when(kind == "card", F.regexp_replace(value, "[._]", "\x20")).otherwise(F.regexp_replace(value, r"^\+(?:[0-9]{1,3}[\x20.-]+)?", "")))


def _impossible(kind: Column, plain: Column, after: Column) -> Column:
    """Whether a span that no strict pattern accepts surely isn't of its kind."""
    n, keyword = F.char_length(_digits(plain)), F.col("keyword")
    date = r"^(?:[0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{4})(?![0-9])"
    bare = plain.rlike("^[1-9][0-9]*$") & ~keyword
    part = F.col("before").rlike(r"[0-9][\x20.,-]?$") | after.rlike(r"^[\x20.,-]?[0-9]")
    return (F.when(kind == "email", ~plain.rlike(r"@.*\.[A-Za-z]{2,}$")).when(kind == "ip", ~(_valid("ip", plain) & keyword))
            .when(kind == "card", ~_valid("card", plain))
            .otherwise(~n.between(9, 15) | bare | part | plain.rlike(date) | ~plain.rlike("[0-9]{2}")))


def _by_stretch(spans: DataFrame, start: str, end: str, width: int = 64) -> DataFrame:
    """A row for each ``stretch`` of ``width`` characters that a span touches; spans that overlap share one."""
    return spans.withColumn("stretch", F.explode(F.sequence(F.floor(F.col(start) / width), F.floor((F.col(end) - 1) / width))))


def candidates(texts: DataFrame) -> DataFrame:
    """One row for each generous span of ``texts(row_key, text, strict)``, with its features.

    ``strict`` maps kinds to strict spans. ``label`` is 1 where one of them
    covers the same place, 0 where the span can't be of its kind or is of
    another one, and null where neither is known.
    """
    spans = texts.select("row_key", F.inline(F.flatten(F.array(*(
        F.transform(matches(F.col("text"), GENEROUS[kind]), _of(kind)) for kind in KINDS)))))
    known = texts.select("row_key", F.inline("strict")).toDF("row_key", "strict_kind", "strict_start", "strict_end")
    overlap = (F.col("strict_start") < F.col("end")) & (F.col("strict_end") > F.col("start"))
    kinds = (_by_stretch(spans.select("row_key", "kind", "start", "end"), "start", "end")
             .join(_by_stretch(known, "strict_start", "strict_end"), ["row_key", "stretch"]).where(overlap)
             .groupBy("row_key", "kind", "start", "end").agg(F.collect_set("strict_kind").alias("kinds")))
    spans = spans.join(kinds, ["row_key", "kind", "start", "end"], "left").withColumn(
        "kinds", F.coalesce("kinds", F.array().cast("array<string>")))
    keyword = F.lit(False)
    for kind, words in _CONTEXT.items():
        keyword = F.when(F.col("kind") == kind, F.lower("before").rlike(words)).otherwise(keyword)
    located = (spans.select("row_key", "kind", "start", "end", _plain(F.col("kind"), F.col("value")).alias("plain"),
                            F.right("before", F.lit(24)).alias("before"), "after", "kinds")
               .withColumn("keyword", keyword))
    plain = F.col("plain")
    label = (F.when(F.array_contains("kinds", F.col("kind")), 1.0)
             .when((F.size("kinds") > 0) | _impossible(F.col("kind"), plain, F.col("after")), 0.0))

    def count(pattern: str) -> Column:
        return F.regexp_count(plain, F.lit(pattern))

    numbers = {
        "length": F.char_length(plain), "digits": count("[0-9]"), "letters": count("[A-Za-z]"),
        "separators": count(r"[\x20()/-]"), "dots": count(r"\."), "groups": count("[0-9]+"),
        "keyword": F.col("keyword"), "joined_before": F.col("before").rlike(r"[^\s+]$"), "joined_after": F.col("after").rlike(r"^[\w@]"),
        "digit_near": F.col("before").rlike(r"[0-9]\D{0,2}$"),
    }
    return located.select("row_key", "kind", "start", "end", label.alias("label"),
                          *[F.coalesce(numbers[f].cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", precision: float = 0.98,
                       max_training_rows: int = 50_000) -> DataFrame:
    """``(doc_id, strict, added)`` for every row of ``docs``: arrays of ``(kind, start, end)``.

    Spans are in the order of ``KINDS``, then of their start; positions count
    code points from 0. ``added`` holds the spans that only the trees accept;
    they overlap no strict span of their kind. Null texts have no spans;
    repeated rows and rows without an id get theirs like any other. The trees
    learn from at most ``max_training_rows`` labelled candidates, half of the
    documents that have some; the other half calibrates the thresholds.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("row_key"),
                      F.col(text).alias("text"))
    strict = F.flatten(F.array(*(F.transform(strict_spans(F.col("text"), kind), _of(kind)) for kind in KINDS)))
    found = own.withColumn("strict", F.transform(strict, lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(_SPANS))
    suspects = F.col("text").rlike(r"@|\(at\)|\[at\]|[0-9]\D{0,3}[0-9]")
    base = written(found.select("doc_id", "row_key", "strict", F.when(suspects, F.col("text")).alias("text")), "personal-data")
    proposed = written(candidates(base.where(F.col("text").isNotNull()).dropDuplicates(["row_key"])), "personal-candidates")
    learning, labelled = F.col("row_key") % 2 == 0, F.col("label").isNotNull()
    score = trained(GBTClassifier(maxIter=12, maxDepth=4, seed=3), proposed.where(learning & labelled), FEATURES, max_training_rows)
    scored = score(proposed)
    limit = calibrated_threshold(scored.where(~learning & labelled), precision)
    added = (scored.where(~labelled & (F.col("probability") >= limit)).groupBy("row_key")
             .agg(F.collect_set(F.struct("kind", "start", "end")).cast(_SPANS).alias("added")))
    return (base.drop("text").join(added, "row_key", "left")
            .select("doc_id", "strict", F.coalesce("added", F.array().cast(_SPANS)).alias("added")))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def in_order(spans: Column) -> Column:
    """Spans by kind as in ``KINDS``, then by start, as the text ``kind:start:end,...``."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(kinds, s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
