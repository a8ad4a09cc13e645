"""Finding and redacting personal data.

Four kinds have exact forms: e-mail and IP addresses, card and phone numbers.
Beyond these, broad generators propose spans that look like contact data or
long numbers.  Boosted trees judge these by their format and surroundings, and a
threshold calibrated on other documents selects what is redacted as well.  The
trees learn from confirmed numbers and addresses, written in ways that the exact
forms do not know, and from look-alikes that are no personal data.  Everything
runs in Spark's own functions; the trees become one column expression.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.expressions import given
from stockroom.session import checkpoint_root
from stockroom.sources.tables import read_table

#: Runs are entered at their start or where the last match ended, and never
#: given back, so that long runs take linear time and find the same spans.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+"}
KINDS = tuple(FORMS)
#: The kind of spans that the trees add.
LIKELY = "likely"
#: Each generator with a character that all its proposals have; those of different ones may overlap.
PROPOSALS = {
    r"(?:(?<![^\s@<>|])|\G)[^\s@<>|]++@[^\s@<>|]{3,255}": "@",
    r"[(0-9][0-9().\x20/-]{5,30}[0-9]": "[0-9]",
}
#: Dates, years and amounts, which the trees must tell from phone numbers.
NO_PHONES = ("2024-01-31", "31.12.2024", "1998-2004", "1 250 000", "1250000.00", "10/11/2012 13")
CUES = r"(?i)(?:mail|phone|tel|call|fax|mobile|contact|card|visa|account|address|host|ip)\W*$"
CONTEXT = 16
PRECISION = 0.95
FEATURES = tuple(f"f{i}" for i in range(10))
SPAN = "struct<kind: string, start: int, end: int>"


def _matches(text: Column, pattern: str, sign: str) -> Column:
    """All matches from left to right with their code point offsets: (found, start).

    ``sign`` matches one character that every match has; texts without it are
    passed over.  Offsets come from the lengths of the text between the matches.
    """
    none = F.array().cast("array<struct<found: string, start: int>>")

    def add(state: Column, one: Column) -> Column:
        start = state["at"] + F.length(one["gap"])
        hit = F.struct(one["found"].alias("found"), start.alias("start"))
        return F.struct(
            (start + F.length(one["found"])).alias("at"), F.concat(state["all"], F.array(hit)).alias("all")
        )

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("found")))
        start = F.struct(F.lit(0).alias("at"), none.alias("all"))
        return F.when(F.size(found) == 0, none).otherwise(F.aggregate(steps, start, add, lambda state: state["all"]))

    return F.when(text.rlike(sign), given(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)).otherwise(none)


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])?(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _exact_spans(text: Column) -> Column:
    """Spans of the four exact forms, by kind as listed and then by start."""

    def of_kind(kind: str) -> Column:
        valid = F.filter(_matches(text, FORMS[kind], SIGNS[kind]), lambda hit: _valid(kind, hit["found"]))
        return F.transform(valid, lambda hit: _span(kind, hit))

    return F.concat(*(of_kind(kind) for kind in KINDS))


def _span(kind: str, hit: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), hit["start"].alias("start"), (hit["start"] + F.length(hit["found"])).alias("end")
    )


def _proposed(text: Column) -> Column:
    """What any of the generators proposes."""
    return F.concat(*(_matches(text, pattern, sign) for pattern, sign in PROPOSALS.items()))


def _around(text: Column, start: Column, end: Column) -> tuple[Column, Column]:
    """The text shortly before a span, and the character after it."""
    before = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
    return before, F.substring(text, end + 1, F.lit(1))


def _features(found: Column, before: Column, after: Column) -> list[Column]:
    """Format and surroundings of a proposed span."""
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    return [
        F.length(found).cast("double"),
        digits.cast("double"),
        F.length(F.regexp_replace(found, "[^.]", "")).cast("double"),
        F.length(F.regexp_replace(found, r"[^\x20/-]", "")).cast("double"),
        F.length(F.regexp_replace(found, "[^()]", "")).cast("double"),
        found.contains("@").cast("double"),
        found.rlike(r"@[\p{L}\p{N}-]+\.[\p{L}\p{N}.-]*\p{L}{2}").cast("double"),
        before.rlike(CUES).cast("double"),
        before.rlike(r"[\p{L}\p{N}]$").cast("double"),
        after.rlike(r"^[\p{L}\p{N}]").cast("double"),
    ]


def _touches(hit: Column, spans: Column) -> Column:
    end = hit["start"] + F.length(hit["found"])
    return F.exists(spans, lambda span: (span["start"] < end) & (span["end"] > hit["start"]))


def _examples(text: Column, spans: Column) -> Column:
    """Known cases for the trees: (found, before, after, label), where label 1 is personal data.

    Confirmed phone numbers count without their plus sign and country code, and
    addresses with an accented letter in the domain.  Look-alikes are dates and
    amounts in the place of a number, names at a host without a domain, and
    proposed numbers that are too long for a phone or part of a longer word.
    """

    def example(start: Column, end: Column, found: Column, label: int) -> Column:
        before, after = _around(text, start, end)
        return F.struct(
            found.alias("found"), before.alias("before"), after.alias("after"), F.lit(float(label)).alias("label")
        )

    def rewritten(span: Column) -> Column:
        start, end = span["start"], span["end"]
        found = F.substring(text, start + 1, end - start)
        bare = F.regexp_replace(found, r"^\+", "")
        national = F.regexp_replace(bare, r"^[0-9]{1,3}(?:[\x20.-]+(?=[(0-9])|(?=\())", "")
        phones = [(bare, 1), (national, 1), *((F.lit(other), 0) for other in NO_PHONES)]
        emails = [(F.regexp_replace(found, "@", "@é"), 1), (F.regexp_replace(found, r"(@[^.]*).*", "$1"), 0)]
        return F.when(
            span["kind"] == "phone", F.array(*(example(start, end, *case) for case in phones))
        ).otherwise(F.array(*(example(start, end, *case) for case in emails)))

    def no_phone(hit: Column) -> Column:
        before, after = _around(text, hit["start"], hit["start"] + F.length(hit["found"]))
        joined = before.rlike(r"[\p{L}\p{N}]$") | after.rlike(r"^[\p{L}\p{N}]")
        too_long = F.length(F.regexp_replace(hit["found"], "[^0-9]", "")) >= 13
        return ~hit["found"].contains("@") & ~_touches(hit, spans) & (joined | too_long)

    confirmed = F.filter(spans, lambda span: span["kind"].isin("phone", "email"))
    return F.concat(
        F.flatten(F.transform(confirmed, rewritten)),
        F.transform(
            F.filter(_proposed(text), no_phone),
            lambda hit: example(hit["start"], hit["start"] + F.length(hit["found"]), hit["found"], 0),
        ),
    )


def _known_cases(docs: DataFrame, text_col: str) -> DataFrame:
    """Features of the known cases in all documents, with how many cases (``n``) share them.

    Few cases differ in their features, so however many documents there are,
    the trees can learn from every one.
    """
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    features = _features(F.col("found"), F.col("before"), F.col("after"))
    return (
        texts.select("text", _exact_spans(F.col("text")).alias("spans"))
        .select("text", F.inline(_examples(F.col("text"), F.col("spans"))))
        .groupBy(
            "label",
            (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("calibrates"),
            *(f.alias(n) for f, n in zip(features, FEATURES, strict=True)),
        )
        .agg(F.count("*").alias("n"))
    )


def fit_judge(docs: DataFrame, text_col: str = "text"):
    """Boosted trees over proposed spans and the threshold for redaction.

    Fitted on the known cases of all documents; a third of these calibrates the
    threshold: the lowest score of personal data from which at least ``PRECISION``
    of the cases are.  Returns a function from features to "redact", or None if
    the documents cannot teach both answers.
    """
    checkpoint_root(docs.sparkSession)
    rows = _known_cases(docs, text_col).checkpoint()
    taught = rows.where("not calibrates")
    if taught.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=3, featuresCol="features", weightCol="n", seed=1).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(taught)
    )
    trees = list(zip(model.treeWeights, [tree.toDebugString for tree in model.trees]))

    def score(features: list[Column]) -> Column:
        return reduce(Column.__add__, [_tree(text, features) * weight for weight, text in trees])

    levels = (
        rows.where("calibrates")
        .groupBy(F.round(score([F.col(n) for n in FEATURES]), 3).alias("score"))
        .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("all"))
        .orderBy(F.desc("score"))
        .collect()
    )
    right = every = 0
    threshold = None
    for level in levels:
        right, every = right + level["right"], every + level["all"]
        if level["right"] and right >= PRECISION * every:
            threshold = level["score"]
    if threshold is None:
        return None
    return lambda features: score(features) >= threshold - 0.0005


def _tree(text: str, features: list[Column]) -> Column:
    """One fitted decision tree, from its printed form, as a column expression."""
    lines = [line.strip() for line in text.splitlines() if re.match(r"\s*(If|Else|Predict)", line)]

    def read() -> Column:
        line = lines.pop(0)
        if leaf := re.match(r"Predict: (\S+)", line):
            return F.lit(float(leaf[1]))
        number, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = read()
        lines.pop(0)
        return F.when(features[int(number)] <= float(bound), low).otherwise(read())

    return read()


def find_personal_data(docs: DataFrame, text_col: str = "text", out: str = "spans") -> DataFrame:
    """Add the personal data in every whole text as an array of (kind, start, end).

    Offsets are code points with exclusive ends.  Spans of the exact forms come
    first, by kind and start, then those that the trees add, of kind ``likely``;
    these never overlap an exact one.  Null and empty texts have none.  All rows
    and columns are kept; a column named ``out`` is replaced.
    """
    redact = fit_judge(docs, text_col)
    text = F.coalesce(text_col, F.lit(""))
    exact = docs.withColumn(out, _exact_spans(text).cast(f"array<{SPAN}>"))
    if redact is None:
        return exact

    def chosen(hit: Column) -> Column:
        around = _around(text, hit["start"], hit["start"] + F.length(hit["found"]))
        return ~_touches(hit, F.col(out)) & redact(_features(hit["found"], *around))

    added = F.transform(F.filter(_proposed(text), chosen), lambda hit: _span(LIKELY, hit))
    return exact.withColumn(out, F.concat(out, added))


def redact(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Replace every span in the text by its kind in angle brackets; overlapping spans become one."""
    by_start = F.array_sort(
        F.transform(spans_col, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )

    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(text_col, state["at"] + 1, span["start"] - state["at"])
        new = F.concat(state["parts"], F.array(kept, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], new).otherwise(state["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.aggregate(
        by_start,
        start,
        cut,
        lambda state: F.concat(
            F.array_join(state["parts"], ""), F.substring(text_col, state["at"] + 1, F.length(text_col))
        ),
    )
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, text).otherwise(F.col(text_col)))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts per kind, a digest of the exact forms, and every span."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(of_kind(*KINDS)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
