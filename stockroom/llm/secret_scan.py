"""Finding credentials in texts with the help of a trigram index.

Every rule's pattern is reduced to a Boolean query over three-letter sequences
that any match must contain.  Each block of documents gets posting lists for
the trigrams that some query names; intersecting them leaves the few documents
on which a pattern has to run.  A rule without mandatory trigrams runs on all.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as node
from re import _parser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources.tables import read_table

#: Expansions of a pattern into plain texts stop at so many.
MOST_TEXTS = 64
DOCS_PER_BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has at least ``least`` characters.

    Matches of a pattern are taken from left to right without overlap; a match
    that is too short is dropped and not tried again further in.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # The same spans as runs of hexadecimal digits that have 24 or more.
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Credentials with a published form of their own.
KNOWN_FORMS = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + KNOWN_FORMS

Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """What any match contains, in lower case: all clauses, of each one alternative, of that every trigram.

    An empty query means that the pattern has no mandatory trigram.
    """
    return [
        [frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(texts)]
        for texts in _required(_parser.parse(pattern))
    ]


def _texts(op, arg) -> set[str] | None:
    """All texts that one part of a pattern matches, in lower case, if they are few."""
    found: set[str] | None = None
    if op is node.LITERAL:
        found = {chr(arg).lower()}
    elif op is node.IN and all(kind is node.LITERAL for kind, _ in arg):
        found = {chr(code).lower() for _, code in arg}
    elif op is node.SUBPATTERN:
        found = _joined(arg[-1])
    elif op is node.BRANCH:
        parts = [_joined(branch) for branch in arg[1]]
        found = set().union(*parts) if None not in parts else None
    elif op is node.MAX_REPEAT and arg[:2] == (0, 1) and (once := _joined(arg[2])) is not None:
        found = once | {""}
    return found if found is not None and len(found) <= MOST_TEXTS else None


def _joined(parts: Iterable) -> set[str] | None:
    every = {""}
    for op, arg in parts:
        texts = _texts(op, arg)
        if texts is None or len(every) * len(texts) > MOST_TEXTS:
            return None
        every = {a + b for a in every for b in texts}
    return every


def _required(parts: Iterable) -> list[set[str]]:
    """Sets of texts, of each of which one must occur and has three letters or more."""
    runs, run = [], {""}
    for op, arg in parts:
        texts = _texts(op, arg)
        if texts is not None and len(run) * len(texts) <= MOST_TEXTS:
            run = {a + b for a in run for b in texts}
            continue
        runs.append(run)
        run = texts or {""}
        if texts is None and op is node.SUBPATTERN:
            runs += _required(arg[-1])
        elif texts is None and op is node.MAX_REPEAT and arg[0] > 0:
            runs += _required(arg[2])
    return [run for run in [*runs, run] if min(map(len, run)) >= 3]


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Secrets in every whole text.

    Returns one row per input row: the id and ``spans``, an array of (kind,
    start, end) in code points with exclusive ends, ordered by start and then by
    the order of the rules.  Null and empty texts have no spans.  Only the id
    and text columns are read, so other columns may have any name.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    compiled = [re.compile(rule.pattern) for rule in rules]
    indexed = sorted({gram for query in queries for clause in query for grams in clause for gram in grams})

    def candidates(texts: pa.Array) -> list[set[int] | range]:
        """For each rule the documents of a block that meet its trigram query."""
        lowered = pc.ascii_lower(texts)
        postings = {
            gram: set(pc.indices_nonzero(pc.match_substring(lowered, gram)).to_pylist()) for gram in indexed
        }
        met = []
        for query in queries:
            clauses = [
                set().union(*(reduce(set.intersection, (postings[g] for g in grams)) for grams in clause))
                for clause in query
            ]
            met.append(reduce(set.intersection, clauses) if clauses else range(len(texts)))
        return met

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), DOCS_PER_BLOCK):
                ids, texts = batch.slice(first, DOCS_PER_BLOCK).columns
                plain = texts.to_pylist()
                spans: list[list[tuple]] = [[] for _ in plain]
                for order, (rule, find, found) in enumerate(zip(rules, compiled, candidates(texts))):
                    for i in found:
                        spans[i] += [
                            (m.start(), order, rule.kind, m.end())
                            for m in find.finditer(plain[i])
                            if len(m[rule.group]) >= rule.least
                        ]
                listed = [
                    [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(each)]
                    for each in spans
                ]
                kind_of_span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
                yield pa.record_batch([ids, pa.array(listed, pa.list_(kind_of_span))], ["id", "spans"])

    kept = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind_of_id = kept.schema["id"].dataType.simpleString()
    return kept.mapInArrow(
        scan, f"id {kind_of_id}, spans array<struct<kind: string, start: bigint, end: bigint>>"
    ).withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts per kind, a digest of the basic kinds, and every span."""
    found = scan_secrets(read_table(spark, folder, "documents"))

    def of_kind(*kinds: str):
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    basic = [rule.kind for rule in BASE_RULES]
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(written(of_kind(*basic)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
