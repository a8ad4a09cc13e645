"""Allowing and blocking URLs by rules on hosts and paths.

A rule covers its host, all subdomains, and every path that starts with its
own.  So a URL can only fall under rules whose text is one of its own host
suffixes followed by one of its path prefixes.  A blocked Bloom filter of the
listed rules, whose size is bounded, tells in place which of these may be
listed; only they go to an exact hash join, which removes the filter's false
positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.expressions import with_table
from stockroom.sources.tables import read_table

#: The filter has one 64-bit block for every four rules, up to 1 MB in all.
RULES_PER_BLOCK = 4
MOST_BLOCKS = 1 << 17
#: Where in a rule's hash the numbers of its bits stand.
BIT_SHIFTS = (20, 28, 36, 44)

#: Host, path and verdict: which areas of the crawl to keep.
CRAWL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def judge_urls(
    urls: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    unlisted: str = "allow",
) -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` has columns ``host, path, verdict`` (``allow`` or ``block``).
    Returns one row per input row: the id, ``host`` (A-Z in lower case),
    ``path``, ``rule`` (host and path of the rule, null if none fits) and
    ``verdict`` (``unlisted`` if none fits).  A null URL or one without ``://``
    has an empty host and path and fits no rule.  If a rule is listed with both
    verdicts, it blocks; rules with a null part are ignored.  Only the id and
    URL columns are read, so other columns may have any name.
    """
    listed = (
        rules.select(F.concat("host", "path").alias("rule"), "verdict", F.length("path").alias("size"))
        .where("rule is not null and verdict is not null")
        .groupBy("rule")
        .agg(F.max("verdict").alias("verdict"), F.max("size").alias("size"))
    )
    blocks = 1
    while blocks < MOST_BLOCKS and blocks * RULES_PER_BLOCK < listed.count():
        blocks *= 2
    parted = _parted(urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    sizes = listed.agg(F.sort_array(F.collect_set("size"))).scalar()

    def possible(table: Column) -> Column:
        return F.filter(
            _own_keys(table["sizes"]),
            lambda key: table["filter"][_block(key, blocks)].bitwiseAND(_bits(key)) == _bits(key),
        )

    tables = F.struct(_bloom_filter(listed, blocks).alias("filter"), sizes.alias("sizes"))
    hits = (
        with_table(parted.select("host", "path").distinct(), tables, "keys", possible)
        .select("host", "path", F.explode("keys").alias("rule"))
        .join(listed.select("rule", "verdict"), "rule")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("won"))
    )
    return parted.join(hits, ["host", "path"], "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("won.rule").alias("rule"),
        F.coalesce("won.verdict", F.lit(unlisted)).alias("verdict"),
    )


def _parted(urls: DataFrame) -> DataFrame:
    """Split URLs behind the first ``://`` into host and path."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.substring("url", at + 3, F.length("url"))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.select("id", lowered.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def _own_keys(sizes: Column) -> Column:
    """Every host suffix with every path prefix that is as long as some rule's path."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    prefixes = F.transform(
        F.filter(sizes, lambda size: size <= F.length("path")),
        lambda size: F.substring("path", F.lit(1), size),
    )
    return F.flatten(F.transform(suffixes, lambda host: F.transform(prefixes, lambda path: F.concat(host, path))))


def _block(key: Column, blocks: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(blocks - 1)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    hashed, one = F.xxhash64(key), F.lit(1).cast("long")
    numbers = [F.shiftright(hashed, shift).bitwiseAND(F.lit(63)).cast("int") for shift in BIT_SHIFTS]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, number) for number in numbers])


def _bloom_filter(listed: DataFrame, blocks: int) -> Column:
    """The filter as an array of 64-bit blocks."""
    rule = F.col("rule")
    filled = listed.groupBy(_block(rule, blocks).alias("block")).agg(F.bit_or(_bits(rule)).alias("bits"))
    every = listed.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    dense = every.join(filled, "block", "left").select(
        F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("b")
    )
    return dense.agg(F.sort_array(F.collect_list("b"))["bits"]).scalar()


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the crawl rules."""
    rules = [F.struct(*map(F.lit, rule)) for rule in CRAWL_RULES]
    listed = spark.range(1).select(F.inline(F.array(*rules))).toDF("host", "path", "verdict")
    return judge_urls(read_table(spark, folder, "pages"), listed)
