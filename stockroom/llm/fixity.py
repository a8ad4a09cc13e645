"""Fixity audit of web archives with Merkle trees.

Every WARC record is hashed where it lies; only digests move.  The records of an
archive are grouped by ranges of their offsets, and ranges by larger ranges, up
to one root.  Two replicas of an archive are intact if their roots agree;
otherwise only the children of nodes that differ are compared, level by level,
down to the damaged records.  A replica's records take the places that they have
in the original, so that a shorter or missing one does not move all later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import checkpoint_root

#: A lowest range covers 64 kB of an archive; each further level covers 16 ranges.
RANGE_BITS = 16
FANOUT_BITS = 4
PAGES_PER_ARCHIVE = 1000


def warc_records(pages: DataFrame) -> DataFrame:
    """Pages (``page_id, url, html``) as WARC records: ``archive, page_id, record`` (binary).

    An archive holds the pages of one range of ids.  A null URL or page is empty.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return pages.select(
        F.floor(F.col("page_id") / PAGES_PER_ARCHIVE).alias("archive"),
        "page_id",
        F.concat(F.encode(head, "UTF-8"), html, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"),
    )


def record_digests(records: DataFrame) -> DataFrame:
    """Offset, length and SHA-256 of every record, in the order of page ids within an archive.

    ``copy`` numbers the records of one page.
    """
    digests = records.select(
        "archive", "page_id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("hash")
    )
    before = (
        Window.partitionBy("archive")
        .orderBy("page_id", "hash")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    of_page = Window.partitionBy("archive", "page_id").orderBy("hash")
    return digests.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).withColumn(
        "copy", F.row_number().over(of_page)
    )


def placed_like(digests: DataFrame, original: DataFrame) -> DataFrame:
    """Give records the offsets of the same pages in the original; added ones keep their own."""
    key = ["archive", "page_id", "copy"]
    places = original.select(*key, F.col("offset").alias("place"))
    return digests.join(places, key, "left").withColumn("offset", F.coalesce("place", "offset")).drop("place")


def merkle_levels(digests: DataFrame) -> list[DataFrame]:
    """Tree nodes ``archive, node, hash`` of each level, from the records' ranges up to the roots.

    A node's hash covers its children's numbers and hashes in order.  A range of
    64 kB holds a bounded number of records, so no group is large.
    """
    highest = digests.agg(F.max("offset")).first()[0] or 0
    child = F.struct(F.col("offset").alias("node"), F.concat_ws(" ", "length", "page_id", "hash").alias("hash"))
    levels, nodes, shift = [], digests.select("archive", child.alias("child")), RANGE_BITS
    while True:
        written = F.transform(F.sort_array(F.collect_list("child")), lambda c: F.concat_ws(":", c["node"], c["hash"]))
        nodes = nodes.groupBy("archive", F.shiftright("child.node", shift).alias("node")).agg(
            F.sha2(F.array_join(written, ","), 256).alias("hash")
        )
        levels.append(nodes)
        highest >>= shift
        if not highest:
            return levels
        nodes, shift = nodes.select("archive", F.struct("node", "hash").alias("child")), FANOUT_BITS


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records (``archive, page_id, record``) that differ between two replicas.

    Returns ``archive, offset, length, page_id`` and ``damage``: ``changed``,
    ``missing`` (only in the original) or ``added`` (only in the replica).
    Offset and length are those in the original, or in the replica if added.
    Equal replicas and empty tables give no rows.  A record without an archive
    or page id is ignored, and repeated records count one by one.
    """
    checkpoint_root(original.sparkSession)
    ours, theirs = (
        record_digests(records.where("archive is not null and page_id is not null")).checkpoint()
        for records in (original, replica)
    )
    theirs = placed_like(theirs, ours).checkpoint()
    left, right = merkle_levels(ours), merkle_levels(theirs)
    while len(left) != len(right):
        shorter = min(left, right, key=len)
        shorter.append(shorter[-1].select("archive", F.lit(0).cast("long").alias("node"), "hash"))

    suspects = None
    for a, b in zip(reversed(left), reversed(right)):
        if suspects is not None:
            parent = [F.shiftright("node", FANOUT_BITS).alias("parent"), "*"]
            a, b = (
                side.select(*parent).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
                for side in (a, b)
            )
        differing = a.toDF("archive", "node", "ours").join(b.toDF("archive", "node", "theirs"), ["archive", "node"], "full")
        suspects = differing.where("not ours <=> theirs").select("archive", F.col("node").alias("parent"))

    inside = [F.shiftright("offset", RANGE_BITS).alias("parent"), "*"]
    a, b = (
        side.select(*inside).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
        for side in (ours, theirs)
    )
    # Intact records cancel out first, so that a page's other records pair up right.
    a, b = (
        side.withColumn("copy", F.row_number().over(Window.partitionBy("archive", "page_id", "hash").orderBy("offset")))
        for side in (a, b)
    )
    same, key = ["archive", "page_id", "hash", "copy"], ["archive", "page_id", "nth"]
    nth = F.row_number().over(Window.partitionBy("archive", "page_id").orderBy("offset", "hash"))
    lost, found = (
        side.join(other.select(same), same, "left_anti").select(
            "archive", "page_id", nth.alias("nth"), F.struct("offset", "length").alias(name)
        )
        for side, other, name in ((a, b, "ours"), (b, a, "theirs"))
    )
    place = F.coalesce("ours", "theirs")
    return lost.join(found, key, "full").select(
        "archive",
        place["offset"].alias("offset"),
        place["length"].alias("length"),
        "page_id",
        F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed").alias("damage"),
    )
