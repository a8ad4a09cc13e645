"""Ranked lexical search over a K2-treap: the best documents for every item of a query set.

Documents are searched in blocks.  A block is a grid with one row for each term
that an item asks for and one column a document, whose cells hold the term's
impact on the document's score.  The grid is kept as a compressed quadtree: every
node has a mask of its filled quadrants and the largest impact below it, so empty
parts cost nothing.  A search follows the rows of all of an item's terms down the
tree together.  It always halves the ranges of documents that promise the highest
scores, and stops when no range left can reach the best scores found.

Trees live as long as the task that searches them.  Building one takes little
next to searching it for many items, and nothing has to be stored or sent.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.record_batches import cut_by_bytes
from stockroom.sources.tables import read_table

#: Bytes of text in a block; a longer text has a block of its own.
BLOCK_BYTES = 16 << 20
#: Items searched in one pass over the documents.
ITEMS_PER_PASS = 5000
#: Ranges of documents that a search halves at once.
RANGES_AT_ONCE = 256

#: ASCII letters in lower case, digits and every byte of other characters stay; the rest parts terms.
_TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_BITS = np.array([bin(mask).count("1") for mask in range(16)], np.int32)
#: Place of a quadrant's node among the filled quadrants of its parent, or -1 if it is empty.
_PLACE = np.array(
    [[_BITS[mask & ((1 << q) - 1)] if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)], np.int32
)


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order: letters and digits, and all characters beyond ASCII."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, terms of all documents with repeats, and documents that hold each wanted term."""

    documents: int
    terms: int
    frequency: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        """Weight of a term that some document holds, in thousandths."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.frequency[term] + 1)))

    def impact(self, repeats: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What so many repeats of a term count in documents of so many terms."""
        share = 50 + 50 * length * self.documents // self.terms
        return 1_000_000_000 * repeats // (1000 * repeats + 20 * share)


def _spread(values: np.ndarray) -> np.ndarray:
    """Numbers below 2**31 with a zero bit before each of their bits."""
    values = values.astype(np.uint64)
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF),
        (8, 0x00FF00FF00FF00FF),
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    ):
        values = (values | values << np.uint64(shift)) & np.uint64(mask)
    return values


class Treap:
    """Quadtree of a grid with at least one filled cell, with the largest impact below every node.

    Nodes are numbered level by level from the root, children in the order of
    their parents.  Number -1 stands for an empty quadrant.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = int(max(rows.max(), columns.max(), 1)).bit_length()
        codes = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(codes)
        codes, most = codes[order], impacts[order].astype(np.int32)
        masks, levels = [np.zeros(1, np.uint8)], [np.zeros(1, np.int32), most]
        for _ in range(self.height):
            quadrant = np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8)
            codes = codes >> np.uint64(2)
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            codes, most = codes[first], np.maximum.reduceat(most, first)
            masks.append(np.bitwise_or.reduceat(quadrant, first))
            levels.append(most)
        self.masks, self.impacts = np.concatenate(masks[::-1]), np.concatenate(levels[::-1])
        filled = _BITS[self.masks]
        self.children = (np.cumsum(filled) - filled + 1).astype(np.int32)

    def best(self, rows: np.ndarray, weights: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of at least ``least``, among them the ``top`` highest of the block."""
        inside = rows >> self.height == 0
        rows, weights = rows[inside], weights[inside]
        found_columns, found_scores, held = [], [], np.empty(0, np.int64)
        number = count()
        start = np.zeros((1, len(rows)), np.int32)
        queue = [(-int(self.impacts[0] * weights.sum()), next(number), 0, np.zeros(1, np.int64), start)]
        while queue and -queue[0][0] >= least:
            _, _, level, columns, nodes = heapq.heappop(queue)
            half = (rows >> (self.height - level - 1) & 1) * 2
            masks, first = self.masks[nodes], self.children[nodes]
            place = np.concatenate([_PLACE[masks, half], _PLACE[masks, half + 1]])
            nodes = np.where(place >= 0, np.concatenate([first, first]) + place, -1)
            columns = np.concatenate([columns * 2, columns * 2 + 1])
            scores = self.impacts[nodes] @ weights
            order = np.argsort(-scores, kind="stable")
            order = order[: np.searchsorted(-scores[order], -least, "right")]
            if level + 1 == self.height:
                found_columns.append(columns[order])
                found_scores.append(scores[order])
                held = np.concatenate([held, scores[order]])
                if len(held) >= top:
                    held = -np.partition(-held, top - 1)[:top]
                    least = max(least, int(held.min()))
                continue
            for at in range(0, len(order), RANGES_AT_ONCE):
                part = order[at : at + RANGES_AT_ONCE]
                heapq.heappush(queue, (-int(scores[part[0]]), next(number), level + 1, columns[part], nodes[part]))
        if not found_scores:
            return np.empty(0, np.int64), held
        columns, scores = np.concatenate(found_columns), np.concatenate(found_scores)
        return columns[scores >= least], scores[scores >= least]


def gather_statistics(texts: DataFrame, wanted: set[bytes]) -> Statistics:
    """Count over all texts, given as a column ``text`` of bytes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, terms, held = 0, 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                found = terms_of(text.as_py())
                documents += bool(found)
                terms += len(found)
                held.update(wanted.intersection(found))
        # The row without a term counts all of them.
        yield pa.record_batch(
            [
                pa.array([None, *held], pa.binary()),
                pa.array([documents, *held.values()], pa.int64()),
                pa.array([terms, *(0 for _ in held)], pa.int64()),
            ],
            ["term", "documents", "terms"],
        )

    counts = texts.select("text").mapInArrow(counted, "term binary, documents long, terms long")
    sums = {row[0]: row[1:] for row in counts.groupBy("term").agg(F.sum("documents"), F.sum("terms")).collect()}
    documents, terms = sums.pop(None, (0, 0))
    return Statistics(documents, terms, {bytes(term): n for term, (n, _) in sums.items()})


def search(texts: DataFrame, statistics: Statistics, items: Sequence[set[bytes]], top: int) -> DataFrame:
    """The best of the texts for every item, as ``item`` (its place among ``items``), ``id`` and ``score``.

    ``texts`` has the columns ``id`` and ``text``, as bytes.  What one block reaches is
    the bar for the next blocks of its task, so more than ``top`` rows an item come
    back: at least the best ones of each task.
    """
    # Frequent terms lie side by side, which keeps the filled cells close together.
    by_frequency = sorted(statistics.frequency, key=lambda term: (-statistics.frequency[term], term))
    rows = {term: row for row, term in enumerate(by_frequency)}
    asked = []
    for terms in items:
        weighted = [(rows[term], statistics.weight(term)) for term in terms if term in rows]
        asked.append(np.array([pair for pair in weighted if pair[1]], np.int64).reshape(-1, 2).T)

    def grid(texts: pa.Array) -> Treap | None:
        length, cells, repeats = np.zeros(len(texts), np.int64), [], []
        for column, text in enumerate(texts):
            terms = terms_of(text.as_py())
            length[column] = len(terms)
            held = np.fromiter((rows[term] for term in terms if term in rows), np.int64)
            held, times = np.unique(held, return_counts=True)
            cells.append(held)
            repeats.append(times)
        columns = np.repeat(np.arange(len(texts)), [len(held) for held in cells])
        if not len(columns):
            return None
        return Treap(np.concatenate(cells), columns, statistics.impact(np.concatenate(repeats), length[columns]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = [np.zeros(0, np.int64) for _ in asked]
        for block in (part for batch in batches for part in cut_by_bytes(batch, 1, BLOCK_BYTES)):
            treap = grid(block["text"])
            if treap is None:
                continue
            for item, (term_rows, weights) in enumerate(asked):
                if not len(term_rows):
                    continue
                bar = int(reached[item].min()) if len(reached[item]) == top else 1
                columns, scores = treap.best(term_rows, weights, bar, top)
                reached[item] = -np.sort(-np.concatenate([reached[item], scores]))[:top]
                yield pa.record_batch(
                    [pa.array(np.full(len(columns), item)), block["id"].take(pa.array(columns)), pa.array(scores)],
                    ["item", "id", "score"],
                )

    return texts.mapInArrow(searched, f"item long, id {texts.schema['id'].dataType.simpleString()}, score long")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents with the highest scores for each item, over all whole texts.

    Returns the item's id, ``rank`` from 1, the document's id and ``score``; equal
    scores are ranked by ascending document id, null last.  Documents that share no
    weighted term with an item are not ranked for it.  Null texts have no terms.
    Each row of ``docs`` is a document of its own, even if its id repeats; rows of
    ``items`` with one id are one item with the terms of all.  Only the named
    columns are read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    queries = items.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("binary").alias("text"))
    key = queries.schema["id"].dataType.simpleString()
    passes = queries.count() // ITEMS_PER_PASS + 1
    found = None
    for number in range(passes):
        terms = defaultdict(set)
        for item, text in queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toLocalIterator():
            terms[item].update(terms_of(text))
        statistics = gather_statistics(texts, set().union(*terms.values()))
        names = spark.createDataFrame(list(enumerate(terms)), f"item long, asked {key}")
        part = search(texts, statistics, list(terms.values()), top).join(F.broadcast(names), "item")
        found = part if found is None else found.unionAll(part)

    best = Window.orderBy(F.desc("score"), F.asc_nulls_last("id"))
    # A first choice within parts of an item's rows keeps any one task small.
    placed = found.withColumn("part", F.spark_partition_id() % 64)
    first = placed.withColumn("rank", F.row_number().over(best.partitionBy("asked", "part"))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(best.partitionBy("asked"))).where(F.col("rank") <= top)
    return ranked.select(F.col("asked").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
