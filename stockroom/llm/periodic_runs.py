"""Periodic runs of words: passages that repeat a few words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are equal
and which no neighbouring word continues.  Every run has a Lyndon word as its
root, in the usual order of words or in the reverse one, and that word is the
longest Lyndon word at its place.  So the longest Lyndon words at all places are
the candidates, each extended to both sides by the common prefixes of two
suffixes, which a suffix tree of the words and one of their reversal tell at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.record_batches import cut_by_bytes
from stockroom.llm.suffix_tree import CommonPrefixes, SuffixTree

#: Texts are searched together up to so many bytes.
BYTES_AT_ONCE = 1 << 20
#: Passages with repeats share a tree until they have so many words.
WORDS_PER_TREE = 30_000
#: Sequences of three words are counted in so many places, as a power of 2.
COUNT_BITS = 21

def runs_of(sequence: np.ndarray, words: int = 6, repeats: int = 4) -> np.ndarray:
    """Start, length and period of all runs of numbers, by start and then period.

    A run has at least ``words`` numbers and at least ``repeats`` (2 or more) times
    its smallest period.
    """
    size = len(sequence)
    if size < 2:
        return np.empty((0, 3), np.int64)
    letters, sequence = np.unique(sequence, return_inverse=True)
    sequence = sequence + 1
    tree = SuffixTree(sequence, len(letters))
    leaves, turns = tree.tour()
    ahead = CommonPrefixes(leaves, turns)
    behind = CommonPrefixes(*SuffixTree(sequence[::-1], len(letters)).tour())
    down = np.empty(size + 1, np.int64)
    down[tree.tour(descending=True)[0]] = np.arange(size + 1)

    found = []
    for rank in (ahead.rank, down):
        period = _next_smaller(rank) - np.arange(size)
        at = np.flatnonzero(np.arange(size) + period < size)
        period = period[at]
        right = ahead(at, at + period)
        left = np.zeros(len(at), np.int64)
        inner = np.flatnonzero(at > 0)
        left[inner] = behind(size - at[inner], size - at[inner] - period[inner])
        length = left + period + right
        kept = length >= np.maximum(words, repeats * period)
        found.append(np.stack([at - left, length, period], axis=1)[kept])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For every suffix but the empty one, the next one that comes before it in order."""
    ranks = rank.tolist()
    after = [0] * (len(ranks) - 1)
    open_places: list[int] = []
    for place, value in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > value:
            after[open_places.pop()] = place
        open_places.append(place)
    return np.array(after)


def _repetitive_passages(words: np.ndarray, text: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Where runs can be: stretches in which any three words in a row occur ``least`` times in their text."""
    if len(words) < 3:
        return
    inside = text[2:] == text[:-2]
    three = np.zeros(len(words) - 2, np.uint64)
    for part in (text[:-2], words[:-2], words[1:-1], words[2:]):
        three = (three ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        three ^= three >> np.uint64(29)
    # Two sequences may share a count, which at worst lets through a passage without runs.
    place = (three >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
    often = inside & (np.bincount(place)[place] >= least)
    # Neighbouring stretches of two texts must not join.
    edges = np.diff(np.concatenate([[False], often, [False]]).astype(np.int8))
    for start, stop in zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) + 2).tolist()):
        yield start, stop


def runs_in_texts(texts: list[bytes | None], words: int = 6, repeats: int = 4) -> list[tuple[list[bytes], np.ndarray]]:
    """The words of every text and its runs.

    Only passages with enough repeats of any three words in a row can hold a run
    and get suffix trees.  Passages of several texts share a tree, kept apart by
    numbers that occur once.
    """
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    split = [(text or b"").split() for text in texts]
    length = np.array([len(each) for each in split], np.int64)
    first = np.cumsum(length) - length
    flat = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, int(length.sum()))
    text_of = np.repeat(np.arange(len(texts)), length)
    least = min(repeats - 1, max(words, repeats) - 2)

    found: list[list[np.ndarray]] = [[] for _ in texts]
    passages: list[tuple[int, int]] = []

    def settle() -> None:
        parts = [p for n, (a, b) in enumerate(passages) for p in (flat[a:b], [len(numbers) + n])]
        runs = runs_of(np.concatenate(parts), words, repeats)
        begins = np.array([a for a, _ in passages])
        offsets = np.cumsum([0, *(b - a + 1 for a, b in passages[:-1])])
        passage = np.searchsorted(offsets, runs[:, 0], "right") - 1
        runs[:, 0] += begins[passage] - offsets[passage]
        owner = text_of[runs[:, 0]]
        for number in np.unique(owner).tolist():
            own = runs[owner == number]
            own[:, 0] -= first[number]
            found[number].append(own)
        passages.clear()

    waiting = 0
    for start, stop in _repetitive_passages(flat, text_of, least):
        if stop - start < max(words, repeats):
            continue
        if passages and waiting + stop - start > WORDS_PER_TREE:
            settle()
            waiting = 0
        passages.append((start, stop))
        waiting += stop - start + 1
    if passages:
        settle()
    return [
        (each, np.concatenate(runs) if runs else np.empty((0, 3), np.int64)) for each, runs in zip(split, found)
    ]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text with each run cut to its first period."""
    if len(runs):
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
        np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(covered)[:-1] == 0).tolist()]
    return b" ".join(words)


def find_runs(
    docs: DataFrame,
    text_col: str = "text",
    runs_out: str = "runs",
    text_out: str = "collapsed",
    words: int = 6,
    repeats: int = 4,
) -> DataFrame:
    """Add the periodic runs of every whole text, and the text without their repeats.

    Words are parted by ASCII white space.  ``runs_out`` holds start (word number
    from 0), length and period of each run, by start and then period; ``text_out``
    the words that stay, joined by single blanks.  Null and empty texts have no
    runs and an empty result.  All rows and other columns are kept; existing
    columns of these two names are replaced.  Memory grows with the longest text.
    """
    kept = docs.drop(runs_out, text_out).withColumn(text_out, F.col(text_col).cast("binary"))
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(cut_by_bytes(b, b.num_columns - 1, BYTES_AT_ONCE) for b in batches):
            results = runs_in_texts(batch.column(batch.num_columns - 1).to_pylist(), words, repeats)
            ends = np.cumsum([0, *(len(runs) for _, runs in results)])
            every = np.concatenate([np.empty((0, 3), np.int64), *(runs for _, runs in results)])
            columns = pa.StructArray.from_arrays([pa.array(every[:, i]) for i in range(3)], fields=list(run_type))
            yield pa.record_batch(
                [
                    *batch.columns[:-1],
                    pa.array([_without_repeats(*result).decode() for result in results], pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), columns),
                ],
                [*batch.schema.names[:-1], text_out, runs_out],
            )

    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    added = [T.StructField(text_out, T.StringType()), T.StructField(runs_out, T.ArrayType(run))]
    return kept.mapInArrow(found, T.StructType([*kept.schema.fields[:-1], *added]))


def most_repetitive(runs: str | Column = "runs") -> Column:
    """The run with the most repeats of its period; of equal ones the first, then that of the smallest period."""

    def better(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document of :func:`find_runs`: its number of runs, the most repetitive one and digests of all."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", most_repetitive()).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
