"""Shards of nearly equal size; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockroom.llm.sharding import shard_evenly


def by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for members in shards.values():
        assert sorted(row.slot for row in members) == list(range(len(members)))
    return shards


@pytest.mark.parametrize("piece_bytes", [2000, 1 << 30])
def test_sizes_are_nearly_equal_though_a_third_are_copies(spark, piece_bytes):
    draw = random.Random(1)
    rows = [(i, draw.randint(16, 60), "same" if i % 3 == 0 else str(i % 2500)) for i in range(5000)]
    docs = spark.createDataFrame(rows, "id long, size long, text string").repartition(4)
    got = shard_evenly(docs, 7, together=["text"], piece_bytes=piece_bytes).collect()
    assert sorted((row.id, row.size, row.text) for row in got) == sorted(rows)
    shards = by_shard(got)
    sums = [sum(row.size for row in members) for members in shards.values()]
    assert len(sums) == 7 and max(sums) - min(sums) <= 2 * 60
    # Equal texts lie side by side, so a text is cut only where a shard ends.
    assert len({(row.text, row.shard) for row in got}) - len({row.text for row in got}) <= 6


def test_odd_rows(spark):
    rows = [(None, None, 9, 8)] * 40 + [(1, 10, 9, 8)] * 40 + [(2, 100_000, 9, 8)]
    docs = spark.createDataFrame(rows, "id long, size int, shard int, slot int")
    got = shard_evenly(docs, 4, together=["id"]).collect()
    assert Counter((row.id, row.size) for row in got) == Counter(row[:2] for row in rows)
    assert set(by_shard(got)) <= set(range(4))
    assert shard_evenly(docs.limit(0), 4).collect() == []
    assert by_shard(shard_evenly(docs.where(F.col("id") == 2), 40).collect()).keys() <= set(range(40))
    assert set(by_shard(shard_evenly(docs, 1).collect())) == {0}
