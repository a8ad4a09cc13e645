"""Rows with the row after them, and the pipeline's leak stage; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockroom.llm import neighbours
from stockroom.llm.neighbours import with_next


@pytest.mark.parametrize("rows_per_block", [7, 10_000])
def test_next_rows_with_repeated_missing_and_outlying_ids(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", rows_per_block)
    draw = random.Random(1)
    rows = [(i if i % 9 else i // 3, draw.randrange(10**6)) for i in range(200)] + [(None, 5), (None, 4), (10**15, 1)] + [(50, 7)] * 30
    docs = spark.createDataFrame(rows, "doc_id long, tie long").repartition(3)
    got = with_next(docs, "doc_id", ["doc_id", "tie"], "tie").collect()
    ordered = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    want = Counter(zip(ordered, ordered[1:] + ordered[:1]))
    assert Counter(((row.doc_id, row.tie), tuple(row.next)) for row in got) == want
    assert with_next(docs.limit(0), "doc_id", ["tie"], "tie").collect() == []
    assert [tuple(row.next) for row in with_next(docs.where("tie = 1").limit(1), "doc_id", ["tie"], "tie").collect()] == [(1,)]


def test_leaks_go_whatever_their_ids(spark, tmp_path):
    import corpus_pipeline

    draw = random.Random(2)
    item, clean, other = (" ".join(f"word{draw.randrange(500)}" for _ in range(40)) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"so {item} it"), (1, clean), (None, item), (None, other), (2, item), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, clean), (None, other), (3, None), (3, "")])
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs.where(F.lit(False)), str(tmp_path)).collect() == []
