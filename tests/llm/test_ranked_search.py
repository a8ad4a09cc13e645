"""Ranked search against plain scoring of every document; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from stockroom.llm import ranked_search
from stockroom.llm.ranked_search import rank_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranks(docs, items, top):
    """Score every document for every item by the stated formula."""
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    n_docs = sum(1 for _, terms in counts if terms)
    all_terms = sum(terms.total() for _, terms in counts)
    frequency = Counter(term for _, terms in counts for term in terms)
    ranks = set()
    for item in {item for item, _ in items}:
        wanted = {t for other, text in items if other == item for t in TERM.findall((text or "").translate(LOWER))}
        scored = []
        for doc_id, terms in counts:
            score = 0
            for term in wanted & set(terms):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1)))
                share = 100 - 50 + 50 * terms.total() * n_docs // all_terms
                score += weight * (1000000000 * terms[term] // (1000 * terms[term] + 20 * share))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        scored.sort()
        ranks |= {(item, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scored[:top])}
    return ranks


def texts(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["ÉTÉ", "Ünder", "漢字", "a-b", "x_y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(draw.choices(words, weights, k=draw.randint(1, 40))) for _ in range(count)]


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_ranks_equal_plain_scoring(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranked_search, "RANGES_AT_ONCE", 4)
    docs = list(enumerate(texts(1, 300)))
    odd = [None, "", " .,;", "w1 " * 5000, docs[7][1], docs[7][1]]
    docs += [(300 + i, text) for i, text in enumerate(odd)] + [(None, docs[8][1])]
    items = list(enumerate(texts(2, 12))) + [(5, "w3 w4"), (90, None), (91, "nowhere"), (None, "W1 w2"), (92, docs[7][1])]
    rows = rank_documents(
        spark.createDataFrame([(*row, 1, 2) for row in docs], "doc_id long, text string, score int, item int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        top=7,
    ).collect()
    assert {tuple(row) for row in rows} == plain_ranks(docs, items, 7)
    assert len({(row.item_id, row["rank"]) for row in rows}) == len(rows)


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", 3)
    docs, items = list(enumerate(texts(3, 50))), list(enumerate(texts(4, 10)))
    rows = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 5
    ).collect()
    assert {tuple(row) for row in rows} == plain_ranks(docs, items, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "w1")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []


def test_terms():
    assert terms_of("Ab-C1 ÀB\x7fé\x00z".encode()) == [t.encode() for t in ("ab", "c1", "Àb", "é", "z")]
    assert terms_of(None) == terms_of(b"") == []
