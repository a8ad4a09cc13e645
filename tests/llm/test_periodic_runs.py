"""Periodic runs against a search of all periods; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from stockroom.llm.periodic_runs import find_runs, run_digests, runs_of
from stockroom.llm.suffix_tree import CommonPrefixes, SuffixTree


def plain_runs(words, least=6, repeats=4):
    """For every period, the longest stretches in which words that far apart are equal."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            smaller = any(
                all(words[start + i] == words[start + i + q] for i in range(length - q)) for q in range(1, period)
            )
            if length >= max(least, repeats * period) and not smaller:
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def sequences(seed: int, count: int):
    draw = random.Random(seed)
    for _ in range(count):
        letters = draw.choice(["a", "ab", "abc", "abcdef"])
        words = draw.choices(letters, k=draw.randint(0, 50))
        if words and draw.random() < 0.5:
            start, period = draw.randrange(len(words)), draw.randint(1, 6)
            root = words[start : start + period]
            words[start:] = [root[i % len(root)] for i in range(len(words) - start)]
        yield words


def test_common_prefixes_equal_plain_comparison():
    for words in sequences(1, 60):
        if len(words) < 2:
            continue
        numbers = np.array([ord(word) - 96 for word in words])
        leaves, turns = SuffixTree(numbers, 6).tour()
        assert leaves.tolist() == sorted(range(len(words) + 1), key=lambda i: words[i:])
        a, b = np.triu_indices(len(words), 1)
        want = []
        for i, j in zip(a, b):
            same = 0
            while j + same < len(words) and words[i + same] == words[j + same]:
                same += 1
            want.append(same)
        assert CommonPrefixes(leaves, turns)(a, b).tolist() == want


def test_runs_equal_plain_search():
    for words in sequences(2, 400):
        numbers = np.array([ord(word) for word in words], np.int64)
        for least, repeats in ((6, 4), (2, 2), (3, 3)):
            assert list(map(tuple, runs_of(numbers, least, repeats).tolist())) == plain_runs(words, least, repeats)


def test_runs_of_documents(spark, monkeypatch):
    monkeypatch.setattr("stockroom.llm.periodic_runs.WORDS_PER_TREE", 100)
    texts = [" ".join(words) for words in sequences(3, 200)]
    texts += [None, "", " \n", "x", "é è\tà " * 2000, "a b a b a b a b a b a b"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, collapsed string, start int")
    docs = docs.unionAll(spark.createDataFrame([(None, "b " * 7, None, None), (3, texts[3], "x", 1)], docs.schema))
    rows = find_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = (row.text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 6000, 3)]
        assert [tuple(run) for run in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        assert (row.start, row.text) in [(1, row.text), (None, "b " * 7)]
    assert find_runs(docs.limit(0)).collect() == []


def test_the_most_repetitive_run(spark):
    import hashlib

    texts = {1: "a b a b a b a b x c c c c c c c y", 2: "one two", 3: "a a a a a a b b b b b b", 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {row.doc_id: row for row in run_digests(find_runs(docs)).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 9, 7, 1, 7000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,8,2\n9,7,1\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"a b x c y").hexdigest()
    assert (rows[3].start, rows[3].exponent_milli) == (0, 6000)
    nothing = hashlib.sha256(b"").hexdigest()
    assert (rows[4].n_runs, rows[4].start, rows[4].runs_sha256, rows[4].collapsed_sha256) == (0, None, nothing, nothing)
    assert (rows[2].length, rows[2].period, rows[2].exponent_milli) == (None, None, None)
