"""Periodic runs against a search of every period, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tests.llm.conftest import odd_rows
from tunedata.llm import repeated_runs
from tunedata.llm.jobs import describe_runs


def _every_period(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted([start, length, period] for (start, length), period in found.items())


def _texts(draw, count):
    for _ in range(count):
        words, size = [], draw.randint(0, 250)
        while len(words) < size:
            part = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(1, 40))]
            words += part * draw.choice([1, 1, 2, 4, 9])
        yield words


def test_runs_match_a_search_of_every_period():
    texts = list(_texts(random.Random(1), 800))
    found = repeated_runs.runs_of_texts(texts)
    assert found == [_every_period(words) for words in texts]
    assert sum(map(len, found)) > 300


def test_transform_is_exact_and_comes_back():
    prime, rows = repeated_runs.PRIME, np.random.default_rng(1).integers(0, repeated_runs.PRIME, (2, 8)).astype(np.uint64)
    root = pow(repeated_runs.GENERATOR, (prime - 1) // 8, prime)
    want = [[sum(int(v) * pow(root, i * k, prime) for i, v in enumerate(row)) % prime for k in range(8)] for row in rows]
    there = repeated_runs.transform(rows)
    assert there.tolist() == want
    assert (repeated_runs.transform(there, inverse=True) == rows).all()


def test_long_repeats_take_few_blocks():
    words = [b"a", b"b"] * 60_000 + [b"c"] + [b"a"] * 50_000
    assert repeated_runs.runs_of_texts([words]) == [[[0, 120_000, 2], [120_001, 50_000, 1]]]


def test_every_row_gets_its_runs_and_collapsed_text(docs, empty):
    want = Counter()
    for doc_id, text, *_ in odd_rows():
        words = (text or "").encode().split()
        runs = _every_period(words[:600])  # the long text repeats the same twelve words
        dropped = {k for start, length, period in runs for k in range(start + period, len(words))}
        want[doc_id, len(runs), b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()] += 1
    got = repeated_runs.repeated_runs(docs).collect()
    assert Counter((r.doc_id, len(r.runs), r.collapsed) for r in got) == want
    assert repeated_runs.repeated_runs(empty).count() == 0


def test_the_most_repetitive_run_is_described(spark):
    text = " ".join(["a b c d e f g h i j"] * 3 + ["x"] + ["k l"] * 20 + ["y"] + ["m n"] * 20)
    row = describe_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).sort("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 31, 40, 2, 20_000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
