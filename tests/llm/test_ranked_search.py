"""Ranked search against a plain scoring of all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from innsight.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def plain_ranking(docs, items, k):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    by_item = {}
    for item, text in items:
        by_item.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in by_item.items():
        scores = []
        for doc, c in counts:
            if not c:
                continue
            m = 10 + 90 * c.total() * n // total
            score = 0
            for t in wanted & c.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, r, s[3], -s[0]) for r, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def check(spark, docs, items, k=10):
    left = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", ranked_search.F.lit(1))
    right = spark.createDataFrame(items, "item_id bigint, text string")
    got = [tuple(r) for r in ranked_search.best_documents(left, right, k).collect()]
    assert sorted(got, key=str) == plain_ranking(docs, items, k)
    return got


@pytest.mark.parametrize("items_per_pass", [500, 7])
def test_equals_scoring_of_all_pairs(spark, monkeypatch, items_per_pass):
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", items_per_pass)
    monkeypatch.setattr(ranked_search, "CELLS", 20_000)
    rng = random.Random(5)
    def text(n):
        return " ".join(f"W{int(rng.paretovariate(0.6)) % 900}" for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(600)]
    docs += [(1000 + i, docs[3][1]) for i in range(20)]  # ties
    assert len(check(spark, docs, [(i, text(8)) for i in range(40)])) > 300


def test_odd_rows(spark):
    long = "alpha beta " * 50_000
    docs = [(1, None), (2, ""), (3, "É-é Straße_x"), (3, "É-é Straße_x"), (None, "alpha"), (4, long), (5, "?!"), (None, "alpha")]
    items = [(1, "straße É"), (2, None), (3, ""), (4, "ALPHA"), (4, "beta"), (4, "ALPHA"), (None, "x"), (6, "nowhere")]
    got = check(spark, docs, items, k=3)
    assert [r[:3] for r in sorted(got, key=str) if r[0] == 4] == [(4, 1, 4), (4, 2, None), (4, 3, None)]


def test_empty_tables(spark):
    assert check(spark, [], [(1, "a")]) == check(spark, [(1, "a")], []) == []
