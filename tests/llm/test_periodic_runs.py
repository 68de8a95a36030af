"""Run search against a plain scan of every period.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from innsight.llm import periodic_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    total = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == plain_collapse(words, runs)
        total += len(runs)
    return total


@pytest.mark.parametrize("batch_words", [500_000, 700])
def test_equals_scan_of_all_periods(spark, monkeypatch, batch_words):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", batch_words)
    rng = random.Random(3)
    texts = []
    for _ in range(400):
        different = rng.choice([1, 2, 3, 90])
        words = [str(rng.randrange(different)) for _ in range(rng.choice([1, 5, 6, 7, 40, 250]))]
        if rng.random() < 0.4:
            at = rng.randrange(len(words))
            p = 1 + (len(words) - at) // rng.randrange(3, 11)
            words = words[:at] + (words[at:at + p] * len(words))[:len(words) - at]
        texts.append(" ".join(words))
    assert check(spark, texts + texts[:50]) > 200


def test_odd_rows(spark):
    line = "buy now and save more today"
    texts = [None, "", " \n\t", "a a a a a", "a a a a a a", "a a " * 6, f"{line}\n" * 5 + "end", "x y " * 2_000]
    assert check(spark, texts) == 4


def test_period_of_a_long_text_is_found_whole(spark):
    words = " ".join(str(i) for i in range(9_000))
    docs = spark.createDataFrame([(None, f"start {words} {words} {words} {words} end")], "doc_id bigint, text string")
    row = periodic_runs.periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(1, 36_000, 9_000)] and row.collapsed == f"start {words} end"
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []
