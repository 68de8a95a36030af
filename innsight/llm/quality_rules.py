"""Heuristic text-quality rules, run as a cascade that rejects as early and cheaply as it can."""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
UPPER = re.compile(r"[A-Z]")
LOWER = re.compile(r"[a-z]")
SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean"
)
MIN_WORDS = 50
SAMPLE_ROWS = 500


def duplicate_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def repeated_words(words: Sequence[str]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def mostly_symbols(text: str, words: Sequence[str]) -> bool:
    return 10 * len(SYMBOL.findall(text)) > 3 * len(words)


def mostly_repeated_lines(text: str, words: Sequence[str]) -> bool:
    return 2 * duplicate_lines(text) > text.count("\n") + 1


def mostly_capitals(text: str, words: Sequence[str]) -> bool:
    return len(UPPER.findall(text)) > len(LOWER.findall(text))


def odd_word_length(text: str, words: Sequence[str]) -> bool:
    return not 2 <= sum(map(len, words)) / max(1, len(words)) <= 20


# Each rule says whether it rejects a text.
RULES: tuple[Callable[[str, Sequence[str]], bool], ...] = (
    mostly_symbols, mostly_repeated_lines, mostly_capitals, odd_word_length,
)


def cascade_order(docs: DataFrame, rules=RULES, sample_rows: int = SAMPLE_ROWS) -> list[Callable]:
    """``rules`` by rejections per second, measured in the tasks on at most ``sample_rows`` texts.

    The order changes the cost only: a text is kept if no rule rejects it.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = WORD.findall(text)
                for i, rule in enumerate(rules):
                    start = time.perf_counter()
                    rejects = rule(text, words)
                    out.append((i, time.perf_counter() - start, int(rejects)))
            yield pd.DataFrame(out, columns=["rule", "seconds", "rejected"])

    sample = docs.select("text").where("text IS NOT NULL").limit(sample_rows)
    costs = sample.mapInPandas(measure, "rule int, seconds double, rejected long").groupBy("rule").agg(
        (F.sum("rejected") / F.sum("seconds")).alias("gain")
    )
    gain = {r.rule: r.gain or 0.0 for r in costs.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def apply_rules(docs: DataFrame, rules=RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Text measures of every row of ``docs(doc_id, text)`` and whether it is kept.

    A NULL text has no words and fails the base test.  Repeated rows are each judged; further
    columns are ignored.
    """
    ordered = cascade_order(docs, rules, sample_rows)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                words = WORD.findall(text)
                repeats = repeated_words(words)
                failed = len(words) < MIN_WORDS or 100 * repeats > 50 * len(words)
                kept = not failed and not any(rule(text, words) for rule in ordered)
                out.append((doc_id, len(words), sum(map(len, words)), len(SYMBOL.findall(text)),
                            duplicate_lines(text), repeats, failed, kept))
            columns = [c.split()[0] for c in SCHEMA.split(", ")]
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(judge, SCHEMA)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and rule verdict of every document."""
    return apply_rules(spark.read.parquet(f"{folder}/documents.parquet"))
