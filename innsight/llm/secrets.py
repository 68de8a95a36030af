"""Credentials in text: fixed patterns, plus strings that look random to character Markov models."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, group whose length counts, shortest length kept.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
PLAIN_WORD = r"[A-Za-z]{3,}"
TRAINING_STRINGS = 20_000
TRAINING_TEXTS = 1_000
MIN_RATIO = 0.5
SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def spans(
    text: Column, kind: str, rank: int, pattern: str, group: int, shortest: int,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """Start and end (exclusive, in code points) of the matches whose ``group`` is long enough and
    that ``accept`` agrees to."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(
        found.alias("m"), values.alias("v"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap")
    )
    none = F.array().cast(SPAN)

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.length(step["m"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        good = F.length(step["v"]) >= shortest
        kept = F.when(good & accept(step["v"]) if accept else good, F.array(span).cast(SPAN)).otherwise(none)
        return F.struct(end.cast("bigint").alias("at"), F.concat(state["out"], kept).alias("out"))

    walked = F.aggregate(steps, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("out")), add)
    return F.when(text.rlike(pattern), walked["out"]).otherwise(none)


def pair_codes(value: Column) -> Column:
    """A number for each pair of neighbouring characters of ``value``."""
    def code(i: Column) -> Column:
        return F.position(F.substr(value, i, F.lit(1)), F.lit(ALPHABET)) - 1

    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * len(ALPHABET) + code(i + 1))


def identifiers(text: Column) -> Column:
    """Names as people build them, made of neighbouring plain words of the text: joined by an
    underscore, a hyphen, a slash or a capital, some with a number at the end.  The last word has no
    neighbour and makes none."""
    plain = F.regexp_extract_all(text, F.lit(PLAIN_WORD), F.lit(0))
    joined = F.array(*[F.lit(j) for j in ("_", "-", "/", "")])

    def name(word: Column, after: Column) -> Column:
        seed = F.abs(F.hash(word, after))
        second = F.when(seed % 4 == 3, F.initcap(after)).otherwise(after)
        number = F.when(seed % 3 == 0, F.lit("")).otherwise((seed % 2_100).cast("string"))
        return F.concat(word, F.get(joined, seed % 4), second, F.when(seed % 5 < 2, F.get(joined, seed % 3)).otherwise(""), number)

    return F.zip_with(plain, F.slice(plain, F.lit(2), F.greatest(F.size(plain) - 1, F.lit(0))), name)


def train(docs: DataFrame, strings: int = TRAINING_STRINGS) -> list[float] | None:
    """Log-likelihood ratio of each character pair, random against ordinary.

    Up to ``strings`` pattern matches are the samples of random strings, and as many identifiers made
    of the words of ``TRAINING_TEXTS`` texts those of ordinary ones.  All are chosen by hash, so that
    every cluster takes the same.  The table has one entry per pair of the alphabet.  None when the texts hold no sample
    of a random string.
    """
    text = F.col("text")
    random = F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(g)) for _, p, g, _ in PATTERNS])
    # Only ids are ranked; the texts stay where they are.
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS).distinct()
    few = docs.join(F.broadcast(chosen), "doc_id", "left_semi")
    kinds = [(1, docs, random, 16), (0, few, identifiers(text), 8)]
    samples = [
        source.select(F.explode(values).alias("s")).where((F.length("s") >= shortest) & ~F.col("s").contains("."))
        .orderBy(F.xxhash64("s"), "s").limit(strings)
        .select(F.lit(label).alias("label"), F.explode(pair_codes(F.col("s"))).alias("pair"))
        for label, source, values, shortest in kinds
    ]
    size = len(ALPHABET)
    counts = [[0.1] * size**2, [0.1] * size**2]
    for row in samples[0].union(samples[1]).groupBy("label", "pair").count().collect():
        counts[row["label"]][row["pair"]] += row["count"]
    if sum(counts[1]) < 0.1 * size**2 + 1:
        return None
    firsts = [[sum(c[i * size:(i + 1) * size]) for i in range(size)] for c in counts]
    return [
        math.log(counts[1][i] / firsts[1][i // size]) - math.log(counts[0][i] / firsts[0][i // size])
        for i in range(size**2)
    ]


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Long strings with a digit whose mean log-likelihood ratio speaks for a random string."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def is_random(value: Column) -> Column:
        total = F.aggregate(pair_codes(value), F.lit(0.0), lambda a, c: a + F.get(table, c))
        return value.rlike("[0-9]") & (total > MIN_RATIO * F.length(value))

    return spans(text, "random", 3, CANDIDATE, 0, 20, is_random)


def listed(found: Column) -> Column:
    return F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs(doc_id, text)``: counts per pattern and all spans.

    A NULL text holds none.  Repeated rows are each scanned; further columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ratios = train(docs)
    text = F.col("text")
    found = docs.select(
        "doc_id",
        *[spans(text, kind, i, p, g, n).alias(kind) for i, (kind, p, g, n) in enumerate(PATTERNS)],
        (random_spans(text, ratios) if ratios else F.array().cast(SPAN)).alias("random"),
    )
    kinds = [k for k, *_ in PATTERNS]
    return found.select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in kinds],
        F.sha2(listed(F.array_sort(F.concat(*kinds))), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat(*kinds, "random"))).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
