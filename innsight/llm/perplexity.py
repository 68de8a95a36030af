"""Document quality by a language model trained on trusted text.

The model is an interpolated modified Kneser-Ney bigram model over words.  Word pairs seen once are
counted but then left to the lower order, which keeps the table of weights a fraction of the text.
A bounded number of the most frequent entries goes to every task and scores most words where they are
read.  The other entries are joined by key, so neither the model nor the vocabulary has to fit into
one machine.  Of the words that a task cannot score itself, a bit table of fixed size tells it most of
those that the model lacks; the rest go to the join.

Fluent text can still be toxic.  A second model, of the words in toxic text, backs off to the first;
what a document gains when a few of its words may come from it is the document's toxicity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm.selection import only, sent_if_few
from innsight.llm.storage import discard, in_steps, saved
from innsight.llm.words import words
from innsight.session import work_folder

QUANTILE = 0.99
MARGIN = 1.1
HELD_OUT = 5
# Held-out texts that a language needs for a threshold of its own.
MIN_HELD_OUT = 50
# Share of words taken to come from the toxic model.
TOXIC_SHARE = 0.01
# Word pairs seen less often have no weight of their own.
MIN_PAIRS = 2
# Entries of the model sent to every task, and the size in bits (a prime) of the table of the others.
FREQUENT, BITS = 1 << 20, 134_217_689
# Texts scored at a time.
TEXTS = 200

# The marks before and after a text; 0 stands for no word.
START, END = 1, 2


def word_ids(docs: DataFrame) -> DataFrame:
    """``(doc_id, w)``: the words of ``docs(doc_id, text)`` as hashes, between two marks; texts
    without a word are left out."""
    ids = docs.select("doc_id", F.transform(words(F.col("text")), lambda w: F.hash(w)).alias("w"))
    return ids.where(F.size("w") > 0).select("doc_id", F.concat(F.array(F.lit(START)), "w", F.array(F.lit(END))).alias("w"))


def pair_key(v: Column, w: Column) -> Column:
    """Two word hashes as one number; ``v`` = 0 gives the key of a single word."""
    return F.shiftleft(v.cast("bigint"), 32).bitwiseOR(w.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))


def halves(key: Column) -> tuple[Column, Column]:
    """The word hashes of a pair's key."""
    low = key.bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftright(key, 32).cast("int"), F.when(low < 1 << 31, low).otherwise(low - (1 << 32)).cast("int")


def discounts(counts: DataFrame) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two and more, from the counts of counts."""
    n1, n2, n3, n4 = counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4)]).first()
    if not (n1 and n2 and n3):
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.1), i - 0.05) for i, d in enumerate(raw, 1))


def discount(n: Column, by: tuple[float, float, float]) -> Column:
    return F.when(n == 1, by[0]).when(n == 2, by[1]).otherwise(by[2])


@dataclass
class Model:
    """``weights(key, weight, toxic, n)`` by word or word pair, the log-probability of an unknown
    word, and the probability ``q`` of each word in ``vocabulary(w, q)``.

    An unseen pair has the probability gamma(v) * q(w), so its logarithm is one weight per word;
    a seen pair adds the difference to its own probability.  One lookup thus scores everything.
    ``n`` is how often an entry was seen.
    """

    weights: DataFrame
    unknown: float
    vocabulary: DataFrame


def pair_counts(docs: DataFrame) -> DataFrame:
    """``(key, n)``: how often each pair of words in a row occurs."""
    w = F.col("w")
    pairs = F.zip_with(F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w)), pair_key)
    return word_ids(docs).select(F.explode(pairs).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def train(trusted: DataFrame) -> Model:
    """Fit the model on every text of ``trusted(doc_id, text)``."""
    counts = saved(pair_counts(trusted))
    by = discounts(counts)
    n = F.col("n")
    v, w = halves(F.col("key"))
    # Per word, the different words before it and its occurrences before another.
    ends = F.array(
        F.struct(w.alias("w"), F.lit(1).cast("bigint").alias("kinds"), F.lit(0).cast("bigint").alias("total")),
        F.struct(v.alias("w"), F.lit(0).cast("bigint").alias("kinds"), n.alias("total")),
    )
    seen = counts.select(F.inline(ends)).groupBy("w").agg(F.sum("kinds").alias("n"), F.sum("total").alias("total"))
    seen = saved(seen)
    kinds = seen.where("n > 0")
    lower = discounts(kinds)
    # Words with one word before them count as unknown; all of their share goes to unknown words.
    taken = F.when(n < MIN_PAIRS, n).otherwise(discount(n, lower))
    size, total, removed = kinds.agg(F.count(F.lit(1)), F.sum("n"), F.sum(taken)).first()
    unknown = (removed / total if total else 1.0) / (size + 1)

    kept = counts.where(n >= MIN_PAIRS).select("key", "n", v.alias("v"), w.alias("w"), (n - discount(n, by)).alias("own"))
    owned = kept.groupBy("v").agg(F.sum("own").alias("owned")).withColumnRenamed("v", "w")
    gamma = F.when(F.col("total") > 0, 1 - F.coalesce("owned", F.lit(0.0)) / F.col("total")).otherwise(1.0)
    table = seen.where((n >= MIN_PAIRS) | (F.col("total") >= MIN_PAIRS)).join(owned, "w", "left")
    table = saved(table.select("w", "total", gamma.alias("gamma"), ((n - taken) / F.lit(total or 1) + unknown).alias("q")))

    by_word = sent_if_few(table)
    pairs = kept.join(by_word.select(F.col("w").alias("v"), "total", "gamma"), "v")
    pairs = pairs.join(by_word.select("w", "q"), "w", "left")
    backoff = F.col("gamma") * F.coalesce("q", F.lit(unknown))
    pairs = saved(pairs.select("key", F.log((F.col("own") / F.col("total") + backoff) / backoff).alias("weight"), "n"))
    discard(counts, seen)
    single = table.select(
        pair_key(F.lit(0), F.col("w")).alias("key"),
        (F.log(F.col("gamma") * F.col("q")) - math.log(unknown)).alias("weight"), F.col("total").alias("n"),
    )
    weights = pairs.union(single).select("key", "weight", F.lit(0.0).alias("toxic"), "n")
    return Model(weights, math.log(unknown), table.select("w", "q"))


def with_toxic_words(model: Model, toxic: DataFrame) -> Model:
    """``model`` with the evidence that each word of ``toxic(doc_id, text)`` gives for toxic text.

    Like the lower order of the model itself, this counts the different words before a word, so one
    text that repeats itself counts little.
    """
    follower = halves(F.col("key"))[1].alias("w")
    kinds = saved(pair_counts(toxic).groupBy(follower).agg(F.count(F.lit(1)).alias("n")))
    by = discounts(kinds)
    n = F.col("n")
    total, removed = kinds.agg(F.sum("n"), F.sum(discount(n, by))).first()
    if not total:
        return model
    # A word that toxic text lacks is this much less likely there; it is the zero of the scale.
    lacking = removed / total
    ratio = (n - discount(n, by)) / total / F.coalesce("q", F.lit(math.exp(model.unknown))) + lacking
    gain = F.log((1 - TOXIC_SHARE + TOXIC_SHARE * ratio) / (1 - TOXIC_SHARE + TOXIC_SHARE * lacking))
    found = kinds.join(model.vocabulary, "w", "left").select(
        pair_key(F.lit(0), F.col("w")).alias("key"), F.lit(0.0).alias("weight"), gain.alias("toxic"), "n"
    )
    single = F.shiftright("key", 32) == 0
    words_ = model.weights.where(single).union(found).groupBy("key").agg(*[F.sum(c).alias(c) for c in ("weight", "toxic", "n")])
    return Model(model.weights.where(~single).union(words_), model.unknown, model.vocabulary)


def lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in the sorted ``table``, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), "i8"), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def collected(table: DataFrame) -> list[np.ndarray]:
    """The columns of ``table``, with the memory of the transfer given back."""
    found = table.toArrow()
    columns = [np.array(column) for column in found.columns]
    del found
    pa.default_memory_pool().release_unused()
    return columns


def bit_table(keys: DataFrame) -> np.ndarray:
    """``BITS`` bits, of which those at the remainders of all ``keys(key)`` are set."""
    place = F.pmod("key", F.lit(BITS)).alias("p")
    found = keys.select(place).groupBy(F.expr("cast(p div 64 as int)").alias("i")).agg(
        F.expr("bit_or(shiftleft(1L, cast(p % 64 as int)))").alias("b")
    )
    i, b = collected(found)
    bits = np.zeros(BITS // 64 + 1, "i8")
    bits[i] = b
    return bits


def perplexity(docs: DataFrame, model: Model, frequent: int = FREQUENT) -> DataFrame:
    """``(doc_id, perplexity, toxicity)`` of each document that has a word.

    Up to ``frequent`` entries, those seen most often, are looked up in the task that reads a text,
    all others by a join; the number decides on the work only, not on the result.
    """
    weights = saved(model.weights)
    # The lowest count that still leaves no more than ``frequent`` entries at or above it.
    above = F.sum("count").over(Window.orderBy(F.desc("n")))
    cut = weights.groupBy("n").count().select("n", above.alias("above")).where(F.col("above") <= frequent)
    cut = cut.agg(F.min("n")).first()[0]
    often = F.lit(False) if cut is None else F.col("n") >= cut
    rare = weights.where(~often)
    known, *gains = collected(weights.where(often).select("key", "weight", "toxic"))
    order = np.argsort(known)
    known, gains = known[order], [gain[order] for gain in gains]
    del order
    bits = bit_table(rare)

    def sums(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Per text its size, the sums of the known weights, and the keys left to the join."""
        sizes = np.diff(batch.column("w").offsets.to_numpy())
        doc = np.repeat(np.arange(len(sizes)), sizes)
        w = batch.column("w").flatten().to_numpy().astype("i8")
        low = w & 0xFFFFFFFF
        inside = doc[1:] == doc[:-1]
        keys = np.concatenate([low, ((w[:-1] << 32) | low[1:])[inside]])
        doc = np.concatenate([doc, doc[1:][inside]])
        at, found = lookup(known, keys)
        values = [pa.array(np.bincount(doc[found], gains[i][at[found]], len(sizes)).astype("f8")) for i in (0, 1)]
        place = keys % BITS
        rest = np.flatnonzero(~found & ((bits[place >> 6] >> (place & 63)) & 1 == 1))
        rest = rest[np.argsort(doc[rest], kind="stable")]
        ends = np.concatenate([[0], np.cumsum(np.bincount(doc[rest], minlength=len(sizes)))])
        left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[rest]))
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *values, left]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "weight", "toxic", "rest"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                yield sums(batch.slice(start, TEXTS))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n bigint, weight double, toxic double, rest array<bigint>"
    scored = word_ids(docs).mapInArrow(score, schema)
    scored = saved(scored)
    joined = scored.select("doc_id", F.explode("rest").alias("key")).join(rare, "key")
    parts = scored.select("doc_id", "n", F.lit(1).alias("texts"), "weight", "toxic").union(
        joined.select("doc_id", F.lit(0), F.lit(0), "weight", "toxic")
    )
    whole = parts.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n", "texts", "weight", "toxic")])
    events = F.col("n") - F.col("texts")
    total = F.col("n") * model.unknown + F.col("weight")
    result = saved(
        whole.select("doc_id", F.exp(-total / events).alias("perplexity"), (F.col("toxic") / events).alias("toxicity")))
    discard(weights, scored)
    return result


@in_steps
def classify(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """``(doc_id, perplexity, threshold, toxic, kept)`` for each id of ``docs(doc_id, text, lang)``.

    Texts that ``labels(doc_id, quality, toxic)`` call good and not toxic are trusted.  One in
    ``HELD_OUT`` of them stays out of the training and sets its language's threshold: ``margin``
    times the ``quantile`` of their perplexities.  A language with fewer than ``MIN_HELD_OUT`` such
    texts uses the threshold over all languages.  A document is toxic, and not kept, if its toxicity by the texts
    labelled toxic is above the ``quantile`` of the held-out ones.  Documents without a word are not kept; without any trusted text
    all others are.  Rows sharing an id count as one document; a NULL id is left out.
    """
    work_folder(docs.sparkSession)
    docs = docs.select("doc_id", "text", "lang").where("doc_id IS NOT NULL")
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    model = train(only(docs, good.where(~held_out)))
    model = with_toxic_words(model, only(docs, labels.where("toxic = 1").select("doc_id")))
    scores = perplexity(docs, model)
    langs = docs.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    scored = langs.join(scores, "doc_id", "left")
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("own")
    sample = scored.join(good.where(held_out), "doc_id", "left_semi")
    overall, most = sample.agg(limit, F.percentile_approx("toxicity", quantile, 10_000)).first()
    limits = sample.groupBy(F.col("lang").alias("l")).agg(limit, F.count("perplexity").alias("texts"))
    limits = limits.where(F.col("texts") >= MIN_HELD_OUT).drop("texts")
    threshold = F.coalesce("own", F.lit(overall if overall is not None else float("inf")))
    judged = scored.join(limits, F.col("lang").eqNullSafe(F.col("l")), "left").withColumn("threshold", threshold)
    toxic = F.coalesce(F.col("toxicity") > F.lit(most if most is not None else float("inf")), F.lit(False))
    kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)) & ~toxic
    return judged.select("doc_id", "perplexity", "threshold", toxic.alias("toxic"), kept.alias("kept"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document, whether it is toxic, and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return classify(docs, labels)
