"""Groups of documents whose word shingles are nearly the same.

Two sets of a given Jaccard similarity differ in a bounded number of shingles, so they share a key of
``near_keys``.  Bit parities of the sets then rule out nearly all pairs that are not similar enough, and
only the sets of the others are compared.  Equal sets are merged first, and documents that meet are first
compared with one of them only, so large groups of copies become components without listing their pairs;
what such a group leaves open is then compared in full, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.components import components
from innsight.llm.near_keys import (
    TEXTS, first_keys, inside, least_differing, meetings, mix, parity, part_keys, sized_parity, sums, word_hashes,
)
from innsight.llm.selection import only
from innsight.llm.storage import discard, in_steps, saved

PIVOT_TURNS = 2
# 64-bit numbers of parities for each set: few where documents meet, more for the pairs that pass, and
# still more for large sets.
PARITIES, MORE_PARITIES = 4, 32


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct ``size``-word shingles of each text, and their numbers; fewer words
    are one shingle."""
    # On bytes, lower() knows ASCII letters only.
    words, sizes = word_hashes([text.lower() for text in texts])
    length = np.minimum(sizes, size)
    counts = np.where(sizes > 0, sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    start, length = (np.cumsum(sizes) - sizes)[owner] + inside(counts), length[owner]
    tokens = length.astype("u8")
    for i in range(size):
        more = length > i
        tokens[more] = mix(tokens[more] ^ words[start[more] + i])
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return tokens[new], np.bincount(owner[new], minlength=len(sizes))


def identities(tokens: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit hashes of each set."""
    return [sums(mix(tokens, i), sizes).view("i8") for i in (0, 1)]


def size_classes(percent: int) -> np.ndarray:
    """Sizes at which classes of sets begin; similar sets are in the same class or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] * 5 // 4, starts[-1] * 100 // percent) + 1)
    return np.array(starts)


def set_keys(tokens: np.ndarray, sizes: np.ndarray, percent: int, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which similar sets share one, and the identity of each key's set."""
    names = identities(tokens, sizes)[0]
    own, above = (np.searchsorted(classes, n, "right") - 1 for n in (sizes, sizes * 100 // percent))
    found = []
    for kind, use in ((own, sizes > 0), (above, above > own)):
        t, n, name = tokens[np.repeat(use, sizes)], sizes[use], names[use]
        keys, owner, lacking = part_keys(t, n, 2 * (classes[kind[use] + 1] - 1) * (100 - percent) // (100 + percent))
        found.append((keys, name[owner]))
        t, n, name = t[np.repeat(lacking, n)], n[lacking], name[lacking]
        keys, owner = first_keys(t, n, n * (100 - percent) // 100)
        found.append((keys.view("u8"), name[owner]))
    return tuple(np.concatenate(part) for part in zip(*found))


def per_text(docs: DataFrame, schema: str, size: int, columns) -> DataFrame:
    """``doc_id`` and ``columns(tokens, sizes)`` of the shingle sets for every row of ``docs``."""
    names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), TEXTS):
                batch = whole.slice(start, TEXTS)
                sets = shingle_sets([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()], size)
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns(*sets))], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"doc_id bigint, {schema}")


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough."""
    def bits(tokens: np.ndarray, sizes: np.ndarray) -> list:
        differing = 2 * sizes * (100 - percent) / (100 + percent)
        return [sizes, pa.array(sized_parity(tokens, sizes, differing, MORE_PARITIES), pa.binary())]

    def lists(tokens: np.ndarray, sizes: np.ndarray) -> list:
        ends = np.concatenate([np.zeros(1, "i4"), np.cumsum(sizes)]).astype("i4")
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.view("i8")))]

    def with_both(pairs: DataFrame, schema: str, columns) -> DataFrame:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
        table = saved(per_text(only(docs, ends).dropDuplicates(["doc_id"]), schema, size, columns))
        tables.append(table)
        for key in ("a", "b"):
            pairs = pairs.join(table.toDF(key, *(f"{key}_{c}" for c in table.columns[1:])), key)
        return pairs

    def few_differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differing = least_differing(*(batch.column(f"{c}_bits").to_pylist() for c in "ab"))
            n = batch.column("a_n").to_numpy() + batch.column("b_n").to_numpy()
            near = differing * (100 + percent) <= n * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    tables = [saved(pairs.distinct())]
    passed = saved(with_both(tables[0], "n bigint, bits binary", bits).mapInArrow(few_differ, "a bigint, b bigint"))
    both = with_both(passed, "tokens array<bigint>", lists)
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    union = F.size("a_tokens") + F.size("b_tokens") - shared
    found = saved(both.where(100 * shared >= percent * union).select("a", "b"))
    discard(passed, *tables)
    return found


@in_steps
def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs(doc_id, text)``.

    Documents link when their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; a component is named by its smallest id.  A NULL or wordless text links with
    nothing.  Repeated rows are each returned; a row with a NULL id is its own, nameless component.
    Sets are made anew from the texts where they are needed, as they are larger than the texts.
    """
    docs = docs.select("doc_id", "text")
    bits = [f"s{i}" for i in range(PARITIES)]
    schema = ", ".join(f"{c} bigint" for c in ["n", "h1", "h2", *bits])
    all_sets = saved(per_text(docs, schema, size, lambda tokens, sizes: [
        sizes, *identities(tokens, sizes), *parity(tokens, sizes, PARITIES)]))
    filled = all_sets.where("n > 0 AND doc_id IS NOT NULL")
    classes = saved(filled.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), *[F.min(c).alias(c) for c in ["n", *bits]]))

    starts = size_classes(percent)
    tokens = all_sets.agg(F.sum("n")).first()[0] or 0
    met = saved(meetings(docs, lambda texts: set_keys(*shingle_sets(texts, size), percent, starts), tokens))
    heads = classes.select(F.col("h1").alias("name"), F.col("first").alias("doc_id"), "n", *bits)
    rows = saved(met.join(heads, "name").drop("name"))
    discard(met)

    differing = reduce(add, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"p.{c}"))) for c in bits])
    near = (F.col("n") * 100 >= F.col("p.n") * percent) & (F.col("p.n") * 100 >= F.col("n") * percent) & (
        differing * (100 + percent) <= (F.col("n") + F.col("p.n")) * (100 - percent))
    head = ["doc_id", "n", "component", *bits]

    def labelled(groups: DataFrame | None) -> DataFrame:
        if groups is None:
            return rows.withColumn("component", F.col("doc_id"))
        named = rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        return named.withColumn("component", F.coalesce("component", "doc_id"))

    def linked(rows: DataFrame, others: DataFrame, apart) -> DataFrame:
        """Links between ``rows`` and ``others(k, p)`` of the same key."""
        pairs = rows.join(others, (F.col("key") == F.col("k")) & apart & near)
        return verified(pairs.select(F.col("doc_id").alias("a"), F.col("p.doc_id").alias("b")), docs, size, percent)

    links = groups = None
    for turn in range(PIVOT_TURNS):
        named = labelled(groups)
        pivot = F.min(F.struct(F.xxhash64(F.lit(turn), "doc_id"), *head)).alias("p")
        found = linked(named, named.groupBy(F.col("key").alias("k")).agg(pivot), F.col("component") != F.col("p.component"))
        links = found if links is None else links.union(found)
        groups = saved(components(links))

    named = labelled(groups)
    open_ = named.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    named = saved(named.join(open_.select("key"), "key", "left_semi"))
    others = named.select(F.col("key").alias("k"), F.struct(*head).alias("p"))
    links = links.union(linked(named, others, F.col("component") < F.col("p.component")))
    groups = components(links)
    discard(rows, named)

    named = classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
    named = saved(named.select("h1", "h2", F.coalesce("component", "first").alias("component_id")))
    own = all_sets.select("doc_id", F.col("n").alias("n_shingles"), "h1", "h2").join(named, ["h1", "h2"], "left")
    is_linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return own.select(
        "doc_id", "n_shingles", F.when(is_linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-equal documents by three-word shingles at a similarity of 0.9."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=90)
