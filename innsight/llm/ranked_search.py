"""The best-matching documents of every query text, by an exact dual-tree search.

A document is a vector of term contributions and a query a vector of term weights; the score is their
product.  Documents of a batch and queries are each filed in a binary tree whose nodes hold the
maximum of every coordinate.  The product of two nodes bounds all scores between them, so a pair of
nodes is left out when that bound is below the weakest k-th score of its queries so far.

Weights and contributions are whole numbers and every sum stays below 2**53, so the matrix products
in doubles are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 10
ITEMS_PER_PASS = 500
ITEM_LEAF, DOC_LEAF = 8, 32
CELLS = 2_000_000
GROUPS = 256
NO_ID = np.iinfo("i8").max

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z change case.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms_of(text: bytes | str | None) -> list[bytes]:
    if isinstance(text, str):
        text = text.encode()
    return (text or b"").translate(TERM_BYTES).split()


class Node:
    """Rows ``start`` to ``end`` of a matrix with the maximum of each column."""

    def __init__(self, rows: np.ndarray, start: int, end: int, leaf: int):
        self.start, self.end = start, end
        self.parts: list[Node] = []
        if end - start > leaf:
            middle = (start + end) // 2
            self.parts = [Node(rows, start, middle, leaf), Node(rows, middle, end, leaf)]
            self.top = np.maximum(self.parts[0].top, self.parts[1].top)
        else:
            self.top = rows[start:end].max(axis=0)


def together(rows: np.ndarray) -> np.ndarray:
    """An order that puts rows with the same strongest column side by side."""
    return np.argsort(rows.argmax(axis=1), kind="stable")


class Queries:
    """The queries of one pass with their best documents so far."""

    def __init__(self, items: dict[int | None, set[bytes]], weights: dict[bytes, int], k: int):
        self.k = k
        self.column = {t: c for c, t in enumerate(weights)}
        self.weights = np.array(list(weights.values()), "f8")
        rows = np.zeros((len(items), len(weights)))
        for row, terms in zip(rows, items.values()):
            columns = [self.column[t] for t in terms if t in self.column]
            row[columns] = self.weights[columns]
        order = together(rows)
        self.rows = rows[order]
        self.ids = [list(items)[i] for i in order]
        self.tree = Node(self.rows, 0, len(items), ITEM_LEAF)
        self.best = [(np.zeros(0), np.zeros(0, "i8")) for _ in items]
        # The score a document must reach to matter: the k-th best, or 1.
        self.needed = np.ones(len(items))

    def search(self, ids: np.ndarray, docs: np.ndarray) -> None:
        """Compare with documents given as rows of term contributions."""
        order = together(docs * self.weights)
        self.doc_ids, self.docs = ids[order], docs[order]
        self._visit(self.tree, Node(self.docs, 0, len(docs), DOC_LEAF))

    def _visit(self, a: Node, b: Node) -> None:
        if a.top @ b.top < self.needed[a.start:a.end].min():
            return
        if a.parts and (not b.parts or a.end - a.start > b.end - b.start):
            for part in a.parts:
                self._visit(part, b)
        elif b.parts:
            for part in sorted(b.parts, key=lambda p: -(a.top @ p.top)):
                self._visit(a, part)
        else:
            self._score(a, b)

    def _score(self, a: Node, b: Node) -> None:
        scores = self.rows[a.start:a.end] @ self.docs[b.start:b.end].T
        reach = scores >= self.needed[a.start:a.end, None]
        for i in np.flatnonzero(reach.any(axis=1)):
            item = a.start + i
            found = np.concatenate([self.best[item][0], scores[i, reach[i]]])
            ids = np.concatenate([self.best[item][1], self.doc_ids[b.start:b.end][reach[i]]])
            first = np.lexsort((ids, -found))[:self.k]
            self.best[item] = found[first], ids[first]
            if len(first) == self.k:
                self.needed[item] = found[first[-1]]


def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[bytes]]]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            yield doc_id, terms_of(text.as_py())


def corpus_statistics(docs: DataFrame, vocabulary: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, all their terms, and for each term of ``vocabulary`` its documents."""
    known = sorted(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = dict.fromkeys(known, 0)
        n = total = 0
        for _, terms in texts(batches):
            n += bool(terms)
            total += len(terms)
            for term in holding.keys() & set(terms):
                holding[term] += 1
        rows = [(i, c, 0) for i, c in enumerate(holding.values()) if c] + [(-1, n, total)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["term", "n", "total"])

    parts = docs.mapInArrow(count, "term bigint, n bigint, total bigint")
    sums = {r[0]: r for r in parts.groupBy("term").agg(F.sum("n"), F.sum("total")).collect()}
    _, n, total = sums.pop(-1, (-1, 0, 0))
    return n, total, {known[i]: r[1] for i, r in sums.items()}


def term_weight(n: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * n + 2) / (2 * holding + 1)))


def _search(docs: DataFrame, items: dict[int | None, set[bytes]], k: int) -> DataFrame:
    n, total, holding = corpus_statistics(docs, set().union(*items.values()))
    weights = {t: term_weight(n, c) for t, c in holding.items()}

    def contributions(rows: list[list[int]], lengths: list[int]) -> np.ndarray:
        width = len(weights)
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        cells = row * width + np.array([c for r in rows for c in r], "i8")
        cells, tf = np.unique(cells, return_counts=True)
        norm = 10 + 90 * np.array(lengths, "i8") * n // total
        out = np.zeros(len(rows) * width)
        out[cells] = 1_000_000_000 * tf // (1000 * tf + 8 * norm[cells // width])
        return out.reshape(len(rows), width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(items, weights, k)
        column = queries.column
        ids, rows, lengths = [], [], []
        for doc_id, terms in texts(batches):
            columns = [column[t] for t in terms if t in column]
            if columns:
                ids.append(NO_ID if doc_id is None else doc_id)
                rows.append(columns)
                lengths.append(len(terms))
            if len(rows) * len(column) >= CELLS:
                queries.search(np.array(ids, "i8"), contributions(rows, lengths))
                ids, rows, lengths = [], [], []
        if rows:
            queries.search(np.array(ids, "i8"), contributions(rows, lengths))
        found = [
            (item, None if doc == NO_ID else doc, int(score))
            for item, (scores, docs_) in zip(queries.ids, queries.best)
            for score, doc in zip(scores.tolist(), docs_.tolist())
        ]
        if found:
            columns = [pa.array(x, pa.int64()) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return docs.mapInArrow(run if weights else lambda batches: iter(()), "item_id bigint, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` highest-scoring documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; only scores above 0 count and
    equal scores rank by ascending id, a NULL id last.  An item has each of its terms once; texts
    that share an item id are one item.  Texts that are NULL or without terms match nothing, repeated
    document rows are ranked each, further columns are ignored.

    The items are the query set: they are taken in passes of about ``ITEMS_PER_PASS``, each reading
    the documents twice (statistics, search).  Every task hands on ``k`` rows per item at most.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    items = items.select(F.col("item_id").cast("bigint"), "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for i in range(passes):
        block: dict[int | None, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect():
            block.setdefault(item, set()).update(terms_of(text))
        if any(block.values()):
            found = found.union(_search(docs, block, k))
    # Ranked in groups of documents first, so that no task sorts the rows of all tasks for an item.
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    group = F.pmod(F.xxhash64("doc_id", "score"), F.lit(GROUPS))
    near = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", group).orderBy(*order)))
    ranked = near.where(F.col("rank") <= k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return best_documents(docs, items)
