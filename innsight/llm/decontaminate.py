"""Benchmark passages in documents.

Every benchmark item has a SimHash over its words, and so has every document window of the same
length; a document shorter than the item is one window.  Fingerprints are cut into one block more than the Hamming radius, so two fingerprints
within the radius agree in a block; windows that agree with an item in a block and lie within the
radius are verified by the weighted Jaccard similarity of their shingles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 16, 4
RADIUS = BLOCKS - 1
ITEMS_PER_PASS = 20_000
SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str]) -> Counter:
    k = min(SHINGLE, len(words))
    return Counter(zip(*(words[i:] for i in range(k)))) if k else Counter()


def weighted_jaccard(a: Counter, b: Counter) -> float:
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared) if shared else 0.0


def fingerprints(words: list[str], length: int) -> np.ndarray:
    """SimHash, as bytes, of every window of ``length`` words."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype="<u8")
    votes = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).astype("i4") * 2 - 1
    sums = np.vstack([np.zeros((1, 64), "i4"), votes.cumsum(axis=0, dtype="i4")])
    return np.packbits(sums[length:] - sums[:-length] > 0, axis=1)


def block_values(prints: np.ndarray) -> np.ndarray:
    return np.stack([prints >> BLOCK_BITS, prints & 15], axis=2).reshape(len(prints), BLOCKS)


class Index:
    """Benchmark items by length, with the fingerprints that hold each block value."""

    def __init__(self, items: list[tuple[int, str]]):
        self.lengths: dict[int, dict] = {}
        self.starts: dict[tuple, set[int]] = {}
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            group = self.lengths.setdefault(len(words), {"items": [], "prints": []})
            group["items"].append((item_id, shingles(words)))
            group["prints"].append(fingerprints(words, len(words))[0])
            for shingle in shingles(words):
                self.starts.setdefault(shingle, set()).add(len(words))
        self.widths = {len(s) for s in self.starts}
        for group in self.lengths.values():
            group["prints"] = np.array(group["prints"])
            group["blocks"] = block_values(group["prints"])

    def regions(self, words: list[str]) -> dict[int, list[tuple[int, int]]]:
        """Word ranges, per item length, that share a shingle with an item of that length.  Windows
        elsewhere have similarity zero."""
        found: dict[int, list[tuple[int, int]]] = {}
        for k in self.widths:
            for at, shingle in enumerate(zip(*(words[i:] for i in range(k)))):
                for length in self.starts.get(shingle, ()):
                    low, high = max(0, at + k - length), min(len(words), at + length)
                    ranges = found.setdefault(length, [])
                    if ranges and low <= ranges[-1][1] and ranges[-1][1] - ranges[-1][0] < 10_000:
                        ranges[-1] = (min(low, ranges[-1][0]), max(high, ranges[-1][1]))
                    else:
                        ranges.append((low, high))
        return found

    def matches(self, words: list[str]) -> dict[int, tuple[float, int, int]]:
        """Best ``(similarity, first word, length)`` per item found in ``words``."""
        best: dict[int, tuple[float, int, int]] = {}
        for length, ranges in self.regions(words).items():
            group = self.lengths[length]
            size = min(length, len(words))
            # A window shares at most its own share of the item's shingles.
            if size < SIMILARITY * length:
                continue
            for low, high in ranges:
                prints = fingerprints(words[low:high], size)
                blocks = block_values(prints)
                for i, (item_id, wanted) in enumerate(group["items"]):
                    near = np.flatnonzero((blocks == group["blocks"][i]).any(axis=1))
                    apart = np.bitwise_count(prints[near] ^ group["prints"][i]).sum(axis=1)
                    for at in near[apart <= RADIUS] + low:
                        score = weighted_jaccard(shingles(words[at:at + size]), wanted)
                        if score >= SIMILARITY and score > best.get(item_id, (0.0,))[0]:
                            best[item_id] = (score, int(at), size)
        return best


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it contains, with the best place and similarity.

    ``docs(doc_id, text)`` are matched against ``benchmark(item_id, text)``.  The benchmark is the
    query set; it is taken in blocks of a fixed number of items, each matched in one pass over the
    documents.  Items and documents that are NULL or have no word match nothing; further columns
    are ignored.
    """
    def search(items: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = Index(items)
            for batch in batches:
                out = [
                    (doc_id, item_id, at, length, score)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for item_id, (score, at, length) in index.matches(words_of(text)).items()
                ]
                columns = [c.split()[0] for c in SCHEMA.split(", ")]
                yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64", "item_id": "Int64"})

        return docs.select("doc_id", "text").mapInPandas(run, SCHEMA)

    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for i in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        part = search([tuple(r) for r in block.collect()])
        found = part if found is None else found.union(part)
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_passages(docs, benchmark)
