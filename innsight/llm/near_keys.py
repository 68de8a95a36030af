"""Keys on which nearly equal collections of tokens meet, and no others do but by rare chance.

The tokens of a collection are dealt by their value into one part more than two similar collections
can have differing tokens.  So at least one part is the same in both, and its sum is their common key.
Such a key stands for many tokens at once: a word, phrase or passage that is frequent in otherwise
different texts brings none of them together.

A part without tokens says nothing.  Collections that have one also use their first tokens in a fixed
order as keys, one more than may be lacking in the other, of which both then share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
# Tokens of the corpus per bucket of keys, texts read and keys held back at a time.
BUCKET, TEXTS, HELD = 1 << 20, 500, 1 << 20


def mix(values: np.ndarray, by: int = 0) -> np.ndarray:
    """Another hash of each hash."""
    values = (values ^ (values >> np.uint64(32))) * MIX[by]
    return (values ^ (values >> np.uint64(29))) * MIX[by - 1]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts`` and the number of words of each."""
    # On bytes, split() knows ASCII white space only.
    words = [text.split() for text in texts]
    sizes = np.fromiter(map(len, words), "i8", len(words))
    every = (xxhash.xxh3_64_intdigest(w) for ws in words for w in ws)
    return np.fromiter(every, "u8", int(sizes.sum())), sizes


def inside(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the collections of these sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each collection's values, modulo 2^64."""
    total = np.concatenate([np.zeros(1, "u8"), np.cumsum(values, dtype="u8")])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def parity_bits(tokens: np.ndarray, sizes: np.ndarray, longs: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls on each of ``64 * longs`` bits of their collection, one
    collection after the other."""
    bit = mix(tokens, 1) >> np.uint64(40)
    place = np.repeat(np.cumsum(longs) - longs, sizes) + (bit >> np.uint64(6)).astype("i8") % np.repeat(longs, sizes)
    found = np.zeros(int(longs.sum()), "u8")
    np.bitwise_xor.at(found, place, np.uint64(1) << (bit & np.uint64(63)))
    return found


def parity(tokens: np.ndarray, sizes: np.ndarray, longs: int) -> list[np.ndarray]:
    """Whether an odd number of tokens falls on each of ``64 * longs`` bits.  Two collections differ in
    at least as many tokens as bits."""
    found = parity_bits(tokens, sizes, np.full(len(sizes), longs))
    return [found[i::longs].view("i8") for i in range(longs)]


def sized_parity(tokens: np.ndarray, sizes: np.ndarray, differing: np.ndarray, least: int) -> list[bytes]:
    """The parities of each collection on four bits or more for each of the ``differing`` tokens that
    similar ones may have, and on ``64 * least`` bits at least.  With fewer bits than twice that many
    tokens, collections without any common token would not stand out.

    The number of bits doubles from step to step, for ``least_differing``.
    """
    doublings = np.ceil(np.log2(np.maximum(differing / (16 * least), 1))).astype("i8")
    longs = least << doublings
    found, ends = parity_bits(tokens, sizes, longs), np.cumsum(longs)
    return [found[end - n:end].tobytes() for end, n in zip(ends, longs)]


def least_differing(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """In how many tokens the collections of each pair of ``sized_parity`` differ at least."""
    lengths = np.array([[len(x) // 8, len(y) // 8] for x, y in zip(a, b)], "i8").reshape(-1, 2)
    found = np.zeros(len(lengths), "i8")
    for both in np.unique(lengths, axis=0):
        at, common = np.flatnonzero((lengths == both).all(1)), both.min()
        # Parities on more bits, folded, are those on fewer.
        x, y = (np.bitwise_xor.reduce(np.frombuffer(b"".join([bits[i] for i in at]), "u8").reshape(len(at), -1, common), 1)
                for bits in (a, b))
        found[at] = np.bitwise_count(x ^ y).sum(1, dtype="i8")
    return found


def part_keys(tokens: np.ndarray, sizes: np.ndarray, differing: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys for collections of which similar ones have up to ``differing`` tokens not in common, with the
    number of the collection of each key, and which collections have a part without tokens."""
    parts = differing + 1
    starts = np.cumsum(parts) - parts
    slot = np.repeat(starts, sizes) + ((mix(tokens) >> np.uint64(20)) % np.repeat(parts, sizes).astype("u8")).astype("i8")
    total = np.zeros(int(parts.sum()), "u8")
    np.add.at(total, slot, mix(tokens, 2))
    filled = np.zeros(len(total), bool)
    filled[slot] = True
    owner = np.repeat(np.arange(len(sizes)), parts)
    keys = mix(total + mix((inside(parts) + (parts[owner] << 32)).astype("u8"), 1))
    lacking = np.zeros(len(sizes), bool)
    lacking[owner[~filled]] = True
    return keys[filled], owner[filled], lacking


def first_keys(tokens: np.ndarray, sizes: np.ndarray, lacking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``lacking`` + 1 different tokens of each collection by value, and their collections."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    tokens, owner = tokens[new], owner[new]
    first = inside(np.bincount(owner, minlength=len(sizes))) <= lacking[owner]
    return mix(tokens[first], 1), owner[first]


def pairs_once(keys: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The different pairs of key and name, sorted, as rows of two."""
    order = np.lexsort((names, keys))
    rows = np.stack([keys[order].view("i8"), names[order].view("i8")], 1)
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(1)
    return rows[new]


def meetings(docs: DataFrame, keys_of: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], tokens: int) -> DataFrame:
    """``(key, name)`` for each key that collections of different names have.

    ``keys_of`` gives the keys in some texts of ``docs(text)`` and the name of the collection of each.
    Keys travel packed by bucket, and there are as many buckets as ``tokens``, the size of the corpus, asks for.
    """
    buckets = tokens // BUCKET + 1

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(held)
        rows = pairs_once(rows[:, 0], rows[:, 1])
        bucket = (mix(rows[:, 0].view("u8"), 2) >> np.uint64(16)) % np.uint64(buckets)
        rows = rows[np.argsort(bucket, kind="stable")]
        counts = np.bincount(bucket.astype("i8"), minlength=buckets)
        ends, there = np.cumsum(counts), np.flatnonzero(counts)
        data = [rows[ends[b] - counts[b]:ends[b]].tobytes() for b in there]
        return pa.RecordBatch.from_arrays([pa.array(there, pa.int64()), pa.array(data, pa.binary())], ["bucket", "data"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            for start in range(0, len(texts), TEXTS):
                keys, names = keys_of([t or b"" for t in texts.slice(start, TEXTS).to_pylist()])
                held.append(pairs_once(keys, names))
                size += len(held[-1])
                if size >= HELD:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    def meet(bucket: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(d, "i8").reshape(-1, 2) for d in bucket.column("data").to_pylist()])
        rows = pairs_once(rows[:, 0], rows[:, 1])
        same = np.zeros(len(rows) + 1, bool)
        same[1:-1] = rows[1:, 0] == rows[:-1, 0]
        rows = rows[same[1:] | same[:-1]]
        return pa.table({"key": rows[:, 0], "name": rows[:, 1]})

    sent = docs.select("text").mapInArrow(send, "bucket bigint, data binary")
    return sent.groupBy("bucket").applyInArrow(meet, "key bigint, name bigint")
