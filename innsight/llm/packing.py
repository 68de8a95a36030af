"""Packing of tokenised documents into training sequences by bounded-space online best fit.

Every task keeps a fixed number of open sequences, filed by free space; the occupied sizes form a
bitset, so the tightest fit is found by one bit operation.  When all are open and none fits, the
fullest closes.  Pieces leave the task as they are placed, so memory does not grow with the input.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

CAPACITY = 1024
OPEN_BINS = 512
END_ID = 2
PART_CHARS = 1_000_000
# Tokens that a task holds before it passes them on.
HELD_TOKENS = 1 << 18
# A tokenizer's word never spans a space that follows other text, so long texts are cut there.
CUT = re.compile(r"(?<=\S)(?= \S)")
# How byte-level BPE divides text into words before it merges bytes, and its one special token.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint, "
    "ids array<int>"
)


class OpenBins:
    """At most ``limit`` open bins of one capacity."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.by_free: dict[int, list[int]] = {}
        self.sizes = 0
        self.count = 0

    def _take(self, free: int) -> int:
        ids = self.by_free[free]
        found = ids.pop()
        if not ids:
            self.sizes &= ~(1 << free)
        self.count -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """``(bin, offset)`` of a piece: the open bin it fills best, else a new one."""
        fitting = self.sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            found = self._take(free)
        else:
            if self.count >= self.limit:
                self._take((self.sizes & -self.sizes).bit_length() - 1)
            free, found = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(found)
            self.sizes |= 1 << left
            self.count += 1
        return found, self.capacity - free


def load_tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a file with one base64 token and its rank per line."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    name = os.path.basename(ranks_file)
    return tiktoken.Encoding(name, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def text_parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PART_CHARS:
        cut = CUT.search(text, start + PART_CHARS)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Cut a document into full pieces after a first one that takes the remainder."""
    start, end = 0, len(ids) % capacity or capacity
    while start < len(ids):
        yield start, ids[start:end]
        start, end = end, end + capacity


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, open_bins: int = OPEN_BINS) -> DataFrame:
    """Place every document of ``docs(doc_id, text)`` in sequences of ``capacity`` tokens.

    Returns one row per piece with its place and token ids.  A NULL or empty text is its end token
    alone.  Repeated rows are each packed; further columns are ignored.  ``tokenizer_file`` holds the
    ranks of a byte-level BPE and must be readable on every executor.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_file)
        bins = OpenBins(capacity, open_bins, TaskContext.get().partitionId() << 36)
        columns = [c.split()[0] for c in SCHEMA.split(", ")]

        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

        for batch in batches:
            out, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                parts = [tokenizer.encode_to_numpy(part, allowed_special="all") for part in text_parts(text or "")]
                ids = np.concatenate([*parts, [END_ID]]).astype("<u4")
                for n, (start, piece) in enumerate(pieces(ids, capacity)):
                    found, offset = bins.place(len(piece))
                    crc = zlib.crc32(piece.tobytes())
                    out.append((doc_id, n, start, len(piece), crc, found, offset, piece.view("<i4")))
                    held += len(piece)
                    if held >= HELD_TOKENS:
                        yield table(out)
                        out, held = [], 0
            yield table(out)

    return docs.select("doc_id", "text").mapInPandas(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each document lies in the training sequences, with a checksum of its tokens."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer).drop("ids")
