"""Stretches of words that repeat over and over, and texts without the repeats.

A run is a maximal stretch with smallest period q that holds at least ``MIN_REPEATS`` periods.  The
pairs ``(i, i + q)`` of a harmonic grid (i in steps of (MIN_REPEATS - 1) * q) meet every run of
period q, and the longest common extensions of such a pair in both directions are the run.

Extensions are found with a difference cover modulo 7: whatever two positions are, a common shift
of at most six words leads both to sampled ones.  Only sampled suffixes are sorted; the common
prefix of two of them is a range minimum, read from a sparse table.  The texts of one batch are laid
end to end with separators that occur once, so that all steps are array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
BATCH_WORDS = 500_000
GRID_PAIRS = 1_000_000

STEP = 7
COVER = (0, 1, 3)
SAMPLES = len(COVER)
# Place of a residue in the cover, and the shift that brings two residues into it.
PLACE = np.array([COVER.index(r) if r in COVER else -1 for r in range(STEP)])
SHIFT = np.array([
    [next(d for d in range(STEP) if {(a + d) % STEP, (b + d) % STEP} <= set(COVER)) for b in range(STEP)]
    for a in range(STEP)
])

SCHEMA = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


def agreeing(words: np.ndarray, i: np.ndarray, j: np.ndarray, limit: int | np.ndarray) -> np.ndarray:
    """Number of equal words from ``i`` and ``j`` on, counted up to ``limit`` (at most STEP)."""
    count = np.zeros(len(i), "i8")
    going = np.ones(len(i), bool)
    for k in range(STEP):
        going &= (words[i + k] == words[j + k]) & (k < limit)
        count += going
    return count


class Extensions:
    """Longest common extensions to the right of two positions of the same text.

    ``words`` ends every text with a number that occurs once; ``text`` numbers the texts.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.words = np.concatenate([words, np.iinfo("i8").min + np.arange(2 * STEP)])
        groups = len(words) // STEP + 1
        self.at = (np.arange(groups)[:, None] * STEP + np.array(COVER)).ravel()
        text = np.concatenate([text, np.full(2 * STEP, text[-1] + 1)])
        levels = self._sort(text)
        self.rank = levels[-1]
        self._common_prefixes(levels)

    def _sort(self, text: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 1, 2, 4, ... steps of words."""
        n = len(self.at)
        keys = [self.words[self.at + k] for k in range(STEP)][::-1] + [text[self.at]]
        order = np.lexsort(keys)
        new = np.zeros(n, bool)
        for key in keys:
            new[1:] |= np.diff(key[order]) != 0
        first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank = np.empty(n + 1, "i8")
        rank[order], rank[n] = first, -1
        levels, ahead = [rank], SAMPLES
        while True:
            tied = np.flatnonzero(np.bincount(rank[:n], minlength=n)[rank[:n]] > 1)
            if not len(tied):
                return levels
            major, minor = rank[tied], rank[np.minimum(tied + ahead, n)]
            order = np.lexsort((minor, major))
            tied, major, minor = tied[order], major[order], minor[order]
            at = np.arange(len(tied))
            group = np.concatenate([[True], np.diff(major) != 0])
            start = np.maximum.accumulate(np.where(group, at, 0))
            split = group | np.concatenate([[True], np.diff(minor) != 0])
            rank = rank.copy()
            rank[tied] = major + np.maximum.accumulate(np.where(split, at, 0)) - start
            levels.append(rank)
            ahead *= 2

    def _common_prefixes(self, levels: list[np.ndarray]) -> None:
        n = len(self.at)
        order = np.empty(n, "i8")
        order[self.rank[:n]] = np.arange(n)
        a, b = order[:-1].copy(), order[1:].copy()
        steps = np.zeros(n - 1, "i8")
        for k in range(len(levels) - 1, -1, -1):
            same = levels[k][np.minimum(a, n)] == levels[k][np.minimum(b, n)]
            same &= (a < n) & (b < n)
            steps += same << k
            a += same * (SAMPLES << k)
            b += same * (SAMPLES << k)
        inside = (a < n) & (b < n)
        common = steps * STEP
        common[inside] += agreeing(self.words, self.at[a[inside]], self.at[b[inside]], STEP)
        self.minima = [common]
        while 2 << len(self.minima) - 1 <= len(common):
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        shift = SHIFT[i % STEP, j % STEP]
        found = agreeing(self.words, i, j, shift)
        far = np.flatnonzero(found == shift)
        i, j = i[far] + shift[far], j[far] + shift[far]
        a, b = (self.rank[x // STEP * SAMPLES + PLACE[x % STEP]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            row = self.minima[k]
            found[far[here]] += np.minimum(row[low[here]], row[high[here] - (1 << int(k))])
        return found


def grid(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(i, q)`` of the harmonic grid over texts laid end to end, longest first, each after
    one separator.  A period is tried only as far as texts are long enough for it."""
    ends = np.cumsum(lengths + 1)
    longest = int(lengths[0]) // MIN_REPEATS
    periods = np.arange(1, longest + 1)
    # Texts of at least MIN_REPEATS * q words come first; the grid of q ends with them.
    reach = ends[np.searchsorted(-lengths, -MIN_REPEATS * periods, side="right") - 1]
    counts = -(-reach // ((MIN_REPEATS - 1) * periods))
    start = 0
    while start < len(periods):
        total = np.cumsum(counts[start:])
        stop = start + max(1, int(np.searchsorted(total, GRID_PAIRS, side="right")))
        q = np.repeat(periods[start:stop], counts[start:stop])
        first = np.repeat(total[:stop - start] - counts[start:stop], counts[start:stop])
        yield (np.arange(len(q)) - first) * (MIN_REPEATS - 1) * q, q
        start = stop


def long_enough(length: np.ndarray, q: np.ndarray) -> np.ndarray:
    return length >= np.maximum(MIN_WORDS, MIN_REPEATS * q)


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of texts given as word numbers: text, start, length and period, in this order."""
    by_length = sorted(range(len(texts)), key=lambda t: -len(texts[t]))
    lengths = np.array([len(texts[t]) for t in by_length])
    nothing = (np.zeros(0, "i8"),) * 4
    if not len(lengths) or lengths[0] < MIN_WORDS:
        return nothing
    starts = np.cumsum(lengths + 1) - lengths
    size = int(starts[-1] + lengths[-1]) + 1
    # Separators are negative and all different; one more stands at the end.
    words = -2 - np.arange(size)
    text = np.repeat(np.arange(len(lengths)), lengths + 1)
    text = np.append(text, len(lengths))
    inside = np.ones(size, bool)
    inside[starts - 1] = inside[-1] = False
    words[inside] = np.concatenate([texts[t] for t in by_length])

    edge = np.full(STEP, -1)
    padded = np.concatenate([edge, words, edge])
    turned = padded[::-1]
    pairs = []
    for i, q in grid(lengths):
        ok = i + q < size
        i, q = i[ok], q[ok]
        same = (words[i] == words[i + q]) & (text[i] == text[i + q])
        i, q = i[same], q[same]
        right = agreeing(padded, i + STEP, i + q + STEP, STEP)
        left = agreeing(turned, size + STEP - i, size + STEP - i - q, STEP)
        maybe = (right == STEP) | (left == STEP) | long_enough(right + left + q, q)
        pairs.append((i[maybe], q[maybe]))
    i, q = (np.concatenate(x) for x in zip(*pairs))
    if not len(i):
        return nothing

    # Only texts with a promising pair are indexed.
    used = np.isin(text, np.unique(text[i]))
    used |= np.append(False, used[:-1] & (text[1:] != text[:-1]))
    place = np.cumsum(used) - 1
    back = np.flatnonzero(used)
    few, few_text = words[used], text[used]
    i = place[i]
    n = len(few)
    right = Extensions(few, few_text)(i, i + q)
    left = Extensions(few[::-1], few_text[-1] - few_text[::-1])(n - i, n - i - q)
    start, end = i - left, i + q + right
    ok = long_enough(end - start, q)
    start, end, q = start[ok], end[ok], q[ok]
    order = np.lexsort((q, end, start))
    start, end, q = start[order], end[order], q[order]
    # A stretch also shows at multiples of its smallest period, which comes first.
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, q = start[new], end[new], q[new]
    owner = text[back[start]]
    number = np.array(by_length)[owner]
    first = back[start] - starts[owner]
    order = np.lexsort((q, first, number))
    return tuple(x[order] for x in (number, first, end - start, q))


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        return found


def described(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    numbers = Numbers()
    coded = [np.fromiter(map(numbers.__getitem__, t), "i8", len(t)) for t in texts]
    text, start, length, period = find_runs(coded)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for t in np.unique(text):
        runs = slice(bounds[t], bounds[t + 1])
        change = np.zeros(len(texts[t]) + 1, "i8")
        np.add.at(change, start[runs] + period[runs], 1)
        np.add.at(change, start[runs] + length[runs], -1)
        kept = np.cumsum(change[:-1]) == 0
        texts[t] = [w for w, k in zip(texts[t], kept.tolist()) if k]
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
    columns = [
        pa.array(ids, pa.int64()),
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
        pa.array([b" ".join(t) for t in texts], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            # bytes.split() parts at exactly the six ASCII white-space characters.
            words = (text.as_py() or b"").split()
            ids.append(doc_id)
            texts.append(words)
            size += len(words)
            if size >= BATCH_WORDS:
                yield described(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield described(ids, texts)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text of ``docs(doc_id, text)``, and the text with each run cut to one period.

    Returns ``doc_id``, ``runs`` (by start, then period; words counted from 0) and ``collapsed``, the
    kept words joined by one space.  Words are separated by ASCII white space.  A word goes if any
    run holds it after that run's first period.  A NULL text or one without words has no run and an
    empty ``collapsed``.  Repeated rows and NULL ids each give a row; further columns are ignored.
    A text is searched whole, in memory that grows with its length.
    """
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_search, SCHEMA)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
