"""Removal of lines that repeat, exactly or with a few words changed, added or left out.

Exact repeats go whatever their length.  Lines of a few words count as repeats only if they are
equal, as one word is too much of them.
Near-equal lines are found through their deletion neighbourhoods: every variant of a line with one
word left out becomes a hashed key, and lines whose keys meet are compared.  Only lines that share
half of their words in a row with another line can be that close, so only these are varied.

Long lines may differ in more words, one in every ``WORDS_PER_EDIT``.  So many edits still leave a
run of ``RUN`` words untouched.  From every such run the word group with the smallest hash becomes a
key, which both lines choose alike, and lines whose keys meet are compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.selection import only, sent_if_few
from innsight.llm.storage import discard, in_steps, saved
from innsight.llm.words import words
from innsight.session import work_folder

MIN_WORDS = 5
WORDS_PER_EDIT = 15
# Lines of LONG words or more, k = n // WORDS_PER_EDIT edits apart, share (n - k) / (k + 1) words in a
# row, rounded up, which is never less than RUN.
LONG = 2 * WORDS_PER_EDIT
RUN, GROUP = 10, 5
# A character that is not white space.
WORD = r"[^\x20\x09-\x0D]"


def corpus_lines(docs: DataFrame) -> DataFrame:
    """Lines that hold a word, with their place and a 128-bit identity."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "t"))
    lines = lines.where(F.col("t").rlike(WORD)).select("doc_id", "line", words(F.col("t")).alias("w"))
    return lines.withColumn("n", F.size("w")).select(
        F.struct("doc_id", "line").alias("at"), "w", "n", F.xxhash64("w").alias("h1"),
        F.xxhash64(F.lit(1), "w").alias("h2"),
    )


def half_keys(w: Column, n: Column) -> Column:
    """Hashes of the first and last half.  Two lines one edit apart share one of these keys: the
    edit leaves at least half of the shorter line's words untouched on one side."""
    def ends(half: Column) -> Column:
        return F.array(
            F.xxhash64(F.lit(0), half, F.slice(w, F.lit(1), half)),
            F.xxhash64(F.lit(1), half, F.slice(w, n - half + 1, half)),
        )

    return F.array_distinct(F.concat(ends(F.floor(n / 2).cast("int")), ends(F.floor((n - 1) / 2).cast("int"))))


def run_keys(w: Column) -> Column:
    """For every run of ``RUN`` words, the smallest hash of ``GROUP`` words in a row."""
    def along(values: Column, size: int, combine) -> Column:
        """``combine`` of every ``size`` values in a row."""
        # As the variable of a function, the values are computed once and not for every place.
        return F.flatten(F.transform(F.array(values), lambda v: F.transform(
            F.sequence(F.lit(0), F.size(v) - size), lambda i: combine(*[F.get(v, i + j) for j in range(size)]))))

    groups = along(F.transform(w, lambda x: F.xxhash64(x)), GROUP, F.xxhash64)
    return F.array_distinct(along(groups, RUN - GROUP + 1, F.least))


def may_be_long(n: Column) -> Column:
    """Whether a line can be near one of ``LONG`` words: it may lack the two words of the edits."""
    return n >= LONG - 2


def xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, h: a.bitwiseXOR(h))


def parities(w: Column) -> Column:
    """Whether an odd number of words falls on each of 64 bits.  One edit changes two of them at most."""
    one = F.lit(1).cast("bigint")
    return xor(F.transform(w, lambda x: F.call_function("shiftleft", one, F.pmod(F.xxhash64(x), F.lit(64)).cast("int"))))


def near_repeats(first: DataFrame, met: DataFrame) -> DataFrame:
    """``(h1, h2)`` of the distinct lines ``first(at, w, n, h1, h2)`` that are near an earlier one.
    ``met(h1, key)`` has the keys that a line shares with another."""
    short = saved(near_short_repeats(first.where(F.col("n") < LONG)))
    return short.union(near_long_repeats(first.where(may_be_long(F.col("n"))), met)).distinct()


def near_long_repeats(first: DataFrame, met: DataFrame) -> DataFrame:
    """``(h1, h2)`` of the lines at most one edit per ``WORDS_PER_EDIT`` words from an earlier one."""
    # Each word as one character, so that the edit distance of strings counts words.
    code = F.transform("w", lambda x: F.lpad(F.hex(F.pmod(F.xxhash64(x), F.lit(1 << 20)) + (1 << 16)), 8, "0"))
    code = F.decode(F.unhex(F.array_join(code, "")), "UTF-32").alias("code")
    keys = saved(first.select("h1", "at", "n", parities(F.col("w")).alias("bits")).join(met, "h1").drop("h1"))
    k = F.floor(F.greatest("n", "m") / WORDS_PER_EDIT).cast("int")

    def near(pairs: DataFrame) -> DataFrame:
        # Lines that share a passage and little else are told apart here, before their words are moved.
        pairs = pairs.where((F.col("other") < F.col("at")) & (F.abs(F.col("n") - F.col("m")) <= k))
        pairs = pairs.where(F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= 2 * k)
        pairs = saved(pairs.select("at", "other", k.alias("k")).distinct())
        ends = pairs.select(F.explode(F.array("at", "other")).alias("at"))
        coded = saved(only(first, ends).select("at", code))
        both = pairs.join(coded, "at").join(coded.toDF("other", "before"), "other")
        found = saved(both.where(F.call_function("levenshtein", "code", "before", "k") >= 0).select("at").distinct())
        discard(pairs, coded)
        return found

    # Most lines of a large group are near its earliest; only the others are compared with all.
    earliest = keys.groupBy("key").agg(F.min(F.struct("at", "n", "bits")).alias("e")).select("key", "e.*")
    names = ["key", "other", "m", "other_bits"]
    found = near(keys.join(earliest.toDF(*names), "key"))
    others = keys.select("key", "at", "n", "bits").toDF(*names)
    rest = near(keys.join(sent_if_few(found), "at", "left_anti").join(others, "key"))
    discard(keys)
    return first.join(found.union(rest), "at", "left_semi").select("h1", "h2")


def near_short_repeats(first: DataFrame) -> DataFrame:
    """``(h1, h2)`` of the lines that are one edit away from an earlier one."""
    placed = F.transform("w", lambda x, i: F.xxhash64(x, i))
    bag = F.transform("w", lambda x: F.xxhash64(x))
    lines = first.withColumns({"placed": placed, "bag": bag}).withColumns({"px": xor(F.col("placed")), "bx": xor(F.col("bag"))})

    # One word changed: equal but for the same place.  All lines of a key are that close to each
    # other, so the earliest decides for the rest.
    changed = lines.select("at", F.posexplode("placed").alias("i", "h"), "n", "px").select(
        "at", F.xxhash64("n", "i", F.col("px").bitwiseXOR(F.col("h"))).alias("key")
    )
    earliest = changed.groupBy("key").agg(F.min("at").alias("other"))
    swaps = saved(changed.join(earliest, "key").where("other < at").select("at", "other"))

    # One word added: the longer line without it is the shorter line.
    longer = lines.select("at", F.explode("bag").alias("h"), "n", "bx").select(
        F.col("at").alias("a"), F.xxhash64(F.col("n") - 1, F.col("bx").bitwiseXOR(F.col("h"))).alias("key")
    )
    shorter = lines.select(F.col("at").alias("b"), F.xxhash64("n", "bx").alias("key"))
    adds = longer.join(shorter, "key").select(F.greatest("a", "b").alias("at"), F.least("a", "b").alias("other"))

    texts = first.select("at", "w", "h1", "h2")
    pairs = saved(swaps.union(adds).distinct()).join(texts, "at")
    pairs = pairs.join(first.select(F.col("at").alias("other"), F.col("w").alias("v")), "other")
    return pairs.where(one_edit(F.col("w"), F.col("v"))).select("h1", "h2").distinct()


def one_edit(a: Column, b: Column) -> Column:
    """Whether two word lists are at most one change, addition or removal apart."""
    size = F.least(F.size(a), F.size(b))
    long, short = F.when(F.size(a) >= F.size(b), a).otherwise(b), F.when(F.size(a) >= F.size(b), b).otherwise(a)
    differs = F.zip_with(long, short, lambda x, y: ~x.eqNullSafe(y))
    at = F.coalesce(F.nullif(F.array_position(differs, True), F.lit(0)), size + 1).cast("int")
    rest = F.slice(long, at + 1, F.size(long))
    other = F.when(F.size(a) == F.size(b), F.slice(short, at + 1, F.size(short))).otherwise(
        F.slice(short, at, F.size(short))
    )
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (rest == other)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, lines)``: the numbers, from 0, of the lines to remove from each document."""
    lines = corpus_lines(docs)
    w, n = F.col("w"), F.col("n")
    runs = F.when(may_be_long(n), run_keys(w)).otherwise(F.array().cast("array<bigint>"))
    halves = F.when(n < LONG, half_keys(w, n)).otherwise(F.array().cast("array<bigint>"))
    keys = F.when(n >= min_words, F.concat(halves, runs))
    marks = saved(lines.select("at", "h1", "h2", keys.alias("keys")))
    distinct = saved(marks.groupBy("h1", "h2").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("copies")))
    keys = marks.select("h1", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("h1").alias("lo"), F.max("h1").alias("hi")).where("lo <> hi").select("key")
    shared = saved(shared)
    met = saved(keys.join(sent_if_few(shared), "key", "left_semi").distinct())
    suspects = saved(met.select("h1").distinct())
    places = distinct.join(suspects, "h1", "left_semi").select(F.col("first").alias("at"))
    first = saved(only(lines, places).dropDuplicates(["at"]))
    near = saved(near_repeats(first, met))
    discard(first, met)
    judged = distinct.join(near.withColumn("near", F.lit(True)), ["h1", "h2"], "left").where("near OR copies > 1")
    repeats = marks.select("at", "h1", "h2").join(judged, ["h1", "h2"]).where("near OR at <> first")
    found = saved(repeats.groupBy("at.doc_id").agg(F.sort_array(F.collect_set("at.line")).alias("lines")))
    discard(marks, distinct, shared, suspects, near)
    return found


@in_steps
def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier one, in all its columns.

    The earliest is the one with the smallest (doc_id, line number).  Lines of fewer than
    ``min_words`` words go only if they are equal to an earlier one.  A document left without a word goes if it had a line removed.
    ``n_chars`` is set to the new length if there is such a column.  Rows sharing an id count as
    one document and are all returned; rows with a NULL id or text stay as they are.
    """
    work_folder(docs.sparkSession)
    found = repeated_lines(docs.select("doc_id", "text").where("doc_id IS NOT NULL"), min_words)
    found = sent_if_few(found).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_gone"))
    lines = F.split("text", "\n")
    edges = F.concat(F.array(F.lit(-1)), "_gone", F.array(F.size(lines)))
    runs = F.transform(
        F.sequence(F.lit(0), F.size("_gone")),
        lambda i: F.slice(lines, F.get(edges, i) + 2, F.get(edges, i + 1) - F.get(edges, i) - 1),
    )
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    out = docs.join(found, docs["doc_id"] == found["_id"], "left")
    # As a row of its own, the text is made once and not again for the test and for its length.
    out = out.select(*[c for c in out.columns if c != "text"], F.explode(F.array(text)).alias("text"))
    out = out.where(F.col("_gone").isNull() | F.col("text").rlike(WORD))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
