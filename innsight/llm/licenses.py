"""Licences named in text, recognised sentence by sentence.

Each sentence is normalised and looked up among known licence sentences; the sequence of their
identifiers is matched against licence rules in order, so longer statements win over their parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Finds every sentence below.
HINT = (
    r"(?i)licen[sc]e|permission|warranty|redistribution|software\W+is\W+provided|endorse\W+or\W+promote|"
    r"rights\W+reserved|\b[al]?gpl|creative\W+commons|mozilla"
)
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
GRANTED = r"\b(released|licen[sc]ed|distributed|available) under (the )?(terms of (the )?)?"
UNDER = r"\bunder (the )?(terms of (the )?)?"
VERSION = r"( as published by the free software foundation)?( inc)?( either)? ?(version |v)?"
GNU = (
    ("agpl", "AGPL", r"(gnu )?(affero general public licen[sc]e|agpl)", ("3",)),
    ("lgpl", "LGPL", r"(gnu )?((lesser|library) general public licen[sc]e|lgpl)", ("2 1", "2", "3")),
    ("gpl", "GPL", r"(gnu )?(general public licen[sc]e|gpl)", ("2", "3")),
)
COMMONS = (
    ("by_nc_sa", "BY-NC-SA", r"(cc )?by nc sa|creative commons attribution non ?commercial share ?alike"),
    ("by_nc_nd", "BY-NC-ND", r"(cc )?by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s"),
    ("by_nc", "BY-NC", r"cc by nc|creative commons attribution non ?commercial"),
    ("by_sa", "BY-SA", r"cc by sa|creative commons attribution share ?alike"),
    ("by_nd", "BY-ND", r"cc by nd|creative commons attribution no ?deriv(ative)?s"),
    ("by", "BY", r"cc by|creative commons attribution"),
)
# Sentence identifier and pattern of the normalised sentence (lower case, words and numbers only).
SENTENCES = (
    ("spdx", r"\bspdx licen[sc]e identifier\b"),
    ("mit_name", GRANTED + r"mit licen[sc]e\b"),
    ("mit_grant", r"\bpermission is hereby granted free of charge to any person obtaining a copy\b"),
    ("mit_notice", r"\bcopyright notice and this permission notice shall be included in all copies\b"),
    ("isc_grant", r"\bpermission to use copy modify and( or)? distribute this software for any purpose with or without fee "
                  r"is hereby granted provided that the above copyright notice\b"),
    ("as_is", r"\bsoftware is provided (by .* )?as is\b"),
    ("apache2", GRANTED + r"apache (software )?licen[sc]e (version |v)?2 0\b"),
    *[
        (f"{key}{version.replace(' ', '_')}", f"{UNDER}({name}{VERSION}{version}|version {version} of the {name})\\b")
        for key, _, name, versions in GNU for version in versions
    ],
    # Notices that put a semicolon before the version are two sentences.
    *[(f"{key}_terms", UNDER + name + r"\b") for key, _, name, _ in GNU],
    *[(f"either_{v.replace(' ', '_')}", rf"\beither version {v} of the licen[sc]e\b") for v in ("2 1", "2", "3")],
    ("mpl1_1", r"\bmozilla public licen[sc]e (version |v)?1 1\b"),
    ("mpl2", r"\bsubject to the terms of the mozilla public licen[sc]e v( 2 0)?$|" + GRANTED + r"(mozilla public licen[sc]e|mpl) (version |v)?2 0\b"),
    *[
        (f"cc_{key}{v[0]}", rf"\blicen[sc]ed under (a |the )?({name}) (licen[sc]e )?{v}\b")
        for key, _, name in COMMONS for v in ("4 0", "3 0")
    ],
    ("bsd_grant", r"\bredistribution and use in source and binary forms with or without modification are permitted\b"),
    ("bsd_names", r"\bused to endorse or promote products\b"),
    ("reserved", r"\ball rights reserved\b"),
)
# Licence and the sentence identifiers that state it, most specific first.
STATED = (
    ("MIT", ("mit_grant", "mit_notice", "as_is")),
    ("BSD-3-Clause", ("bsd_grant", "bsd_names", "as_is")),
    ("BSD-2-Clause", ("bsd_grant", "as_is")),
    ("MIT", ("mit_grant",)),
    ("MIT", ("mit_name",)),
    ("ISC", ("isc_grant",)),
    ("Apache-2.0", ("apache2",)),
    *[
        (f"{name}-{v.replace(' ', '.') if ' ' in v else v + '.0'}", sequence)
        for key, name, _, versions in GNU for v in versions
        for sequence in ((f"{key}{v.replace(' ', '_')}",), (f"{key}_terms", f"either_{v.replace(' ', '_')}"))
    ],
    *[(name, (f"{key}_terms",)) for key, name, _, _ in GNU],
    ("MPL-1.1", ("mpl1_1",)),
    ("MPL-2.0", ("mpl2",)),
    *[(f"CC-{name}-{v}.0", (f"cc_{key}{v}",)) for key, name, _ in COMMONS for v in "43"],
)
# Rights reserved in the copyright line of a licence are part of it.
RULES = (
    *[rule for name, ids in STATED for rule in ((name, ("reserved", *ids)), (name, ids))],
    ("All-Rights-Reserved", ("reserved",)),
)


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of ``text``, in order."""
    sentences = F.filter(F.split(text, r"(?<=[.!?:;])\s+|\n\s*\n"), lambda s: s.rlike(HINT))
    sentences = F.transform(sentences, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^a-z0-9]+", " ")))

    def known(plain: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, pattern in reversed(SENTENCES):
            found = F.when(plain.rlike(pattern), F.lit(name)).otherwise(found)
        return found

    return F.filter(F.transform(sentences, known), lambda s: s.isNotNull())


def spdx_names(text: Column) -> Column:
    """Licences of the SPDX lines of ``text``, without exceptions and "only" or "or later"."""
    lines = F.regexp_extract_all(text, F.lit(SPDX), F.lit(1))
    names = F.flatten(F.transform(lines, lambda s: F.split(
        F.regexp_replace(s, r"(?i)\s+WITH\s+[\w.+-]+|[()]", ""), r"(?i)\s+(?:AND|OR)\s+")))
    names = F.transform(names, lambda n: F.regexp_replace(n, r"(?i)(-only|-or-later|\+)$", ""))
    return F.filter(names, lambda n: ~F.upper(n).isin("NONE", "NOASSERTION"))


def matched(ids: Column) -> Column:
    """Distinct licences whose rules fit; sentences used by a rule are not used again."""
    rules = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in sequence)).alias("seq"))
        for name, sequence in RULES
    ])
    text = F.concat(F.lit(""), F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), ""))
    none = F.array().cast("array<string>")

    def apply(state: Column, rule: Column) -> Column:
        hit = state["rest"].contains(rule["seq"])
        return F.struct(
            F.replace(state["rest"], rule["seq"], F.lit("|")).alias("rest"),
            F.when(hit, F.array_append(state["out"], rule["name"])).otherwise(state["out"]).alias("out"),
        )

    return F.array_sort(F.array_distinct(F.aggregate(rules, F.struct(text.alias("rest"), none.alias("out")), apply)["out"]))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences of every row of ``docs(doc_id, text)``, as a sorted array, with the identifiers of
    the sentences found.  A NULL text names none.  Repeated rows are each scanned; further columns
    are ignored."""
    none = F.array().cast("array<string>")
    ids = F.when(F.col("text").rlike(HINT), sentence_ids(F.col("text"))).otherwise(none)
    spdx = F.when(F.col("text").rlike("(?i)SPDX"), spdx_names(F.col("text"))).otherwise(none)
    licenses = F.array_sort(F.array_union(matched(F.col("sentences")), "spdx"))
    return docs.select("doc_id", ids.alias("sentences"), spdx.alias("spdx")).select(
        "doc_id", "sentences", licenses.alias("licenses")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
