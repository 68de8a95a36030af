"""Web archives: exact round trips and equal files on every run.  All pages are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import tempfile

import pytest

from innsight.llm import warc

PAGES = "page_id bigint, url string, html string, digest string"


def folder():
    return f"{tempfile.mkdtemp(prefix='archives-')}/out"


def wanted(pages, least=0):
    firsts, out = {}, []
    for page_id, _, html, _ in pages:
        data = (html or "").encode()
        if page_id is not None:
            firsts[data] = min(firsts.get(data, page_id), page_id)
    seen = set()
    for page_id, _, html, _ in sorted(pages, key=str):
        data = (html or "").encode()
        again = page_id is not None and len(data) >= least and (firsts[data] < page_id or (page_id, data) in seen)
        seen.add((page_id, data))
        sha = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page_id, len(data), sha, "revisit" if again else "response", firsts[data] if again else None))
    return sorted(out, key=str)


def found(spark, path):
    rows = warc.read_archives(spark, path).collect()
    return sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows], key=str), rows


def test_pages_come_back_and_files_do_not_depend_on_the_cluster(spark):
    rng = random.Random(2)
    pages = [(i * i, f"http://a.com/{i}", f"<p>é {i % 170} {rng.randbytes(i % 50).hex() if i < 170 else ''}", "x") for i in range(400)]
    files = []
    for parts in (1, 7):
        rng.shuffle(pages)
        out = folder()
        manifest = warc.write_archives(spark.createDataFrame(pages, PAGES).repartition(parts), out, shard_bytes=3_000, file_bytes=2_000)
        names = [r.name for r in manifest.collect()]
        assert len(names) > len({n[:12] for n in names}) > 3  # several shards, and files in a shard
        got, rows = found(spark, out)
        assert got == wanted(pages)
        html = {p[0]: p[2].encode() for p in pages}
        assert all(bytes(r.payload) == html[r.page_id] for r in rows if r.record_type == "response")
        assert sorted(n for n in os.listdir(out) if n.endswith("gz")) == sorted(names)
        assert not [n for n in os.listdir(out) if n.startswith("temporary")]
        files.append({n: open(f"{out}/{n}", "rb").read() for n in names})
    assert files[0] == files[1]


@pytest.mark.parametrize("least", [0, 3])
def test_odd_rows(spark, least):
    long = "<p>" + "word " * 300_000
    pages = [(1, None, None, None), (2, " http://a.com/a b\r\nX: y ", "", "x"), (3, "u", "ab", "x"), (3, "u", "ab", "x"), (4, "u", "ab", "x"),
             (None, "u", "ab", "x"), (None, None, None, None), (5, "u", long, "x"), (6, "u", long, "x"), (6, "v", long, "x"), (-(2**62), "u", "\r\n\r\nz", "x"), (2**62, "u", "last", "x")]
    out = folder()
    warc.write_archives(spark.createDataFrame(pages, PAGES), out, least_bytes=least)
    assert found(spark, out)[0] == wanted(pages, least)


def test_empty_table(spark):
    out = folder()
    assert warc.write_archives(spark.createDataFrame([], PAGES), out).collect() == []
    assert warc.read_archives(spark, out).collect() == []


def test_changed_payload_is_noticed(spark):
    out = folder()
    name = warc.write_archives(spark.createDataFrame([(1, "u", "text", "x")], PAGES), out).first().name
    data = gzip.open(f"{out}/{name}").read().replace(b"text\r\n", b"test\r\n")
    with gzip.open(f"{out}/{name}", "wb") as f:
        f.write(data)
    with pytest.raises(Exception, match="does not fit its digest"):
        warc.read_archives(spark, out).collect()


def test_clustered_ids_are_cut_again(spark):
    ids = [(i, 10) for i in range(1_000)] + [(10**15 + i, 10) for i in range(1_000)]
    starts = warc.shard_starts(spark.createDataFrame(ids, "page_id bigint, bytes bigint"), 1_000)
    shards = [sum(s <= i for s in starts) for i, _ in ids]
    assert max(shards.count(s) for s in set(shards)) <= 100 and len(starts) < 60
