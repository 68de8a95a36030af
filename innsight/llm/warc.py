"""Web archives of crawled pages: a sharded writer and its reader.

Pages are dealt to shards by ranges of their id and written in id order, one gzip member per record.
The ranges follow from the data alone, and so do names, headers and digests: the same pages always
give the same files, whatever the cluster.  Of pages with the same content the one with the smallest
id is stored and the others refer to it.

Tasks write under temporary names that no other attempt uses.  A file gets its final name only once
the manifest of all finished tasks is stored, and readers open only what the manifest lists, so lost
or repeated tasks leave no doubled records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from innsight.session import work_folder

FILE_BYTES = 1 << 30
SHARD_BYTES = 4 << 30
LEAST_SHARD_BYTES = 4 << 20
SHARDS_WANTED = 64
SLICES = 16
CHUNK = 1 << 20
DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "urn:unknown"
SPACE = uuid.UUID("7c0f6f3e-2f8e-5d0b-9a4e-6f1f0f3f9b1a")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "shard bigint, part bigint, temporary string, name string, records bigint, bytes bigint"
RECORDS = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, payload binary"
)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store behind a path or URI, as tasks reach it, and the path within."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def shard_starts(sizes: DataFrame, shard_bytes: int | None = None) -> list[int]:
    """First page id of every shard but the first, from ``sizes(page_id, bytes)``.

    Ids are counted in slices that share their leading bits.  Slices over the shard size are cut
    into ``SLICES`` until none is left, so clustered ids do no harm.  A round returns a few times as
    many rows as there are shards.
    """
    rest = sizes.where(F.col("page_id").isNotNull())
    low, high, total = rest.agg(F.min("page_id"), F.max("page_id"), F.sum("bytes")).first()
    if low is None:
        return []
    if shard_bytes is None:
        shard_bytes = min(SHARD_BYTES, max(LEAST_SHARD_BYTES, total // SHARDS_WANTED))
    bits, wanted = 0, SLICES * (total // shard_bytes + 1)
    while (high >> bits) - (low >> bits) >= wanted:
        bits += 1
    cuts = []
    while True:
        rest = rest.withColumn("slice", F.shiftright("page_id", bits))
        slices = [tuple(r) for r in rest.groupBy("slice").agg(F.sum("bytes")).collect()]
        full = [(s,) for s, size in slices if size > shard_bytes and bits]
        cuts += [(s << bits, size) for s, size in slices if (s,) not in full]
        if not full:
            break
        frame = rest.sparkSession.createDataFrame(full, "slice bigint")
        rest = rest.join(F.broadcast(frame), "slice", "left_semi").drop("slice")
        bits = max(0, bits - (SLICES - 1).bit_length())
    starts, filled = [], 0
    for start, size in sorted(cuts):
        if filled and filled + size > shard_bytes:
            starts.append(start)
            filled = 0
        filled += size
    return starts


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(SPACE, f'{page_id} {payload_digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One archive record as a gzip member of its own."""
    payload_digest = digest(payload)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id, payload_digest),
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join((url or "").split()) or UNKNOWN_URL,
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    if page_id is not None:
        headers["Page-ID"] = page_id
    if revisit:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(refers_to, payload_digest),
                    "Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class Shard:
    """Writes the records of one shard, going on to a new file once one is full."""

    def __init__(self, store: fs.FileSystem, folder: str, shard: int, file_bytes: int):
        self.store, self.folder, self.shard, self.file_bytes = store, folder, shard, file_bytes
        self.files: list[list] = []
        self.out = None

    def write(self, data: bytes) -> None:
        if self.out is None or self.files[-1][5] and self.files[-1][5] + len(data) > self.file_bytes:
            self.close()
            part = len(self.files)
            name = f"pages-{self.shard:06d}-{part:05d}.warc.gz"
            self.files.append([self.shard, part, f"{name}.{uuid.uuid4().hex}", name, 0, 0])
            self.out = self.store.open_output_stream(f"{self.folder}/{self.files[-1][2]}", compression=None)
        self.out.write(data)
        self.files[-1][4] += 1
        self.files[-1][5] += len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None


def references(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``(page_id, digest, refers_to)`` for pages whose content an earlier page has.

    Only ids and digests are moved.  Groups of equal pages are reduced to their smallest id before
    the shuffle, and joined back with the large groups split by Spark's skew handling.
    """
    keys = pages.where(F.col("page_id").isNotNull() & (F.length("payload") >= least_bytes))
    keys = keys.select("page_id", F.unhex(F.sha1("payload")).alias("digest"))
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last"))
    firsts = firsts.where("refers_to < _last").drop("_last")
    return keys.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")


def write_archives(
    pages: DataFrame, folder: str, shard_bytes: int | None = None, file_bytes: int = FILE_BYTES, least_bytes: int = 0
) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as web archives under the new ``folder``.

    Returns the manifest: one row per file with its name, records and bytes.  The payload is the
    html in UTF-8, empty for NULL.  Pages with equal payloads of at least ``least_bytes`` refer to
    the one with the smallest id; a repeated row refers to its first copy.  Pages without an id are
    always stored whole.  A url that is NULL gets a placeholder, white space in urls goes; further
    columns are ignored.  An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    temporary = f"temporary-{uuid.uuid4().hex}"
    pages = pages.select(
        F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    starts = np.array(shard_starts(pages.select("page_id", F.length("payload").alias("bytes")), shard_bytes), "i8")

    @F.pandas_udf(LongType())
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page_id, side="right"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = file_system(f"{folder}/{temporary}")
        store.create_dir(place)
        open_shard, files, known, written = None, [], (None, None, None), None
        for batch in batches:
            columns = [batch[c] for c in ("shard", "page_id", "digest", "refers_to", "url", "payload")]
            for row in zip(*columns):
                shard, page_id, key, refers_to, url, payload = (v.as_py() for v in row)
                if refers_to is not None:
                    known = (page_id, key, refers_to)
                    continue
                if open_shard is None or open_shard.shard != shard:
                    if open_shard:
                        open_shard.close()
                        files += open_shard.files
                    open_shard = Shard(store, place, shard, file_bytes)
                target = None
                if page_id is not None and len(payload) >= least_bytes:
                    target = known[2] if known[:2] == (page_id, key) else page_id if written == (page_id, key) else None
                open_shard.write(record(page_id, url, payload, target, target is not None))
                written = page_id, key
        if open_shard:
            open_shard.close()
            files += open_shard.files
            names = [c.split()[0] for c in MANIFEST.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*files)], names)

    content = pages.withColumns({"digest": F.unhex(F.sha1("payload")), "refers_to": F.lit(None).cast("bigint")})
    rows = content.unionByName(references(pages, least_bytes), allowMissingColumns=True)
    anywhere = F.pmod(F.xxhash64("digest"), F.lit(len(starts) + 1))
    by_id = shard_of(F.coalesce("page_id", F.lit(0)))
    rows = rows.withColumn("shard", F.when(F.col("page_id").isNull(), anywhere).otherwise(by_id))
    # References come just before the page they are for; pages move once, to their shard.
    placed = rows.repartitionById(len(starts) + 1, F.col("shard").cast("int")).sortWithinPartitions(
        F.col("shard"), F.col("page_id"), F.col("digest"), F.col("refers_to").desc_nulls_last(), F.col("url"))
    placed.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/finished")
    finished = spark.read.schema(MANIFEST).parquet(f"{folder}/finished")

    def name_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = file_system(folder)
        for batch in batches:
            for written, name in zip(batch["temporary"], batch["name"]):
                # A repeated task finds the files that it has named already.
                if store.get_file_info(f"{place}/{name}").type == fs.FileType.NotFound:
                    store.move(f"{place}/{temporary}/{written}", f"{place}/{name}")
            yield batch

    named = finished.mapInPandas(name_files, MANIFEST).drop("temporary")
    named.write.parquet(f"{folder}/manifest")
    store, place = file_system(f"{folder}/{temporary}")
    if store.get_file_info(place).type == fs.FileType.Directory:
        store.delete_dir(place)  # what failed attempts left behind
    return spark.read.schema(named.schema).parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := archive.readline().strip()):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            yield headers, archive.read(int(headers["Content-Length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that :func:`write_archives` put under ``folder``.

    ``payload_bytes`` and ``payload_digest`` are those of the whole payload; ``payload`` is NULL for
    pages that refer to another.  A stored payload that does not fit its digest fails the read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = file_system(folder)
        names = [c.split()[0] for c in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for name in batch["name"].to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{place}/{name}", compression=None) as stream:
                    for headers, block in records(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        stored = headers["WARC-Type"] == "response"
                        wanted = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if stored and digest(payload) != wanted:
                            raise ValueError(f"{name}: {headers['WARC-Record-ID']} does not fit its digest")
                        page_id, target = (headers.get(h) for h in ("Page-ID", "Refers-To-Page-ID"))
                        url = headers["WARC-Target-URI"]
                        rows.append((
                            page_id and int(page_id), None if url == UNKNOWN_URL else url,
                            int(head.rpartition(b": ")[2]), wanted, headers["WARC-Type"], target and int(target),
                            payload if stored else None,
                        ))
                        size += len(block)
                        if size >= CHUNK:
                            yield table(rows)
                            rows, size = [], 0
                if rows:
                    yield table(rows)

    manifest = spark.read.parquet(f"{folder}/manifest").select("name")
    files = manifest.repartition(max(1, manifest.count()))
    return files.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the pages of ``folder`` to new web archives, by default in the shared work folder, and
    list the records read back from them."""
    out = out or f"{work_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), out)
    return read_archives(spark, out).drop("url", "payload")
