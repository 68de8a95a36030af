"""Curate the raw warehouse tables.

Each raw table is read and checked against its declared schema (a missing or retyped column fails
the job), rows without a value in the table's first (key) column are written to a quarantine
folder, reservation rows that repeat an earlier row in every column are removed, and the rest is
written as Parquet.  Other tables keep repeated rows, because there each repeat counts.  Values
pass through unchanged.  Every output folder is overwritten whole, so a rerun on the same input
gives the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.scope import Scope
from innsight.session import output_folder
from innsight.sources.schemas import SCHEMAS, TABLE_NAMES, check_schema
from innsight.sources.tables import Tables, source_key, table_path

# Tables whose exact repeats are redeliveries of one fact rather than separate facts.
DEDUPLICATED = ("reservations",)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("rows_quarantined", T.LongType(), False),
        T.StructField("rows_removed", T.LongType(), False),
        T.StructField("rows_written", T.LongType(), False),
    ]
)


def read_checked(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    check_schema(name, df.schema)
    return df.select(*[f.name for f in SCHEMAS[name].fields])


def curate_table(spark: SparkSession, folder: str, name: str, out_dir: str) -> tuple[int, int, int, int]:
    """Curate one table; returns (read, quarantined, removed, written).

    Counts come from the Parquet footers of the source and of the two written outputs, so the
    table is scanned only by the two writes.
    """
    raw = read_checked(spark, folder, name)
    key = SCHEMAS[name].fields[0].name
    quarantine_path = table_path(f"{out_dir}/quarantine", name)
    raw.where(F.col(key).isNull()).write.mode("overwrite").parquet(quarantine_path)
    kept = raw.where(F.col(key).isNotNull())
    if name in DEDUPLICATED:
        kept = kept.dropDuplicates()
    curated_path = table_path(f"{out_dir}/curated", name)
    kept.write.mode("overwrite").parquet(curated_path)
    read = spark.read.parquet(table_path(folder, name)).count()
    quarantined = spark.read.schema(SCHEMAS[name]).parquet(quarantine_path).count()
    written = spark.read.schema(SCHEMAS[name]).parquet(curated_path).count()
    return read, quarantined, read - quarantined - written, written


def curate(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    tables: tuple[str, ...] = TABLE_NAMES,
    parallelism: int = 4,
) -> DataFrame:
    """Curate every table of ``folder`` into ``out_dir``; one report row per table.

    Every table is checked against its schema before anything is written, so a mismatch fails the
    job without partial output.  Tables are then curated as independent jobs, up to
    ``parallelism`` at a time.  The curated tables land in ``out_dir/curated`` with the same layout
    as the source folder, so ``Tables(spark, out_dir + '/curated')`` reads them back.
    """
    for name in tables:
        read_checked(spark, folder, name)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(lambda name: curate_table(spark, folder, name, out_dir), tables))
    rows = [(name, *c) for name, c in zip(tables, counts)]
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/ingest_report.parquet")
    return spark.read.parquet(f"{out_dir}/ingest_report.parquet")


def raw_table_ingest(
    spark: SparkSession, source: str | Tables, scope: Scope | None = None, out_dir: str | None = None
) -> DataFrame:
    """Curate all raw tables of ``source`` into ``out_dir`` (default: the session's shared work
    folder) and return the per-table count report."""
    folder = source.folder if isinstance(source, Tables) else source
    return curate(spark, folder, out_dir or output_folder(spark, "ingest", source_key(source)))
