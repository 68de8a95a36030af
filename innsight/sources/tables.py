"""Access to the source tables of one warehouse folder.

``Tables(spark, folder)`` reads ``<folder>/<name>.parquet`` for each table, checks the file against
its declared schema and selects the declared columns, so later projections prune the Parquet scan.
Reads are lazy; nothing is scanned until an action runs.  An analysis given a folder name lists its
files anew, so appended rows count.  Callers that run many analyses on one state of the folder open
a :class:`Tables` handle and pass it instead of the name; files are then listed once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from innsight.sources.schemas import SCHEMAS, check_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class Tables:
    """The twelve source tables under one folder (a local path or any Hadoop URI).

    ``overrides`` maps a table name to another dataset path (for example a curated copy).
    ``reservations_unique`` declares that the reservation table holds no redelivered copies, as
    after curation; reservation sets are then taken as they are and counted without DISTINCT,
    which saves one shuffle of the reservations per analysis.  ``snapshot_day`` gives the newest
    on-the-books snapshot where the handle sees only a part of that table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: dict[str, str] | None = None,
        reservations_unique: bool = False,
        snapshot_day: date | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.overrides = dict(overrides or {})
        self.reservations_unique = reservations_unique
        self.snapshot_day = snapshot_day
        self._cache: dict[str, DataFrame] = {}
        # Aggregates written once for several analyses of this handle, by what they hold.
        self.prepared: dict[tuple, DataFrame] = {}

    def copy(self, overrides: dict[str, str] | None = None, **changes) -> "Tables":
        """A new handle on the same tables, some of them read from elsewhere."""
        same = {"reservations_unique": self.reservations_unique, "snapshot_day": self.snapshot_day}
        return Tables(self.spark, self.folder, {**self.overrides, **(overrides or {})}, **{**same, **changes})

    def path_of(self, name: str) -> str:
        return self.overrides.get(name) or table_path(self.folder, name)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self._cache:
            df = self.spark.read.parquet(self.path_of(name))
            check_schema(name, df.schema)
            self._cache[name] = df.select(*[f.name for f in SCHEMAS[name].fields])
        return self._cache[name]

    @property
    def properties(self) -> DataFrame:
        return self.table("properties")

    @property
    def geography(self) -> DataFrame:
        """Properties with region, US subdivision code and state name, built once per handle."""
        if "_geography" not in self._cache:
            from innsight.operators.cohort import with_geography

            self._cache["_geography"] = with_geography(self.properties)
        return self._cache["_geography"]

    @property
    def reservations(self) -> DataFrame:
        return self.table("reservations")

    @property
    def reservation_attributes(self) -> DataFrame:
        return self.table("reservation_attributes")

    @property
    def room_days(self) -> DataFrame:
        return self.table("room_days")

    @property
    def otb_snapshots(self) -> DataFrame:
        return self.table("otb_snapshots")

    @property
    def booking_summary(self) -> DataFrame:
        return self.table("booking_summary")

    @property
    def revenue_days(self) -> DataFrame:
        return self.table("revenue_days")

    @property
    def upsell_channels(self) -> DataFrame:
        return self.table("upsell_channels")

    @property
    def upsell_products(self) -> DataFrame:
        return self.table("upsell_products")

    @property
    def checkin_days(self) -> DataFrame:
        return self.table("checkin_days")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def fx_rates(self) -> DataFrame:
        return self.table("fx_rates")


def open_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept either a folder, which is opened anew, or an already opened :class:`Tables`."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def source_key(source: "str | Tables") -> tuple:
    """What tells one source from another, for naming its outputs."""
    return (source.folder, sorted(source.overrides.items())) if isinstance(source, Tables) else (source.rstrip("/"), [])
