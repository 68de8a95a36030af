"""Small hand-made table folders for rule-level tests.

Every table is written with its declared schema; tables a test does not give are written empty.
All rows built here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from innsight.sources.schemas import SCHEMAS, TABLE_NAMES
from innsight.sources.tables import table_path

D = dt.date
TS = dt.datetime


def prop(pid, *, deleted=False, state="Enabled", created=TS(2020, 1, 1), go_live=D(2020, 1, 1), country="Germany",
         segment="City", hotel_class="Upscale", city="Berlin", address=None, floor_area=None):
    return (pid, f"Hotel {pid}", deleted, state, created, go_live, country, segment, hotel_class, city, address,
            floor_area)


def res(rid, pid, *, arrival, departure, created=None, canceled=None, state=2, deleted=False, guests=2,
        attributes_key=1, oci=None, loaded=None):
    created = created or arrival - dt.timedelta(days=10)
    return (rid, pid, attributes_key, created, arrival, departure, canceled, state, deleted, guests, oci,
            loaded or created)


def room(pid, day, occupied, available=10, revenue=None, currency="EUR", revenue_local=None):
    from decimal import Decimal

    rev = None if revenue is None else Decimal(str(revenue))
    loc = rev if revenue_local is None else Decimal(str(revenue_local))
    return (pid, day, currency, occupied, available, rev, loc)


def write_tables(spark: SparkSession, **tables: list[tuple]) -> str:
    folder = tempfile.mkdtemp(prefix="innsight-case-")
    for name in TABLE_NAMES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
    return folder
