"""Streaming pickup over invented landing files: copies, late rows and a restart."""

from __future__ import annotations

import datetime as dt

import pytest

from innsight.plans.market import booking_pickup
from innsight.sources.schemas import SCHEMAS
from innsight.streaming.pickup import booking_pickup_stream, run_pickup_stream
from tests.builders import TS, prop, res, write_tables
from tests.conftest import same_rows

AS_OF = dt.date(2026, 6, 1)


def _landing_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["reservations"]).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


@pytest.mark.parametrize("newest_first", [False, True])
def test_stream_equals_batch_and_resumes(spark, tmp_path, newest_first):
    created = TS(2026, 5, 20, 9)
    first = [
        res(1, 1, arrival=TS(2026, 6, 10), departure=TS(2026, 6, 12), created=created, loaded=TS(2026, 5, 20)),
        res(2, 2, arrival=TS(2026, 6, 10), departure=TS(2026, 6, 11), created=created, loaded=TS(2026, 5, 20)),
        res(3, 1, arrival=TS(2026, 7, 1), departure=TS(2026, 7, 5), created=TS(2026, 4, 1), loaded=TS(2026, 5, 21)),
    ]
    second = [
        first[0],  # the same row delivered again in a later file
        res(4, 1, arrival=TS(2026, 6, 10), departure=TS(2026, 6, 12), created=created, loaded=TS(2026, 5, 25)),
        res(5, 3, arrival=TS(2026, 6, 15), departure=TS(2026, 6, 16), created=created, loaded=TS(2026, 5, 26)),
    ]
    third = [
        # lands three weeks after it was booked
        res(6, 2, arrival=TS(2026, 6, 20), departure=TS(2026, 6, 21), created=TS(2026, 5, 10), loaded=TS(2026, 5, 31)),
        res(7, 2, arrival=TS(2026, 6, 20), departure=TS(2026, 6, 21), created=TS(2026, 5, 10), state=4,
            loaded=TS(2026, 5, 31)),
        first[1],
    ]
    props = [prop(1), prop(2), prop(3, state="Disabled")]
    tables = write_tables(spark, properties=props, reservations=first + second + third)
    landing = tmp_path / "landing"
    batches = [first, second, third]
    _landing_files(spark, landing, batches[::-1] if newest_first else batches)
    out = str(tmp_path / "job")
    properties = spark.read.parquet(f"{tables}/properties.parquet")

    partial = run_pickup_stream(spark, str(landing), properties, out, max_batches=1, max_files_per_trigger=1)
    assert partial.collect(), "the first batch already produces pickup rows"
    result = run_pickup_stream(spark, str(landing), properties, out, max_files_per_trigger=1)
    expected = booking_pickup(spark, tables)
    cols = expected.columns
    assert same_rows([tuple(r) for r in result.select(*cols).collect()], [tuple(r) for r in expected.collect()]) is None
    got = {(r.stay_date, r.booked_on): (r.new_bookings, r.property_count) for r in result.collect()}
    assert got[(dt.date(2026, 6, 10), dt.date(2026, 5, 20))] == (3, 2)
    assert got[(dt.date(2026, 6, 20), dt.date(2026, 5, 10))] == (1, 1)
    assert (dt.date(2026, 6, 15), dt.date(2026, 5, 20)) not in got

    rerun = run_pickup_stream(spark, str(landing), properties, out, max_files_per_trigger=1)
    assert sorted(map(tuple, rerun.collect())) == sorted(map(tuple, result.collect()))


def test_folder_table_gives_the_batch_result_and_appended_rows_count(spark, tmp_path):
    created = TS(2026, 5, 20, 9)
    rows = [res(i, 1, arrival=TS(2026, 6, 10), departure=TS(2026, 6, 12), created=created) for i in range(4)]
    tables = write_tables(spark, properties=[prop(1)], reservations=rows)
    out = str(tmp_path / "job")
    assert booking_pickup_stream(spark, tables, out_dir=out).first().new_bookings == 4
    assert booking_pickup(spark, tables).first().new_bookings == 4
    late = [rows[0], res(9, 1, arrival=TS(2026, 6, 10), departure=TS(2026, 6, 12), created=created)]
    spark.createDataFrame(late, SCHEMAS["reservations"]).write.mode("append").parquet(f"{tables}/reservations.parquet")
    assert booking_pickup_stream(spark, tables, out_dir=out).first().new_bookings == 5
    assert booking_pickup(spark, tables).first().new_bookings == 5


def test_missing_landing_files_are_an_error(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    properties = spark.read.parquet(write_tables(spark, properties=[prop(1)]) + "/properties.parquet")
    with pytest.raises(FileNotFoundError):
        run_pickup_stream(spark, str(tmp_path / "empty"), properties, str(tmp_path / "job"))
