"""Snapshots rebuilt from bookings and the occupancy forecast, on small invented tables."""

from __future__ import annotations

import datetime as dt

from innsight.plans import forward
from innsight.scope import Scope
from innsight.sources.tables import open_tables
from tests.builders import D, TS, prop, res, room, write_tables

S = D(2025, 3, 1)


def snapshot(spark, folder, dates=(S,), **kw):
    return {(r.property_id, r.snapshot_date, r.stay_date): (r.days_ahead, r.rooms_booked)
            for r in forward.otb_snapshot_build(spark, folder, dates=dates, **kw).collect()}


def booking(rid, created, canceled=None, state=2, arrival=TS(2025, 3, 4, 15), departure=TS(2025, 3, 6, 10), **kw):
    return res(rid, 1, created=created, canceled=canceled, state=state, arrival=arrival, departure=departure, **kw)


def test_a_snapshot_knows_what_was_known_when_its_day_began(spark):
    early = TS(2025, 1, 5)
    counted = [
        booking(1, TS(2025, 2, 28, 23, 59)),
        booking(1, TS(2025, 2, 28, 23, 59)),                    # delivered twice
        booking(2, early, canceled=TS(2025, 3, 1), state=4),    # cancelled that day: still held
        booking(3, early, canceled=TS(2025, 2, 1), state=5),    # not cancelled, whatever the time says
    ]
    ignored = [
        booking(4, TS(2025, 3, 1)),                             # made on the day itself
        booking(5, early, canceled=TS(2025, 2, 28, 23, 59), state=4),
        booking(6, early, state=4),                             # cancelled, nobody knows when
        booking(7, early, deleted=True),
        booking(8, early, deleted=None),
        booking(9, early, departure=TS(2025, 3, 4, 23)),        # no night
        booking(10, early, departure=TS(2025, 3, 1)),           # ends before it begins
    ]
    folder = write_tables(spark, reservations=counted + ignored)
    assert snapshot(spark, folder) == {(1, S, D(2025, 3, 4)): (3, 3), (1, S, D(2025, 3, 5)): (4, 3)}


def test_stays_are_cut_to_the_nights_ahead(spark):
    last = S + dt.timedelta(days=274)
    rows = [
        booking(1, TS(2025, 1, 1), arrival=TS(2025, 2, 27), departure=TS(2025, 3, 2)),
        booking(2, TS(2025, 1, 1), arrival=TS(last.year, last.month, last.day), departure=TS(2026, 1, 1)),
    ]
    assert snapshot(spark, write_tables(spark, reservations=rows)) == {(1, S, S): (0, 1), (1, S, last): (274, 1)}


def test_later_bookings_never_change_a_snapshot_and_reruns_double_nothing(spark, tmp_path):
    dates = (D(2025, 2, 1), S)
    rows = [booking(i, TS(2025, 1, i)) for i in range(1, 6)]
    out = str(tmp_path / "snapshots")
    first = snapshot(spark, write_tables(spark, reservations=rows), dates, out=out)
    later = write_tables(spark, reservations=rows + [booking(9, TS(2025, 3, 1, 9)), booking(8, TS(2025, 2, 1))])
    second = snapshot(spark, later, dates, out=out)
    assert {k: v for k, v in second.items() if k[1] == dates[0]} == {k: v for k, v in first.items() if k[1] == dates[0]}
    assert {v[1] for k, v in second.items() if k[1] == S} == {6}
    # Another date joins the table; the others stay as they are.
    snapshot(spark, later, (D(2025, 3, 3),), out=out)
    kept = spark.read.parquet(out)
    assert kept.count() == 6 and kept.distinct().count() == 6


def test_forecast_lines_up_both_years(spark):
    now, before = D(2025, 6, 1), D(2024, 6, 1)
    day = dt.timedelta(days=1)
    props = [prop(i) for i in range(1, 7)]
    rooms, otb = [], []
    for i in range(1, 7):
        rooms += [room(i, before + day, 8, 10), room(i, before + 2 * day, 0 if i < 3 else 5, 10)]
        otb += [(i, before, before + day, "EUR", 2, 10, None, None)]
    otb += [(1, now, now + day, "EUR", 9, 10, None, None), (2, now, now + day, "EUR", 1, 10, None, None),
            (3, before, before + 2 * day, "EUR", 9, 10, None, None)]
    folder = write_tables(spark, properties=props, room_days=rooms, otb_snapshots=otb)
    got = [tuple(r) for r in forward.occupancy_forecast(spark, folder).collect()]
    # Hotel 1: 9 + 8 - 2, at most 10; hotel 2: 1 + 6; the others without a position: 6 each.
    # Two days ahead only four hotels were open last year.
    assert got == [("Europe", now + day, 6, 10, 41, 60, 100 * 41 / 60)]
    low = forward.occupancy_forecast(spark, folder, Scope(min_properties=4)).collect()
    assert (low[1].otb_rooms, low[1].expected_rooms) == (0, 15)  # hotel 3 lost rooms: at least 0
    latest_only = write_tables(spark, properties=props, room_days=rooms, otb_snapshots=[o for o in otb if o[1] == now])
    assert forward.occupancy_forecast(spark, latest_only).collect() == []
    assert forward.occupancy_forecast(spark, write_tables(spark)).collect() == []


def test_backtest_spreads_properties_over_the_given_tasks(spark, sf_dir):
    res = open_tables(spark, sf_dir).reservations
    found = forward.positions_and_finals(res, [D(2025, 1, 1), D(2025, 2, 1)], 274, parts=7)
    assert found.rdd.getNumPartitions() == 7
