"""Yearly changes, the scorecards and the United States request, on small invented tables."""

from __future__ import annotations

import pytest

from innsight.operators.changes import yearly_changes
from innsight.plans import benchmarks, requests
from innsight.scope import Scope
from tests.builders import D, TS, prop, res, room, write_tables


def test_a_missing_year_is_never_bridged(spark):
    rows = [("a", 2021, 10.0, 4), ("a", 2022, 15.0, None), ("a", 2024, 30.0, 8), ("a", 2025, None, 9), ("b", 2022, 0.0, 1),
            ("b", 2023, 5.0, 1), (None, 2021, 1.0, 1), (None, 2022, 2.0, 1)]
    report = spark.createDataFrame(rows, "name string, year int, price double, size int")
    got = {(r.name, r.year, r.metric): (r.value, r.change) for r in yearly_changes(report, ["name"], ["price", "size"], ["price"]).collect()}
    assert len(got) == 2 * len(rows)
    assert got["a", 2022, "price"] == (15.0, 50.0) and got["a", 2024, "price"] == (30.0, None)
    assert got["a", 2025, "price"] == (None, None) and got["a", 2025, "size"] == (9.0, 1.0)
    assert got["a", 2022, "size"] == (None, None) and got["a", 2024, "size"] == (8.0, None)
    assert got["b", 2023, "price"] == (5.0, None) and got["b", 2023, "size"] == (1.0, 0.0)  # no percent of 0
    assert got[None, 2022, "price"] == (2.0, 100.0)


CA, NY = ('{"CountrySubdivisionCode": "US-%s"}' % s for s in ("CA", "NY"))


def us_hotels(**changes):
    return [prop(i, country="United States", address=CA if i <= 5 else NY, city="Fresno" if i <= 5 else "Albany",
                 hotel_class="Luxury" if i <= 6 else None, **changes) for i in range(1, 9)]


def us_tables(spark, **changes):
    days = (D(2024, 3, 1), D(2025, 3, 1))
    rooms = [room(i, d, 5, 10, revenue=1, currency="USD", revenue_local=100 * (d.year - 2023)) for i in range(1, 9) for d in days]
    rooms += [room(i, days[0], 9, 9, revenue=1) for i in (20, 21)]
    stay = dict(arrival=TS(2025, 3, 1), departure=TS(2025, 3, 3))
    bookings = [res(i, i, **stay) for i in range(1, 9)] + [res(1, 1, **stay), res(99, 20, **stay)]
    otb = [(1, D(2026, 5, 25), D(2026, 5, 30), "USD", 1, 10, None, None), (20, D(2026, 6, 1), D(2026, 6, 2), "EUR", 1, 10, None, None)]
    return write_tables(spark, properties=us_hotels(**changes) + [prop(20), prop(21)], room_days=rooms, reservations=bookings,
                        otb_snapshots=otb, reservation_attributes=[(1, "Navigator", None)])


def test_us_scorecard_shows_states_and_classes_beside_the_total(spark):
    folder = us_tables(spark)
    got = {tuple(r)[:4]: (r.value, r.change) for r in benchmarks.us_annual_scorecard(spark, folder).collect()}
    members = {(d, m) for d, m, _, _ in got}
    assert members == {("state", "California"), ("state", "US Total"), ("hotel_class", "Luxury"), ("hotel_class", "US Total")}
    assert got["state", "California", 2025, "adr"] == (40.0, 100.0)
    assert got["hotel_class", "US Total", 2025, "occupancy"] == (50.0, 0.0)
    few = benchmarks.us_annual_scorecard(spark, folder, selected=["Luxury"]).select("dimension", "member").distinct()
    assert {tuple(r) for r in few.collect()} == members - {("state", "California")}


def test_us_classes_by_month_keep_the_filters_in_the_total(spark):
    folder = us_tables(spark)
    rows = benchmarks.us_class_monthly(spark, folder, Scope(states=("California",))).collect()
    assert [(r.hotel_class, r.is_total, r.month, r.property_count, r.adr) for r in rows] == [
        (None, True, D(2024, 3, 1), 5, 20.0), ("Luxury", False, D(2024, 3, 1), 5, 20.0),
        (None, True, D(2025, 3, 1), 5, 40.0), ("Luxury", False, D(2025, 3, 1), 5, 40.0),
    ]


def test_request_equals_its_datasets(spark, sf_dir, tmp_path):
    scope = Scope(states=("California", "US-NY"), min_properties=1)
    out = str(tmp_path / "request")
    got = requests.us_dashboard_request(spark, sf_dir, scope, out=out)
    assert got.count() == got.select("dataset", "item", "metric").distinct().count()
    by_name = {}
    for r in got.collect():
        by_name.setdefault(r.dataset, {})[r.item, r.metric] = r.value
    us = scope.replace(us=True)
    for name in ("us_market_kpis", "otb_trends", "state_annual", "channel_adr", "behaviour_annual", "us_upsell_by_category",
                 "department_revenue_monthly", "checkout_weekday", "online_checkin_split"):
        report, keys = {**requests.GATED, **requests.OPEN}[name]
        wanted = {(r.item, r.metric): r.value for r in requests.figures(name, report(spark, sf_dir, us), keys).collect()}
        assert by_name.get(name, {}) == pytest.approx(wanted, rel=1e-9), name
    assert "New York|2025" in {i for i, _ in by_name["state_annual"]}


def test_request_reads_each_fact_table_once_and_only_its_hotels(spark, tmp_path):
    folder = us_tables(spark)
    t = requests.open_tables(spark, folder)
    part = requests.cut_to_request(t, Scope(us=True, cities=("Fresno",)), str(tmp_path))
    for name in requests.FACTS:
        assert all(str(tmp_path) in f for f in part.table(name).inputFiles())
    assert {r.property_id for r in part.room_days.collect()} == {1, 2, 3, 4, 5} and part.reservations.count() == 5
    assert part.snapshot_day == D(2026, 6, 1)


def test_small_cohorts_have_no_market_figures(spark, tmp_path):
    folder = us_tables(spark)
    def names(scope, out):
        rows = requests.us_dashboard_request(spark, folder, scope, out=str(tmp_path / out))
        return {r.dataset for r in rows.select("dataset").distinct().collect()}, rows.where("dataset = 'property_count'").first()
    full, count = names(Scope(), "a")
    assert {"property_count", "us_market_kpis", "otb_growth"} <= full and tuple(count)[1:] == ("", "property_count", 8.0)
    few, count = names(Scope(states=("US-NY",)), "a")
    assert count.value == 3 and not few & set(requests.GATED) and "online_checkin_count" in few
