"""Rule-level cases on small invented tables: boundaries, NULL handling and odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from innsight.plans import behaviour, catalogue, checkin, market
from innsight.scope import Scope
from innsight.sources.ingest import raw_table_ingest
from innsight.sources.schemas import SchemaMismatch
from tests.builders import D, TS, prop, res, room, write_tables

ANCHOR = D(2024, 1, 1)


def test_cohort_boundaries(spark):
    props = [
        prop(1),
        prop(2, created=TS(2024, 1, 1, 8)),             # created on the anchor day: out
        prop(3, created=TS(2023, 12, 31, 23, 59)),      # created the day before: in
        prop(4, go_live=ANCHOR - dt.timedelta(days=90)),  # live exactly 90 days before: in
        prop(5, go_live=ANCHOR - dt.timedelta(days=89)),  # 89 days: out
        prop(6, go_live=None),                          # no go-live date: in
        prop(7, deleted=None),                          # unknown deletion flag: out
        prop(8, state="enabled"),                       # other case: out
        prop(9, state=None),                            # out
        prop(10, deleted=True),                         # out
    ]
    folder = write_tables(spark, properties=props)
    got = {r.property_id for r in catalogue.cohort_members(spark, folder).collect()}
    assert got == {1, 3, 4, 6}


def test_yearly_cohort_takes_each_years_anchor(spark):
    folder = write_tables(spark, properties=[prop(1, created=TS(2024, 3, 1), go_live=None)])
    rows = {(r.year, r.property_id) for r in catalogue.yearly_cohort_members(spark, folder).collect()}
    assert rows == {(2025, 1), (2026, 1)}


def test_region_and_state_lookup(spark):
    props = [
        prop(1, country="Curaçao", address='{"CountrySubdivisionCode": "US-CA"}'),
        prop(2, country="germany", address='{"CountrySubdivisionCode": "US-PR"}'),
        prop(3, country=" Germany", address='{"CountrySubdivisionCode": "US-DC", "Street": "trunc'),
        prop(4, country=None, address="{}"),
        prop(5, country="", address=None),
        prop(6, country="Côte d'Ivoire", address='{"CountrySubdivisionCode": "US-DC"}'),
    ]
    folder = write_tables(spark, properties=props)
    got = {r.property_id: (r.region, r.state_code, r.state_name)
           for r in catalogue.property_geography(spark, folder).collect()}
    assert got[1] == ("South America", "US-CA", "California")
    assert got[2] == ("Other", "US-PR", None)
    assert got[3] == ("Other", None, None)
    assert got[4] == ("Other", None, None)
    assert got[5] == ("Other", None, None)
    assert got[6] == ("MEA", "US-DC", "Washington D.C.")


def test_room_metrics_nulls_and_zero_revenue(spark):
    props = [prop(1)]
    rooms = [
        room(1, D(2024, 2, 1), 5, 10, revenue=500),
        room(1, D(2024, 2, 2), 5, 10, revenue=None),  # NULL revenue still counts rooms
        room(1, D(2024, 2, 3), 0, 10, revenue=0),     # closed night: ignored entirely
    ]
    folder = write_tables(spark, properties=props, room_days=rooms)
    row = market.market_kpis(spark, folder).first()
    assert row.adr == pytest.approx(50.0)
    assert row.revpar == pytest.approx(25.0)
    assert row.occupancy == pytest.approx(50.0)
    assert row.revpar == pytest.approx(row.adr * row.occupancy / 100)

    zero = write_tables(spark, properties=props, room_days=[room(1, D(2024, 2, 1), 5, 10, revenue=0)])
    row = market.market_kpis(spark, zero).first()
    assert (row.adr, row.revpar, row.occupancy) == (0.0, 0.0, pytest.approx(50.0))


def test_live_reservations_count_copies_once(spark):
    arrive = TS(2024, 5, 1, 15)
    rows = [
        res(1, 1, arrival=arrive, departure=TS(2024, 5, 3)),
        res(1, 1, arrival=arrive, departure=TS(2024, 5, 3)),        # redelivered copy
        res(2, 1, arrival=arrive, departure=TS(2024, 5, 3), state=3),  # no-show stays
        res(3, 1, arrival=arrive, departure=TS(2024, 5, 3), state=4),  # cancelled
        res(4, 1, arrival=arrive, departure=TS(2024, 5, 3), deleted=None),
        res(5, 1, arrival=TS(2026, 6, 1), departure=TS(2026, 6, 2)),  # window end is exclusive
    ]
    folder = write_tables(spark, properties=[prop(1)], reservations=rows)
    row = market.market_kpis(spark, folder).first()
    assert (row.reservations, row.enterprises) == (2, 1)


def test_reservation_nights_law(spark):
    rows = [
        res(1, 1, arrival=TS(2024, 5, 1, 14), departure=TS(2024, 5, 4, 10)),  # 3 nights
        res(1, 1, arrival=TS(2024, 5, 1, 14), departure=TS(2024, 5, 4, 10)),  # copy
        res(2, 1, arrival=TS(2024, 5, 1, 14), departure=TS(2024, 5, 1, 18)),  # zero nights
        res(3, 1, arrival=TS(2024, 5, 5), departure=TS(2024, 5, 2)),          # reversed
        res(4, 1, arrival=TS(2023, 12, 30), departure=TS(2024, 1, 2)),        # crosses the year
    ]
    folder = write_tables(spark, properties=[prop(1)], reservations=rows)
    nights = catalogue.reservation_nights(spark, folder).collect()
    per = {}
    for n in nights:
        per.setdefault(n.reservation_id, []).append(n.stay_date)
    assert sorted(per[1]) == [D(2024, 5, 1), D(2024, 5, 2), D(2024, 5, 3)]
    assert sorted(per[4]) == [D(2023, 12, 30), D(2023, 12, 31), D(2024, 1, 1)]
    assert set(per) == {1, 4}
    clipped = catalogue.reservation_nights(spark, folder, start=D(2024, 1, 1), end=D(2024, 5, 2)).collect()
    assert sorted((n.reservation_id, n.stay_date) for n in clipped) == [(1, D(2024, 5, 1)), (4, D(2024, 1, 1))]


def test_lead_time_buckets_and_weights(spark):
    arrive = TS(2024, 6, 1)
    leads = [0, 1, 3, 4, 7, 8, 14, 15, 30, 31, 60, 61, 90, 91, -2, None]
    rows = [(1, arrive, D(2024, 1, 1), "Confirmed", "Connector", None, lead, 2, 2, 1) for lead in leads]
    rows.append((1, arrive, D(2024, 1, 1), "Confirmed", "Connector", None, 0, 2, 2, 3))  # weight 3
    rows.append((1, arrive, D(2024, 1, 1), "Canceled", "Connector", None, 0, 2, 2, 5))   # cancelled: out
    rows.append((1, arrive, D(2024, 1, 1), None, "Connector", None, 0, 2, 2, 5))         # NULL state: out
    folder = write_tables(spark, properties=[prop(1)], booking_summary=rows)
    got = {r.bucket: (r.sort_order, r.reservations) for r in behaviour.lead_time_distribution(spark, folder).collect()}
    assert got == {
        "0 - Same day": (1, 4), "1-3 days": (2, 2), "4-7 days": (3, 2), "8-14 days": (4, 2),
        "15-30 days": (5, 2), "31-60 days": (6, 2), "61-90 days": (7, 2), "90+ days": (8, 2),
    }
    pct = sum(r.pct for r in behaviour.lead_time_distribution(spark, folder).collect())
    assert pct == pytest.approx(100.0)


def test_stay_length_and_group_size_edges(spark):
    arrive = TS(2024, 6, 1)
    rows = [(1, arrive, D(2024, 1, 1), "Confirmed", None, None, 1, n, g, 1)
            for n, g in [(0, 0), (-1, -3), (1, 1), (15, 7), (None, None), (7, 6)]]
    folder = write_tables(spark, properties=[prop(1)], booking_summary=rows)
    stay = {r.bucket: r.reservations for r in behaviour.stay_length_distribution(spark, folder).collect()}
    assert stay == {"1 night": 1, "15+ nights": 1, "4-7 nights": 1}
    size = {r.bucket: r.reservations for r in behaviour.group_size_distribution(spark, folder).collect()}
    assert size == {"7+ guests": 3, "1 guest": 1, "4-6 guests": 1}


def test_channel_schemes(spark):
    attrs = [
        (1, "ChannelManager", None), (2, "Connector", None), (3, "Distributor", None), (4, "Navigator", None),
        (5, "Commander", "Website"), (6, "Commander", "Phone"), (7, "Commander", None), (8, "Import", None),
        (9, "channelmanager", None), (10, None, None),
    ]
    rows = [res(k, 1, arrival=TS(2024, 5, 1), departure=TS(2024, 5, 2), attributes_key=k) for k in range(1, 12)]
    folder = write_tables(spark, properties=[prop(1)], reservations=rows, reservation_attributes=attrs)
    got = {r.reservation_id: (r.three_way, r.two_way, r.mix_worldwide)
           for r in catalogue.reservation_channels(spark, folder).collect()}
    assert got[1] == ("Third-Party", "Third-Party", "Third-Party Channels")
    assert got[2] == ("Third-Party", "Third-Party", "Online Direct")
    assert got[3] == ("Online Direct", "Direct", "Online Direct")
    assert got[4] == ("Online Direct", "Direct", None)
    assert got[5] == ("Online Direct", "Direct", "Online Direct")
    assert got[6] == got[7] == ("Offline Direct", "Direct", "Offline Direct")
    for k in (8, 9, 10, 11):
        assert got[k] == (None, None, None)


def test_current_fx_rates_defaults(spark):
    open_end = D(9999, 12, 31)
    fx = [
        ("USD", Decimal("1.05"), D(2024, 1, 1), open_end),
        ("USD", Decimal("1.10"), D(2025, 1, 1), open_end),   # two open rows: the larger wins
        ("USD", Decimal("2.00"), D(2020, 1, 1), D(2023, 12, 31)),
        ("GBP", None, D(2024, 1, 1), open_end),               # only a NULL rate: default
        ("chf", Decimal("0.95"), D(2024, 1, 1), open_end),    # other case does not serve CHF
    ]
    rooms = [room(1, D(2024, 1, 1), 1, currency=c) for c in ("USD", "GBP", "CHF", "EUR")]
    folder = write_tables(spark, properties=[prop(1)], room_days=rooms, fx_rates=fx)
    got = {r.currency_code: (r.rate, r.is_default) for r in catalogue.current_fx_rates(spark, folder).collect()}
    assert got == {"USD": (1.10, False), "GBP": (1.0, True), "CHF": (1.0, True), "EUR": (1.0, False)}


def test_daily_trends_suppress_then_smooth_within_year(spark):
    props = [prop(i) for i in range(1, 6)]
    days = [D(2024, 12, 30), D(2024, 12, 31), D(2025, 1, 1)]
    rooms = [room(p, d, 5, 10, revenue=100 * (i + 1)) for p in range(1, 6) for i, d in enumerate(days)]
    rooms.append(room(1, D(2025, 1, 2), 5, 10, revenue=999))  # one property only: suppressed
    folder = write_tables(spark, properties=props, room_days=rooms)
    got = {r.date: r for r in market.daily_trends(spark, folder).collect()}
    assert set(got) == set(days)
    assert got[D(2024, 12, 31)].adr == pytest.approx((20 + 40) / 2)
    assert got[D(2025, 1, 1)].adr == pytest.approx(60.0)  # a new year restarts the mean
    assert got[D(2025, 1, 1)].month_label == "Jan" and got[D(2025, 1, 1)].day_of_year == 1


def test_online_checkin_split_floor_and_empty(spark):
    arrive = TS(2024, 5, 1)
    rows = [res(1, 1, arrival=arrive, departure=TS(2024, 5, 2), oci=TS(2024, 4, 30))]
    rows += [res(k, 1, arrival=TS(2023, 5, 1), departure=TS(2023, 5, 2), state=4, oci=TS(2024, 4, 30))
             for k in (2, 3)]
    folder = write_tables(spark, properties=[prop(1)], reservations=rows)
    got = {r.status: r.reservations for r in checkin.online_checkin_split(spark, folder).collect()}
    assert got == {"OCI Yes": 3, "OCI No": 0}
    none_live = write_tables(spark, properties=[prop(1)], reservations=rows[1:])
    assert checkin.online_checkin_split(spark, none_live).count() == 0


def test_onsite_checkin_kiosk_needs_both_columns(spark):
    rows = [
        (1, D(2024, 3, 1), 2, 3, 4, 5, 6),
        (1, D(2024, 3, 2), 7, None, None, None, 1),  # a NULL third-party count drops the kiosk row
    ]
    folder = write_tables(spark, properties=[prop(1)], checkin_days=rows)
    got = {r.checkin_method: r.reservations for r in checkin.onsite_checkin_methods(spark, folder).collect()}
    assert got == {"Kiosk": 5, "Front Desk (PMS)": 4, "Digital Key": 5}


def test_us_scope_accepts_state_names_and_codes(spark):
    props = [
        prop(1, country="United States", address='{"CountrySubdivisionCode": "US-CA"}'),
        prop(2, country="United States", address='{"CountrySubdivisionCode": "US-NY"}'),
    ]
    rows = [res(k, k, arrival=TS(2024, 5, 1), departure=TS(2024, 5, 2)) for k in (1, 2)]
    folder = write_tables(spark, properties=props, reservations=rows)
    for states in (("California",), ("US-CA",)):
        row = market.us_market_kpis(spark, folder, Scope(states=states)).first()
        assert row.reservations == 1


def test_ingest_rejects_retyped_column(spark, tmp_path):
    folder = write_tables(spark, properties=[prop(1)])
    bad = spark.read.parquet(f"{folder}/room_days.parquet").selectExpr(
        "property_id", "cast(stay_date as string) as stay_date", "currency_code", "rooms_occupied",
        "rooms_available", "revenue_base", "revenue_local",
    )
    bad.write.mode("overwrite").parquet(f"{tmp_path}/room_days.parquet")
    for name in ("properties", "reservations", "reservation_attributes", "otb_snapshots", "booking_summary",
                 "revenue_days", "upsell_channels", "upsell_products", "checkin_days", "transactions", "fx_rates"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        raw_table_ingest(spark, str(tmp_path), out_dir=str(tmp_path / "out"))


def test_ingest_quarantines_and_deduplicates(spark, tmp_path):
    rows = [
        res(1, 1, arrival=TS(2024, 5, 1), departure=TS(2024, 5, 2)),
        res(1, 1, arrival=TS(2024, 5, 1), departure=TS(2024, 5, 2)),
        res(None, 1, arrival=TS(2024, 5, 1), departure=TS(2024, 5, 2)),
    ]
    folder = write_tables(spark, properties=[prop(1), prop(2)], reservations=rows)
    out = str(tmp_path / "out")
    report = {r.table_name: r for r in raw_table_ingest(spark, folder, out_dir=out).collect()}
    r = report["reservations"]
    assert (r.rows_read, r.rows_quarantined, r.rows_removed, r.rows_written) == (3, 1, 1, 1)
    assert spark.read.parquet(f"{out}/quarantine/reservations.parquet").count() == 1
    again = {r.table_name: r.rows_written for r in raw_table_ingest(spark, folder, out_dir=out).collect()}
    assert again["reservations"] == 1


def test_revenue_per_sqm_zero_revenue_is_zero_and_missing_area_is_null(spark):
    area = (100.0, 50.0, None, 0.0, 3)
    props = [prop(i, floor_area=area) for i in range(1, 6)] + [prop(9, floor_area=(1.0, 1.0, 1.0, 1.0, 2))]
    day = D(2024, 3, 1)
    rows = []
    for i in list(range(1, 6)) + [9]:
        rows.append((i, day, "Accommodation", "Revenue", "EUR", Decimal("0.00"), Decimal("0.00")))
        rows.append((i, day, "FoodAndBeverage", "Revenue", "EUR", Decimal("10.00"), Decimal("10.00")))
        rows.append((i, day, "Events", "Revenue", "EUR", Decimal("10.00"), Decimal("10.00")))
        rows.append((i, day, "Wellness", "Revenue", "EUR", Decimal("10.00"), Decimal("10.00")))
        rows.append((i, day, "Wellness", "TaxesRevenue", "EUR", Decimal("99.00"), Decimal("99.00")))
    folder = write_tables(spark, properties=props, revenue_days=rows)
    from innsight.plans import revenue

    got = {r.department: (r.property_count, r.revenue_per_sqm) for r in revenue.revenue_per_sqm(spark, folder).collect()}
    assert got["Rooms"] == (5, 0.0)
    assert got["Food & Beverage"] == (5, pytest.approx(50.0 / 250.0))
    assert got["Events & Meetings"] == (5, None)
    assert got["Wellness & Spa"] == (5, None)


def _uk_and_german_hotels():
    """Five United Kingdom hotels booking in GBP and five German ones in EUR, one night each."""
    props = [prop(i, country="United Kingdom", hotel_class="Luxury") for i in range(1, 6)]
    props += [prop(i, country="Germany", hotel_class="Economy") for i in range(6, 11)]
    day = D(2025, 3, 1)
    rooms = [room(i, day, 5, 10, revenue=500, currency="GBP", revenue_local=400) for i in range(1, 6)]
    rooms += [room(i, day, 5, 10, revenue=300) for i in range(6, 11)]
    fx = [("GBP", Decimal("0.800000"), D(2024, 1, 1), D(9999, 12, 31))]
    return props, rooms, fx


def test_local_mode_benchmark_converts_only_the_total(spark):
    from innsight.plans import benchmarks

    props, rooms, fx = _uk_and_german_hotels()
    folder = write_tables(spark, properties=props, room_days=rooms, fx_rates=fx)
    scope = Scope(countries=("United Kingdom",), local=True)
    rows = {(r.region, r.is_total): r for r in benchmarks.regional_monthly(spark, folder, scope).collect()}
    member = rows[("Europe", False)]
    assert (member.property_count, member.adr, member.occupancy) == (5, pytest.approx(80.0), pytest.approx(50.0))
    total = rows[(None, True)]
    assert total.property_count == 10
    assert total.adr == pytest.approx((2500 + 1500) / 50 * 0.8)
    assert total.revpar == pytest.approx((2500 + 1500) / 100 * 0.8)
    assert total.occupancy == pytest.approx(50.0)


@pytest.mark.parametrize("countries", [(), ("United Kingdom", "Germany"), ("Germany",)])
@pytest.mark.parametrize("report", ["regional_annual", "country_monthly", "class_annual", "annual_scorecard"])
def test_local_mode_needs_one_country_with_its_own_currency(spark, countries, report):
    from innsight.plans import benchmarks

    props, rooms, fx = _uk_and_german_hotels()
    rooms = [(*r[:6], r[5] * 3) for r in rooms]  # local figures that would show
    folder = write_tables(spark, properties=props, room_days=rooms, fx_rates=fx)
    run = getattr(benchmarks, report)
    local, plain = (run(spark, folder, Scope(countries=countries, local=x)).collect() for x in (True, False))
    assert local == plain != []


def test_local_mode_upsell_values_use_the_selected_currency(spark):
    from innsight.plans import revenue

    props, rooms, fx = _uk_and_german_hotels()
    products = [(i, D(2025, 3, 1), "Late checkout", "Accommodation", 2, Decimal("20.00")) for i in range(1, 11)]
    folder = write_tables(spark, properties=props, room_days=rooms, fx_rates=fx, upsell_products=products)
    base = {r.category: r for r in revenue.upsell_by_category(spark, folder, Scope(countries=("United Kingdom",))).collect()}
    local = {r.category: r for r in revenue.upsell_by_category(
        spark, folder, Scope(countries=("United Kingdom",), local=True)).collect()}
    assert base["Accommodation"].total_value == pytest.approx(100.0)
    assert local["Accommodation"].total_value == pytest.approx(80.0)
    assert local["Accommodation"].avg_value == pytest.approx(8.0)
    us = {r.category: r for r in revenue.us_upsell_by_category(spark, folder).collect()}
    assert us == {}


def test_selected_states_get_member_rows_beside_the_us_total(spark):
    from innsight.plans import benchmarks

    ca = '{"CountrySubdivisionCode": "US-CA"}'
    ny = '{"CountrySubdivisionCode": "US-NY"}'
    props = [prop(i, country="United States", address=ca, city="Los Angeles") for i in range(1, 6)]
    props += [prop(i, country="United States", address=ny, city="New York") for i in range(6, 9)]
    day = D(2025, 3, 1)
    rooms = [room(i, day, 5, 10, revenue=0, currency="USD", revenue_local=600) for i in range(1, 9)]
    rooms.append(room(9, day, 5, 10, revenue=100, currency="EUR"))  # not a US property
    folder = write_tables(spark, properties=props, room_days=rooms)
    picked = {r.state_name: r for r in benchmarks.state_annual(spark, folder, Scope(states=("California", "US-NY"))).collect()}
    assert set(picked) == {"California", "US Total"}  # New York has only three properties
    assert picked["California"].property_count == 5 and picked["California"].adr == pytest.approx(120.0)
    assert picked["US Total"].property_count == 8 and picked["US Total"].is_total
    only_la = {r.state_name: r.property_count for r in benchmarks.state_annual(
        spark, folder, Scope(states=("California",), cities=("New York",))).collect()}
    assert only_la == {"US Total": 3}
