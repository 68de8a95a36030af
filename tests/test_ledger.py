"""Payments at the rate of their day and the reconciliation of marts, on small invented tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from innsight.plans import ledger
from tests.builders import D, TS, prop, res, room, write_tables


def payment(i, amount, currency="GBP", state="Charged", kind="Cash", day=TS(2025, 3, 10, 12), pid=1):
    return (i, pid, day, state, kind, False, None, Decimal(str(amount)), currency)


def rate(currency, value, first, last):
    return (currency, None if value is None else Decimal(str(value)), first, last)


def test_each_payment_counts_once_at_the_rate_of_its_day(spark):
    rates = [
        rate("GBP", "0.5", D(2025, 1, 1), D(2025, 3, 10)), rate("GBP", "0.8", D(2025, 3, 10), D(2025, 3, 31)),
        rate("GBP", "0.25", D(2025, 3, 11), D(9999, 12, 31)), rate("GBP", None, D(2025, 1, 1), D(9999, 12, 31)),
        rate("USD", "0", D(2025, 1, 1), D(9999, 12, 31)), rate("gbp", "9", D(2025, 1, 1), D(9999, 12, 31)),
        rate("EUR", "7", D(2025, 1, 1), D(9999, 12, 31)),
    ]
    rows = [
        payment(1, 80),                                   # two rates valid: the larger
        payment(2, 5, day=TS(2025, 3, 9)),                # 0.5
        payment(3, -8, state="Refunded"),
        payment(4, 7, "EUR"),
        payment(5, 99, "USD"), payment(6, 99, "JPY"),     # rate 0, no rate
        payment(7, 10, day=TS(2025, 4, 1)),               # next month, 0.25
        payment(8, 1, state="Failed"), payment(9, 1, kind=None), payment(10, 1, pid=2), payment(11, 1, day=TS(2026, 6, 1)),
        payment(12, -3, "EUR", state="Refunded", kind="card"),
    ]
    folder = write_tables(spark, properties=[prop(1), prop(2, deleted=True)], transactions=rows, fx_rates=rates)
    got = [tuple(r) for r in ledger.payment_value_monthly(spark, folder).collect()]
    assert got == [
        (D(2025, 3, 1), "Cash", 5, 1, pytest.approx(100 + 10 + 7), pytest.approx(-10), 2),
        (D(2025, 3, 1), "Other", 0, 1, 0.0, -3.0, 0),
        (D(2025, 4, 1), "Cash", 1, 0, pytest.approx(40), 0.0, 0),
    ]


def income(pid, day, net, category="Accommodation", kind="Revenue"):
    return (pid, day, category, kind, "EUR", Decimal(str(net)), None)


def test_months_known_to_one_source_are_kept(spark):
    may, june, july = D(2025, 5, 1), D(2025, 6, 1), D(2025, 7, 1)
    stay = res(1, 1, arrival=TS(2025, 5, 30, 15), departure=TS(2025, 7, 2, 9))
    reservations = [
        stay, stay, res(2, 1, arrival=TS(2025, 5, 1), departure=TS(2025, 5, 1, 20)),
        res(3, 1, arrival=TS(2025, 5, 1), departure=TS(2025, 5, 9), state=4),
        res(4, 1, arrival=TS(2025, 5, 1), departure=TS(2025, 5, 9), deleted=None),
        res(5, 3, arrival=TS(2023, 12, 30), departure=TS(2024, 1, 2)), res(6, 3, arrival=TS(2026, 5, 31), departure=TS(2026, 6, 9)),
    ]
    rooms = [room(1, D(2025, 5, 30), 3, revenue=100), room(1, D(2025, 5, 31), None, revenue=None), room(2, june, None)]
    money = [
        income(1, D(2025, 5, 3), "90.50"), income(1, july, 5), income(1, july, 9, kind=None), income(1, july, 9, kind="TaxesRevenue"),
        income(4, july, 9, category="Wellness"),
    ]
    folder = write_tables(spark, reservations=reservations, room_days=rooms, revenue_days=money)
    got = {(r.property_id, r.month): tuple(r)[2:] for r in ledger.mart_reconciliation(spark, folder).collect()}
    assert got == {
        (1, may): (3, 2, 1, Decimal("100.00"), Decimal("90.50"), Decimal("9.50")),
        (1, june): (None, 30, -30, None, None, None),
        (1, july): (None, 1, -1, None, Decimal("5.00"), Decimal("-5.00")),
        (2, june): (None, None, None, None, None, None),
        (3, D(2024, 1, 1)): (None, 1, -1, None, None, None),
        (3, D(2026, 5, 1)): (None, 1, -1, None, None, None),
    }


def test_figures_add_up_to_their_sources(spark, sf_dir, duck):
    from pyspark.sql import functions as F

    names = ("mart_nights", "booked_nights", "mart_revenue", "ledger_revenue")
    got = ledger.mart_reconciliation(spark, sf_dir).agg(*[F.sum(n) for n in names]).first()
    window = "BETWEEN DATE '2024-01-01' AND DATE '2026-05-31'"
    wanted = duck.execute(f"""
        SELECT (SELECT SUM(rooms_occupied) FROM room_days WHERE stay_date {window}),
               (SELECT SUM(GREATEST(0, LEAST(b, DATE '2026-06-01') - GREATEST(a, DATE '2024-01-01')))
                FROM (SELECT DISTINCT reservation_id, arrival_at::DATE AS a, departure_at::DATE AS b
                      FROM reservations WHERE state_code <> 4 AND NOT is_deleted)),
               (SELECT SUM(revenue_base) FROM room_days WHERE stay_date {window}),
               (SELECT SUM(net_base) FROM revenue_days WHERE revenue_date {window} AND category = 'Accommodation'
                  AND revenue_type NOT IN ('PaymentsRevenue', 'TaxesRevenue'))""").fetchone()
    assert tuple(got) == wanted
