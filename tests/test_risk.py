"""The cancellation model on invented bookings with a known cause, and on the sample tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from innsight.plans import risk
from tests.builders import TS, prop, res, write_tables

ORIGINS = [(1, "Navigator", None), (2, "ChannelManager", None)]


def bookings(n, seed=1, **changed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        arrival = TS(2025, 6, 1) + dt.timedelta(days=rng.randrange(500))
        far = rng.random() < 0.5
        cancelled = rng.random() < (0.8 if far else 0.1)
        row = res(i, 1 + i % 3, arrival=arrival, departure=arrival + dt.timedelta(days=2),
                  created=arrival - dt.timedelta(days=70 if far else 2), state=4 if cancelled else 2,
                  canceled=arrival if cancelled else None, guests=None if i % 7 == 0 else 2,
                  attributes_key=None if i % 11 == 0 else 1 + i % 2)
        rows.append(row)
    return rows


def scores(spark, rows, out):
    folder = write_tables(spark, properties=[prop(i) for i in (1, 2, 3)] + [prop(4, deleted=True)],
                          reservations=rows, reservation_attributes=ORIGINS)
    return {r.reservation_id: r for r in risk.cancellation_risk(spark, folder, out=out).collect()}


def test_the_cause_is_learned_and_later_knowledge_is_not_used(spark, tmp_path):
    rows = bookings(3_000)
    got = scores(spark, rows + rows[:50] + [res(9_999, 4, arrival=TS(2026, 7, 1), departure=TS(2026, 7, 2))], str(tmp_path / "a"))
    today, cutoff = TS(2026, 6, 1), TS(2026, 3, 3)
    wanted = {r[0]: "holdout" if r[4] < today else "upcoming" for r in rows if r[4] >= cutoff and (r[4] < today or r[7] != 4)}
    assert {i: r.set_name for i, r in got.items()} == wanted
    far = {r[0] for r in rows if (r[4] - r[3]).days == 70}
    for i, r in got.items():
        assert r.cancel_probability == pytest.approx(0.8 if i in far else 0.1, abs=0.12)
    report = spark.read.json(str(tmp_path / "a" / "report")).first()
    assert report.error < 0.7 * report.constant_error and report.bookings == list(wanted.values()).count("holdout")

    # Outcomes and times of the bookings to score change nothing, as they aren't known beforehand.
    changed = [r if r[4] < cutoff else (*r[:6], None, 5, r[8], r[9], r[4], TS(2027, 1, 1)) for r in rows]
    again = scores(spark, changed, str(tmp_path / "b"))
    assert all(again[i].cancel_probability == pytest.approx(r.cancel_probability, abs=1e-9) for i, r in got.items())


def test_without_two_outcomes_everyone_gets_the_share(spark, tmp_path):
    kept = [r for r in bookings(200) if r[7] != 4]
    assert {r.cancel_probability for r in scores(spark, kept, str(tmp_path / "a")).values()} == {0.0}
    assert scores(spark, [], str(tmp_path / "b")) == {}


def test_error_on_held_out_sample_bookings(spark, sf_dir, tmp_path):
    got = risk.cancellation_risk(spark, sf_dir, out=str(tmp_path))
    assert got.count() == got.select("reservation_id").distinct().count() > 500
    assert got.where("cancel_probability IS NULL OR cancel_probability NOT BETWEEN 0 AND 1").isEmpty()
    report = spark.read.json(f"{tmp_path}/report").first()
    assert report.error <= 1.1 * report.constant_error
