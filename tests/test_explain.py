"""Feed audit, filter cube and RevPAR bridge on small invented tables."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from innsight.plans import explain
from innsight.scope import Scope
from tests.builders import D, TS, prop, room, write_tables

TEN_DAYS = Scope(start=D(2025, 1, 1), end=D(2025, 1, 11))


def test_stretches_of_bad_nights(spark):
    day = lambda n: D(2025, 1, n)
    rows = [
        room(1, day(3), 5, revenue=9), room(1, day(4), None, revenue=9), room(1, day(5), None), room(1, day(6), 11, revenue=0),
        room(1, day(7), 5, revenue=0), room(1, day(8), 5), room(1, day(9), 0), room(1, day(10), 5, revenue=200_001),
        room(2, day(4), 5, revenue=1), room(2, day(6), None), room(2, day(8), None), room(9, day(1), None),
    ]
    props = [prop(1), prop(2, created=TS(2025, 1, 2, 9), go_live=day(5)), prop(3, go_live=None), prop(4, go_live=day(11)), prop(9, deleted=True)]
    got = {tuple(r) for r in explain.room_feed_audit(spark, write_tables(spark, properties=props, room_days=rows), TEN_DAYS).collect()}
    assert got == {
        (1, "missing", day(1), day(2), 2), (1, "unknown", day(4), day(5), 2), (1, "over capacity", day(6), day(6), 1),
        (1, "no revenue", day(7), day(8), 2), (1, "outlier", day(10), day(10), 1),
        (2, "missing", day(5), day(5), 1), (2, "unknown", day(6), day(6), 1), (2, "missing", day(7), day(7), 1),
        (2, "unknown", day(8), day(8), 1), (2, "missing", day(9), day(10), 2),
        (3, "missing", day(1), day(10), 10),
    }


def test_a_choice_depends_on_its_own_hotels_only(spark, tmp_path):
    def cube(ids, out):
        props = [prop(i, country="Germany" if i < 7 else "Atlantis", segment="City" if i % 2 else "", hotel_class="Luxury" if i < 6 else None) for i in ids]
        days = [D(2024, 3, 1), D(2024, 4, 1)]
        folder = write_tables(spark, properties=props, room_days=[room(i, d, i, 20, revenue=i * i) for i in ids for d in days])
        return {tuple(r)[:5]: tuple(r)[5:] for r in explain.filter_cube(spark, folder, out=str(tmp_path / out)).collect()}

    full, europe = cube(range(1, 14), "a"), cube(range(1, 7), "b")
    assert {k: v for k, v in full.items() if k[1] in ("Europe", "Germany")} == {k: v for k, v in europe.items() if k[0] != "all"}
    assert full["all", None, None, None, None][0] == 13 and full["all", None, "City", None, D(2024, 4, 1)][0] == 7
    assert ("region", "Other", None, None, None) not in full and full["country", "Atlantis", None, None, None][0] == 7
    assert {k[3] for k in full} == {None, "Luxury"} and all(k[2] != "" for k in full)
    lines = [json.loads(x) for f in Path(tmp_path / "a").glob("part-*") for x in f.read_text().splitlines()]
    assert len(lines) == len(full) and set(lines[0]) == {"place_type", "place", "segment", "hotel_class", "month", "property_count", *explain.METRICS}


def test_effects_add_up_to_the_change(spark, sf_dir):
    rows = explain.revpar_bridge(spark, sf_dir, Scope(min_properties=1)).collect()
    assert {r.year for r in rows} == {2025, 2026} and "Global" in {r.region for r in rows}
    for r in rows:
        assert r.price_effect + r.occupancy_effect + r.mix_effect == pytest.approx(r.revpar - r.prior_revpar, abs=1e-9)


def test_price_occupancy_and_mix_are_told_apart(spark):
    def bridge(before, after):
        rooms = [room(i, D(y, 2, 1), occ, av, revenue=rev) for y, rows in ((2024, before), (2025, after)) for i, (occ, av, rev) in enumerate(rows)]
        props = [prop(i, hotel_class="Luxury" if i else "Economy", created=TS(2019, 1, 1)) for i in range(len(before))]
        rows = explain.revpar_bridge(spark, write_tables(spark, properties=props, room_days=rooms), Scope(min_properties=2)).collect()
        return {r.region: [round(x, 6) for x in tuple(r)[2:]] for r in rows if r.year == 2025}["Europe"]

    same = [(5, 10, 500), (5, 10, 1_000)]
    assert bridge(same, [(5, 10, 1_000), (5, 10, 1_500)]) == [75, 125, 50, 0, 0]
    assert bridge(same, [(10, 10, 1_000), (10, 10, 2_000)]) == [75, 150, 0, 75, 0]
    assert bridge(same, [(5, 10, 500), (15, 30, 3_000)]) == [75, 87.5, 0, 0, 12.5]
