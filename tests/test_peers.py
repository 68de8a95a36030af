"""Peer indices and the public release on small invented tables."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from innsight.plans import peers
from innsight.scope import Scope
from tests.builders import D, prop, room, write_tables

DAY = D(2025, 6, 10)


def indices(spark, revenue, **kw):
    props = [prop(i) for i in revenue] + [prop(90, hotel_class=None), prop(91, hotel_class="upscale"), prop(92, country="Japan")]
    rooms = [room(i, DAY, 5, 10, revenue=r) for i, r in revenue.items()]
    rooms += [room(i, DAY, 5, 10, revenue=1) for i in (90, 91, 92)]
    folder = write_tables(spark, properties=props, room_days=rooms)
    return {r.property_id: r for r in peers.property_vs_peers(spark, folder, **kw).collect()}


def test_peers_are_the_other_hotels_of_region_and_class(spark):
    got = indices(spark, {1: 100, 2: 200, 3: 300, 4: 400, 5: 500, 6: 600})
    assert got[1].peer_count == 5 and got[1].adr == 20
    assert got[1].adr_index == pytest.approx(100 * 20 / (2000 / 25)) == got[1].revpar_index
    assert got[1].occupancy_index == pytest.approx(100)
    assert [got[i].peer_count for i in (90, 91, 92)] == [0, 0, 0] and got[90].adr_index is None
    few = indices(spark, {1: 100, 2: 200, 3: 300, 4: 400, 5: 500})
    assert few[1].peer_count == 4 and few[1].adr_index is None and few[1].adr == 20


def test_own_revenue_never_moves_the_peers(spark):
    rest = {2: 200, 3: None, 4: 400, 5: 0, 6: 600}
    low, high, none = (indices(spark, {1: own, **rest})[1] for own in (50, 5_000, None))
    assert low.adr / low.adr_index == pytest.approx(high.adr / high.adr_index)
    assert none.adr is none.adr_index is None and none.occupancy_index == pytest.approx(100)
    silent = indices(spark, {1: 50, 2: None, 3: None, 4: 0, 5: None, 6: None})[1]
    assert silent.peer_count == 5 and silent.adr_index is None and silent.occupancy_index == pytest.approx(100)


def test_no_pairs_of_hotels_in_the_plan(spark, sf_dir):
    plan = peers.property_vs_peers(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [month" in plan and "CartesianProduct" not in plan


COUNTRIES = {"Europe": "Germany", "APAC": "Japan", "MEA": "Egypt", "North America": "Canada", "South America": "Peru"}


@pytest.mark.parametrize("sizes,visible", [
    ({"Europe": 9, "APAC": 6, "MEA": 3}, {"Europe"}),                       # MEA would follow from the total
    ({"Europe": 6, "APAC": 6, "MEA": 1}, {"Europe"}),                       # tie: first by name goes
    ({"Europe": 9, "APAC": 6, "MEA": 3, "South America": 2}, {"Europe", "APAC"}),  # two hidden ones, five hotels
    ({"Europe": 5, "APAC": 5}, {"Europe", "APAC"}),
    ({"Europe": 5, "MEA": 4}, set()),
    ({"Europe": 2, "MEA": 2}, None),                                        # total too small
])
def test_hidden_regions_cannot_be_worked_out(spark, sizes, visible):
    names = [r for r, n in sizes.items() for _ in range(n)]
    props = [prop(i, country=COUNTRIES[r]) for i, r in enumerate(names)]
    rooms = [room(i, DAY, 0 if i == 0 else 5, 10, revenue=50) for i in range(len(names))]
    got = {r.region: r for r in peers.public_benchmark_release(spark, write_tables(spark, properties=props, room_days=rooms)).collect()}
    assert set(got) == (set() if visible is None else visible | {"Global"})
    if got:
        rest = got.pop("Global").property_count - sum(r.property_count for r in got.values())
        assert rest == 0 or rest >= 5


def test_release_is_replaced_whole(spark, tmp_path):
    out = str(tmp_path / "release")
    props = [prop(i) for i in range(6)]
    days = [D(2025, 4, 30), D(2025, 5, 1), D(2026, 4, 30), D(2026, 5, 1)]
    full = write_tables(spark, properties=props, room_days=[room(i, d, 5, 10) for i in range(6) for d in days])
    assert {r.month for r in peers.public_benchmark_release(spark, full, out=out).collect()} == {D(2025, 5, 1), D(2026, 4, 1)}
    less = write_tables(spark, properties=props, room_days=[room(i, days[1], 5, 10) for i in range(6)])
    peers.public_benchmark_release(spark, less, out=out)
    lines = [json.loads(x) for f in Path(out).glob("part-*") for x in f.read_text(encoding="utf-8").splitlines()]
    assert [(x["month"], x["region"], x["adr"]) for x in lines] == [("2025-05-01", "Europe", None), ("2025-05-01", "Global", None)]


def test_release_months_cross_the_year():
    assert peers.release_months(D(2026, 6, 1), 1) == (D(2025, 5, 1), D(2026, 5, 1))
    assert peers.release_months(D(2026, 1, 15), 1) == (D(2024, 12, 1), D(2025, 12, 1))
    assert peers.release_months(D(2026, 2, 28), 1)[1] - dt.timedelta(days=1) == D(2025, 12, 31)
