"""The booking summary over invented landing files: late rows, copies and repeated refreshes."""

from __future__ import annotations

import datetime as dt

from innsight.sources.schemas import SCHEMAS
from innsight.streaming import summary
from tests.builders import TS, res


def test_refreshes_end_in_the_same_summary_as_one_build(spark, tmp_path):
    stay = dict(arrival=TS(2025, 3, 4, 15), departure=TS(2025, 3, 6, 10), created=TS(2025, 3, 1, 9))
    first = [res(1, 1, **stay), res(2, 1, **stay), res(3, 1, **{**stay, "departure": TS(2025, 3, 4)}, guests=None, attributes_key=None)]
    second = [first[0], res(4, 1, **stay, loaded=TS(2025, 5, 1)), res(5, 1, **stay, state=4), res(6, 1, **stay, deleted=True), res(7, 1, **stay, deleted=None)]
    third = [res(8, 1, **stay, loaded=TS(2025, 3, 1)), *second, res(9, 2, **stay)]  # landed last, loaded first
    attributes = spark.createDataFrame([(1, "Commander", "Website")], SCHEMAS["reservation_attributes"])
    landing, out = str(tmp_path / "landing"), str(tmp_path / "job")

    def refresh(to):
        return {tuple(r) for r in summary.refresh_summary(spark, landing, attributes, to, max_files_per_trigger=1).collect()}

    totals = []
    for i, rows in enumerate((first, second, third)):
        spark.createDataFrame(rows, SCHEMAS["reservations"]).coalesce(1).write.parquet(f"{landing}/part-{i}")
        got = refresh(out)
        assert refresh(out) == got
        totals.append(sum(r[-1] for r in got))
    assert totals == [3, 5, 7] and refresh(str(tmp_path / "anew")) == got
    day, booked = dt.date(2025, 3, 4), dt.date(2025, 3, 1)
    assert got == {
        (1, day, booked, False, "Commander", "Website", 3, 2, 2, 4), (1, day, booked, False, None, None, 3, 0, None, 1),
        (1, day, booked, True, "Commander", "Website", 3, 2, 2, 1), (2, day, booked, False, "Commander", "Website", 3, 2, 2, 1),
    }
