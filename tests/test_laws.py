"""Laws that tie analyses together, checked on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from innsight.plans import behaviour, catalogue, market, revenue, slices
from innsight.scope import Scope
from tests.conftest import same_rows


def test_segment_rows_equal_market_kpis_for_that_segment(spark, sf_dir):
    by_segment = {r.segment: r for r in slices.kpis_by_segment(spark, sf_dir).collect()}
    assert by_segment
    for segment, row in by_segment.items():
        alone = market.market_kpis(spark, sf_dir, Scope(segments=(segment,))).first()
        assert same_rows([tuple(row)[1:]], [tuple(alone)]) is None, segment


def test_region_distributions_equal_the_distribution_run_for_the_region(spark, sf_dir):
    sliced = slices.distributions_by_region(spark, sf_dir)
    regions = [r.region for r in sliced.select("region").distinct().collect()]
    assert regions
    for region in regions:
        for metric, report in (("lead_time", behaviour.lead_time_distribution),
                               ("group_size", behaviour.group_size_distribution)):
            part = sliced.where((F.col("region") == region) & (F.col("metric") == metric)).drop("region", "metric")
            alone = report(spark, sf_dir, Scope(regions=(region,)))
            assert same_rows([tuple(r) for r in part.collect()], [tuple(r) for r in alone.collect()]) is None


def test_region_weekdays_equal_the_weekday_run_for_the_region(spark, sf_dir):
    sliced = slices.weekday_by_region(spark, sf_dir)
    for region in [r.region for r in sliced.select("region").distinct().collect()]:
        part = sliced.where((F.col("region") == region) & (F.col("metric") == "checkout")).drop("region", "metric")
        alone = behaviour.checkout_weekday(spark, sf_dir, Scope(regions=(region,)))
        assert same_rows([tuple(r) for r in part.collect()], [tuple(r) for r in alone.collect()]) is None


def test_department_grid_is_complete(spark, sf_dir):
    grid = revenue.department_month_grid(spark, sf_dir)
    months = grid.select("month").distinct().count()
    departments = grid.select("department").distinct().count()
    assert grid.count() == months * departments > 0
    monthly = revenue.department_revenue_monthly(spark, sf_dir)
    assert grid.where(F.col("net_revenue") != 0).count() <= monthly.count()


def test_shares_sum_to_one_hundred(spark, sf_dir):
    for report, keys in ((behaviour.checkin_weekday, []), (behaviour.channel_share_annual, ["year"]),
                         (revenue.department_revenue_monthly, ["month"])):
        sums = report(spark, sf_dir).groupBy(*keys).agg(F.sum("pct").alias("s")).collect()
        assert sums and all(r.s == pytest.approx(100.0) for r in sums)


def test_stay_nights_equal_a_range_join(spark, sf_dir):
    start, end = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    nights = catalogue.reservation_nights(spark, sf_dir, start=start, end=end)
    res = spark.read.parquet(f"{sf_dir}/reservations.parquet").dropDuplicates(["reservation_id"])
    days = spark.range((end - start).days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    brute = res.join(
        days,
        (F.col("d") >= F.to_date("arrival_at")) & (F.col("d") < F.to_date("departure_at")),
    ).select("reservation_id", F.col("d").alias("stay_date"))
    assert nights.count() == brute.count() > 0
    assert nights.select("reservation_id", "stay_date").exceptAll(brute).count() == 0


def test_revpar_is_adr_times_occupancy(spark, sf_dir):
    row = market.market_kpis(spark, sf_dir).first()
    assert row.revpar == pytest.approx(row.adr * row.occupancy / 100)


def test_curated_reservations_give_the_same_reports(spark, sf_dir, tmp_path):
    from innsight.plans import bundle, cancellations, checkin
    from innsight.sources.tables import Tables

    curated = bundle.curated_inputs(spark, Tables(spark, sf_dir), str(tmp_path / "inputs"))
    assert curated.reservations_unique
    raw = Tables(spark, sf_dir)
    reports = (
        market.market_kpis, market.booking_pickup, behaviour.channel_mix, behaviour.behaviour_annual,
        behaviour.checkout_weekday, cancellations.cancellation_lost_revenue, cancellations.channel_adr,
        checkin.online_checkin_split, slices.weekday_by_region, catalogue.reservation_channels,
    )
    for report in reports:
        a = [tuple(r) for r in report(spark, curated).collect()]
        b = [tuple(r) for r in report(spark, raw).collect()]
        assert a and same_rows(a, b) is None, report.__name__
