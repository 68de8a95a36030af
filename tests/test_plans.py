"""Plan shape: native expressions only, no pair explosion, filters and pruning at the scan."""

from __future__ import annotations

import re

import pytest

from innsight.plans import behaviour, benchmarks, cancellations, catalogue, checkin, market, revenue, slices

REPORTS = {
    "market_kpis": market.market_kpis,
    "ytd_growth": market.ytd_growth,
    "otb_trends": market.otb_trends,
    "daily_trends": market.daily_trends,
    "booking_pickup": market.booking_pickup,
    "regional_annual": benchmarks.regional_annual,
    "country_monthly": benchmarks.country_monthly,
    "class_annual": benchmarks.class_annual,
    "annual_scorecard": benchmarks.annual_scorecard,
    "lead_time_distribution": behaviour.lead_time_distribution,
    "channel_mix": behaviour.channel_mix,
    "behaviour_annual": behaviour.behaviour_annual,
    "cancellation_lost_revenue": cancellations.cancellation_lost_revenue,
    "channel_adr": cancellations.channel_adr,
    "channel_behaviour": cancellations.channel_behaviour,
    "department_revenue_monthly": revenue.department_revenue_monthly,
    "department_month_grid": revenue.department_month_grid,
    "revenue_per_sqm": revenue.revenue_per_sqm,
    "upsell_by_category": revenue.upsell_by_category,
    "online_checkin_split": checkin.online_checkin_split,
    "reservation_nights": catalogue.reservation_nights,
    "filter_options": catalogue.filter_options,
    "weekday_by_region": slices.weekday_by_region,
    "state_channel_mix": behaviour.state_channel_mix,
    "cancellation_notice_distribution": cancellations.cancellation_notice_distribution,
    "otb_trends_by_segment": slices.otb_trends_by_segment,
    "kpis_by_segment": slices.kpis_by_segment,
    "distributions_by_region": slices.distributions_by_region,
    "cancellation_stats": cancellations.cancellation_stats,
    "payment_type_mix": behaviour.payment_type_mix,
    "onsite_checkin_methods": checkin.onsite_checkin_methods,
    "upsell_by_channel": revenue.upsell_by_channel,
}


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    """Print whole filter and schema lists in plan strings."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _scan_of(spark, df, table: str) -> str:
    """The formatted-explain block of the Parquet scan of ``table``."""
    blocks = _formatted(spark, df).split("\n\n")
    return next(b for b in blocks if "Scan parquet" in b and f"/{table}.parquet]" in b)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_and_no_cartesian(spark, sf_dir, name):
    plan = _plan(REPORTS[name](spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans a {node}"


def test_window_filter_reaches_the_scan(spark, sf_dir):
    df = market.market_kpis(spark, sf_dir)
    rooms = _scan_of(spark, df, "room_days")
    assert "GreaterThanOrEqual(stay_date,2024-01-01)" in rooms and "LessThan(stay_date,2026-06-01)" in rooms
    res = _scan_of(spark, df, "reservations")
    assert "GreaterThanOrEqual(arrival_at,2024-01-01T00:00)" in res and "LessThan(arrival_at,2026-06-01T00:00)" in res
    assert "ReadSchema: struct<reservation_id:bigint,property_id:bigint,arrival_at:timestamp_ntz," in res


def test_cohort_tenure_test_reaches_the_scan(spark, sf_dir):
    props = _scan_of(spark, market.property_count(spark, sf_dir), "properties")
    assert "LessThan(created_at,2024-01-01T00:00)" in props
    assert "Or(IsNull(go_live_date),LessThanOrEqual(go_live_date,2023-10-03))" in props


def test_year_to_date_range_reaches_the_scan(spark, sf_dir):
    rooms = _scan_of(spark, market.ytd_growth(spark, sf_dir), "room_days")
    assert "GreaterThanOrEqual(stay_date,2025-01-01)" in rooms and "LessThan(stay_date,2027-01-01)" in rooms


def test_scans_read_only_needed_columns(spark, sf_dir):
    scan = _scan_of(spark, behaviour.payment_type_mix(spark, sf_dir), "transactions")
    assert "ReadSchema: struct<property_id:bigint,created_at:timestamp_ntz,state:string,payment_type:string>" in scan
    assert "EqualTo(state,Charged)" in scan and "IsNotNull(payment_type)" in scan


def test_snapshot_dates_reach_the_scan(spark, sf_dir):
    scan = _scan_of(spark, market.otb_growth(spark, sf_dir), "otb_snapshots")
    assert "EqualTo(snapshot_date,2026-06-01)" in scan and "EqualTo(snapshot_date,2025-06-01)" in scan


def test_lost_revenue_reads_room_facts_between_the_arrivals_only(spark, sf_dir):
    plan = _formatted(spark, cancellations.cancellation_lost_revenue(spark, sf_dir))
    scan = next(part for part in plan.split("\n\n") if "room_days.parquet" in part)
    assert "GreaterThanOrEqual(stay_date" in scan and "LessThanOrEqual(stay_date" in scan


def test_headline_figures_scan_each_fact_table_once(spark, sf_dir):
    text = _formatted(spark, market.market_kpis(spark, sf_dir))
    assert text.count("/room_days.parquet]") == 1
    assert text.count("/reservations.parquet]") == 1


FACT_TABLES = ("reservations", "room_days", "booking_summary", "revenue_days", "transactions",
               "upsell_channels", "upsell_products", "checkin_days", "otb_snapshots")
# Reports whose fact table already holds one row per property and night, the first aggregation
# level, so their raw rows meet the cohort directly.
PER_NIGHT_GRAIN = ("daily_trends", "otb_trends", "otb_trends_by_segment")


def _tree(plan: str) -> list[tuple[int, str]]:
    """(depth, node text) per plan line, without tree drawing and code-generation stage marks."""
    out = []
    for line in plan.splitlines():
        stripped = line.lstrip(" :+-")
        out.append((len(line) - len(stripped), re.sub(r"^\*\(\d+\) ", "", stripped)))
    return out


def _subtree(nodes, i):
    depth = nodes[i][0]
    j = i + 1
    while j < len(nodes) and nodes[j][0] > depth:
        j += 1
    return nodes[i + 1:j]


def _static_plan(spark, build) -> str:
    """Physical plan with broadcasting and adaptive re-planning off, as when every side is big."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _plan(build())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def _raw_property_shuffles(plan: str) -> list[str]:
    """Shuffles on property_id alone that carry fact rows not reduced by an aggregate."""
    nodes = _tree(plan)
    found = []
    for i, (_, text) in enumerate(nodes):
        if not re.match(r"Exchange hashpartitioning\(property_id#\d+L?, \d+\)", text):
            continue
        below = _subtree(nodes, i)
        scans = [t for _, t in below if "FileScan" in t]
        if not any(f"/{table}.parquet" in s for s in scans for table in FACT_TABLES):
            continue
        if not (below and below[0][1].startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate"))):
            found.append(text)
    return found


def test_raw_shuffle_check_catches_a_raw_join(spark, sf_dir):
    from innsight.sources.tables import open_tables

    t = open_tables(spark, sf_dir)
    raw = t.reservations.join(t.properties.select("property_id", "segment"), "property_id").groupBy("segment").count()
    assert _raw_property_shuffles(_static_plan(spark, lambda: raw))


@pytest.mark.parametrize("name", sorted(set(REPORTS) - set(PER_NIGHT_GRAIN)))
def test_no_raw_fact_rows_are_shuffled_by_property(spark, sf_dir, name):
    """With broadcasting off, every shuffle on property_id alone that carries fact rows is fed by
    an aggregate, so a property holding a third of the rows reaches it as partial rows."""
    plan = _static_plan(spark, lambda: REPORTS[name](spark, sf_dir))
    assert not _raw_property_shuffles(plan), name
