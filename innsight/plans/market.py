"""Headline market figures, growth comparisons, daily and forward-booking trends, and pickup."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.operators import metrics as M
from innsight.operators.cohort import active_test, cohort
from innsight.operators import reservations as R
from innsight.operators.reservations import in_window, live, not_cancelled, not_deleted
from innsight.plans.common import currency_test, members, presented, revenue_column, room_rows, ytd_rows
from innsight.scope import Scope, resolve
from innsight.sources.tables import Tables, open_tables

METRICS = ("adr", "revpar", "occupancy")


def property_count(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Number of cohort properties at the window start; the gate for showing KPIs."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    return cohort(t.geography, scope).agg(F.count_distinct("property_id").alias("property_count"))


def live_reservation_counts(t: Tables, scope: Scope, cohort_df: DataFrame, dims: tuple[str, ...] = ()) -> DataFrame:
    """Distinct live reservations and distinct properties having one, per ``dims``.

    Reservations are counted per property before the cohort is joined, so the join sees one row
    per property whatever the size of the cohort or the share of its largest property.
    """
    res = live(t.reservations, scope).select("reservation_id", "property_id")
    per_property = res.groupBy("property_id").agg(R.reservation_count(t.reservations_unique).alias("_n"))
    per_property = per_property.join(cohort_df.select("property_id", *dims), "property_id")
    return per_property.groupBy(*dims).agg(
        F.sum("_n").cast("bigint").alias("reservations"), F.count(F.lit(1)).alias("enterprises")
    )


def room_totals(t: Tables, scope: Scope, cohort_df: DataFrame, dims: tuple[str, ...] = ()) -> DataFrame:
    """Room sums of the window per ``dims`` (raw sums, see :mod:`innsight.operators.metrics`)."""
    rows = room_rows(t.room_days, scope, scope.start, scope.end)
    per_property = rows.groupBy("property_id").agg(*M.room_sums(revenue_column(scope)))
    joined = per_property.join(cohort_df.select("property_id", *dims), "property_id")
    return joined.groupBy(*dims).agg(*M.merge_sums())


def kpi_row(t: Tables, scope: Scope) -> DataFrame:
    cohort_df = members(cohort(t.geography, scope))
    counts = live_reservation_counts(t, scope, cohort_df)
    rooms = M.with_room_metrics(room_totals(t, scope, cohort_df))
    row = M.one_row(counts, rooms)
    return row.select(
        F.coalesce(F.col("reservations"), F.lit(0)).cast("bigint").alias("reservations"),
        F.coalesce(F.col("enterprises"), F.lit(0)).cast("bigint").alias("enterprises"),
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in METRICS],
    )


def market_kpis(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """One row: live reservations, properties having one, and room-weighted ADR, RevPAR and
    occupancy over the window, NULL metrics shown as 0."""
    return kpi_row(open_tables(spark, source), resolve(scope))


def market_kpis_local(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """The headline figures in the selected country's own currency (United Kingdom by default)."""
    scope = resolve(scope)
    if not scope.countries:
        scope = scope.replace(countries=("United Kingdom",))
    return kpi_row(open_tables(spark, source), scope.replace(local=True))


def us_market_kpis(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """The headline figures for United States properties in native dollars."""
    return kpi_row(open_tables(spark, source), resolve(scope).replace(us=True))


def _two_period_row(
    per_period: DataFrame,
    period_col: str,
    labels: tuple[object, object],
    names: tuple[str, str],
    k: int,
) -> tuple[list[Column], Column]:
    """Columns of a one-row comparison of two periods, and its status."""
    prior, current = labels

    def pick(col: str, lab: object) -> Column:
        return F.max(F.when(F.col(period_col) == F.lit(lab), F.col(col)))

    aggs = [pick("property_count", prior).alias("_pc0"), pick("property_count", current).alias("_pc1")]
    for m in METRICS:
        aggs += [pick(m, prior).alias(f"{m}_{names[0]}"), pick(m, current).alias(f"{m}_{names[1]}")]
    status = (
        F.when(F.col("_pc0").isNull() | F.col("_pc1").isNull(), F.lit("no_data"))
        .when((F.col("_pc0") < k) | (F.col("_pc1") < k), F.lit("too_few"))
        .otherwise(F.lit("ok"))
    )
    return aggs, status


def _comparison(row: DataFrame, status: Column, names: tuple[str, str], lead: list[Column]) -> DataFrame:
    ok = F.col("status") == F.lit("ok")
    out = row.withColumn("status", status)
    cols = [F.col("status"), *lead]
    for m in ("adr", "occupancy", "revpar"):
        a, b = f"{m}_{names[0]}", f"{m}_{names[1]}"
        cols += [
            F.when(ok, F.col(a)).alias(a),
            F.when(ok, F.col(b)).alias(b),
            F.when(ok, C.percent_change(F.col(b), F.col(a))).alias(f"{m}_change"),
        ]
    return out.select(*cols)


def ytd_growth(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Like-for-like year-to-date metrics of the prior and current year for the fixed cohort."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    cur = scope.as_of.year
    years = (cur - 1, cur)
    cohort_df = members(cohort(t.geography, scope, scope.benchmark_anchor))
    rows = ytd_rows(t.room_days, scope, years).withColumn("year", F.year("stay_date"))
    per_property = M.per_property_sums(rows, ["year"], revenue_column(scope)).join(cohort_df, "property_id", "left_semi")
    per_year = M.with_room_metrics(M.roll_up(per_property, ["year"]))
    aggs, status = _two_period_row(per_year, "year", years, ("prior", "current"), scope.min_properties)
    row = per_year.agg(*aggs)
    lead = [F.lit(years[0]).alias("prior_year"), F.lit(years[1]).alias("current_year")]
    return _comparison(row, status, ("prior", "current"), lead)


def latest_snapshot(t: Tables) -> date | None:
    """Latest snapshot date of the whole, unfiltered on-the-books table.

    It is looked up once, while the plan is built, so that the two snapshot dates reach the
    Parquet scan as literals: row groups (or partitions, if the table is partitioned by snapshot)
    of every other snapshot are skipped instead of read and filtered.  The lookup reads only the
    snapshot_date column.
    """
    return t.snapshot_day or t.otb_snapshots.agg(F.max("snapshot_date")).first()[0]


def otb_rows(t: Tables, scope: Scope) -> tuple[DataFrame, Column]:
    """Forward nights of the latest snapshot and of the one a year earlier, labelled by period."""
    snap = F.lit(latest_snapshot(t)).cast("date")
    year_ago = F.add_months(snap, -12)
    ahead = F.datediff("stay_date", "snapshot_date")
    rows = t.otb_snapshots.where(
        ((F.col("snapshot_date") == snap) | (F.col("snapshot_date") == year_ago))
        & ahead.between(0, scope.otb_days)
        & currency_test(scope)
    )
    rows = rows.withColumns(
        {"_this_year": F.col("snapshot_date") == snap, "days_ahead": ahead.cast("int")}
    )
    return rows, snap


def otb_growth(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """On-the-books metrics of the next 275 nights, latest snapshot against a year earlier."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    rows, snap = otb_rows(t, scope)
    cohort_df = members(cohort(t.geography, scope, scope.benchmark_anchor))
    per_property = M.per_property_sums(rows, ["_this_year"], revenue_column(scope))
    per_period = M.with_room_metrics(
        M.roll_up(per_property.join(cohort_df, "property_id", "left_semi"), ["_this_year"])
    )
    aggs, status = _two_period_row(per_period, "_this_year", (False, True), ("ly", "ty"), scope.min_properties)
    row = per_period.agg(*aggs)
    return _comparison(row, status, ("ly", "ty"), [snap.alias("snap_date")])


def daily_trend_rows(t: Tables, scope: Scope, dims: tuple[str, ...] = (), where: Column | None = None) -> DataFrame:
    """Per date (and ``dims``): property_count and metrics, suppressed, smoothed within the year.

    Room facts hold one row per property and night, so a day's row count is its property count
    and no distinct aggregation is needed.  ``where`` narrows the cohort further.
    """
    cohort_df = cohort(t.geography, scope)
    if where is not None:
        cohort_df = cohort_df.where(where)
    cohort_df = cohort_df.select("property_id", *dims)
    rows = room_rows(t.room_days, scope, scope.start, scope.end).join(cohort_df, "property_id")
    is_open = F.col("rooms_occupied") > 0
    rev = F.col(revenue_column(scope))
    per_day = rows.groupBy(*dims, F.col("stay_date").alias("date")).agg(
        F.count(F.lit(1)).alias("property_count"),
        F.sum(F.when(is_open, rev)).alias("_rev"),
        F.sum(F.when(is_open, F.col("rooms_occupied"))).alias("_occ"),
        F.sum(F.when(is_open, F.col("rooms_available"))).alias("_avail"),
    )
    kept = M.suppress(M.with_room_metrics(per_day), scope.min_properties).withColumn("year", F.year("date"))
    smoothed = M.smooth(kept, [*dims, "year"], "date", METRICS)
    return smoothed.select(
        *dims,
        "date",
        "year",
        "property_count",
        *METRICS,
        F.dayofyear("date").alias("day_of_year"),
        F.date_format("date", "MMM").alias("month_label"),
    )


@presented("date")
def daily_trends(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Daily market ADR, RevPAR and occupancy, small days dropped, seven-row mean per year."""
    return daily_trend_rows(open_tables(spark, source), resolve(scope))


THIS_YEAR_LABEL = "This Year (OTB)"
LAST_YEAR_LABEL = "Last Year (OTB)"


def otb_trend_rows(t: Tables, scope: Scope, dims: tuple[str, ...] = (), where: Column | None = None) -> DataFrame:
    """Per days ahead, label (and ``dims``): property_count and metrics, suppressed and smoothed
    within each label (and ``dims``).

    A snapshot holds one row per property and booked night, so a group's row count is its
    property count.  ``where`` narrows the cohort further.
    """
    rows, snap = otb_rows(t, scope)
    cohort_df = cohort(t.geography, scope)
    if where is not None:
        cohort_df = cohort_df.where(where)
    rows = rows.join(cohort_df.select("property_id", *dims), "property_id")
    label = F.when(F.col("_this_year"), F.lit(THIS_YEAR_LABEL)).otherwise(F.lit(LAST_YEAR_LABEL))
    is_open = F.col("rooms_occupied") > 0
    rev = F.col(revenue_column(scope))
    grouped = rows.groupBy(*dims, "days_ahead", label.alias("year_label")).agg(
        F.count(F.lit(1)).alias("property_count"),
        F.sum(F.when(is_open, rev)).alias("_rev"),
        F.sum(F.when(is_open, F.col("rooms_occupied"))).alias("_occ"),
        F.sum(F.when(is_open, F.col("rooms_available"))).alias("_avail"),
    )
    kept = M.suppress(M.with_room_metrics(grouped), scope.min_properties)
    smoothed = M.smooth(kept, [*dims, "year_label"], "days_ahead", METRICS)
    return smoothed.select(
        *dims,
        "days_ahead",
        "year_label",
        "property_count",
        *METRICS,
        F.date_format(F.date_add(snap, F.col("days_ahead")), "MMM dd").alias("display_date"),
    )


@presented("year_label", "days_ahead")
def otb_trends(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Forward-booking pace: metrics by days ahead for the latest snapshot and the one a year
    earlier, suppressed and smoothed within each snapshot."""
    return otb_trend_rows(open_tables(spark, source), resolve(scope))


def booking_pickup_rows(props: DataFrame, res: DataFrame, scope: Scope, unique: bool = False) -> DataFrame:
    """Pickup per arrival date and booking date for reservations of active properties."""
    today = scope.as_of
    since = today - timedelta(days=scope.pickup_days)
    recent = res.where(
        not_deleted() & not_cancelled() & in_window("created_at", since, None) & in_window("arrival_at", today, None)
    )
    keyed = recent.select(
        F.to_date("arrival_at").alias("stay_date"),
        F.to_date("created_at").alias("booked_on"),
        "property_id",
        "reservation_id",
    )
    per_property = keyed.groupBy("stay_date", "booked_on", "property_id").agg(
        R.reservation_count(unique).alias("_n")
    )
    per_property = per_property.join(props.where(active_test()).select("property_id"), "property_id", "left_semi")
    return per_property.groupBy("stay_date", "booked_on").agg(
        F.datediff("stay_date", "booked_on").cast("int").alias("lead_days"),
        F.sum("_n").cast("bigint").alias("new_bookings"),
        F.count(F.lit(1)).alias("property_count"),
    )


@presented("stay_date", "booked_on")
def booking_pickup(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Reservations created in the last 30 days for arrivals from today on."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    return booking_pickup_rows(t.properties, t.reservations, scope, t.reservations_unique)


@presented("day_of_year")
def trend_year_pivot(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Day-of-year by year grid of the smoothed daily RevPAR, one column per scope year."""
    scope = resolve(scope)
    daily = daily_trends(spark, source, scope)
    grid = daily.groupBy("day_of_year").pivot("year", list(scope.years)).agg(F.avg("revpar"))
    return grid.select("day_of_year", *[F.col(str(y)).alias(f"revpar_{y}") for y in scope.years])


@presented("days_ahead")
def otb_pace_pivot(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Days-ahead grid of smoothed on-the-books occupancy, this year beside last year."""
    trends = otb_trends(spark, source, scope)

    def occupancy_of(label: str) -> Column:
        return F.max(F.when(F.col("year_label") == F.lit(label), F.col("occupancy")))

    return trends.groupBy("days_ahead").agg(
        occupancy_of(THIS_YEAR_LABEL).alias("occupancy_this_year"),
        occupancy_of(LAST_YEAR_LABEL).alias("occupancy_last_year"),
    )
