"""Market benchmarks: room metrics per region, country, hotel class or US state, with a total.

Every benchmark has member rows (one per dimension value and period, suppressed below ``k``
properties) and an unsuppressed total row per period whose cohort ignores some filters.  Room facts
are first summed per property and period -- one partial aggregate that both branches share -- and
only then joined to the member or total cohort, so the joins see one row per property and period
instead of one per night.  Annual views cut every year at ``as_of``'s month and day; monthly views
use the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.functions import lookups as L
from innsight.operators import fx
from innsight.operators import metrics as M
from innsight.operators.changes import yearly_changes
from innsight.operators.cohort import cohort
from innsight.plans.common import presented, revenue_column, room_rows, ytd_rows
from innsight.scope import Scope, resolve
from innsight.sources.tables import Tables, open_tables

METRICS = ("adr", "revpar", "occupancy")
GEOGRAPHY_OFF = {"countries": False, "regions": False, "states": False, "cities": False}


def _period_rows(t: Tables, scope: Scope, period: str) -> tuple[DataFrame, Column, str]:
    if period == "year":
        rows = ytd_rows(t.room_days, scope, scope.years)
        return rows, F.year("stay_date").cast("int"), scope.benchmark_anchor
    rows = room_rows(t.room_days, scope, scope.start, scope.end)
    return rows, C.month_start(F.col("stay_date")), scope.anchor


def property_sums(t: Tables, scope: Scope, period: str) -> DataFrame:
    """Room sums per property and period, the first level of every benchmark.

    Local currency needs the sums in EUR beside them, for the total.
    """
    key = _sums_key(scope, period)
    if key in t.prepared:
        return t.prepared[key]
    rows, period_col, _ = _period_rows(t, scope, period)
    sums = M.room_sums(revenue_column(scope))
    if scope.local:
        sums += M.room_sums("revenue_base", prefix="_eur")
    return rows.groupBy("property_id", period_col.alias(period)).agg(*sums)


def _sums_key(scope: Scope, period: str) -> tuple:
    span = (scope.years, scope.as_of) if period == "year" else (scope.start, scope.end)
    return ("room_sums", period, *span, scope.us, scope.local)


def share_sums(t: Tables, scope: Scope, folder: str) -> None:
    """Write the yearly and monthly sums once, for all benchmarks that are then run on ``t``."""
    scope = effective_currency(scope)
    for period in ("year", "month"):
        sums = property_sums(t, scope, period)
        sums.write.mode("overwrite").parquet(f"{folder}/{period}")
        t.prepared[_sums_key(scope, period)] = t.spark.read.schema(sums.schema).parquet(f"{folder}/{period}")


def effective_currency(scope: Scope) -> Scope:
    """Local currency needs one country to take it from; otherwise benchmarks are in EUR."""
    if scope.local and (scope.us or len(scope.countries) != 1):
        return scope.replace(local=False)
    return scope


def benchmark(
    t: Tables,
    scope: Scope,
    period: str,
    dims: Sequence[str],
    total_values: dict[str, object],
    member_filters: dict[str, bool] | None = None,
    total_filters: dict[str, bool] | None = None,
    member_where: Column | None = None,
    with_members: bool = True,
) -> DataFrame:
    """Member and total rows of one benchmark.

    ``period`` is 'year' or 'month'.  ``dims`` are cohort columns naming a member;
    ``total_values`` gives their values on total rows.  The filter dicts switch scope filters off
    for members or for the total (see :func:`innsight.operators.cohort.cohort`).

    In local currency with none or several countries selected, or one that uses EUR, the result is
    the one in EUR.
    """
    scope = effective_currency(scope)
    rows, _, anchor = _period_rows(t, scope, period)
    per_property = property_sums(t, scope, period)
    if scope.local:
        selected = cohort(t.geography, scope, anchor, **(member_filters or {})).select("property_id")
        local_rows = rows.join(selected, "property_id", "left_semi")
        in_base = fx.selected_currency(local_rows) == F.lit(L.BASE_CURRENCY)

    parts = []
    if with_members:
        member_eur = [F.sum("_eur_rev").alias("_base")] if scope.local else []
        member_cohort = cohort(t.geography, scope, anchor, **(member_filters or {}))
        if member_where is not None:
            member_cohort = member_cohort.where(member_where)
        members = (
            per_property.join(member_cohort.select("property_id", *dims), "property_id")
            .groupBy(*dims, period)
            .agg(F.count(F.lit(1)).alias("property_count"), *M.merge_sums(), *member_eur)
        )
        if scope.local:
            members = members.withColumn("_rev", F.when(in_base, F.col("_base")).otherwise(F.col("_rev"))).drop("_base")
        members = M.suppress(M.with_room_metrics(members), scope.min_properties)
        parts.append(members.withColumn("is_total", F.lit(False)))

    total_cohort = cohort(t.geography, scope, anchor, **(total_filters or {})).select("property_id")
    prefix = "_eur" if scope.local else ""
    totals = (
        per_property.join(total_cohort, "property_id")
        .groupBy(period)
        .agg(F.count(F.lit(1)).alias("property_count"), *M.merge_sums(prefix))
    )
    if scope.local:
        # EUR totals are converted by scaling the summed revenue once (one rate lookup).
        rate = fx.selected_rate(local_rows, t.fx_rates)
        totals = totals.withColumn("_rev", F.col("_rev").cast("double") * rate)
    totals = M.with_room_metrics(totals).withColumns(
        {d: F.lit(v).cast("string") for d, v in total_values.items()}
    )
    parts.append(totals.withColumn("is_total", F.lit(True)))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("property_count", F.col("property_count").cast("bigint"))


def _regional(spark, source, scope, period):
    scope = resolve(scope)
    t = open_tables(spark, source)
    out = benchmark(t, scope, period, ["region"], {"region": None}, total_filters=GEOGRAPHY_OFF)
    return out.select("region", "is_total", period, "property_count", *METRICS)


@presented("year", "is_total", "region")
def regional_annual(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Year-to-date room metrics per region, with an unsuppressed global total per year."""
    return _regional(spark, source, scope, "year")


@presented("month", "is_total", "region")
def regional_monthly(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Monthly room metrics per region over the window, with a global total per month."""
    return _regional(spark, source, scope, "month")


def _country(spark, source, scope, period):
    scope = resolve(scope)
    t = open_tables(spark, source)
    out = benchmark(
        t, scope, period, ["country", "region"], {"country": None, "region": None},
        member_filters={"regions": False}, total_filters=GEOGRAPHY_OFF,
    )
    return out.select("country", "region", "is_total", period, "property_count", *METRICS)


@presented("year", "is_total", "country")
def country_annual(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Year-to-date room metrics per country (with its region) and a global total."""
    return _country(spark, source, scope, "year")


@presented("month", "is_total", "country")
def country_monthly(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Monthly room metrics per country (with its region) and a global total per month."""
    return _country(spark, source, scope, "month")


def class_order() -> Column:
    known = C.ordinal(F.col("hotel_class"), L.HOTEL_CLASS_ORDER, unknown=len(L.HOTEL_CLASS_ORDER) + 1)
    return F.when(F.col("is_total"), F.lit(0)).otherwise(known).cast("int")


def _hotel_class(spark, source, scope, period, total_filters):
    t = open_tables(spark, source)
    out = benchmark(
        t, scope, period, ["hotel_class"], {"hotel_class": None},
        total_filters=total_filters, member_where=F.col("hotel_class").isNotNull(),
    )
    return out.select("hotel_class", "is_total", class_order().alias("sort_order"), period, "property_count", *METRICS)


@presented("year", "sort_order", "hotel_class")
def class_annual(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Year-to-date room metrics per hotel class; the total also counts unclassified properties."""
    return _hotel_class(spark, source, resolve(scope), "year", GEOGRAPHY_OFF)


@presented("month", "sort_order", "hotel_class")
def class_monthly(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Monthly room metrics per hotel class with a total per month."""
    return _hotel_class(spark, source, resolve(scope), "month", GEOGRAPHY_OFF)


@presented("year", "sort_order", "hotel_class")
def us_class_annual(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Year-to-date metrics per hotel class of United States properties in native dollars; the
    total keeps the segment, state and city filters."""
    return _hotel_class(spark, source, resolve(scope).replace(us=True), "year", {})


@presented("month", "sort_order", "hotel_class")
def us_class_monthly(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Monthly metrics per hotel class of United States properties in native dollars; the total
    keeps the segment, state and city filters."""
    return _hotel_class(spark, source, resolve(scope).replace(us=True), "month", {})


def _state(spark, source, scope, period):
    scope = resolve(scope).replace(us=True)
    t = open_tables(spark, source)
    codes = list(scope.state_codes())
    out = benchmark(
        t, scope, period, ["state_name"], {"state_name": L.US_TOTAL_LABEL},
        total_filters={"states": False},
        member_where=(F.col("state_code").isin(codes) & F.col("state_name").isNotNull()) if codes else None,
        with_members=bool(codes),
    )
    return out.select("state_name", "is_total", period, "property_count", *METRICS)


@presented("year", "is_total", "state_name")
def state_annual(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Year-to-date metrics for the selected US states in dollars, plus a 'US Total' row."""
    return _state(spark, source, scope, "year")


@presented("month", "is_total", "state_name")
def state_monthly(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Monthly metrics for the selected US states in dollars, plus a 'US Total' row per month."""
    return _state(spark, source, scope, "month")


REGION_COLUMNS = {
    "North America": "north_america", "South America": "south_america", "Europe": "europe",
    "APAC": "apac", "MEA": "mea", L.UNMAPPED_REGION: "other",
}


@presented("month")
def benchmark_month_pivot(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Month by region grid of RevPAR from the monthly regional benchmark."""
    monthly = regional_monthly(spark, source, scope)
    cols = [F.max(F.when(F.col("is_total"), F.col("revpar"))).alias("global")]
    for region, name in REGION_COLUMNS.items():
        member = ~F.col("is_total") & (F.col("region") == F.lit(region))
        cols.append(F.max(F.when(member, F.col("revpar"))).alias(name))
    return monthly.groupBy("month").agg(*cols)


PERCENT_METRICS = ("adr", "revpar")
REPORTS = {
    "region": regional_annual,
    "country": country_annual,
    "hotel_class": class_annual,
}
TOTAL_MEMBER = "Global"


@presented("member", "metric", "year")
def annual_scorecard(
    spark: SparkSession,
    source: str | Tables,
    scope: Scope | None = None,
    dimension: str = "region",
    selected: Sequence[str] = (),
) -> DataFrame:
    """Each member's annual ADR, RevPAR and occupancy with the change against the year before:
    percent for the money metrics, points for occupancy.  ``selected`` limits the members shown;
    the total row ('Global') is always kept."""
    report = REPORTS[dimension](spark, source, scope)
    member = F.when(F.col("is_total"), F.lit(TOTAL_MEMBER)).otherwise(F.col(dimension))
    keep = F.lit(True)
    if selected:
        keep = F.col("is_total") | F.col(dimension).isin(list(selected))
    rows = report.where(keep).withColumn("member", member)
    return yearly_changes(rows, ["member"], METRICS, PERCENT_METRICS)


STATE_DIMENSION, CLASS_DIMENSION = "state", "hotel_class"


@presented("dimension", "member", "metric", "year")
def us_annual_scorecard(
    spark: SparkSession, source: str | Tables, scope: Scope | None = None, selected: Sequence[str] = ()
) -> DataFrame:
    """Yearly scorecard of every US state and hotel class in dollars, each beside the US total.

    ``selected`` limits the states and classes shown; the total rows are always kept.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    total = F.lit(L.US_TOTAL_LABEL)
    every_state = scope.replace(states=tuple(L.STATE_CODE_TO_NAME))
    by_state = state_annual(spark, t, every_state).withColumn("member", F.col("state_name"))
    by_class = us_class_annual(spark, t, scope).withColumn("member", F.coalesce("hotel_class", total))
    columns = ["member", "is_total", "year", *METRICS]
    rows = by_state.select(F.lit(STATE_DIMENSION).alias("dimension"), *columns).unionByName(
        by_class.select(F.lit(CLASS_DIMENSION).alias("dimension"), *columns)
    )
    if selected:
        rows = rows.where(F.col("is_total") | F.col("member").isin(list(selected)))
    return yearly_changes(rows, ["dimension", "member"], METRICS, PERCENT_METRICS)
