"""Department revenue, revenue per square metre and upsells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.functions import lookups as L
from innsight.operators import fx
from innsight.operators import metrics as M
from innsight.operators.cohort import cohort
from innsight.operators.reservations import in_date_window
from innsight.plans.common import currency_test, presented, revenue_column, room_rows
from innsight.scope import Scope, resolve
from innsight.sources.tables import Tables, open_tables

MONEY_SUM = "decimal(28,2)"


def operating_revenue(t: Tables, scope: Scope) -> DataFrame:
    """Revenue facts of the window without payment and tax revenue types (any property); United States
    scopes keep dollar rows only."""
    return t.revenue_days.where(
        in_date_window("revenue_date", scope.start, scope.end)
        & F.col("revenue_type").isNotNull()
        & ~F.col("revenue_type").isin(list(L.NON_OPERATING_REVENUE_TYPES))
        & currency_test(scope)
    )


def _net_column(scope: Scope) -> str:
    return revenue_column(scope, base="net_base", local="net_local")


def _in_cohort(per_property: DataFrame, t: Tables, scope: Scope, dims: tuple[str, ...] = ()) -> DataFrame:
    return per_property.join(cohort(t.geography, scope).select("property_id", *dims), "property_id")


def _net_by(t: Tables, scope: Scope, rows: DataFrame, keys: list[str]) -> DataFrame:
    """property_count and net revenue per keys: summed per property first, then joined to the
    cohort and rolled up."""
    per_property = rows.groupBy(*keys, "property_id").agg(F.sum(_net_column(scope)).alias("_net"))
    return _in_cohort(per_property, t, scope).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("property_count"), F.sum("_net").cast(MONEY_SUM).alias("net_revenue")
    )


@presented("month", "-net_revenue")
def department_revenue_monthly(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Net operating revenue per month and department, small groups dropped, with each
    department's share of its month's surviving revenue."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    rows = operating_revenue(t, scope).withColumn("month", C.month_start(F.col("revenue_date")))
    grouped = M.suppress(_net_by(t, scope, rows, ["month", "category"]), scope.min_properties)
    return grouped.select(
        "month",
        C.department_of(F.col("category")).alias("department"),
        "property_count",
        "net_revenue",
        M.share("net_revenue", ["month"]).alias("pct"),
    )


@presented("-net_revenue")
def department_revenue_mix(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Net operating revenue per department over the window, with its share of all surviving
    departments and of the assigned ones."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    grouped = M.suppress(_net_by(t, scope, operating_revenue(t, scope), ["category"]), scope.min_properties)
    labelled = grouped.select(C.department_of(F.col("category")).alias("department"), "property_count", "net_revenue")
    assigned = ~F.col("department").eqNullSafe(F.lit(L.NOT_ASSIGNED_LABEL))
    everyone = Window.partitionBy()
    assigned_total = F.sum(F.when(assigned, F.col("net_revenue"))).over(everyone)
    return labelled.select(
        "department",
        "property_count",
        "net_revenue",
        M.share("net_revenue").alias("pct_total"),
        F.when(
            assigned,
            F.lit(100.0) * F.try_divide(F.col("net_revenue").cast("double"), assigned_total.cast("double")),
        ).alias("pct_assigned"),
    )


@presented("month", "department")
def department_month_grid(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Every month by every department of the monthly department report, zero where the report
    has no figure.  The report is already aggregated (months times departments rows at most), so
    each month gathers its figures and looks up every department in them."""
    monthly = department_revenue_monthly(spark, source, scope)
    figures = monthly.groupBy("month").agg(F.collect_list(F.struct("department", "net_revenue")).alias("_found"))
    everywhere = F.collect_list("_found.department").over(Window.partitionBy())
    grid = figures.withColumn("_departments", F.array_distinct(F.flatten(everywhere)))
    cells = grid.select("month", "_found", F.explode("_departments").alias("department"))
    own = F.filter("_found", lambda f: f["department"].eqNullSafe(F.col("department")))
    net = F.coalesce(F.get(own, F.lit(0))["net_revenue"], F.lit(0).cast(MONEY_SUM))
    return cells.select("month", "department", net.cast(MONEY_SUM).alias("net_revenue"))


AREA_DEPARTMENTS = tuple(L.CATEGORY_AREA_FIELD)


def _area_of_category() -> Column:
    expr = None
    for category, field in L.CATEGORY_AREA_FIELD.items():
        cond = F.col("category") == F.lit(category)
        value = F.col("floor_area")[field]
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


@presented("department")
def revenue_per_sqm(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Net revenue per square metre for rooms, dining, events, wellness and sport.

    The area of a department is added once per revenue row, so the figure is revenue per square
    metre per reported day rather than per property.  Rows are counted per property and category
    first; the property's area times that count is the summed area.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    rows = operating_revenue(t, scope).where(F.col("category").isin(list(AREA_DEPARTMENTS)))
    per_property = rows.groupBy("category", "property_id").agg(
        F.sum(_net_column(scope)).alias("_net"), F.count(F.lit(1)).alias("_rows")
    )
    graded = _in_cohort(per_property, t, scope, ("floor_area",)).where(
        F.col("floor_area").isNotNull() & (F.col("floor_area.accuracy_grade") >= F.lit(L.MIN_AREA_ACCURACY))
    )
    grouped = graded.groupBy("category").agg(
        F.count(F.lit(1)).alias("property_count"),
        F.sum("_net").cast(MONEY_SUM).alias("total_revenue"),
        F.sum(_area_of_category() * F.col("_rows")).alias("_area"),
    )
    kept = M.suppress(grouped, scope.min_properties)
    return kept.select(
        C.department_of(F.col("category")).alias("department"),
        "property_count",
        "total_revenue",
        C.safe_divide(F.col("total_revenue"), F.col("_area")).alias("revenue_per_sqm"),
    )


def _upsell_channel_rows(t: Tables, scope: Scope) -> DataFrame:
    return t.upsell_channels.where(in_date_window("checkin_date", scope.start, scope.end))


def _rows_of_channels(row: DataFrame, value_cols: dict[str, str], value_name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per upsell channel from a one-row frame holding a column per channel."""
    items = [
        F.struct(F.lit(label).alias("channel"), F.lit(i).alias("sort_order"), F.col(value_cols[label]).alias(value_name))
        for i, (label, _, _) in enumerate(L.UPSELL_CHANNELS, start=1)
    ]
    return row.select(*keep, F.explode(F.array(*items)).alias("_c")).select(
        *keep, "_c.channel", "_c.sort_order", f"_c.{value_name}"
    )


@presented("sort_order")
def upsell_by_channel(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Upsells sold in the window per sales channel with percent share; empty when fewer than k
    properties report."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    names = {label: f"_s{i}" for i, (label, _, _) in enumerate(L.UPSELL_CHANNELS)}
    per_property = _upsell_channel_rows(t, scope).groupBy("property_id").agg(
        *[F.sum(count_col).alias(names[label]) for label, count_col, _ in L.UPSELL_CHANNELS]
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in names.values()]
    row = _in_cohort(per_property, t, scope).agg(F.count(F.lit(1)).alias("_pc"), *sums)
    row = row.where(F.col("_pc") >= F.lit(scope.min_properties))
    total = F.lit(0)
    for name in names.values():
        total = total + F.col(name)
    long = _rows_of_channels(row.withColumn("_total", total), names, "upsells", keep=("_total",))
    pct = F.when(F.col("_total") == F.lit(0), F.lit(0.0)).otherwise(F.lit(100.0) * F.col("upsells") / F.col("_total"))
    return long.select("channel", F.col("sort_order").cast("int"), "upsells", pct.alias("pct"))


def _local_rate(t: Tables, scope: Scope) -> Column:
    rows = room_rows(t.room_days, scope, scope.start, scope.end).join(
        cohort(t.geography, scope).select("property_id"), "property_id", "left_semi"
    )
    return fx.selected_rate(rows, t.fx_rates)


def _upsell_scale(t: Tables, scope: Scope) -> Column:
    """Factor from the stored EUR upsell values to the money of the scope."""
    if scope.us:
        return F.lit(L.EUR_TO_USD_FIXED)
    return _local_rate(t, scope) if scope.local else F.lit(1.0)


@presented("sort_order")
def upsell_value_by_channel(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Plain mean of the stored per-reservation upsell averages per sales channel; empty when
    fewer than k properties report."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    scale = _upsell_scale(t, scope)
    per_property = _upsell_channel_rows(t, scope).groupBy("property_id").agg(
        *[F.sum(avg_col).alias(f"_s{i}") for i, (_, _, avg_col) in enumerate(L.UPSELL_CHANNELS)],
        *[F.count(avg_col).alias(f"_c{i}") for i, (_, _, avg_col) in enumerate(L.UPSELL_CHANNELS)],
    )
    means = [F.coalesce(C.safe_divide(F.sum(f"_s{i}"), F.sum(f"_c{i}")), F.lit(0.0)).alias(f"_a{i}")
             for i in range(len(L.UPSELL_CHANNELS))]
    row = _in_cohort(per_property, t, scope).agg(F.count(F.lit(1)).alias("_pc"), *means)
    row = row.where(F.col("_pc") >= F.lit(scope.min_properties))
    long = _rows_of_channels(
        row, {label: f"_a{i}" for i, (label, _, _) in enumerate(L.UPSELL_CHANNELS)}, "avg_value"
    )
    return long.select("channel", F.col("sort_order").cast("int"), (F.col("avg_value") * scale).alias("avg_value"))


TOP_CATEGORIES = 10


def upsell_categories(t: Tables, scope: Scope, scale: Column) -> DataFrame:
    rows = t.upsell_products.where(
        in_date_window("checkin_date", scope.start, scope.end)
        & F.col("category").isNotNull()
        & ~F.col("category").isin(list(L.NON_UPSELL_CATEGORIES))
    )
    per_property = rows.groupBy("category", "property_id").agg(
        F.sum("upsells").alias("_n"), F.sum("gross_base").alias("_gross")
    )
    grouped = _in_cohort(per_property, t, scope).groupBy("category").agg(
        F.sum("_n").cast("bigint").alias("upsells"), F.sum("_gross").cast("double").alias("_value")
    )
    top = grouped.orderBy(F.col("upsells").desc(), F.col("category").asc()).limit(TOP_CATEGORIES)
    avg_value = F.when(F.col("upsells") == F.lit(0), F.lit(0.0)).otherwise(F.col("_value") / F.col("upsells"))
    return top.select(
        "category",
        "upsells",
        (F.col("_value") * scale).alias("total_value"),
        (avg_value * scale).alias("avg_value"),
        M.share("upsells").alias("pct"),
    )


@presented("-upsells", "category")
def upsell_by_category(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Top ten upsell categories by number sold in the window, with value and share of the ten."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    return upsell_categories(t, scope, _upsell_scale(t, scope))


@presented("-upsells", "category")
def us_upsell_by_category(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Top ten upsell categories of United States properties, values in dollars at the fixed rate."""
    scope = resolve(scope).replace(us=True)
    t = open_tables(spark, source)
    return upsell_categories(t, scope, _upsell_scale(t, scope))
