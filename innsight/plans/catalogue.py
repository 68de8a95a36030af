"""Reference data: cohorts, geography, channels, stay nights, exchange rates and filter values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import lookups as L
from innsight.operators import cohort as CO
from innsight.operators import fx
from innsight.operators import reservations as R
from innsight.plans.market import property_count
from innsight.plans.common import presented
from innsight.scope import Scope, resolve
from innsight.sources.tables import Tables, open_tables


def cohort_members(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Cohort properties at the scope's cohort anchor (the window start unless given)."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    return CO.cohort(t.geography, scope).select(
        "property_id", "country", "region", "segment", "hotel_class"
    )


def yearly_cohort_members(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """For each year, the properties in the cohort anchored on 1 January of that year."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    return CO.yearly_cohort(t.geography, scope).select(F.col("year").cast("int"), "property_id")


def property_geography(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Region, US subdivision code and state name of every property."""
    return CO.property_geography(open_tables(spark, source).properties)


def reservation_channels(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Each distinct reservation with its origin and its channel under the three schemes."""
    t = open_tables(spark, source)
    return R.reservation_channels(t.reservations, t.reservation_attributes, t.reservations_unique)


def reservation_nights(
    spark: SparkSession,
    source: str | Tables,
    scope: Scope | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """One row per distinct reservation and night stayed, optionally inside ``[start, end)``."""
    t = open_tables(spark, source)
    res = R.distinct_reservations(
        t.reservations.where(R.may_stay_in(start, end)).select(
            "reservation_id", "property_id", "arrival_at", "departure_at", "state_code", "is_deleted"
        ),
        t.reservations_unique,
    )
    return R.nights(res, start, end, keep=("state_code", "is_deleted")).select(
        "reservation_id", "property_id", "stay_date", "state_code", "is_deleted"
    )


@presented("currency_code")
def current_fx_rates(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """The current rate of every currency the daily room facts use."""
    t = open_tables(spark, source)
    return fx.rates_for(t.room_days, t.fx_rates)


def _non_empty(col: str):
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def filter_values(props: DataFrame) -> DataFrame:
    """(dimension, value) pairs a request may choose from, unsorted."""
    geo = CO.with_geography(props)
    active = geo.where(CO.active_test())
    us_active = active.where(F.col("country") == F.lit(L.US_COUNTRY))
    parts = [
        active.where(_non_empty("country")).select(F.lit("country").alias("dimension"), F.col("country").alias("value")),
        geo.where(R.not_deleted() & _non_empty("segment")).select(
            F.lit("segment").alias("dimension"), F.col("segment").alias("value")
        ),
        us_active.where(F.col("state_name").isNotNull()).select(
            F.lit("state").alias("dimension"), F.col("state_name").alias("value")
        ),
        us_active.where(_non_empty("city")).select(F.lit("city").alias("dimension"), F.col("city").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


@presented("dimension", "sort_order")
def filter_options(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Values a user can pick per dimension, with their display order."""
    t = open_tables(spark, source)
    values = filter_values(t.geography)
    ranked = values.withColumn(
        "sort_order", F.row_number().over(Window.partitionBy("dimension").orderBy("value")).cast("int")
    )
    regions = spark.createDataFrame(
        [("region", name, i) for i, name in enumerate(L.REGION_ORDER, start=1)],
        "dimension string, value string, sort_order int",
    )
    return regions.unionByName(ranked)


def export_metadata(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Header record of a batch export: dates, window, filter lists and cohort size."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    values = filter_values(t.geography)

    def joined(dimension: str):
        return F.array_join(
            F.array_sort(F.collect_list(F.when(F.col("dimension") == F.lit(dimension), F.col("value")))),
            ", ",
        )

    count = property_count(spark, t, scope.replace(regions=(), countries=(), segments=(), states=(), cities=(), us=False))
    return values.agg(
        F.lit(scope.as_of).alias("export_date"),
        F.lit(scope.start).alias("window_start"),
        F.lit(scope.end).alias("window_end"),
        F.lit(", ".join(L.REGION_ORDER)).alias("regions"),
        joined("country").alias("countries"),
        joined("segment").alias("segments"),
        count.select(F.col("property_count").cast("bigint")).scalar().alias("property_count"),
    )
