"""Reports repeated per slice: per commercial segment or per named region.

Each is one pass that adds the slice to the grouping, window and suppression keys, instead of
re-running the report once per slice.  The law each obeys: the rows of one slice equal the base
report run with that slice as its only filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.functions import lookups as L
from innsight.operators import metrics as M
from innsight.operators import reservations as R
from innsight.operators.cohort import cohort
from innsight.plans.behaviour import DISTRIBUTIONS, _bucket_value, in_cohort, live_reservations, summary_rows
from innsight.plans.catalogue import filter_values
from innsight.plans.market import METRICS, daily_trend_rows, live_reservation_counts, otb_trend_rows, room_totals
from innsight.plans.common import presented
from innsight.scope import Scope, resolve
from innsight.sources.tables import Tables, open_tables


def _segment_list(t: Tables) -> DataFrame:
    return filter_values(t.geography).where(F.col("dimension") == F.lit("segment")).select(
        F.col("value").alias("segment")
    )


@presented("segment")
def kpis_by_segment(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """The headline figures for every commercial segment; zeros where a segment has no activity."""
    scope = resolve(scope).replace(segments=())
    t = open_tables(spark, source)
    cohort_df = cohort(t.geography, scope).select("property_id", "segment")
    counts = live_reservation_counts(t, scope, cohort_df, ("segment",))
    rooms = M.with_room_metrics(room_totals(t, scope, cohort_df, ("segment",)))
    out = _segment_list(t).join(counts, "segment", "left").join(rooms, "segment", "left")
    return out.select(
        "segment",
        F.coalesce(F.col("reservations"), F.lit(0)).cast("bigint").alias("reservations"),
        F.coalesce(F.col("enterprises"), F.lit(0)).cast("bigint").alias("enterprises"),
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in METRICS],
    )


@presented("segment", "date")
def trends_by_segment(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Daily smoothed trends per commercial segment, suppressed and smoothed inside the segment.

    Cohort properties are never deleted, so their non-empty segments are exactly the selectable
    segment values."""
    scope = resolve(scope).replace(segments=())
    t = open_tables(spark, source)
    named = F.col("segment").isNotNull() & (F.col("segment") != F.lit(""))
    return daily_trend_rows(t, scope, ("segment",), where=named)


@presented("segment", "year_label", "days_ahead")
def otb_trends_by_segment(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Forward-booking pace per commercial segment: the on-the-books curve of each segment,
    suppressed and smoothed inside the segment and snapshot."""
    scope = resolve(scope).replace(segments=())
    t = open_tables(spark, source)
    named = F.col("segment").isNotNull() & (F.col("segment") != F.lit(""))
    return otb_trend_rows(t, scope, ("segment",), where=named)


NAMED_REGIONS = list(L.REGION_ORDER)


@presented("region", "metric", "sort_order")
def distributions_by_region(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Lead-time, stay-length and group-size distributions for each named region, in one scan of
    the booking summary: every row is exploded into its three (metric, bucket) pairs."""
    scope = resolve(scope).replace(regions=())
    t = open_tables(spark, source)
    rows = summary_rows(t, scope)
    pairs = [
        F.struct(
            F.lit(metric).alias("metric"),
            C.bucket_of(_bucket_value(metric), buckets).alias("bucket"),
            C.bucket_order(C.bucket_of(_bucket_value(metric), buckets), buckets).alias("sort_order"),
        )
        for metric, (_, buckets) in DISTRIBUTIONS.items()
    ]
    long = rows.select("property_id", "reservation_count", F.explode(F.array(*pairs)).alias("_p")).select(
        "property_id", "_p.metric", "_p.bucket", "_p.sort_order", "reservation_count"
    )
    per_property = (
        long.where(F.col("bucket").isNotNull())
        .groupBy("property_id", "metric", "bucket", "sort_order")
        .agg(F.sum("reservation_count").alias("_w"))
    )
    named = in_cohort(per_property, t, scope, ("region",)).where(F.col("region").isin(NAMED_REGIONS))
    grouped = named.groupBy("region", "metric", "bucket", "sort_order").agg(
        F.sum("_w").cast("bigint").alias("reservations")
    )
    return grouped.select(
        "region", "metric", "bucket", F.col("sort_order").cast("int"), "reservations",
        M.share("reservations", ["region", "metric"]).alias("pct"),
    )


WEEKDAY_METRICS = {"checkin": "arrival_at", "checkout": "departure_at"}


@presented("region", "metric", "sort_order")
def weekday_by_region(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Arrival and departure weekday profiles for each named region, in one scan."""
    scope = resolve(scope).replace(regions=())
    t = open_tables(spark, source)
    # Each reservation is counted once, by both of its weekdays; only the counts are split.
    per_property = live_reservations(t, scope).groupBy(
        "property_id",
        *[C.weekday_name(F.col(day)).alias(f"_{metric}") for metric, day in WEEKDAY_METRICS.items()],
        *[C.weekday_order(F.col(day)).alias(f"_{metric}_order") for metric, day in WEEKDAY_METRICS.items()],
    ).agg(R.reservation_count(t.reservations_unique).alias("_n"))
    profiles = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(f"_{metric}").alias("day_of_week"),
            F.col(f"_{metric}_order").alias("sort_order"),
        )
        for metric in WEEKDAY_METRICS
    ]
    named = in_cohort(per_property, t, scope, ("region",)).where(F.col("region").isin(NAMED_REGIONS))
    named = named.select("region", "_n", F.inline(F.array(*profiles)))
    grouped = named.groupBy("region", "metric", "day_of_week", "sort_order").agg(
        F.sum("_n").cast("bigint").alias("reservations")
    )
    return grouped.select(
        "region", "metric", "day_of_week", F.col("sort_order").cast("int"), "reservations",
        M.share("reservations", ["region", "metric"]).alias("pct"),
    )
