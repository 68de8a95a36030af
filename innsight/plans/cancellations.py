"""Cancellations and channel economics.

These analyses key on the booking's creation year (or the stay night's year for channel ADR) and
use the yearly cohort: a fact of year Y counts only for properties in the cohort of 1 January Y.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.functions import lookups as L
from innsight.operators import metrics as M
from innsight.operators import reservations as R
from innsight.operators.cohort import cohort
from innsight.plans.behaviour import in_yearly_cohort, years_window, yearly_reservations
from innsight.plans.common import currency_test, presented, revenue_column
from innsight.scope import Scope, resolve
from innsight.sources.tables import Tables, open_tables

CANCELLED_LABEL = "Cancelled"
NO_SHOW_LABEL = "No-show"
OTHER_LABEL = "Other"


def _cancel_sums() -> list:
    """Per (group, property) partial sums of the cancellation figures."""
    is_cancelled = F.col("state_code") == F.lit(L.STATE_CANCELLED)
    notice = C.days_between(F.col("arrival_at"), F.col("canceled_at"))
    with_notice = is_cancelled & F.col("canceled_at").isNotNull()
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_cancelled).alias("_cancelled"),
        F.sum(F.when(with_notice, notice)).alias("_notice"),
        F.count_if(with_notice).alias("_notice_rows"),
    ]


def _cancel_figures() -> list:
    return [
        F.count(F.lit(1)).alias("property_count"),
        F.sum("_n").cast("bigint").alias("total_bookings"),
        F.sum("_cancelled").cast("bigint").alias("cancellations"),
        (F.lit(100.0) * C.safe_divide(F.sum("_cancelled"), F.sum("_n"))).alias("cancel_rate"),
        C.safe_divide(F.sum("_notice"), F.sum("_notice_rows")).alias("avg_cancel_window"),
    ]


CANCEL_COLUMNS = ("property_count", "total_bookings", "cancellations", "cancel_rate", "avg_cancel_window")


def _created_rows(t: Tables, scope: Scope, keep: tuple[str, ...]) -> DataFrame:
    return yearly_reservations(t, scope, "created_at", ("arrival_at", "canceled_at", "state_code", *keep), cancelled=True)


def _cancellations_by(t: Tables, scope: Scope, rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    per_property = rows.groupBy("year", *keys, "property_id").agg(*_cancel_sums())
    out = in_yearly_cohort(per_property, t, scope).groupBy("year", *keys).agg(*_cancel_figures())
    return M.suppress(out, scope.min_properties).select("year", *keys, *CANCEL_COLUMNS)


@presented("year")
def cancellation_stats(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Per creation year: bookings, cancellations, cancellation rate and mean notice in days."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    return _cancellations_by(t, scope, _created_rows(t, scope, ()), ())


@presented("year", "channel")
def cancellation_by_channel(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Cancellation figures per creation year and two-way booking channel."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    rows = R.attach_channels(_created_rows(t, scope, ("attributes_key",)), t.reservation_attributes, how="inner")
    rows = rows.where(F.col("two_way").isNotNull()).withColumnRenamed("two_way", "channel")
    return _cancellations_by(t, scope, rows, ("channel",))


@presented("year", "cancellation_type")
def cancellation_lost_revenue(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Per creation year and type (Cancelled, No-show, Other): notice, lost room nights and lost
    room revenue estimated at the property's ADR on the arrival night.  Scope filters do not
    apply; only the yearly cohort does.

    Reservations are first summed per (year, type, property, arrival night), so the join with the
    daily room facts sees one row per property night and type; the estimated ADR is the mean over
    reservations, i.e. the night's ADR weighted by its reservation count.
    """
    scope = resolve(scope).replace(regions=(), countries=(), segments=(), states=(), cities=(), us=False)
    t = open_tables(spark, source)
    rows = _created_rows(t, scope, ("departure_at",))
    kind = (
        F.when(F.col("state_code") == F.lit(L.STATE_CANCELLED), F.lit(CANCELLED_LABEL))
        .when(F.col("state_code") == F.lit(L.STATE_NO_SHOW), F.lit(NO_SHOW_LABEL))
        .otherwise(F.lit(OTHER_LABEL))
    )
    notice = F.coalesce(C.days_between(F.col("arrival_at"), F.col("canceled_at")), F.lit(0))
    los = C.days_between(F.col("departure_at"), F.col("arrival_at"))
    per_night = rows.groupBy(
        "year", kind.alias("cancellation_type"), "property_id", F.to_date("arrival_at").alias("stay_date")
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum(notice).alias("_notice"), F.sum(los).alias("_los"))
    # The room facts are read only from the first to the last arrival, looked up in one small job.
    booked = t.reservations.where(R.not_deleted() & R.in_window("created_at", *years_window(scope.years)))
    first, last = booked.agg(F.to_date(F.min("arrival_at")), F.to_date(F.max("arrival_at"))).first()
    nights = t.room_days.where(F.col("stay_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).select(
        "property_id",
        "stay_date",
        F.when(
            (F.col("rooms_occupied") > 0) & F.col("revenue_base").isNotNull(),
            F.col("revenue_base").cast("double") / F.col("rooms_occupied"),
        ).alias("_night_adr"),
    )
    joined = per_night.join(nights, ["property_id", "stay_date"], "left")
    per_property = joined.groupBy("year", "cancellation_type", "property_id").agg(
        F.sum("_n").alias("_n"),
        F.sum("_notice").alias("_notice"),
        F.sum("_los").alias("_los"),
        F.sum(F.col("_night_adr") * F.col("_n")).alias("_adr_sum"),
        F.sum(F.when(F.col("_night_adr").isNotNull(), F.col("_n"))).alias("_adr_rows"),
    )
    grouped = in_yearly_cohort(per_property, t, scope).groupBy("year", "cancellation_type").agg(
        F.count(F.lit(1)).alias("property_count"),
        F.sum("_n").cast("bigint").alias("bookings"),
        C.safe_divide(F.sum("_notice"), F.sum("_n")).alias("_notice"),
        F.sum("_los").cast("bigint").alias("_nights"),
        C.safe_divide(F.sum("_adr_sum"), F.sum("_adr_rows")).alias("_adr"),
    )
    lost = F.col("cancellation_type") != F.lit(OTHER_LABEL)
    return grouped.select(
        "year",
        "cancellation_type",
        "property_count",
        "bookings",
        F.when(lost, F.col("_notice")).alias("avg_cancel_window"),
        F.when(lost, F.col("_nights")).alias("lost_room_nights"),
        F.when(lost, F.col("_adr")).alias("est_adr"),
        F.when(lost, F.col("_nights") * F.col("_adr")).alias("lost_revenue"),
    )


@presented("year", "channel")
def channel_adr(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Room-night-weighted ADR per night's year and two-way channel.

    Each kept reservation night inside the window is credited with its property's ADR of that
    night.  Nights are first counted per (property, night, channel) -- a map-side combined
    aggregate -- so the join with the daily room facts sees at most one row per property, night
    and channel instead of one per reservation night; the cohort is joined after a further
    per-property roll-up.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    res = t.reservations.where(
        R.not_cancelled() & R.not_deleted() & R.may_stay_in(scope.start, scope.end)
    ).select(
        "reservation_id", "property_id", "attributes_key", "arrival_at", "departure_at"
    )
    res = R.attach_channels(R.distinct_reservations(res, t.reservations_unique), t.reservation_attributes, how="inner")
    res = res.where(F.col("two_way").isNotNull()).withColumnRenamed("two_way", "channel")
    per_night = (
        R.nights(res, scope.start, scope.end, keep=("channel",))
        .groupBy("property_id", "stay_date", "channel")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    rev = revenue_column(scope)
    open_nights = t.room_days.where(
        (F.col("rooms_occupied") > 0)
        & R.in_date_window("stay_date", scope.start, scope.end)
        & currency_test(scope)
    ).select(
        "property_id", "stay_date", (F.col(rev).cast("double") / F.col("rooms_occupied")).alias("_night_adr")
    )
    matched = per_night.join(open_nights, ["property_id", "stay_date"])
    per_property = matched.groupBy(F.year("stay_date").cast("int").alias("year"), "channel", "property_id").agg(
        F.sum("_n").alias("_n"), F.sum(F.col("_night_adr") * F.col("_n")).alias("_adr_sum")
    )
    kept = per_property.join(cohort(t.geography, scope).select("property_id"), "property_id", "left_semi")
    grouped = kept.groupBy("year", "channel").agg(
        F.count(F.lit(1)).alias("property_count"),
        F.sum("_n").cast("bigint").alias("room_nights"),
        F.sum("_adr_sum").alias("_adr_sum"),
    )
    out = grouped.withColumn("adr", F.col("_adr_sum") / F.col("room_nights"))
    return M.suppress(out, scope.min_properties).select("year", "channel", "property_count", "room_nights", "adr")


@presented("year", "channel")
def channel_behaviour(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Per creation year and two-way channel: weighted stay length, lead time and group size of
    non-cancelled booking groups.  A NULL value keeps its weight in the denominator."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    lo, hi = years_window(scope.years)
    rows = t.booking_summary.where(
        (F.col("state") != F.lit("Canceled"))
        & (F.col("origin") != F.lit(L.IMPORT_ORIGIN))
        & R.in_date_window("created_date", lo, hi)
    ).withColumns(
        {"year": F.year("created_date").cast("int"), "channel": C.channel_of(F.col("origin"), F.col("sub_origin"), "two_way")}
    )
    rows = rows.where(F.col("channel").isNotNull())
    w = F.col("reservation_count")
    per_property = rows.groupBy("year", "channel", "property_id").agg(
        F.sum(w).alias("_w"),
        F.sum(F.col("nights") * w).alias("_los"),
        F.sum(F.col("lead_days") * w).alias("_lead"),
        F.sum(F.col("guests") * w).alias("_guests"),
    )
    grouped = in_yearly_cohort(per_property, t, scope).groupBy("year", "channel").agg(
        F.count(F.lit(1)).alias("property_count"),
        F.sum("_w").cast("bigint").alias("total_reservations"),
        C.safe_divide(F.sum("_los"), F.sum("_w")).alias("avg_los"),
        C.safe_divide(F.sum("_lead"), F.sum("_w")).alias("avg_lead_time"),
        C.safe_divide(F.sum("_guests"), F.sum("_w")).alias("avg_group_size"),
    )
    return M.suppress(grouped, scope.min_properties)


NOTICE_LABELS = (*[b[0] for b in L.NOTICE_BUCKETS], L.NOTICE_AFTER_ARRIVAL, L.NOTICE_UNKNOWN)


def _notice_bucket() -> Column:
    days = C.days_between(F.col("arrival_at"), F.col("canceled_at"))
    expr = F.when(F.col("canceled_at").isNull(), F.lit(L.NOTICE_UNKNOWN)).when(days < 0, F.lit(L.NOTICE_AFTER_ARRIVAL))
    for label, lo, hi in L.NOTICE_BUCKETS:
        expr = expr.when(days >= lo if hi is None else days.between(lo, hi), F.lit(label))
    return expr


@presented("year", "sort_order")
def cancellation_notice_distribution(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Per creation year, cancellations by notice: how long before the planned arrival guests
    cancelled (same day up to 90+ days, after arrival, or unknown when no cancellation time is
    recorded), with each bucket's percent of the year.  Yearly cohorts; years in which fewer than k
    properties have a cancellation are dropped."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    rows = _created_rows(t, scope, ()).where(F.col("state_code") == F.lit(L.STATE_CANCELLED))
    per_property = rows.groupBy("year", "property_id", _notice_bucket().alias("notice")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    kept = in_yearly_cohort(per_property, t, scope)
    properties = kept.groupBy("year").agg(F.count_distinct("property_id").alias("_pc"))
    grouped = kept.groupBy("year", "notice").agg(F.sum("_n").cast("bigint").alias("cancellations"))
    out = grouped.join(properties.where(F.col("_pc") >= F.lit(scope.min_properties)), "year")
    return out.select(
        "year",
        "notice",
        C.ordinal(F.col("notice"), NOTICE_LABELS).alias("sort_order"),
        "cancellations",
        M.share("cancellations", ["year"]).alias("pct"),
    )
