"""Booking behaviour: distributions, channels, weekdays, yearly averages and payment mixes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.functions import lookups as L
from innsight.operators import metrics as M
from innsight.operators import reservations as R
from innsight.operators.cohort import cohort, yearly_cohort
from innsight.plans.common import presented
from innsight.scope import Scope, resolve
from innsight.sources.tables import Tables, open_tables

CANCELED_SUMMARY_STATE = "Canceled"
CHARGED = "Charged"

# metric name -> (summary column, bucket table); stay lengths of zero or less have no bucket.
DISTRIBUTIONS: dict[str, tuple[str, tuple]] = {
    "lead_time": ("lead_days", L.LEAD_TIME_BUCKETS),
    "stay_length": ("nights", L.STAY_LENGTH_BUCKETS),
    "group_size": ("guests", L.GROUP_SIZE_BUCKETS),
}


def _bucket_value(metric: str) -> Column:
    col = F.col(DISTRIBUTIONS[metric][0])
    if metric == "stay_length":
        return F.when(col > 0, col)
    return col


def summary_rows(t: Tables, scope: Scope) -> DataFrame:
    """Weighted booking groups arriving in the window that are not cancelled (any property)."""
    return t.booking_summary.where(
        R.in_window("arrival_at", scope.start, scope.end) & (F.col("state") != F.lit(CANCELED_SUMMARY_STATE))
    )


def in_cohort(per_property: DataFrame, t: Tables, scope: Scope, dims: tuple[str, ...] = ()) -> DataFrame:
    """Join facts already aggregated per property to the cohort, adding its ``dims``.

    Every analysis aggregates per property (map-side combined) before this join, so the join sees
    one row per property and group, whatever the cohort's size or its largest property's share.
    """
    return per_property.join(cohort(t.geography, scope).select("property_id", *dims), "property_id")


def distribution(t: Tables, scope: Scope, metric: str, dims: tuple[str, ...] = ()) -> DataFrame:
    buckets = DISTRIBUTIONS[metric][1]
    labelled = summary_rows(t, scope).select(
        "property_id", C.bucket_of(_bucket_value(metric), buckets).alias("bucket"), "reservation_count"
    )
    per_property = (
        labelled.where(F.col("bucket").isNotNull())
        .groupBy("property_id", "bucket")
        .agg(F.sum("reservation_count").alias("_w"))
    )
    grouped = in_cohort(per_property, t, scope, dims).groupBy(*dims, "bucket").agg(
        F.sum("_w").cast("bigint").alias("reservations")
    )
    return grouped.select(
        *dims,
        "bucket",
        C.bucket_order(F.col("bucket"), buckets).cast("int").alias("sort_order"),
        "reservations",
        M.share("reservations", dims).alias("pct"),
    )


def _distribution(spark: SparkSession, source: str | Tables, scope: Scope | None, metric: str) -> DataFrame:
    return distribution(open_tables(spark, source), resolve(scope), metric)


@presented("sort_order")
def lead_time_distribution(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Weighted booked reservations by lead-time bucket for arrivals in the window."""
    return _distribution(spark, source, scope, "lead_time")


@presented("sort_order")
def stay_length_distribution(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Weighted booked reservations by length-of-stay bucket for arrivals in the window."""
    return _distribution(spark, source, scope, "stay_length")


@presented("sort_order")
def group_size_distribution(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Weighted booked reservations by number of guests for arrivals in the window."""
    return _distribution(spark, source, scope, "group_size")


def live_reservations(t: Tables, scope: Scope) -> DataFrame:
    """Live reservations of the window at any property (cohort applied after aggregation)."""
    return R.live(t.reservations, scope)


def _channel_counts(t: Tables, scope: Scope, scheme: str) -> DataFrame:
    res = live_reservations(t, scope).select("reservation_id", "property_id", "attributes_key")
    labelled = R.attach_channels(res, t.reservation_attributes, how="inner").where(F.col(scheme).isNotNull())
    per_property = labelled.groupBy("property_id", F.col(scheme).alias("channel")).agg(
        R.reservation_count(t.reservations_unique).alias("_n")
    )
    return in_cohort(per_property, t, scope).groupBy("channel").agg(F.sum("_n").cast("bigint").alias("reservations"))


@presented("-reservations", "channel")
def channel_mix(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Distinct live reservations per channel under the worldwide scheme."""
    return _channel_counts(open_tables(spark, source), resolve(scope), "mix_worldwide")


THIRD_PARTY = "Third-Party"
THIRD_PARTY_DISPLAY = "Third-Party Channels"


@presented("-reservations", "channel")
def us_channel_mix(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Distinct live reservations of United States properties per three-way channel."""
    counts = _channel_counts(open_tables(spark, source), resolve(scope).replace(us=True), "three_way")
    label = F.when(F.col("channel") == F.lit(THIRD_PARTY), F.lit(THIRD_PARTY_DISPLAY)).otherwise(F.col("channel"))
    return counts.select(label.alias("channel"), "reservations")


@presented("state_name", "-reservations", "channel")
def state_channel_mix(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Live reservations of United States properties per state and three-way channel, with each
    channel's percent of the state.  Properties without a named state are left out; states with
    fewer than k properties having a classified live reservation are dropped, since a per-state
    mix can otherwise expose a single hotel."""
    scope = resolve(scope).replace(us=True)
    t = open_tables(spark, source)
    res = live_reservations(t, scope).select("reservation_id", "property_id", "attributes_key")
    labelled = R.attach_channels(res, t.reservation_attributes, how="inner").where(F.col("three_way").isNotNull())
    per_property = labelled.groupBy("property_id", F.col("three_way").alias("channel")).agg(
        R.reservation_count(t.reservations_unique).alias("_n")
    )
    named = in_cohort(per_property, t, scope, ("state_name",)).where(F.col("state_name").isNotNull())
    counts = named.groupBy("state_name", "channel").agg(F.sum("_n").cast("bigint").alias("reservations"))
    states = named.groupBy("state_name").agg(F.count_distinct("property_id").alias("_pc"))
    kept = counts.join(states.where(F.col("_pc") >= F.lit(scope.min_properties)), "state_name")
    label = F.when(F.col("channel") == F.lit(THIRD_PARTY), F.lit(THIRD_PARTY_DISPLAY)).otherwise(F.col("channel"))
    return kept.select(
        "state_name", label.alias("channel"), "reservations", M.share("reservations", ["state_name"]).alias("pct")
    )


def years_window(years: tuple[int, ...]) -> tuple[date, date]:
    return date(min(years), 1, 1), date(max(years) + 1, 1, 1)


def yearly_reservations(t: Tables, scope: Scope, date_col: str, keep: tuple[str, ...], cancelled: bool) -> DataFrame:
    """Distinct non-deleted reservations whose ``date_col`` year is listed, with that year.
    ``cancelled=False`` drops cancellations.  Callers aggregate per (year, property) and then
    join :func:`in_yearly_cohort`."""
    lo, hi = years_window(scope.years)
    cond = R.not_deleted() & R.in_window(date_col, lo, hi)
    if not cancelled:
        cond = cond & R.not_cancelled()
    res = t.reservations.where(cond).select("reservation_id", "property_id", date_col, *keep)
    return R.distinct_reservations(res, t.reservations_unique).withColumn("year", F.year(date_col).cast("int"))


def in_yearly_cohort(per_property: DataFrame, t: Tables, scope: Scope) -> DataFrame:
    """Keep (year, property) aggregates of properties in the cohort of 1 January of that year."""
    members = yearly_cohort(t.geography, scope).select("year", "property_id")
    return per_property.join(members, ["property_id", "year"])


@presented("year")
def behaviour_annual(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Per arrival year: average stay length, group size and lead time of kept reservations."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    res = yearly_reservations(t, scope, "arrival_at", ("departure_at", "created_at", "guests"), cancelled=False)
    per_property = res.groupBy("year", "property_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(C.days_between(F.col("departure_at"), F.col("arrival_at"))).alias("_los"),
        F.sum("guests").alias("_guests"),
        F.count("guests").alias("_guest_rows"),
        F.sum(C.days_between(F.col("arrival_at"), F.col("created_at"))).alias("_lead"),
    )
    per_year = in_yearly_cohort(per_property, t, scope).groupBy("year").agg(
        F.count(F.lit(1)).alias("property_count"),
        C.safe_divide(F.sum("_los"), F.sum("_n")).alias("avg_los"),
        C.safe_divide(F.sum("_guests"), F.sum("_guest_rows")).alias("avg_group_size"),
        C.safe_divide(F.sum("_lead"), F.sum("_n")).alias("avg_lead_time"),
    )
    return M.suppress(per_year, scope.min_properties)


@presented("year", "channel")
def channel_share_annual(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Per arrival year, each three-way channel's percent of classified kept reservations."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    res = yearly_reservations(t, scope, "arrival_at", ("attributes_key",), cancelled=False)
    labelled = R.attach_channels(res, t.reservation_attributes, how="inner").where(F.col("three_way").isNotNull())
    per_property = labelled.groupBy("year", "property_id", F.col("three_way").alias("channel")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    counts = in_yearly_cohort(per_property, t, scope).groupBy("year", "channel").agg(
        F.sum("_n").cast("bigint").alias("reservations")
    )
    return counts.select("year", "channel", "reservations", M.share("reservations", ["year"]).alias("pct"))


def weekday_counts(t: Tables, scope: Scope, date_col: str, dims: tuple[str, ...] = ()) -> DataFrame:
    res = live_reservations(t, scope)
    per_property = res.groupBy(
        "property_id",
        C.weekday_name(F.col(date_col)).alias("day_of_week"),
        C.weekday_order(F.col(date_col)).alias("sort_order"),
    ).agg(R.reservation_count(t.reservations_unique).alias("_n"))
    grouped = in_cohort(per_property, t, scope, dims).groupBy(*dims, "day_of_week", "sort_order").agg(
        F.sum("_n").cast("bigint").alias("reservations")
    )
    return grouped.select(
        *dims, "day_of_week", F.col("sort_order").cast("int"), "reservations", M.share("reservations", dims).alias("pct")
    )


@presented("sort_order")
def checkin_weekday(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Live reservations by weekday of arrival, Monday first, with percent."""
    return weekday_counts(open_tables(spark, source), resolve(scope), "arrival_at")


@presented("sort_order")
def checkout_weekday(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Live reservations arriving in the window by weekday of departure, with percent."""
    return weekday_counts(open_tables(spark, source), resolve(scope), "departure_at")


def charged_payments(t: Tables, scope: Scope) -> DataFrame:
    """Charged payments of the window at any property (cohort applied after aggregation)."""
    return t.transactions.where(
        (F.col("state") == F.lit(CHARGED)) & R.in_window("created_at", scope.start, scope.end)
    )


def _count_by(t: Tables, scope: Scope, rows: DataFrame, label: Column, name: str) -> DataFrame:
    per_property = rows.groupBy("property_id", label.alias(name)).agg(F.count(F.lit(1)).alias("_n"))
    return in_cohort(per_property, t, scope).groupBy(name).agg(F.sum("_n").cast("bigint").alias("transactions"))


@presented("-transactions", "category")
def payment_type_mix(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Charged payments in the window per payment category."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    rows = charged_payments(t, scope).where(F.col("payment_type").isNotNull())
    return _count_by(t, scope, rows, C.payment_category(F.col("payment_type")), "category")


@presented("-transactions", "card_network")
def card_network_mix(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Charged card payments in the window per card network family."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    rows = charged_payments(t, scope).where(F.col("is_card") == F.lit(True))
    return _count_by(t, scope, rows, C.card_family(F.col("card_network")), "card_network")
