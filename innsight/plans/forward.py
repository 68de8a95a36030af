"""The forward position of hotels: on-the-books snapshots built from bookings, and a forecast."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.functions import lookups as L
from innsight.operators import metrics as M
from innsight.operators import reservations as R
from innsight.operators.cohort import cohort
from innsight.plans.common import currency_test, presented, room_rows
from innsight.plans.market import latest_snapshot
from innsight.scope import Scope, resolve
from innsight.session import output_folder
from innsight.sources.tables import Tables, open_tables, source_key


def month_starts(first: date, last: date) -> list[date]:
    """The first day of every month from ``first`` to ``last``, both included."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    days = [date(m // 12, m % 12 + 1, 1) for m in months]
    return [d for d in days if first <= d <= last]


def positions_at(res: DataFrame, dates: Sequence[date], horizon: int, unique: bool = False) -> DataFrame:
    """Rooms held per property and coming night, as known when each of ``dates`` began.

    A booking counts on a date if it was made before that day, isn't deleted and wasn't cancelled by
    then; a cancellation without a time counts as cancelled all along.  A stay is cut to the nights
    the snapshot looks ahead before it is expanded.  Bookings made on a date or later can't change
    its snapshot.
    """
    first, last = min(dates), max(dates)
    cancelled = F.col("state_code") == F.lit(L.STATE_CANCELLED)
    # Cancellations without a time are out already.
    gone_from = F.when(cancelled, F.col("canceled_at"))
    kept = res.where(
        (F.col("created_at") < R.at_midnight(last))
        & R.not_deleted()
        & (R.not_cancelled() | (F.col("canceled_at") >= R.at_midnight(first)))
        & R.may_stay_in(first, last + timedelta(days=horizon + 1))
    ).select("reservation_id", "property_id", "created_at", "arrival_at", "departure_at", gone_from.alias("_gone"))
    known = F.filter(
        F.array(*[F.lit(d) for d in sorted(set(dates))]),
        lambda s: (s > F.to_date("created_at"))
        & (F.col("_gone").isNull() | (s <= F.to_date("_gone")))
        & (s < F.to_date("departure_at"))
        & (s >= F.date_sub(F.to_date("arrival_at"), horizon)),
    )
    held = R.distinct_reservations(kept, unique).withColumn("snapshot_date", F.explode(known))
    nights = held.select(
        "property_id",
        "snapshot_date",
        F.greatest(F.to_date("arrival_at"), F.col("snapshot_date")).alias("_first"),
        F.least(F.date_sub(F.to_date("departure_at"), 1), F.date_add("snapshot_date", horizon)).alias("_last"),
    ).where("_first <= _last")
    nights = nights.select("property_id", "snapshot_date", F.explode(F.sequence("_first", "_last")).alias("stay_date"))
    return nights.groupBy("property_id", "snapshot_date", "stay_date").agg(F.count(F.lit(1)).alias("rooms_booked"))


def otb_snapshot_build(
    spark: SparkSession,
    source: str | Tables,
    scope: Scope | None = None,
    dates: Sequence[date] = (),
    out: str | None = None,
) -> DataFrame:
    """On-the-books snapshots rebuilt from reservations and kept as a table.

    ``dates`` are the snapshot days, by default the first of each month from the start of the scope
    to ``as_of``.  The table under ``out`` is partitioned by snapshot: a run replaces the snapshots
    it builds and leaves others alone, so a rerun doubles nothing.  All properties count.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    dates = sorted(set(dates)) or month_starts(scope.start, scope.as_of)
    out = out or output_folder(spark, "otb-snapshots", source_key(source))
    found = positions_at(t.reservations, dates, scope.otb_days, t.reservations_unique)
    table = found.select(
        "property_id",
        "snapshot_date",
        "stay_date",
        F.datediff("stay_date", "snapshot_date").alias("days_ahead"),
        "rooms_booked",
    )
    # Ranges give every task a few snapshots at most, however many rows one of them has.
    placed = table.repartitionByRange("snapshot_date", "property_id")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(out)
    written = spark.read.schema(table.schema).parquet(out).where(F.col("snapshot_date").isin(dates))
    return written.select(*table.columns)


@presented("region", "stay_date")
def occupancy_forecast(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Expected occupancy per region for the coming nights.

    Each hotel's rooms on the books today grow by what it still gained last year from the same
    number of days ahead, within its capacity.  A hotel counts on a night if it was open on the
    matching night of last year.  The three sources are lined up by their distance from the
    snapshot and last year's snapshot and meet in one aggregation; a missing position counts as 0.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    latest = latest_snapshot(t)
    now = F.lit(latest).cast("date")
    before = F.add_months(now, -12)
    is_last = F.col("snapshot_date") == before
    comparable = latest is not None and not t.otb_snapshots.where(is_last).isEmpty()

    position = t.otb_snapshots.where(((F.col("snapshot_date") == now) | is_last) & currency_test(scope)).select(
        "property_id",
        F.datediff("stay_date", "snapshot_date").alias("ahead"),
        F.when(~is_last, F.col("rooms_occupied")).alias("otb"),
        F.when(is_last, F.col("rooms_occupied")).alias("otb_last"),
    )
    night = F.col("stay_date")
    final = room_rows(t.room_days, scope, None, None).where(
        (night >= before) & (night <= F.date_add(before, scope.otb_days)) & (F.col("rooms_occupied") > 0)
    ).select(
        "property_id",
        F.datediff("stay_date", before).alias("ahead"),
        F.col("rooms_occupied").alias("final"),
        F.col("rooms_available").alias("capacity"),
    )
    figures = ("otb", "otb_last", "final", "capacity")
    lined_up = (
        position.where(F.col("ahead").between(0, scope.otb_days))
        .unionByName(final, allowMissingColumns=True)
        .groupBy("property_id", "ahead")
        .agg(*[F.max(c).alias(c) for c in figures])
        .where(F.col("final").isNotNull() & F.lit(comparable))
    )
    otb = F.coalesce("otb", F.lit(0))
    gained = F.col("final") - F.coalesce("otb_last", F.lit(0))
    expected = F.least(F.greatest(otb + gained, F.lit(0)), F.col("capacity"))
    regions = cohort(t.geography, scope, scope.benchmark_anchor).select("property_id", "region")
    per_region = lined_up.join(regions, "property_id").groupBy("region", "ahead").agg(
        F.count(F.lit(1)).alias("property_count"),
        F.sum(otb).cast("bigint").alias("otb_rooms"),
        F.sum(expected).cast("bigint").alias("expected_rooms"),
        F.sum("capacity").cast("bigint").alias("capacity"),
    )
    return M.suppress(per_region, scope.min_properties).select(
        "region",
        F.date_add(now, F.col("ahead")).alias("stay_date"),
        "property_count",
        "otb_rooms",
        "expected_rooms",
        "capacity",
        (F.lit(100.0) * C.safe_divide(F.col("expected_rooms"), F.col("capacity"))).alias("expected_occupancy"),
    )


# Reservations of one task where hotels are looked at night by night.
TASK_RESERVATIONS = 250_000


def positions_and_finals(
    res: DataFrame, origins: Sequence[date], horizon: int, parts: int, unique: bool = False
) -> DataFrame:
    """Rooms per property, origin and night ahead: ``otb`` as held at the origin, ``actual`` as held in
    the end, ``last_otb`` and ``last_final`` the same a year earlier.

    Origins are first days of months.  Each night of a property is one row that counts the rooms held
    when its month began, the month before that, and so on.  Only then is it repeated per origin, with
    all nights of a property in one of ``parts`` partitions, so a task holds few properties at a time.
    """
    first, end = year_before(min(origins)), max(origins) + timedelta(days=horizon + 1)
    stays = res.where(R.not_deleted() & R.may_stay_in(first, end)).select(
        "reservation_id", "property_id", "created_at", "arrival_at", "departure_at", "canceled_at",
        R.not_cancelled().alias("_kept"))
    if not unique:
        stays = R.distinct_reservations(stays.repartition(parts, "reservation_id"))
    nights = R.nights(stays, first, end, keep=("created_at", "canceled_at", "_kept"))

    back = range(horizon // 28 + 1)
    starts = [F.add_months(F.trunc("stay_date", "MM"), -i) for i in back]
    known = [
        (F.to_date("created_at") < s) & (F.col("_kept") | (F.to_date("canceled_at") >= s)) for s in starts
    ]
    per_night = nights.groupBy("property_id", "stay_date").agg(
        F.count(F.when(F.col("_kept"), 1)).alias("final"),
        *[F.count(F.when(k, 1)).alias(f"held{i}") for i, k in enumerate(known)],
    ).repartition(parts, "property_id")

    def role(start: Column, held: str, now: bool) -> Column:
        return F.struct(
            (start if now else F.add_months(start, 12)).alias("origin_date"),
            F.datediff("stay_date", start).alias("ahead"),
            F.when(F.lit(now), F.col(held)).alias("otb"),
            F.when(F.lit(now), F.col("final")).alias("actual"),
            F.when(F.lit(not now), F.col(held)).alias("last_otb"),
            F.when(F.lit(not now), F.col("final")).alias("last_final"),
        )

    roles = F.array(*[role(s, f"held{i}", now) for i, s in enumerate(starts) for now in (True, False)])
    near = F.filter(roles, lambda r: (r["ahead"] <= horizon) & r["origin_date"].isin(list(origins)))
    return per_night.select("property_id", F.inline(near)).groupBy("property_id", "origin_date", "ahead").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("otb", "actual", "last_otb", "last_final")])


def year_before(first_of_month: date) -> date:
    return first_of_month.replace(year=first_of_month.year - 1)


@presented("region", "origin_date", "horizon")
def forecast_backtest(
    spark: SparkSession, source: str | Tables, scope: Scope | None = None, first_origin: date = date(2025, 1, 1)
) -> DataFrame:
    """How well the forecast would have done at every month's start since ``first_origin``.

    The rooms on the books then, plus what the same nights of last year still gained, are compared
    with the rooms sold in the end; so is the naive forecast of last year's rooms.  Errors are summed
    per region and night, and reported by how far ahead the nights were.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    origins = [d for d in month_starts(first_origin, scope.as_of) if d < scope.as_of]
    parts = max(spark.sparkContext.defaultParallelism, t.reservations.count() // TASK_RESERVATIONS)
    past = F.date_add("origin_date", F.col("ahead")) < F.lit(scope.as_of)
    nights = positions_and_finals(t.reservations, origins, scope.otb_days, parts, t.reservations_unique).where(past)

    regions = cohort(t.geography, scope, scope.benchmark_anchor).select("property_id", "region")
    expected = F.greatest(F.col("otb") + F.col("last_final") - F.col("last_otb"), F.lit(0))
    per_night = nights.join(regions, "property_id").groupBy("region", "origin_date", "ahead").agg(
        F.sum("actual").alias("actual"), F.sum(expected).alias("forecast"), F.sum("last_final").alias("naive"))
    # A night on which a region has no rooms at all is still a night.
    large = M.suppress(regions.groupBy("region").agg(F.count(F.lit(1)).alias("property_count")), scope.min_properties)
    calendar = large.select("region", F.explode(F.array(*[F.lit(d) for d in origins])).alias("origin_date")).withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(scope.otb_days)))).where(past)
    complete = calendar.join(per_night, ["region", "origin_date", "ahead"], "left").fillna(0)

    def error(guess: str) -> Column:
        off = F.sum(F.abs(F.col(guess) - F.col("actual")))
        return F.lit(100.0) * C.safe_divide(off, F.sum("actual"))

    return complete.groupBy("region", "origin_date", C.bucket_of(F.col("ahead"), L.LEAD_TIME_BUCKETS).alias("horizon")).agg(
        F.count(F.lit(1)).alias("nights"),
        F.sum("actual").alias("actual_rooms"),
        F.sum("forecast").alias("forecast_rooms"),
        F.sum("naive").alias("naive_rooms"),
        error("forecast").alias("forecast_error"),
        error("naive").alias("naive_error"),
    )
