"""Money and nights across sources: payments at the rate of their day, and marts against their origin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.functions import lookups as L
from innsight.operators import fx
from innsight.operators import reservations as R
from innsight.operators.cohort import cohort
from innsight.plans.common import members, presented
from innsight.scope import Scope, resolve
from innsight.sources.tables import Tables, open_tables

CHARGED, REFUNDED = "Charged", "Refunded"
ROOM_CATEGORY = "Accommodation"


@presented("month", "category")
def payment_value_monthly(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Charged and refunded payments in EUR per month and payment category.

    Amounts are summed per property, day and currency first and converted at the largest rate valid
    on that day.  Without a rate, or at rate 0, payments count as ``unconverted`` and add no value.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    rows = t.transactions.where(
        F.col("state").isin(CHARGED, REFUNDED)
        & F.col("payment_type").isNotNull()
        & R.in_window("created_at", scope.start, scope.end)
    )
    per_day = rows.groupBy(
        "property_id",
        "currency_code",
        F.to_date("created_at").alias("day"),
        C.payment_category(F.col("payment_type")).alias("category"),
        (F.col("state") == CHARGED).alias("charged"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    rates = fx.daily_rates(t.fx_rates, scope.start, scope.end)
    priced = per_day.join(members(cohort(t.geography, scope)), "property_id", "left_semi").join(
        rates, ["currency_code", "day"], "left"
    )
    rate = F.when(F.col("currency_code") == L.BASE_CURRENCY, F.lit(1.0)).otherwise(F.col("rate"))
    priced = priced.withColumn("value", C.safe_divide(F.col("amount"), rate))

    def total(what: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, what)), F.lit(0))

    charged = F.col("charged")
    return priced.groupBy(C.month_start(F.col("day")).alias("month"), "category").agg(
        total(F.col("n"), charged).cast("bigint").alias("charges"),
        total(F.col("n"), ~charged).cast("bigint").alias("refunds"),
        total(F.col("value"), charged).cast("double").alias("charged_eur"),
        total(F.col("value"), ~charged).cast("double").alias("refunded_eur"),
        total(F.col("n"), F.col("value").isNull()).cast("bigint").alias("unconverted"),
    )


def nights_per_month(res: DataFrame, scope: Scope) -> DataFrame:
    """Nights stayed per property and month inside the window.  A stay gives one row per month it
    touches, not one per night."""
    first = F.greatest(F.to_date("arrival_at"), F.lit(scope.start))
    stop = F.least(F.to_date("departure_at"), F.lit(scope.end))
    stays = res.select("property_id", first.alias("_first"), stop.alias("_stop")).where("_first < _stop")
    months = F.sequence(C.month_start(F.col("_first")), F.date_sub("_stop", 1), F.expr("INTERVAL 1 MONTH"))
    touched = stays.withColumn("month", F.explode(months))
    inside = F.datediff(F.least("_stop", F.add_months("month", 1)), F.greatest("_first", "month"))
    return touched.groupBy("property_id", "month").agg(F.sum(inside).alias("booked_nights"))


def gap(left: str, right: str) -> Column:
    """``left - right`` with a missing side as 0; NULL when both are missing."""
    known = F.col(left).isNotNull() | F.col(right).isNotNull()
    return F.when(known, F.coalesce(left, F.lit(0)) - F.coalesce(right, F.lit(0)))


def mart_reconciliation(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Daily marts against what they are made from, per property and month.

    Occupied rooms stand beside the nights of bookings that were neither cancelled nor deleted, and
    room revenue beside the operating revenue the ledger has for accommodation.  Every source is
    summed on its own and the sums are stacked, so a month that only one source knows is kept and
    each column adds up to its source's total.  All properties count.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    month = C.month_start(F.col("stay_date")).alias("month")
    mart = t.room_days.where(R.in_date_window("stay_date", scope.start, scope.end)).groupBy("property_id", month).agg(
        F.sum("rooms_occupied").alias("mart_nights"), F.sum("revenue_base").alias("mart_revenue")
    )
    held = t.reservations.where(R.not_cancelled() & R.not_deleted() & R.may_stay_in(scope.start, scope.end))
    held = held.select("reservation_id", "property_id", "arrival_at", "departure_at")
    booked = nights_per_month(R.distinct_reservations(held, t.reservations_unique), scope)
    ledger = t.revenue_days.where(
        R.in_date_window("revenue_date", scope.start, scope.end)
        & (F.col("category") == ROOM_CATEGORY)
        & ~F.col("revenue_type").isin(*L.NON_OPERATING_REVENUE_TYPES)
    ).groupBy("property_id", C.month_start(F.col("revenue_date")).alias("month")).agg(
        F.sum("net_base").alias("ledger_revenue")
    )
    stacked = mart.unionByName(booked, allowMissingColumns=True).unionByName(ledger, allowMissingColumns=True)
    figures = ("mart_nights", "booked_nights", "mart_revenue", "ledger_revenue")
    # Every source has one row per property and month, so max only picks it.
    sums = stacked.groupBy("property_id", "month").agg(*[F.max(c).alias(c) for c in figures])
    money = "decimal(28,2)"
    return sums.select(
        "property_id",
        "month",
        "mart_nights",
        "booked_nights",
        gap("mart_nights", "booked_nights").alias("night_gap"),
        F.col("mart_revenue").cast(money).alias("mart_revenue"),
        F.col("ledger_revenue").cast(money).alias("ledger_revenue"),
        gap("mart_revenue", "ledger_revenue").cast(money).alias("revenue_gap"),
    )
