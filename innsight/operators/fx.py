"""Current exchange rates, in local units per EUR.

The rate table is versioned: the current row of a currency has ``valid_to = 9999-12-31``.  Among
several open rows the largest non-NULL rate wins; EUR, a currency without an open row and one whose
open rows are all NULL get 1.0, and the last two are flagged with ``is_default``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions import lookups as L


def open_rates(fx: DataFrame) -> DataFrame:
    return (
        fx.where(F.col("valid_to") == F.lit(date.fromisoformat(L.OPEN_VALID_TO)))
        .groupBy("currency_code")
        .agg(F.max("rate").alias("_open_rate"))
    )


def rates_for(currencies: DataFrame, fx: DataFrame) -> DataFrame:
    """Current rate for each distinct ``currency_code`` of ``currencies``."""
    codes = currencies.select("currency_code").distinct()
    joined = codes.join(open_rates(fx), "currency_code", "left")
    is_base = F.col("currency_code") == F.lit(L.BASE_CURRENCY)
    return joined.select(
        "currency_code",
        F.when(is_base, F.lit(1.0))
        .otherwise(F.coalesce(F.col("_open_rate").cast("double"), F.lit(1.0)))
        .alias("rate"),
        (~is_base & F.col("_open_rate").isNull()).alias("is_default"),
    )


def selected_rate(room_rows: DataFrame, fx: DataFrame) -> Column:
    """Scalar rate of the currency the given room rows are kept in (1.0 without rows).

    Used in local mode, where the caller has selected one country: EUR figures such as benchmark
    totals are multiplied by it.  Should the rows carry several currencies, the largest code wins
    so the choice stays deterministic.
    """
    rates = rates_for(room_rows.select("currency_code"), fx)
    best = rates.orderBy(F.col("currency_code").desc()).limit(1).select("rate")
    return F.coalesce(best.scalar(), F.lit(1.0))


def selected_currency(room_rows: DataFrame) -> Column:
    """The currency the given room rows are kept in as a scalar; the largest code if several."""
    return room_rows.agg(F.max("currency_code")).scalar()


def daily_rates(fx: DataFrame, start: date, end: date) -> DataFrame:
    """``(currency_code, day, rate)`` for every day in ``[start, end)`` with a valid non-NULL rate.

    Of several rates valid on a day the largest counts.  One row per currency and day lets facts be
    converted by an equality join that never doubles them.  EUR is left out; its rate is 1.
    """
    first = F.greatest(F.col("valid_from"), F.lit(start))
    last = F.least(F.col("valid_to"), F.lit(end - timedelta(days=1)))
    clipped = fx.where(F.col("rate").isNotNull() & (F.col("currency_code") != F.lit(L.BASE_CURRENCY)))
    clipped = clipped.withColumns({"_first": first, "_last": last}).where("_first <= _last")
    days = clipped.select("currency_code", "rate", F.explode(F.sequence("_first", "_last")).alias("day"))
    return days.groupBy("currency_code", "day").agg(F.max("rate").cast("double").alias("rate"))
