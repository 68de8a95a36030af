"""The benchmark cohort: which properties an analysis may count.

A property is in the cohort at an anchor day when it is not deleted, its subscription is exactly
'Enabled', it was created before the anchor and it went live at least ``go_live_days`` before it
(or has no go-live date).  NULL flags fail the test.  Scope filters narrow the cohort further.
The property table is a dimension (one row per property), so cohorts are small next to the facts
and Spark broadcasts them when its size estimate allows; otherwise it falls back to a shuffle join.
"""

from __future__ import annotations

import weakref
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.functions import lookups as L
from innsight.scope import Scope


def property_geography(props: DataFrame) -> DataFrame:
    """Every property with its region, US subdivision code and state name."""
    code = C.state_code_of(F.col("address_json"))
    return props.select(
        "property_id",
        "country",
        C.region_of(F.col("country")).alias("region"),
        code.alias("state_code"),
        C.state_name_of(code).alias("state_name"),
    )


def tenure_test(anchor: Column, go_live_days: int) -> Column:
    return (
        (F.col("is_deleted") == F.lit(False))
        & (F.col("subscription_state") == F.lit("Enabled"))
        & (F.to_date("created_at") < anchor)
        & (F.col("go_live_date").isNull() | (F.col("go_live_date") <= F.date_sub(anchor, go_live_days)))
    )


@lru_cache(maxsize=None)
def active_test() -> Column:
    """Not deleted and subscribed; no tenure test."""
    return (F.col("is_deleted") == F.lit(False)) & (F.col("subscription_state") == F.lit("Enabled"))


@lru_cache(maxsize=256)
def tenure_at(anchor: date, go_live_days: int) -> Column:
    """:func:`tenure_test` at a fixed day, built once per day and buffer."""
    return tenure_test(F.lit(anchor), go_live_days)


@lru_cache(maxsize=256)
def scope_test(
    scope: Scope,
    *,
    segments: bool = True,
    countries: bool = True,
    regions: bool = True,
    states: bool = True,
    cities: bool = True,
) -> Column:
    """Scope filters as one predicate over a geography-enriched property row."""
    cond = F.lit(True)
    if segments and scope.segments:
        cond = cond & F.col("segment").isin(list(scope.segments))
    if scope.us:
        cond = cond & (F.col("country") == F.lit(L.US_COUNTRY))
        if states and scope.states:
            cond = cond & F.col("state_code").isin(list(scope.state_codes()))
        if cities and scope.cities:
            cond = cond & F.col("city").isin(list(scope.cities))
    else:
        if countries and scope.countries:
            cond = cond & F.col("country").isin(list(scope.countries))
        if regions and scope.regions:
            cond = cond & F.col("region").isin(list(scope.regions))
    return cond


def with_geography(props: DataFrame) -> DataFrame:
    """Add region, state_code and state_name (no-op when they are already there)."""
    if "region" in props.columns:
        return props
    code = C.state_code_of(F.col("address_json"))
    return props.withColumns(
        {
            "region": C.region_of(F.col("country")),
            "state_code": code,
            "state_name": C.state_name_of(code),
        }
    )


COHORT_COLUMNS = (
    "property_id", "country", "region", "segment", "hotel_class", "city", "state_code", "state_name",
    "floor_area",
)


# Cohort frames per property frame, reused by every analysis built in the same session (the
# frames are immutable plans; building one is a series of JVM calls).
_COHORTS: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def _memo(props: DataFrame, key: tuple, build) -> DataFrame:
    cache = _COHORTS.setdefault(props, {})
    if key not in cache:
        cache[key] = build()
    return cache[key]


def cohort(props: DataFrame, scope: Scope, anchor: date | None = None, **filters: bool) -> DataFrame:
    """Cohort properties at ``anchor`` (default: the scope's cohort anchor) with their attributes.

    Keyword switches (``segments``, ``countries``, ``regions``, ``states``, ``cities``) turn single
    scope filters off, e.g. for benchmark totals that ignore geography.
    """
    day = anchor or scope.anchor

    def build() -> DataFrame:
        test = tenure_at(day, scope.go_live_days) & scope_test(scope, **filters)
        return with_geography(props).where(test).select(*COHORT_COLUMNS)

    return _memo(props, ("cohort", scope, day, tuple(sorted(filters.items()))), build)


def yearly_cohort(props: DataFrame, scope: Scope, years: tuple[int, ...] | None = None, **filters: bool) -> DataFrame:
    """One row per year Y and property in the cohort anchored on 1 January of Y."""
    ys = tuple(years or scope.years)

    def build() -> DataFrame:
        expanded = with_geography(props).withColumn("year", F.explode(F.array(*[F.lit(y) for y in ys])))
        anchor = F.make_date(F.col("year"), F.lit(1), F.lit(1))
        test = tenure_test(anchor, scope.go_live_days) & scope_test(scope, **filters)
        return expanded.where(test).select("year", *COHORT_COLUMNS)

    return _memo(props, ("yearly", scope, ys, tuple(sorted(filters.items()))), build)
