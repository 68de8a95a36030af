"""Reservation sets and their expansions.

The reservation table may hold redelivered copies of a row; copies agree in every column, so
filters can run before de-duplication and counts use distinct reservation ids.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.functions import lookups as L
from innsight.scope import Scope


@lru_cache(maxsize=1024)
def at_midnight(d: date) -> Column:
    """A date as a zone-free timestamp literal, for comparisons the Parquet scan can push down."""
    return F.lit(d).cast("timestamp_ntz")


@lru_cache(maxsize=1024)
def in_window(col: str, start: date | None, end: date | None) -> Column:
    """``start <= col < end`` for a date or zone-free timestamp column (open ends allowed)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= at_midnight(start))
    if end is not None:
        cond = cond & (F.col(col) < at_midnight(end))
    return cond


@lru_cache(maxsize=1024)
def in_date_window(col: str, start: date | None, end: date | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(end))
    return cond


@lru_cache(maxsize=1024)
def not_deleted() -> Column:
    return F.col("is_deleted") == F.lit(False)


@lru_cache(maxsize=1024)
def not_cancelled() -> Column:
    return F.col("state_code") != F.lit(L.STATE_CANCELLED)


def live(res: DataFrame, scope: Scope) -> DataFrame:
    """Reservations arriving in the window that are neither cancelled nor deleted (no-shows stay)."""
    return res.where(in_window("arrival_at", scope.start, scope.end) & not_cancelled() & not_deleted())


def distinct_reservations(res: DataFrame, unique: bool = False) -> DataFrame:
    """One row per reservation id (copies agree, so any one of them represents the reservation).
    ``unique`` says the input already has one row per id, and skips the shuffle."""
    return res if unique else res.dropDuplicates(["reservation_id"])


def reservation_count(unique: bool = False) -> Column:
    """Number of distinct reservations in a group; a plain row count when ids are unique."""
    return F.count(F.lit(1)) if unique else F.count_distinct("reservation_id")


@lru_cache(maxsize=None)
def _channel_columns() -> tuple[tuple[str, Column], ...]:
    return tuple((s, C.channel_of(F.col("origin"), F.col("sub_origin"), s)) for s in L.CHANNEL_SCHEMES)


def attach_channels(res: DataFrame, attrs: DataFrame, how: str = "left") -> DataFrame:
    """Add origin, sub_origin and the three channel columns.  The attribute table is a fixed
    lookup of a dozen rows, so it is broadcast."""
    a = F.broadcast(attrs.select("attributes_key", "origin", "sub_origin"))
    return res.join(a, "attributes_key", how).withColumns(dict(_channel_columns()))


def reservation_channels(res: DataFrame, attrs: DataFrame, unique: bool = False) -> DataFrame:
    """Each distinct reservation with its origin and channel under every scheme."""
    base = distinct_reservations(res.select("reservation_id", "attributes_key"), unique)
    return attach_channels(base, attrs).select(
        "reservation_id", "origin", "sub_origin", *L.CHANNEL_SCHEMES
    )


def may_stay_in(start: date | None = None, end: date | None = None) -> Column:
    """Whether a stay can have a night inside ``[start, end)``; unlike the clipping of
    :func:`nights`, these plain comparisons reach the Parquet scan."""
    test = F.lit(True)
    if end is not None:
        test = test & (F.col("arrival_at") < F.lit(end).cast("timestamp_ntz"))
    if start is not None:
        test = test & (F.col("departure_at") >= F.lit(start + timedelta(days=1)).cast("timestamp_ntz"))
    return test


def nights(res: DataFrame, start: date | None = None, end: date | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per reservation and night stayed inside ``[start, end)``.

    A stay covers the dates from the arrival date up to, not including, the departure date.  Each
    stay is clipped to the window before it is expanded, so empty or reversed stays produce no
    rows (``sequence`` would otherwise count down).  ``keep`` lists extra columns to carry.
    """
    first = F.to_date("arrival_at")
    stop = F.to_date("departure_at")
    if start is not None:
        first = F.greatest(first, F.lit(start))
    if end is not None:
        stop = F.least(stop, F.lit(end))
    clipped = res.withColumns({"_first": first, "_stop": stop}).where(F.col("_first") < F.col("_stop"))
    return clipped.select(
        "reservation_id",
        "property_id",
        *keep,
        F.explode(F.sequence(F.col("_first"), F.date_sub(F.col("_stop"), 1))).alias("stay_date"),
    )
