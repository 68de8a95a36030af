"""Room-weighted metrics, small-group suppression, smoothing and shares.

Room metrics are ratios of sums, never means of ratios: over nights with rooms occupied, revenue R,
occupied rooms O and available rooms V are summed; ADR = R/O, RevPAR = R/V and occupancy =
100*O/V, each NULL when a sum in it is 0 or NULL.  Sums are kept as raw columns (``_rev``, ``_occ``,
``_avail``) until the end, so totals and periods can be combined before the division.

Property counts come from a two-level aggregation: first per (keys, property), then per keys.  The
first level is a plain sum that Spark combines map-side, so even a property holding a large share
of all rows reaches the shuffle as one partial row per task; the second level counts rows instead
of running a distinct aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.columns import ratio

SUMS = ("_rev", "_occ", "_avail")


# Column expressions are immutable, so the ones that depend only on names are built once per
# process and reused by every plan (each construction is a round trip to the JVM).


@lru_cache(maxsize=None)
def _room_sums(revenue: str, prefix: str) -> tuple[Column, ...]:
    is_open = F.col("rooms_occupied") > F.lit(0)
    return (
        F.sum(F.when(is_open, F.col(revenue))).alias(prefix + "_rev"),
        F.sum(F.when(is_open, F.col("rooms_occupied"))).alias(prefix + "_occ"),
        F.sum(F.when(is_open, F.col("rooms_available"))).alias(prefix + "_avail"),
    )


def room_sums(revenue: str, prefix: str = "") -> list[Column]:
    """The three sums over nights with rooms_occupied > 0, revenue read from column ``revenue``."""
    return list(_room_sums(revenue, prefix))


@lru_cache(maxsize=None)
def _merge_sums(prefix: str) -> tuple[Column, ...]:
    return tuple(F.sum(prefix + s).alias(s) for s in SUMS)


def merge_sums(prefix: str = "") -> list[Column]:
    return list(_merge_sums(prefix))


@lru_cache(maxsize=None)
def _metric_columns(rev: str, occ: str, avail: str) -> tuple[tuple[str, Column], ...]:
    return (
        ("adr", ratio(F.col(rev), F.col(occ))),
        ("revpar", ratio(F.col(rev), F.col(avail))),
        ("occupancy", F.lit(100.0) * ratio(F.col(occ), F.col(avail))),
    )


def metric_columns(rev: str = "_rev", occ: str = "_occ", avail: str = "_avail") -> dict[str, Column]:
    return dict(_metric_columns(rev, occ, avail))


def with_room_metrics(df: DataFrame) -> DataFrame:
    """Replace the raw sums by adr, revpar and occupancy."""
    return df.withColumns(metric_columns()).drop(*SUMS)


def per_property_sums(rows: DataFrame, keys: Sequence[str | Column], revenue: str) -> DataFrame:
    """First aggregation level: room sums per keys and property."""
    return rows.groupBy(*keys, "property_id").agg(*room_sums(revenue))


def roll_up(per_property: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Second level: property_count and merged sums per keys."""
    return per_property.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("property_count"), *merge_sums()
    )


def room_metrics_by(rows: DataFrame, keys: Sequence[str], revenue: str) -> DataFrame:
    """property_count and room metrics per keys (property_count counts every property with a row,
    closed nights included)."""
    return with_room_metrics(roll_up(per_property_sums(rows, keys, revenue), keys))


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct columns into a single row.

    The frames are stacked (each column is NULL in the other frames) and reduced by ``max``, so
    every input is computed once and no join is planned.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def suppress(df: DataFrame, k: int, count_col: str = "property_count") -> DataFrame:
    """Drop groups with fewer than ``k`` properties."""
    return df.where(F.col(count_col) >= F.lit(k))


def smooth(df: DataFrame, partition: Sequence[str], order: str, cols: Sequence[str], rows: int = 7) -> DataFrame:
    """Replace each column by the mean of its non-NULL values over the row and the ``rows - 1``
    rows before it within the partition.  Runs on aggregated results (one row per day or per
    days-ahead), so partitions stay small."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(-(rows - 1), 0)
    return df.withColumns({c: F.avg(c).over(w) for c in cols})


def share(value: str, partition: Sequence[str] = ()) -> Column:
    """100 * value / total of value within the partition (NULL for a zero total)."""
    w = Window.partitionBy(*partition)
    return F.lit(100.0) * F.try_divide(F.col(value).cast("double"), F.sum(value).over(w).cast("double"))
