"""Room benchmarks between hotels: a hotel against its competitors, and figures fit for publication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.operators import metrics as M
from innsight.operators.cohort import cohort
from innsight.plans.common import revenue_column, room_rows
from innsight.scope import Scope, resolve
from innsight.session import output_folder
from innsight.sources import sinks
from innsight.sources.tables import Tables, open_tables, source_key

METRICS = ("adr", "revpar", "occupancy")
TOTAL_REGION = "Global"


def monthly_sums(t: Tables, scope: Scope, start: date, end: date, *attributes: str) -> DataFrame:
    """Room sums per cohort property and month, with attributes of the property."""
    rows = room_rows(t.room_days, scope, start, end)
    sums = M.per_property_sums(rows, [C.month_start(F.col("stay_date")).alias("month")], revenue_column(scope))
    return sums.join(cohort(t.geography, scope).select("property_id", *attributes), "property_id")


def others(group_sum: str, own: str) -> Column:
    """The sum of a group without one member's part."""
    return F.col(group_sum) - F.coalesce(F.col(own), F.lit(0))


def property_vs_peers(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Each hotel's monthly ADR, RevPAR and occupancy, and their index against its competitors.

    Competitors are the other cohort hotels of the same region and class with room rows that month.
    Their sums are those of the whole group less the hotel's own, so no hotel is paired with another
    and its own revenue can't move what it is measured against.  Without a class, or with fewer than
    ``min_properties`` competitors, there is no index.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    own = monthly_sums(t, scope, scope.start, scope.end, "region", "hotel_class")
    group = ["month", "region", "hotel_class"]
    whole = own.where(F.col("hotel_class").isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("_members"), *[F.sum(s).alias(f"_all{s}") for s in M.SUMS]
    )
    joined = own.join(whole, group, "left").withColumns({f"_peers{s}": others(f"_all{s}", s) for s in M.SUMS})
    peer_count = F.coalesce(F.col("_members") - 1, F.lit(0)).cast("bigint")
    mine = M.metric_columns()
    theirs = M.metric_columns(*[f"_peers{s}" for s in M.SUMS])
    enough = peer_count >= scope.min_properties
    return joined.select(
        "property_id",
        "month",
        peer_count.alias("peer_count"),
        *[mine[m].alias(m) for m in METRICS],
        *[F.when(enough, 100.0 * C.safe_divide(mine[m], theirs[m])).alias(f"{m}_index") for m in METRICS],
    )


def release_months(as_of: date, lag: int, months: int = 12) -> tuple[date, date]:
    """First day of the first released month, and of the month after the last one."""
    last = as_of.year * 12 + as_of.month - 1 - lag
    first = last - months
    return date(first // 12, first % 12 + 1, 1), date(last // 12, last % 12 + 1, 1)


def safe_regions(regions: DataFrame, k: int) -> DataFrame:
    """Keep the regions of each month that can be shown beside the month's total.

    Regions below ``k`` properties are hidden.  If those together hold fewer than ``k``, the total
    less the visible regions would still give them away, so the smallest visible region is hidden as
    well (the first by name of equal ones); with its ``k`` properties or more the rest is safe.
    """
    month = Window.partitionBy("month")
    small = F.col("property_count") < k
    hidden = F.coalesce(F.sum(F.when(small, F.col("property_count"))).over(month), F.lit(0))
    place = F.row_number().over(month.orderBy(small, "property_count", "region"))
    marked = regions.withColumns({"_hidden": hidden, "_place": place})
    exposed = F.col("_hidden").between(1, k - 1)
    return marked.where(~small & ~(exposed & (F.col("_place") == 1))).drop("_hidden", "_place")


def public_benchmark_release(
    spark: SparkSession, source: str | Tables, scope: Scope | None = None, lag: int = 1, out: str | None = None
) -> DataFrame:
    """Monthly room benchmarks per region for publication, written as JSON Lines.

    The release covers twelve months and leaves out the latest ``lag`` complete ones.  Its cohort is taken at
    the first day covered, without filters.  A month whose total is below ``min_properties`` is left
    out.  A run replaces the whole release under ``out``.
    """
    asked = resolve(scope)
    t = open_tables(spark, source)
    start, end = release_months(asked.as_of, lag)
    scope = Scope(start=start, end=end, as_of=asked.as_of, min_properties=asked.min_properties, go_live_days=asked.go_live_days)
    per_property = monthly_sums(t, scope, start, end, "region")
    # Totals are merged from the regions, so the room facts are read once.
    merge = [F.sum("property_count").alias("property_count"), *M.merge_sums()]
    regions = M.roll_up(per_property, ["month", "region"])
    labelled = regions.withColumn("region", F.explode(F.array("region", F.lit(TOTAL_REGION))))
    merged = M.with_room_metrics(labelled.groupBy("month", "region").agg(*merge))
    is_total = F.col("region") == TOTAL_REGION
    total = M.suppress(merged.where(is_total), scope.min_properties)
    release = safe_regions(merged.where(~is_total), scope.min_properties).join(total.select("month"), "month", "left_semi")
    release = release.unionByName(total).select("month", "region", "property_count", *METRICS)
    out = out or output_folder(spark, "public-benchmarks", source_key(source), scope)
    sinks.write_json(release.coalesce(1).sortWithinPartitions("month", "region"), out)
    return sinks.read_json(spark, out, release)
