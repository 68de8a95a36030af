"""Room benchmarks taken apart: for every filter choice, by cause of change, and by fault of the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.functions import lookups as L
from innsight.operators import metrics as M
from innsight.operators.cohort import active_test, yearly_cohort
from innsight.plans.common import presented, ytd_rows
from innsight.plans.peers import TOTAL_REGION, monthly_sums
from innsight.scope import Scope, resolve
from innsight.session import output_folder
from innsight.sources import sinks
from innsight.sources.tables import Tables, open_tables, source_key

METRICS = ("adr", "revpar", "occupancy")


def one_or_all(column: str, offered: Column) -> Column:
    """The value of a row for itself, if it can be chosen, and NULL for 'all'."""
    everything = F.lit(None).cast("string")
    return F.when(offered, F.array(F.col(column), everything)).otherwise(F.array(everything))


def filter_cube(
    spark: SparkSession, source: str | Tables, scope: Scope | None = None, out: str | None = None
) -> DataFrame:
    """Room benchmarks of every filter choice, per month and for the whole window, as JSON Lines.

    A choice is a place (everywhere, a region or a country), a segment or all, and a hotel class or
    all.  The facts are read once and summed per property; each property then joins the choices that
    include it, after like properties were added up.  Choices below ``min_properties`` are left out.
    A run replaces the whole cube under ``out``.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    attributes = ["region", "country", "segment", "hotel_class"]
    monthly = monthly_sums(t, scope, scope.start, scope.end, *attributes)
    # The window is a period of its own, in which a property counts once.
    window = monthly.groupBy("property_id", *attributes).agg(*M.merge_sums()).withColumn("month", F.lit(None).cast("date"))
    like = M.roll_up(monthly.unionByName(window), ["month", *attributes])

    def place(kind: str, column: str | None) -> Column:
        value = F.col(column) if column else F.lit(None)
        return F.struct(F.lit(kind).alias("place_type"), value.cast("string").alias("place"))

    places = F.array_compact(F.array(
        place("all", None),
        F.when(F.col("region").isin(list(L.REGION_ORDER)), place("region", "region")),
        F.when(F.col("country") != "", place("country", "country")),
    ))
    choices = (
        like.withColumn("_place", F.explode(places))
        .withColumn("segment", F.explode(one_or_all("segment", F.col("segment") != "")))
        .withColumn("hotel_class", F.explode(one_or_all("hotel_class", F.col("hotel_class").isNotNull())))
    )
    keys = ["place_type", "place", "segment", "hotel_class", "month"]
    merged = choices.select("_place.*", "segment", "hotel_class", "month", "property_count", *M.SUMS).groupBy(*keys).agg(
        F.sum("property_count").alias("property_count"), *M.merge_sums())
    cube = M.suppress(M.with_room_metrics(merged), scope.min_properties).select(*keys, "property_count", *METRICS)
    out = out or output_folder(spark, "filter-cube", source_key(source), scope)
    sinks.write_json(cube, out)
    return sinks.read_json(spark, out, cube)


def mean(now: str, before: str) -> Column:
    return (F.col(now) + F.col(before)) / 2


def change(now: str, before: str) -> Column:
    return F.col(now) - F.col(before)


@presented("year", "region")
def revpar_bridge(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """How much of each region's yearly change in RevPAR came from price, occupancy and mix.

    RevPAR is the sum over country and class of capacity share * occupancy * price.  Each effect
    changes one of the three and holds the others at the mean of both years, so the effects add up to
    the whole change.  A cell missing in one year has no share there and keeps its other figures.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    open_nights = ytd_rows(t.room_days, scope, scope.years).where("rooms_occupied > 0 AND rooms_available > 0")
    sums = open_nights.groupBy("property_id", F.year("stay_date").alias("year")).agg(
        F.sum(F.coalesce("revenue_base", F.lit(0))).cast("double").alias("rev"),
        F.sum("rooms_occupied").alias("occ"),
        F.sum("rooms_available").alias("avail"),
    )
    hotels = yearly_cohort(t.geography, scope).select("year", "property_id", "region", "country", "hotel_class")
    figures = ("n", "rev", "occ", "avail")
    cell = ["country", "hotel_class"]
    cells = sums.join(hotels, ["property_id", "year"]).groupBy("region", "year", *cell).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in figures[1:]])
    cells = cells.withColumn("region", F.explode(F.array("region", F.lit(TOTAL_REGION))))
    # Every cell stands once in its own year and once as the year before of the next one.
    sides = [F.struct((F.col("year") + back).alias("year"), F.lit(back).alias("back")) for back in (0, 1)]
    both = cells.select("region", *cell, *figures, F.explode(F.array(*sides)).alias("_s")).groupBy("region", "_s.year", *cell).agg(
        *[F.sum(F.when(F.col("_s.back") == back, F.col(c))).alias(f"{c}{back}") for c in figures for back in (0, 1)])
    group = Window.partitionBy("region", "year")
    totals = {f"{c}{b}_all": F.sum(f"{c}{b}").over(group) for c in figures for b in (0, 1)}
    both = both.withColumns(totals).where((F.col("n0_all") >= scope.min_properties) & (F.col("n1_all") >= scope.min_properties))
    shares = {f"w{b}": F.coalesce(F.col(f"avail{b}") / F.col(f"avail{b}_all"), F.lit(0.0)) for b in (0, 1)}
    own = {}
    for b, other in ((0, 1), (1, 0)):
        own[f"o{b}"] = F.coalesce(F.col(f"occ{b}") / F.col(f"avail{b}"), F.col(f"occ{other}") / F.col(f"avail{other}"))
        own[f"a{b}"] = F.coalesce(F.col(f"rev{b}") / F.col(f"occ{b}"), F.col(f"rev{other}") / F.col(f"occ{other}"))
    parts = both.withColumns({**shares, **own}).withColumns({f"oa{b}": F.col(f"o{b}") * F.col(f"a{b}") for b in (0, 1)})
    return parts.groupBy("region", F.col("year").cast("int").alias("year")).agg(
        (F.max("rev1_all") / F.max("avail1_all")).alias("prior_revpar"),
        (F.max("rev0_all") / F.max("avail0_all")).alias("revpar"),
        F.sum(mean("w0", "w1") * mean("o0", "o1") * change("a0", "a1")).alias("price_effect"),
        F.sum(mean("w0", "w1") * change("o0", "o1") * mean("a0", "a1")).alias("occupancy_effect"),
        F.sum(change("w0", "w1") * mean("oa0", "oa1")).alias("mix_effect"),
    )


MISSING = "missing"
MOST_REVENUE = 200_000


def night_issue() -> Column:
    """The first fault of a room row; NULL for a plausible one."""
    occupied, revenue = F.col("rooms_occupied"), F.col("revenue_base")
    return (
        F.when(occupied.isNull(), "unknown")
        .when(occupied > F.col("rooms_available"), "over capacity")
        .when((occupied > 0) & (revenue.isNull() | (revenue <= 0)), "no revenue")
        .when(revenue > MOST_REVENUE, "outlier")
    )


def room_feed_audit(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Stretches of nights on which a property's room feed is missing or implausible.

    A property is expected to report from its creation and go-live on.  No calendar is built: a mark
    after the last night joins the rows of every property, and missing nights are the gaps between
    neighbours.  One shuffle brings a property's nights together.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    since = F.greatest(F.lit(scope.start), F.to_date("created_at"), F.col("go_live_date"))
    marks = t.properties.where(active_test() & (since < F.lit(scope.end))).select(
        "property_id", F.lit(scope.end).alias("night"), since.alias("since"))
    nights = t.room_days.where((F.col("stay_date") >= F.lit(scope.start)) & (F.col("stay_date") < F.lit(scope.end))).select(
        "property_id", F.col("stay_date").alias("night"), night_issue().alias("issue"))
    rows = nights.unionByName(marks, allowMissingColumns=True)
    rows = rows.withColumn("since", F.max("since").over(Window.partitionBy("property_id"))).where("night >= since")

    by_night = Window.partitionBy("property_id").orderBy("night")
    before = F.lag("night").over(by_night)
    first_missing = F.coalesce(F.date_add(before, 1), F.col("since"))
    continues = F.lag("issue").over(by_night).eqNullSafe(F.col("issue")) & (F.date_add(before, 1) == F.col("night"))
    marked = rows.withColumns({"_gap": first_missing, "_new": F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1)})
    runs = marked.withColumn("_run", F.sum("_new").over(by_night)).where("issue IS NOT NULL").groupBy(
        "property_id", "issue", "_run").agg(F.min("night").alias("first_night"), F.max("night").alias("last_night")).drop("_run")
    gaps = marked.where("_gap < night").select(
        "property_id", F.lit(MISSING).alias("issue"), F.col("_gap").alias("first_night"), F.date_sub("night", 1).alias("last_night"))
    return runs.unionByName(gaps).withColumn("nights", (F.datediff("last_night", "first_night") + 1).cast("bigint"))
