"""One United States filter request: every figure of every tab in one long table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.operators import reservations as R
from innsight.operators.cohort import active_test, scope_test
from innsight.plans import behaviour, benchmarks, cancellations, checkin, market, revenue
from innsight.scope import Scope, resolve
from innsight.session import output_folder
from innsight.sources.tables import Tables, open_tables, source_key, table_path

FIGURES = "dataset string, item string, metric string, value double"
PARALLEL_JOBS = 4

# Facts a request reads; each is cut to the request once.
FACTS = (
    "reservations", "room_days", "otb_snapshots", "booking_summary", "revenue_days", "upsell_channels",
    "upsell_products", "checkin_days", "transactions",
)

# Datasets with the columns that identify a row.  The first ones need a large enough cohort.
GATED = {
    "us_market_kpis": (market.us_market_kpis, ()),
    "ytd_growth": (market.ytd_growth, ()),
    "otb_growth": (market.otb_growth, ()),
    "daily_trends": (market.daily_trends, ("date",)),
    "otb_trends": (market.otb_trends, ("days_ahead", "year_label")),
}
OPEN = {
    "state_annual": (benchmarks.state_annual, ("state_name", "year")),
    "state_monthly": (benchmarks.state_monthly, ("state_name", "month")),
    "us_class_annual": (benchmarks.us_class_annual, ("hotel_class", "is_total", "year")),
    "us_class_monthly": (benchmarks.us_class_monthly, ("hotel_class", "is_total", "month")),
    "lead_time_distribution": (behaviour.lead_time_distribution, ("bucket",)),
    "stay_length_distribution": (behaviour.stay_length_distribution, ("bucket",)),
    "group_size_distribution": (behaviour.group_size_distribution, ("bucket",)),
    "us_channel_mix": (behaviour.us_channel_mix, ("channel",)),
    "behaviour_annual": (behaviour.behaviour_annual, ("year",)),
    "channel_share_annual": (behaviour.channel_share_annual, ("year", "channel")),
    "payment_type_mix": (behaviour.payment_type_mix, ("category",)),
    "card_network_mix": (behaviour.card_network_mix, ("card_network",)),
    "checkin_weekday": (behaviour.checkin_weekday, ("day_of_week",)),
    "checkout_weekday": (behaviour.checkout_weekday, ("day_of_week",)),
    "cancellation_stats": (cancellations.cancellation_stats, ("year",)),
    "cancellation_by_channel": (cancellations.cancellation_by_channel, ("year", "channel")),
    "channel_adr": (cancellations.channel_adr, ("year", "channel")),
    "channel_behaviour": (cancellations.channel_behaviour, ("year", "channel")),
    "department_revenue_monthly": (revenue.department_revenue_monthly, ("month", "department")),
    "department_revenue_mix": (revenue.department_revenue_mix, ("department",)),
    "revenue_per_sqm": (revenue.revenue_per_sqm, ("department",)),
    "upsell_by_channel": (revenue.upsell_by_channel, ("channel",)),
    "us_upsell_by_category": (revenue.us_upsell_by_category, ("category",)),
    "upsell_value_by_channel": (revenue.upsell_value_by_channel, ("channel",)),
    "online_checkin_count": (checkin.online_checkin_count, ("checkin_method",)),
    "online_checkin_split": (checkin.online_checkin_split, ("status",)),
    "onsite_checkin_methods": (checkin.onsite_checkin_methods, ("checkin_method",)),
}


def figures(name: str, rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """A dataset as one row per row and numeric column outside its key."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]
    numbers = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    cells = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in numbers]
    return rows.select(
        F.lit(name).alias("dataset"), F.concat_ws("|", *parts).alias("item") if parts else F.lit("").alias("item"),
        F.inline(F.array(*cells)),
    )


def cut_to_request(t: Tables, scope: Scope, folder: str) -> Tables:
    """A handle on copies of the facts that hold only what the request can use.

    Kept are the rows of subscribed United States hotels in the chosen segments and cities; states
    stay, as their totals cover all of them.  Every fact table is read once, however many datasets
    follow, and redelivered reservations are removed once.
    """
    hotels = t.geography.where(active_test() & scope_test(scope, states=False)).select("property_id")

    def cut(name: str) -> None:
        rows = t.table(name).join(hotels, "property_id", "left_semi")
        if name == "reservations":
            rows = R.distinct_reservations(rows, t.reservations_unique)
        rows.write.mode("overwrite").parquet(table_path(folder, name))

    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        list(pool.map(cut, FACTS))
    copies = {name: table_path(folder, name) for name in FACTS}
    # The newest snapshot is that of the whole table, whoever is in it.
    return t.copy(copies, reservations_unique=True, snapshot_day=market.latest_snapshot(t))


def us_dashboard_request(
    spark: SparkSession, source: str | Tables, scope: Scope | None = None, out: str | None = None
) -> DataFrame:
    """All figures of a United States request in dollars, for the segments, states and cities of the
    scope, as ``(dataset, item, metric, value)``.

    ``item`` joins the key values of the row.  With fewer than ``min_properties`` hotels the market
    figures are left out.  The facts cut to the request and the figures are kept under ``out``; a
    repeated request replaces them.
    """
    scope = resolve(scope).replace(us=True, local=False, regions=(), countries=())
    t = open_tables(spark, source)
    out = out or output_folder(spark, "us-request", source_key(source), scope)
    size = market.property_count(spark, t, scope)
    large_enough = size.first().property_count >= scope.min_properties
    part = cut_to_request(t, scope, f"{out}/facts")
    benchmarks.share_sums(part, scope, f"{out}/sums")

    def build(item: tuple) -> str:
        name, (report, keys) = item
        path = f"{out}/figures/{name}"
        figures(name, report(spark, part, scope), keys).write.mode("overwrite").parquet(path)
        return path

    datasets = {"property_count": (market.property_count, ()), **(GATED if large_enough else {}), **OPEN}
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        paths = list(pool.map(build, datasets.items()))
    return spark.read.schema(FIGURES).parquet(*paths)
