"""Whole-request outputs: the batch export of every dataset and one dashboard request."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.plans import behaviour, benchmarks, cancellations, catalogue, checkin, market, revenue, slices
from innsight.scope import Scope, resolve
from innsight.session import output_folder
from innsight.sources import sinks
from innsight.sources.ingest import curate
from innsight.sources.tables import Tables, open_tables, source_key, table_path

log = logging.getLogger(__name__)

Report = Callable[[SparkSession, "str | Tables", "Scope | None"], DataFrame]

# Datasets of the batch export, in export order.
EXPORT_DATASETS: dict[str, Report] = {
    "export_metadata": catalogue.export_metadata,
    "property_count": market.property_count,
    "market_kpis": market.market_kpis,
    "ytd_growth": market.ytd_growth,
    "otb_growth": market.otb_growth,
    "daily_trends": market.daily_trends,
    "otb_trends": market.otb_trends,
    "booking_pickup": market.booking_pickup,
    "regional_annual": benchmarks.regional_annual,
    "regional_monthly": benchmarks.regional_monthly,
    "country_annual": benchmarks.country_annual,
    "country_monthly": benchmarks.country_monthly,
    "class_annual": benchmarks.class_annual,
    "class_monthly": benchmarks.class_monthly,
    "lead_time_distribution": behaviour.lead_time_distribution,
    "stay_length_distribution": behaviour.stay_length_distribution,
    "group_size_distribution": behaviour.group_size_distribution,
    "channel_mix": behaviour.channel_mix,
    "behaviour_annual": behaviour.behaviour_annual,
    "channel_share_annual": behaviour.channel_share_annual,
    "payment_type_mix": behaviour.payment_type_mix,
    "card_network_mix": behaviour.card_network_mix,
    "checkin_weekday": behaviour.checkin_weekday,
    "checkout_weekday": behaviour.checkout_weekday,
    "cancellation_stats": cancellations.cancellation_stats,
    "cancellation_by_channel": cancellations.cancellation_by_channel,
    "cancellation_lost_revenue": cancellations.cancellation_lost_revenue,
    "channel_adr": cancellations.channel_adr,
    "channel_behaviour": cancellations.channel_behaviour,
    "department_revenue_monthly": revenue.department_revenue_monthly,
    "department_revenue_mix": revenue.department_revenue_mix,
    "revenue_per_sqm": revenue.revenue_per_sqm,
    "upsell_by_channel": revenue.upsell_by_channel,
    "upsell_by_category": revenue.upsell_by_category,
    "upsell_value_by_channel": revenue.upsell_value_by_channel,
    "online_checkin_count": checkin.online_checkin_count,
    "onsite_checkin_methods": checkin.onsite_checkin_methods,
    "kpis_by_segment": slices.kpis_by_segment,
    "trends_by_segment": slices.trends_by_segment,
    "distributions_by_region": slices.distributions_by_region,
    "weekday_by_region": slices.weekday_by_region,
}

# Benchmarks that start from the same sums per property and period.
SHARED_SUMS = {
    "regional_annual", "regional_monthly", "country_annual", "country_monthly", "class_annual", "class_monthly",
}

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("status", T.StringType(), False),
    ]
)


def export_bundle(
    spark: SparkSession,
    source: str | Tables,
    out_dir: str,
    scope: Scope | None = None,
    datasets: dict[str, Report] | None = None,
    parallelism: int = 4,
    curate_reservations: bool = True,
) -> DataFrame:
    """Write every dataset under ``out_dir/json/<name>`` and ``out_dir/csv/<name>`` and return the
    manifest, which is also written to ``out_dir/manifest``.  A dataset that fails is recorded as
    'failed' and the others still run; each rerun replaces the dataset folders whole.

    With ``curate_reservations`` the reservation table is curated once into ``out_dir/inputs``
    (redelivered copies removed, see :mod:`innsight.sources.ingest`) and every dataset reads that
    copy, so the de-duplication shuffle runs once instead of once per dataset.

    The datasets are independent Spark jobs with small outputs; up to ``parallelism`` of them are
    submitted at once so the cluster is not left idle between them.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    if curate_reservations and not t.reservations_unique:
        t = curated_inputs(spark, t, f"{out_dir}/inputs")
    chosen = datasets or EXPORT_DATASETS
    if len(SHARED_SUMS & chosen.keys()) > 1:
        t = t.copy()
        benchmarks.share_sums(t, scope, f"{out_dir}/inputs/room_sums")

    def write_one(name: str) -> tuple[str, int | None, str]:
        try:
            df = chosen[name](spark, t, scope)
            return name, sinks.export(spark, df, f"{out_dir}/json/{name}", f"{out_dir}/csv/{name}"), "ok"
        except Exception:
            log.exception("dataset %s failed", name)
            return name, None, "failed"

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(write_one, chosen))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    sinks.write_json(manifest.coalesce(1), f"{out_dir}/manifest")
    sinks.write_csv(manifest.coalesce(1), f"{out_dir}/manifest_csv")
    return sinks.read_json(spark, f"{out_dir}/manifest", manifest)


def curated_inputs(spark: SparkSession, t: Tables, folder: str) -> Tables:
    """Curate the reservation table of ``t`` into ``folder`` and return a handle that reads the
    curated copy and skips per-analysis de-duplication."""
    curate(spark, t.folder, folder, tables=("reservations",))
    return t.copy({"reservations": table_path(f"{folder}/curated", "reservations")}, reservations_unique=True)


def report_bundle_export(
    spark: SparkSession, source: str | Tables, scope: Scope | None = None, out_dir: str | None = None
) -> DataFrame:
    """Batch export of every benchmark dataset for the request (default: the default scope) into
    ``out_dir`` (default: a folder in the session's shared work folder); returns the manifest."""
    return export_bundle(spark, source, out_dir or output_folder(spark, "report-bundle", source_key(source), scope), scope)


# Datasets of one interactive request, per dashboard tab; the market tab is gated on cohort size.
GATED_TAB = {
    "market_kpis": market.market_kpis,
    "ytd_growth": market.ytd_growth,
    "otb_growth": market.otb_growth,
    "daily_trends": market.daily_trends,
    "otb_trends": market.otb_trends,
}
OPEN_TABS = {
    name: EXPORT_DATASETS[name]
    for name in (
        "regional_annual", "regional_monthly", "country_annual", "country_monthly", "class_annual",
        "class_monthly", "lead_time_distribution", "stay_length_distribution", "group_size_distribution",
        "channel_mix", "behaviour_annual", "channel_share_annual", "payment_type_mix", "card_network_mix",
        "checkin_weekday", "checkout_weekday", "cancellation_stats", "cancellation_by_channel",
        "channel_adr", "channel_behaviour", "department_revenue_monthly", "department_revenue_mix",
        "revenue_per_sqm", "upsell_by_channel", "upsell_by_category", "upsell_value_by_channel",
        "online_checkin_count", "onsite_checkin_methods",
    )
}
OPEN_TABS["online_checkin_split"] = checkin.online_checkin_split


def dashboard_request_bundle(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Everything one dashboard request shows, as (dataset, record) rows with each record as a
    JSON object.  The cohort size is served first; the market tab appears only when the cohort
    holds at least ``min_properties`` properties.  The result is one lazy plan; only the newest
    snapshot and the span of arrivals are looked up before the caller reads it."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    count = market.property_count(spark, t, scope)
    gate = count.select(F.col("property_count") >= F.lit(scope.min_properties)).scalar()

    def records(name: str, df: DataFrame) -> DataFrame:
        as_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        return df.select(F.lit(name).alias("dataset"), as_json.alias("record"))

    def build(item: tuple[str, Report]) -> DataFrame:
        name, report = item
        part = records(name, report(spark, t, scope))
        return part.where(gate) if name in GATED_TAB else part

    # Building ~35 plans is many small calls into the JVM; independent plans are built side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        built = list(pool.map(build, [*GATED_TAB.items(), *OPEN_TABS.items()]))
    parts = [records("property_count", count), *built]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
