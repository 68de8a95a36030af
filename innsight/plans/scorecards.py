"""Booking behaviour, cancellations and channels in one year-over-year scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.changes import yearly_changes
from innsight.plans import behaviour, cancellations
from innsight.plans.common import presented
from innsight.scope import Scope
from innsight.sources.tables import Tables, open_tables

EVERY_CHANNEL = "All"
CANCEL_METRICS = ("cancel_rate", "avg_cancel_window")
STAY_METRICS = ("avg_los", "avg_group_size", "avg_lead_time")

# Annual reports of the scorecard with the metrics shown.
REPORTS = {
    "behaviour_annual": (behaviour.behaviour_annual, STAY_METRICS),
    "cancellation_stats": (cancellations.cancellation_stats, CANCEL_METRICS),
    "cancellation_by_channel": (cancellations.cancellation_by_channel, CANCEL_METRICS),
    "channel_adr": (cancellations.channel_adr, ("adr",)),
    "channel_behaviour": (cancellations.channel_behaviour, STAY_METRICS),
}


@presented("report", "channel", "metric", "year")
def booking_scorecard(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """Every annual figure of the booking reports with its difference to the year before.

    Reports without channels appear under the channel 'All'.
    """
    t = open_tables(spark, source)
    parts = []
    for name, (report, metrics) in REPORTS.items():
        rows = report(spark, t, scope)
        if "channel" not in rows.columns:
            rows = rows.withColumn("channel", F.lit(EVERY_CHANNEL))
        parts.append(yearly_changes(rows.withColumn("report", F.lit(name)), ["report", "channel"], metrics))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
