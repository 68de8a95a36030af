"""Check-in adoption: online check-ins and at-hotel check-in methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import lookups as L
from innsight.operators import metrics as M
from innsight.operators import reservations as R
from innsight.operators.cohort import cohort
from innsight.plans.market import live_reservation_counts
from innsight.plans.common import members, presented
from innsight.scope import Scope, resolve
from innsight.sources.tables import Tables, open_tables

OCI_YES = "OCI Yes"
OCI_NO = "OCI No"
KIOSK = "Kiosk"
FRONT_DESK = "Front Desk (PMS)"
DIGITAL_KEY = "Digital Key"


def _online_checkins(t: Tables, scope: Scope) -> DataFrame:
    """Reservations of cohort properties whose online check-in finished in the window, whatever
    their state; only deleted reservations are left out."""
    rows = t.reservations.where(
        R.in_window("online_checkin_finished_at", scope.start, scope.end) & R.not_deleted()
    ).select("reservation_id", "property_id")
    per_property = rows.groupBy("property_id").agg(R.reservation_count(t.reservations_unique).alias("_n"))
    kept = per_property.join(members(cohort(t.geography, scope)), "property_id", "left_semi")
    return kept.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("reservations"))


def online_checkin_count(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """One row: online check-ins finished in the window at cohort properties."""
    t = open_tables(spark, source)
    return _online_checkins(t, resolve(scope)).select(
        F.lit(L.ONLINE_CHECKIN_LABEL).alias("checkin_method"), "reservations"
    )


@presented("-status")
def online_checkin_split(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """The window's live reservations split into those with and without an online check-in.

    The two counts come from differently defined sets (finish time in the window and any state,
    against arrival in the window and live state), so 'No' is floored at zero; without live
    reservations the result is empty.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    live = live_reservation_counts(t, scope, members(cohort(t.geography, scope)))
    row = M.one_row(
        _online_checkins(t, scope).select(F.col("reservations").alias("_yes")),
        live.select(F.coalesce(F.col("reservations"), F.lit(0)).alias("_all")),
    )
    row = row.where(F.col("_all") > 0)
    items = F.array(
        F.struct(F.lit(OCI_YES).alias("status"), F.col("_yes").alias("reservations")),
        F.struct(F.lit(OCI_NO).alias("status"), F.greatest(F.col("_all") - F.col("_yes"), F.lit(0)).alias("reservations")),
    )
    return row.select(F.explode(items).alias("_s")).select("_s.status", F.col("_s.reservations").cast("bigint").alias("reservations"))


def onsite_checkin_methods(spark: SparkSession, source: str | Tables, scope: Scope | None = None) -> DataFrame:
    """At-hotel check-ins in the window: kiosk (own plus third-party, counted only where both are
    reported), front desk, and digital keys that opened the door."""
    scope = resolve(scope)
    t = open_tables(spark, source)
    rows = t.checkin_days.where(R.in_date_window("checkin_date", scope.start, scope.end))
    per_property = rows.groupBy("property_id").agg(
        F.sum(F.col("n_kiosk") + F.col("n_third_party_kiosk")).alias("_kiosk"),
        F.sum("n_front_desk").alias("_desk"),
        F.sum("n_digital_key_opened").alias("_key"),
    )
    kept = per_property.join(members(cohort(t.geography, scope)), "property_id", "left_semi")
    sums = kept.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_kiosk", "_desk", "_key")])
    items = F.array(
        *[
            F.struct(F.lit(label).alias("checkin_method"), F.col(col).cast("bigint").alias("reservations"))
            for label, col in ((KIOSK, "_kiosk"), (FRONT_DESK, "_desk"), (DIGITAL_KEY, "_key"))
        ]
    )
    return sums.select(F.explode(items).alias("_m")).select("_m.checkin_method", "_m.reservations")
