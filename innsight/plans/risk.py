"""Risk that a booking will be cancelled, learned from past bookings.

The model sees only what is known when a booking is made: how far ahead, how long, for how many, from
which origin, and how often bookings of that hotel were cancelled before.  All of these are taken in
steps, so the past is first counted per combination and the model is fitted on the counts.  Their
number depends on the steps, not on the number of bookings.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.functions import lookups as L
from innsight.operators import reservations as R
from innsight.operators.cohort import cohort
from innsight.plans.common import members
from innsight.scope import Scope, resolve
from innsight.session import output_folder
from innsight.sources import sinks
from innsight.sources.tables import Tables, open_tables, source_key

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 90
FOLDS = 5
# A hotel's own share counts as much as the overall one after this many bookings.
PRIOR_BOOKINGS = 50
UNKNOWN = "unknown"
STEPS = ("lead", "stay", "party", "booked_through")


def known_at_booking(t: Tables, res: DataFrame) -> DataFrame:
    """Bookings with the model's features.  Unknown values are a step of their own."""
    lead = C.days_between(F.col("arrival_at"), F.col("created_at"))
    nights = C.days_between(F.col("departure_at"), F.col("arrival_at"))
    features = {
        "lead": C.bucket_of(lead, L.LEAD_TIME_BUCKETS),
        "stay": C.bucket_of(nights, L.STAY_LENGTH_BUCKETS),
        "party": C.bucket_of(F.col("guests"), L.GROUP_SIZE_BUCKETS),
        "booked_through": F.concat_ws(" ", "origin", "sub_origin"),
    }
    rows = R.attach_channels(res, t.reservation_attributes)
    return rows.withColumns({k: F.coalesce(F.nullif(v, F.lit("")), F.lit(UNKNOWN)) for k, v in features.items()})


def history(cancelled: Column, bookings: Column, overall: float) -> Column:
    """Log-odds of a hotel's cancelled share, drawn towards the overall one, in steps of a tenth."""
    share = (F.coalesce(cancelled, F.lit(0)) + PRIOR_BOOKINGS * overall) / (F.coalesce(bookings, F.lit(0)) + PRIOR_BOOKINGS)
    return F.round(F.ln(share / (1 - share)), 1)


def fit(counts: DataFrame, per_property: DataFrame, overall: float) -> PipelineModel:
    """Logistic regression on ``counts`` of bookings and cancellations per hotel, fold and features.

    A booking's own outcome must not enter the hotel's history it is learned with, so the history of
    every fold comes from the other folds.
    """
    keys = ["property_id", "fold"]
    fold = counts.groupBy(*keys).agg(F.sum("n").alias("_n"), F.sum("y").alias("_y"))
    elsewhere = fold.join(per_property, "property_id").select(
        *keys, history(F.col("cancelled") - F.col("_y"), F.col("bookings") - F.col("_n"), overall).alias("history"))
    cells = counts.join(elsewhere, keys).groupBy("history", *STEPS).agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    outcomes = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("y").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("y")).cast("double").alias("weight")),
    )
    weighted = cells.select("history", *STEPS, F.inline(outcomes)).where("weight > 0")
    numbered, coded = [f"{s}_number" for s in STEPS], [f"{s}_code" for s in STEPS]
    stages = [
        StringIndexer(inputCols=list(STEPS), outputCols=numbered, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbered, outputCols=coded, handleInvalid="keep"),
        VectorAssembler(inputCols=["history", *coded], outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(weighted)


def holdout_report(scored: DataFrame, constant: float) -> DataFrame:
    """Mean squared error of the held-out bookings, beside that of one share for all of them."""
    held = scored.where(F.col("set_name") == "holdout")
    outcome = F.col("cancelled").cast("int")
    return held.agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg(F.pow(F.col("cancel_probability") - outcome, 2)).alias("error"),
        F.avg(F.pow(F.lit(constant) - outcome, 2)).alias("constant_error"),
        F.lit(constant).alias("constant_share"),
    )


def cancellation_risk(
    spark: SparkSession, source: str | Tables, scope: Scope | None = None, out: str | None = None
) -> DataFrame:
    """Probability of cancellation for every upcoming booking, and for held-out past ones.

    Bookings that arrived more than ``HOLDOUT_DAYS`` before ``as_of`` are learned from, those since
    then are held out, and those still to arrive and not cancelled are scored as 'upcoming'.  The
    scores are kept under ``out`` with a report of the held-out error.  Where past bookings were all
    or never cancelled, every booking gets their share.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    out = out or output_folder(spark, "cancellation-risk", source_key(source), scope)
    cutoff = R.at_midnight(scope.as_of - timedelta(days=HOLDOUT_DAYS))
    today = R.at_midnight(scope.as_of)

    bookings = R.distinct_reservations(t.reservations.where(R.not_deleted()), t.reservations_unique)
    bookings = bookings.withColumn("cancelled", ~R.not_cancelled())
    rows = known_at_booking(t, bookings)
    fold = F.pmod(F.xxhash64("reservation_id"), F.lit(FOLDS)).alias("fold")
    past = rows.where(F.col("arrival_at") < cutoff).groupBy("property_id", fold, *STEPS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("cancelled").cast("int")).alias("y"))
    cohort_df = members(cohort(t.geography, scope))
    past.join(cohort_df, "property_id", "left_semi").write.mode("overwrite").parquet(f"{out}/past")
    counts = spark.read.parquet(f"{out}/past")
    per_property = counts.groupBy("property_id").agg(F.sum("n").alias("bookings"), F.sum("y").alias("cancelled"))
    total, cancelled = counts.agg(F.sum("n"), F.sum("y")).first()
    overall = cancelled / total if total else 0.0

    asked = rows.where((F.col("arrival_at") >= cutoff) & ((F.col("arrival_at") < today) | ~F.col("cancelled")))
    asked = asked.join(cohort_df, "property_id", "left_semi")
    if 0 < overall < 1:
        before = per_property.select("property_id", history(F.col("cancelled"), F.col("bookings"), overall).alias("history"))
        unseen = history(F.lit(0), F.lit(0), overall)
        asked = asked.join(before, "property_id", "left").withColumn("history", F.coalesce("history", unseen))
        asked = fit(counts, per_property, overall).transform(asked)
        probability = F.get(vector_to_array("probability"), F.lit(1))
    else:
        probability = F.lit(float(overall))
    scored = asked.select(
        "reservation_id",
        "property_id",
        F.when(F.col("arrival_at") < today, "holdout").otherwise("upcoming").alias("set_name"),
        probability.alias("cancel_probability"),
        "cancelled",
    )
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.schema(scored.schema).parquet(f"{out}/scores")
    report = holdout_report(scores, overall)
    sinks.write_json(report.coalesce(1), f"{out}/report")
    log.info("held-out error: %s", sinks.read_json(spark, f"{out}/report", report).first())
    return scores.drop("cancelled")
