"""Booking pickup kept current while reservation rows keep landing.

Reservation files are read as an append stream (Structured Streaming file source), in any order.
Each micro-batch keeps the rows that count for pickup and writes their keys as that batch's own
folder, overwritten if the batch is replayed after a failure.  The pickup table is computed from
these keys: redelivered copies share their reservation id and are counted once, however late or
out of order they land.  The checkpoint holds the source progress, so a stopped job resumes where
it stopped.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators import reservations as R
from innsight.operators.cohort import active_test
from innsight.scope import Scope, resolve
from innsight.session import work_folder
from innsight.sources.schemas import SCHEMAS
from innsight.sources.tables import Tables, open_tables

KEYS_SCHEMA = "stay_date date, booked_on date, property_id bigint, reservation_id bigint"


def pickup_rows(rows: DataFrame, scope: Scope) -> DataFrame:
    """Reservation rows that count for pickup, keyed by arrival and booking date."""
    since = scope.as_of - timedelta(days=scope.pickup_days)
    kept = rows.where(
        R.not_deleted()
        & R.not_cancelled()
        & R.in_window("created_at", since, None)
        & R.in_window("arrival_at", scope.as_of, None)
    )
    return kept.select(
        F.to_date("arrival_at").alias("stay_date"),
        F.to_date("created_at").alias("booked_on"),
        "property_id",
        "reservation_id",
    )


def roll_up(keys: DataFrame, properties: DataFrame) -> DataFrame:
    """Pickup per arrival and booking date from the reservation keys landed so far."""
    active = properties.where(active_test()).select("property_id")
    per_property = (
        keys.dropDuplicates(["reservation_id"])
        .groupBy("stay_date", "booked_on", "property_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(active, "property_id", "left_semi")
    )
    return per_property.groupBy("stay_date", "booked_on").agg(
        F.datediff("stay_date", "booked_on").cast("int").alias("lead_days"),
        F.sum("n").cast("bigint").alias("new_bookings"),
        F.count(F.lit(1)).alias("property_count"),
    )


def run_pickup_stream(
    spark: SparkSession,
    landing: str,
    properties: DataFrame,
    out_dir: str,
    scope: Scope | None = None,
    max_files_per_trigger: int = 1000,
    max_batches: int | None = None,
) -> DataFrame:
    """Process every reservation file at ``landing`` (one file, or a folder of any depth) and
    return the pickup over all rows landed so far.

    ``out_dir`` holds the checkpoint and the keys of each batch; running again with the same
    ``out_dir`` resumes from the checkpoint and reads new files only.  ``max_batches`` stops the
    job early, after that many micro-batches.  Raises ``FileNotFoundError`` when no file has ever
    been found.
    """
    scope = resolve(scope)
    reader = (
        spark.readStream.schema(SCHEMAS["reservations"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
    )
    keys_dir = f"{out_dir}/keys"

    def keep_keys(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{keys_dir}/epoch={epoch}")

    query = (
        pickup_rows(reader.parquet(landing), scope)
        .writeStream.foreachBatch(keep_keys)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
            query.awaitTermination(0.2)
        query.stop()
    try:
        keys = spark.read.schema(KEYS_SCHEMA).parquet(keys_dir)
    except AnalysisException as missing:
        raise FileNotFoundError(f"no reservation file found at {landing}") from missing
    return roll_up(keys, properties)


def booking_pickup_stream(
    spark: SparkSession, source: str | Tables, scope: Scope | None = None, out_dir: str | None = None
) -> DataFrame:
    """Booking pickup over the reservation table of ``source`` read as a stream.

    The job folder defaults to one inside the session's shared work folder named after the source
    and the pickup window, so running again resumes the same job instead of starting over.
    """
    scope = resolve(scope)
    t = open_tables(spark, source)
    if out_dir is None:
        tag = hashlib.sha1(f"{t.folder}|{scope.as_of}|{scope.pickup_days}".encode()).hexdigest()[:12]
        out_dir = f"{work_folder(spark)}/pickup_stream_{tag}"
    return run_pickup_stream(spark, t.path_of("reservations"), t.properties, out_dir, scope)
