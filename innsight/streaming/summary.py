"""The weighted booking summary, built from raw reservations and kept current as rows land.

Reservation files are read as an append stream that remembers which files it has taken in.  Every
micro-batch keeps the bookings not seen in earlier ones and adds up like ones; both are folders of
that batch, overwritten when it is replayed after a failure.  However often a row is delivered, in
whatever order, it counts once, and the sums of all batches are those of one build over all rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import columns as C
from innsight.operators import reservations as R
from innsight.scope import Scope
from innsight.session import output_folder
from innsight.sources.schemas import SCHEMAS
from innsight.sources.tables import Tables, open_tables, source_key

SUMMARY = (
    "property_id bigint, arrival_date date, created_date date, is_cancelled boolean, origin string, sub_origin string, "
    "lead_days int, nights int, guests int, reservation_count bigint"
)
KEYS = [c.split()[0] for c in SUMMARY.split(", ")][:-1]


def summarise(bookings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Like bookings added up; ``bookings`` has one row per reservation."""
    arrival, created = F.to_date("arrival_at"), F.to_date("created_at")
    return R.attach_channels(bookings, attributes).groupBy(
        "property_id",
        arrival.alias("arrival_date"),
        created.alias("created_date"),
        (~R.not_cancelled()).alias("is_cancelled"),
        "origin",
        "sub_origin",
        F.datediff(arrival, created).alias("lead_days"),
        C.days_between(F.col("departure_at"), F.col("arrival_at")).alias("nights"),
        "guests",
    ).agg(F.count(F.lit(1)).alias("reservation_count"))


def refresh_summary(
    spark: SparkSession, landing: str, attributes: DataFrame, out_dir: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Take in the reservation files at ``landing`` that are new since the last call with the same
    ``out_dir``, and return the summary over all files so far.

    The summary is the table ``out_dir/summary``, replaced by every refresh.  Raises
    ``FileNotFoundError`` when no file has ever been found.
    """
    seen_dir, sums_dir = f"{out_dir}/seen", f"{out_dir}/sums"

    def take_in(batch: DataFrame, epoch: int) -> None:
        fresh = R.distinct_reservations(batch.where(R.not_deleted()))
        if epoch:
            earlier = spark.read.schema("reservation_id bigint, epoch int").parquet(seen_dir).where(F.col("epoch") < epoch)
            fresh = fresh.join(earlier, "reservation_id", "left_anti")
        path = f"{seen_dir}/epoch={epoch}"
        fresh.drop("loaded_at", "canceled_at", "online_checkin_finished_at").write.mode("overwrite").parquet(path)
        summarise(spark.read.parquet(path), attributes).write.mode("overwrite").parquet(f"{sums_dir}/epoch={epoch}")

    stream = (
        spark.readStream.schema(SCHEMAS["reservations"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
    )
    query = (
        stream.parquet(landing)
        .writeStream.foreachBatch(take_in)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        sums = spark.read.schema(SUMMARY).parquet(sums_dir)
    except AnalysisException as missing:
        raise FileNotFoundError(f"no reservation file found at {landing}") from missing
    merged = sums.groupBy(*KEYS).agg(F.sum("reservation_count").alias("reservation_count"))
    merged.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.schema(SUMMARY).parquet(f"{out_dir}/summary")


def booking_summary_build(
    spark: SparkSession, source: str | Tables, scope: Scope | None = None, out_dir: str | None = None
) -> DataFrame:
    """Every non-deleted reservation of ``source`` in groups of like ones, with their number.

    Running again takes in only files that landed since.  All properties count.
    """
    t = open_tables(spark, source)
    out_dir = out_dir or output_folder(spark, "booking-summary", source_key(source))
    return refresh_summary(spark, t.path_of("reservations"), t.reservation_attributes, out_dir)
