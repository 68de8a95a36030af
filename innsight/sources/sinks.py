"""Writers for analysis results: JSON Lines for programs, CSV for spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "encoding": "UTF-8",
}
# Quotes are doubled, as spreadsheets expect, and text keeps its outer spaces.
CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_json(df: DataFrame, path: str) -> None:
    """UTF-8 JSON Lines with ISO dates; NULL fields are written as explicit nulls."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_json(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a folder written by :func:`write_json` with the schema of ``like``."""
    return spark.read.schema(like.schema).options(**JSON_OPTIONS).json(path)


def export(spark: SparkSession, df: DataFrame, json_path: str, csv_path: str) -> int:
    """Write ``df`` as JSON, then the CSV copy from the written JSON (so the result is computed
    once), and return the row count of what was written."""
    write_json(df, json_path)
    written = read_json(spark, json_path, df)
    write_csv(written, csv_path)
    return written.count()
