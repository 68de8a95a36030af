"""Change of annual figures against the year before."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def yearly_changes(
    report: DataFrame, keys: Sequence[str], metrics: Sequence[str], percent: Collection[str] = ()
) -> DataFrame:
    """One row per row of ``report`` and metric: ``keys``, ``year``, ``metric``, ``value``, ``change``.

    The change is against the row of the same keys and metric one year earlier: in percent for the
    metrics in ``percent``, else the difference.  A missing year is never bridged with an older one.
    The change is NULL without that row, if either value is NULL, or for a percent of 0.
    """
    figures = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    long = report.select(*keys, "year", F.inline(F.array(*figures)))
    year_before = Window.partitionBy(*keys, "metric").orderBy("year").rangeBetween(-1, -1)
    prior = F.max("value").over(year_before)
    difference = F.col("value") - prior
    relative = F.when(prior != 0, F.lit(100.0) * difference / prior)
    change = F.when(F.col("metric").isin(list(percent)), relative).otherwise(difference)
    return long.withColumn("change", change)
