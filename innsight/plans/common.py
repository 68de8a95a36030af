"""Pieces shared by the analysis modules: fact selections tied to a scope."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import lru_cache, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions import lookups as L
from innsight.operators.reservations import in_date_window
from innsight.scope import Scope


def revenue_column(scope: Scope, base: str = "revenue_base", local: str = "revenue_local") -> str:
    """Which money column a room or revenue fact is read from in this scope."""
    return local if scope.uses_native_revenue else base


@lru_cache(maxsize=256)
def currency_test(scope: Scope) -> Column:
    """United States reports count only facts kept in dollars."""
    if scope.us:
        return F.col("currency_code") == F.lit(L.US_CURRENCY)
    return F.lit(True)


def room_rows(room_days: DataFrame, scope: Scope, start: date | None, end: date | None) -> DataFrame:
    """Room facts of the window (dates as given) that the scope's currency rule keeps."""
    return room_days.where(in_date_window("stay_date", start, end) & currency_test(scope))


def ytd_rows(room_days: DataFrame, scope: Scope, years: tuple[int, ...]) -> DataFrame:
    """Room facts of the listed years whose month and day are on or before ``as_of``'s.

    The explicit date range lets the scan skip row groups; ``year(...) IN`` alone would not be
    pushed down to Parquet.
    """
    cut = scope.as_of.month * 100 + scope.as_of.day
    lo, hi = date(min(years), 1, 1), date(max(years) + 1, 1, 1)
    md = F.month("stay_date") * 100 + F.dayofmonth("stay_date")
    return room_days.where(
        in_date_window("stay_date", lo, hi)
        & F.year("stay_date").isin(list(years))
        & (md <= F.lit(cut))
        & currency_test(scope)
    )


def members(cohort: DataFrame) -> DataFrame:
    return cohort.select("property_id")


def presented(*order: str) -> Callable:
    """Decorator: the report's rows come back in this business order.

    Names prefixed with '-' sort descending.  Only aggregated reports are ordered; their results
    are small, so the final sort is one cheap range-partitioned stage.
    """

    def columns() -> list[Column]:
        return [F.col(o[1:]).desc_nulls_last() if o.startswith("-") else F.col(o).asc_nulls_first() for o in order]

    def wrap(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(report)
        def run(*args, **kwargs) -> DataFrame:
            return report(*args, **kwargs).orderBy(*columns())

        return run

    return wrap
