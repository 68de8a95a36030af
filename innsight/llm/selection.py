"""Restriction of a table to some keys without moving the table where that can be avoided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.storage import saved

MAX_BROADCAST_KEYS = 1_000_000


def only(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``table`` whose values in the columns of ``keys`` occur there.

    The keys are counted first: up to ``MAX_BROADCAST_KEYS`` are sent to every task, more are
    joined by a shuffle.
    """
    keys = saved(keys.distinct())
    return table.join(sent_if_few(keys), keys.columns, "left_semi")


def sent_if_few(table: DataFrame) -> DataFrame:
    """``table``, a saved one of narrow rows, marked for broadcast if it has at most
    ``MAX_BROADCAST_KEYS`` rows."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_KEYS else table
