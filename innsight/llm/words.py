"""Words as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_SPACE = r"[\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of ``text``, split at ASCII white space; none for NULL."""
    # Splitting at a single character needs no pattern matching, which is slower.
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), OTHER_SPACE, " ")
    return F.array_remove(F.split(spaced, " "), "")
