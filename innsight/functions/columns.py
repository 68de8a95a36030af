"""Native column expressions for the business rules.

Everything here returns a :class:`pyspark.sql.Column` built from built-in functions, so the rules
run inside whole-stage generated code; lookups become map literals, classifications ``CASE`` chains.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.functions import lookups as L


def map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Value of ``key`` in ``mapping``; NULL for an unknown or NULL key."""
    return F.try_element_at(map_literal(mapping), key)


def region_of(country: Column) -> Column:
    """Market region of a country spelling; unmapped, empty and NULL countries give 'Other'."""
    return F.coalesce(lookup(L.COUNTRY_TO_REGION, country), F.lit(L.UNMAPPED_REGION))


def state_code_of(address_json: Column) -> Column:
    """Subdivision code from the address JSON; NULL when absent or the JSON is invalid."""
    return F.get_json_object(address_json, "$.CountrySubdivisionCode")


def state_name_of(state_code: Column) -> Column:
    return lookup(L.STATE_CODE_TO_NAME, state_code)


def department_of(category: Column) -> Column:
    """Department label of an accounting category; other values keep their text, NULL stays."""
    return F.coalesce(lookup(L.DEPARTMENT_LABELS, category), category)


def channel_of(origin: Column, sub_origin: Column, scheme: str) -> Column:
    """Booking channel under one of :data:`lookups.CHANNEL_SCHEMES`; NULL when unclassified."""
    i = L.CHANNEL_SCHEMES.index(scheme)
    expr = None
    for name, labels in L.CHANNEL_BY_ORIGIN.items():
        cond = origin == F.lit(name)
        expr = F.when(cond, F.lit(labels[i])) if expr is None else expr.when(cond, F.lit(labels[i]))
    commander = origin == F.lit(L.COMMANDER_ORIGIN)
    online = sub_origin == F.lit(L.COMMANDER_ONLINE_SUB_ORIGIN)
    expr = expr.when(commander & online, F.lit(L.COMMANDER_ONLINE[i]))
    expr = expr.when(commander, F.lit(L.COMMANDER_OFFLINE[i]))
    return expr.otherwise(F.lit(None).cast("string"))


def classify(value: Column, groups: Sequence[tuple[str, Iterable[str]]], other: str) -> Column:
    """First group whose member list holds ``value`` exactly, else ``other`` (NULL included)."""
    expr = None
    for label, members in groups:
        cond = value.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def payment_category(payment_type: Column) -> Column:
    return classify(payment_type, L.PAYMENT_CATEGORIES, L.OTHER_PAYMENT)


def card_family(card_network: Column) -> Column:
    return classify(card_network, L.CARD_FAMILIES, L.OTHER_CARD)


def bucket_of(value: Column, buckets: Sequence[tuple[str, int | None, int | None]]) -> Column:
    """Label of the first bucket whose closed range holds ``value``; the unbounded last bucket
    catches everything else.  A NULL value has no bucket."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for label, lo, hi in buckets:
        if lo is None and hi is None:
            return expr.otherwise(F.lit(label))
        expr = expr.when(value.between(lo, hi), F.lit(label))
    return expr


def bucket_order(label: Column, buckets: Sequence[tuple[str, int | None, int | None]]) -> Column:
    """1-based position of a bucket label in its table."""
    return ordinal(label, [b[0] for b in buckets])


def ordinal(label: Column, order: Sequence[str], unknown: int | None = None) -> Column:
    """1-based position of ``label`` in ``order``; ``unknown`` (or NULL) for other labels."""
    expr = None
    for i, name in enumerate(order, start=1):
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(unknown).cast("int"))


def weekday_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def weekday_order(d: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(d) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when either is NULL or 0."""
    return F.try_divide(F.nullif(num, F.lit(0)).cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def safe_divide(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or either is NULL (a zero numerator gives 0)."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def percent_change(current: Column, prior: Column) -> Column:
    """100 * (current - prior) / prior; 0 when prior is 0; NULL when either is NULL."""
    return (
        F.when(current.isNull() | prior.isNull(), F.lit(None).cast("double"))
        .when(prior == F.lit(0), F.lit(0.0))
        .otherwise(F.lit(100.0) * (current - prior) / prior)
    )


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_day(d: Column) -> Column:
    """Month and day as one comparable number, e.g. 601 for 1 June."""
    return F.month(d) * F.lit(100) + F.dayofmonth(d)


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` after both are cut to dates."""
    return F.datediff(F.to_date(later), F.to_date(earlier))
