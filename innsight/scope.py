"""The request every analysis is computed for.

A :class:`Scope` fixes the reporting window, the reference day, the years of the annual views, the
property filters and the currency mode.  The library never reads the clock: "today" is ``as_of``.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from datetime import date

from innsight.functions.lookups import STATE_CODE_TO_NAME


SEQUENCE_FIELDS = ("years", "regions", "countries", "segments", "states", "cities")


@dataclass(frozen=True)
class Scope:
    """Filters and parameters of one request.

    ``start``/``end`` bound the half-open reporting window.  ``cohort_anchor`` is the day the
    tenure test of the cohort is taken on (the window start unless given), ``benchmark_anchor`` the
    fixed day used by the annual, year-to-date and on-the-books comparisons.  Empty filter tuples
    mean "no filter".  ``local`` switches money to each property's own currency.  ``us`` narrows
    the cohort to United States properties and reports in native dollars.
    """

    start: date = date(2024, 1, 1)
    end: date = date(2026, 6, 1)
    as_of: date = date(2026, 6, 1)
    years: tuple[int, ...] = (2024, 2025, 2026)
    cohort_anchor: date | None = None
    benchmark_anchor: date = date(2024, 1, 1)
    regions: tuple[str, ...] = ()
    countries: tuple[str, ...] = ()
    segments: tuple[str, ...] = ()
    states: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    local: bool = False
    us: bool = False
    min_properties: int = 5
    go_live_days: int = 90
    otb_days: int = 274
    pickup_days: int = 30

    def __post_init__(self) -> None:
        # Filters may be given as any sequence; tuples keep the scope hashable and immutable.
        for key in SEQUENCE_FIELDS:
            value = getattr(self, key)
            if isinstance(value, str):
                value = (value,)
            object.__setattr__(self, key, tuple(value or ()))

    @property
    def anchor(self) -> date:
        return self.cohort_anchor or self.start

    def replace(self, **changes) -> "Scope":
        return dataclasses.replace(self, **changes)

    def state_codes(self) -> tuple[str, ...]:
        """States given as codes or names, all turned into subdivision codes."""
        by_name = {name: code for code, name in STATE_CODE_TO_NAME.items()}
        return tuple(by_name.get(s, s) for s in self.states)

    @property
    def uses_native_revenue(self) -> bool:
        """Whether room money comes from the property's own currency column."""
        return self.local or self.us


DEFAULT_SCOPE = Scope()


def resolve(scope: Scope | None) -> Scope:
    return DEFAULT_SCOPE if scope is None else scope
