"""The request object: defaults, normalisation and state lookup."""

from __future__ import annotations

from datetime import date

from innsight.scope import DEFAULT_SCOPE, Scope


def test_defaults():
    assert (DEFAULT_SCOPE.start, DEFAULT_SCOPE.end, DEFAULT_SCOPE.as_of) == (
        date(2024, 1, 1), date(2026, 6, 1), date(2026, 6, 1))
    assert DEFAULT_SCOPE.years == (2024, 2025, 2026)
    assert DEFAULT_SCOPE.anchor == DEFAULT_SCOPE.start
    assert Scope(cohort_anchor=date(2025, 1, 1)).anchor == date(2025, 1, 1)


def test_filters_given_as_lists_or_strings_become_tuples():
    scope = Scope(countries=["United Kingdom"], segments="City", years=[2025, 2026])
    assert scope.countries == ("United Kingdom",)
    assert scope.segments == ("City",)
    assert scope.years == (2025, 2026)
    assert hash(scope) == hash(Scope(countries=("United Kingdom",), segments=("City",), years=(2025, 2026)))
    assert scope.replace(regions=["Europe"]).regions == ("Europe",)


def test_states_by_name_or_code():
    assert Scope(states=["California", "US-NY", "US-PR"]).state_codes() == ("US-CA", "US-NY", "US-PR")


def test_native_revenue_in_local_and_us_scopes():
    assert not DEFAULT_SCOPE.uses_native_revenue
    assert Scope(local=True).uses_native_revenue and Scope(us=True).uses_native_revenue
