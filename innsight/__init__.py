"""innsight: hotel-market benchmarking on Spark.

Room-weighted ADR, RevPAR and occupancy, like-for-like growth, on-the-books pace and pickup,
benchmarks by region, country, state and hotel class, booking behaviour, channel economics,
cancellations, department revenue, upsells and check-in adoption, over a tenure-based property
cohort with small groups suppressed.  Every analysis is a lazy DataFrame built from native Spark
expressions; the analyses live in :mod:`innsight.plans`, one module per theme.
"""

from innsight.scope import DEFAULT_SCOPE, Scope

__all__ = ["Scope", "DEFAULT_SCOPE"]
