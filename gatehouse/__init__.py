"""Ticketing analytics for one venue, built on Spark.

The package turns landed ticketing, scan, web-analytics, budget and legacy data
into an anonymised one-row-per-ticket fact and the summaries, reports and audits
built on it.  Every operator is a DataFrame (or Structured Streaming)
transformation; I/O stays at the edges in ``sources`` and ``plans``.
"""

from gatehouse.config import VenueRules, DEFAULT_RULES

__all__ = ["VenueRules", "DEFAULT_RULES"]
