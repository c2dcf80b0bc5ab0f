"""timeclerk: workforce attendance analytics as Spark DataFrame jobs.

Loads and validates HR tables, labels each employee-day present, late or
absent against shift rules (in batch or as records stream in), applies
corrections and backfills, builds business-day rosters, checks integrity, and
produces monthly attendance, lateness, absence, hours and badge-punch reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
