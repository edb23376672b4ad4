"""Default parameters of the jobs.

``AS_OF`` is the clock of the bundled sample tables; pass ``as_of`` for live runs. The
thresholds are the service's own defaults.
"""

AS_OF = "2025-03-10 21:30:00"
ARCHIVE_START = "2025-03-08 00:00:00"
HOURS_BACK = 24
TRENDING_N = 1000
KEEP_DAYS = 365
SUMMARY_TOP_N = 50
