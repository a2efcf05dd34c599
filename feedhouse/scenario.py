"""Fixed dates and timestamps used by the predefined queries.

Jobs and operators take these as arguments. The queries pin them so that results depend only on
the input tables, never on the run date.
"""

from datetime import date, datetime

# Two consecutive nightly builds, an hour after market close.
PREVIOUS_BUILD = datetime(2026, 7, 1, 16)
CURRENT_BUILD = datetime(2026, 7, 2, 16)

# The current build, a day later and a week later.
FRESHNESS_CHECK_TIMES = (
    CURRENT_BUILD,
    datetime(2026, 7, 3, 16),
    datetime(2026, 7, 9, 16),
)

TRADING_DAY = date(2026, 7, 2)
CLOSED_DAY = date(2026, 7, 3)

# Start and end dates, both inclusive.
BACKFILL_RANGE = (date(2026, 1, 1), date(2026, 7, 2))
RELOAD_RANGE = (date(2026, 6, 28), date(2026, 7, 6))

# Forecasts are trained on observations before this time and evaluated on the rest.
HOLDOUT_START = datetime(2026, 7, 2)

# Timestamps that split the weather polls into three hourly loads.
POLL_BOUNDARIES = (CURRENT_BUILD, datetime(2026, 7, 4, 15))

# The earliest weather date retained in the lake when older partitions are archived.
ARCHIVE_CUTOFF = date(2026, 6, 18)
