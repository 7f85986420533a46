"""Defaults shared by the jobs."""

from datetime import date, datetime

# The instant the jobs treat as "now" when none is given: the end of the
# loaded period of payments and card events.
DEFAULT_AS_OF = datetime(2025, 11, 1, 0, 0, 0)
DEFAULT_AS_OF_DATE = date(2025, 11, 1)
# Start of the current period in drift and profile comparisons.
DEFAULT_CUT = datetime(2025, 10, 1, 0, 0, 0)
