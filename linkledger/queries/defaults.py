"""Default dates and tenant list names for queries."""

from datetime import date, datetime

REPORT_DAY = date(2025, 2, 1)
RUN_TIME = datetime(2025, 2, 9, 23, 0, 0)
EARLIER_RUN_TIME = datetime(2025, 2, 9, 20, 0, 0)

# The last day with traffic, and its exclusive end timestamp.
LAST_DAY = date(2025, 2, 9)
END_OF_HISTORY = datetime(2025, 2, 10, 0, 0, 0)

# Models are trained on data from before these dates.
TRAINING_CUTOFF = date(2025, 2, 1)
FORECAST_START = date(2025, 2, 3)

# Tenant lists: scheduled runs process the active list; the empty list triggers discovery by name pattern.
ACTIVE_LIST = "active"
DISCOVERY_LIST = "empty"
