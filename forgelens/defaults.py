"""Default reporting dates. Every job that uses one also takes it as an argument.

Reports never depend on the system clock, so reruns over the same data are deterministic.
All dates and times are UTC.
"""

from datetime import date, datetime

# Reference timestamp for measuring idle time and freshness.
AS_OF = datetime(2025, 1, 1)

# Load timestamps that separate consecutive incremental loads.
LOAD_BOUNDARIES = (datetime(2024, 7, 1), datetime(2024, 12, 25))

# The month that still receives corrections and is rebuilt after a full write.
OPEN_MONTH = date(2024, 12, 1)

# Models are trained on data before this timestamp and score the data from then on.
TRAINING_CUTOFF = datetime(2024, 7, 1)

# The first Monday of the pull request forecast.
FORECAST_START = date(2024, 10, 7)
