"""Default job parameters. Jobs never read the system clock, so reruns are reproducible."""

from datetime import date

# The date on which the tables were extracted and the incoming batch was received.
EXTRACT_DAY = date(2025, 12, 31)

# The last date covered by the desk event log.
PERIOD_END = date(2026, 3, 31)

# Train/test split dates: models are trained on earlier data and evaluated on the rest.
HALF_YEAR_CUTOFF = date(2025, 7, 1)
QUARTER_CUTOFF = date(2025, 10, 1)

# Default selection for the dashboard's genre filter.
FEATURED_GENRES = ("Морские хроники", "Звёздные саги")

SEED = 42
