"""Models trained on the event archive."""

from datetime import date

# Models evaluated on a time-based holdout are trained only on events before this date (UTC).
TRAINING_CUTOFF = date(2025, 2, 17)
