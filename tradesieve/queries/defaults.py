"""Default timestamps for query parameters, chosen for a January 2024 data export."""

from datetime import datetime

MONTH_START = datetime(2024, 1, 1)
MID_MONTH = datetime(2024, 1, 16)
TRAINING_END = datetime(2024, 1, 22)
MONTH_END = datetime(2024, 2, 1)

INCREMENT_TIMES = (datetime(2024, 1, 10), datetime(2024, 1, 20), MONTH_END)
