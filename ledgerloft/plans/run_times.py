"""Default run timestamps and cutoff dates for the built-in queries."""

from datetime import date, datetime

RUN_AT = datetime(2025, 2, 1)
DAILY_RUNS = (RUN_AT, datetime(2025, 2, 2))
SCALER_SAVED_AT = date(2024, 7, 1)
SERVING_STARTS_AT = date(2023, 9, 1)
BASELINE_TEST_START = date(2023, 10, 1)
FORECAST_QUARTER = (date(2024, 10, 1), date(2025, 1, 1))
MONTHLY_CUTOFFS = (*[date(2024, month, 1) for month in range(2, 13)], date(2025, 1, 1))
