"""Default run dates and seasons for the queries."""

from datetime import date, timedelta

RUN_DATE = date(2024, 9, 2)
WEEK_BEFORE = RUN_DATE - timedelta(weeks=1)
CURRENT_SEASON = RUN_DATE.year
LAST_FULL_SEASON = CURRENT_SEASON - 1
SEASON_START = date(CURRENT_SEASON, 1, 1)
