"""Business calendar and labels. Reports pass these to operators, which hard-code no dates."""

from datetime import date

from tillcast.functions.dates import MovingHoliday, Period

FIRST_TRADING_DAY = date(2012, 7, 1)

# Growth is measured from the first to the last full trading year; forecasts start from the last.
FIRST_FULL_YEAR = 2013
BASE_YEAR = 2022
BACKCAST_YEARS = (2021, 2022)
HOLDOUT_YEARS = (2019, 2020, 2021, 2022)
HORIZON = Period(date(2023, 1, 1), date(2024, 7, 1))

# Fixed-date holidays that affect sales, as (month, day).
HOLIDAYS = ((1, 1), (5, 1), (11, 11), (12, 25))
# The day after the fourth Thursday of November. ML forecasts use it alongside the fixed holidays.
BLACK_FRIDAY = MovingHoliday(month=11, weekday=3, nth=4, days_after=1)
PEAK_DAYS = (*HOLIDAYS, BLACK_FRIDAY)

REGIONS = ("Coast", "Delta", "Highland")
LEDGER_MEASURES = ("revenue", "cogs")

# Fill values for nulls: an order item with no promotion, and a promotion covering all categories.
NO_PROMO = "NO_PROMO"
ALL_CATEGORIES = "ALL"
