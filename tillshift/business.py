"""Grocer-specific business constants used by the named reports. Operators take them as parameters."""

from datetime import date

from tillshift.operators.periods import EventWindow
from tillshift.operators.quality import Expectations

# Date of the packaging change and its ID in the business events table.
CHANGE_DATE = date(2020, 6, 15)
CHANGE_EVENT_ID = 1

FOUR_WEEKS = EventWindow(CHANGE_DATE, 4)
TWELVE_WEEKS = EventWindow(CHANGE_DATE, 12)

# Control years (unaffected by the change) and the full reporting period.
CONTROL_YEARS = (2018, 2019)
YEARS = (*CONTROL_YEARS, CHANGE_DATE.year)
FIRST_WEEK = date(2018, 1, 1)
LAST_WEEK = date(2020, 12, 28)

RETAIL = "Retail"
PLATFORMS = (RETAIL, "Shopify")
CUSTOMER_TYPES = ("New", "Existing", "Guest")

EXPECTATIONS = Expectations(YEARS, PLATFORMS, CUSTOMER_TYPES)
