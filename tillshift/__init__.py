"""Clean weekly retail sales data and measure the impact of business changes with PySpark."""

from tillshift.operators.cleansing import clean_weekly_sales
from tillshift.operators.comparison import before_after, year_over_year
from tillshift.operators.periods import ALL_YEARS, EventWindow
from tillshift.session import build_session
from tillshift.sources.inputs import read_input
from tillshift.sources.warehouse import Warehouse

__all__ = [
    "ALL_YEARS",
    "EventWindow",
    "Warehouse",
    "before_after",
    "build_session",
    "clean_weekly_sales",
    "read_input",
    "year_over_year",
]
