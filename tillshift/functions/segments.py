"""Derive customer attributes from segment codes such as C1 or F3."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillshift.functions.columns import ColumnOrName, as_column

UNKNOWN = "Unknown"

# Placeholder string that the raw report uses for an unknown segment.
MISSING_SEGMENT = "null"

# A segment code's first character encodes the household type, and its last character the age band.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}


def clean_segment(segment: ColumnOrName) -> Column:
    """Replace the placeholder string 'null' with 'Unknown'. Actual nulls are preserved."""
    code = as_column(segment)
    return F.when(code == MISSING_SEGMENT, UNKNOWN).otherwise(code)


def demographic(segment: ColumnOrName) -> Column:
    """Map a segment code to 'Couples', 'Families' or 'Unknown'. Matching is case- and whitespace-sensitive."""
    return _map_code_to_label(as_column(segment).startswith, DEMOGRAPHICS)


def age_band(segment: ColumnOrName) -> Column:
    """Map a segment code to 'Young Adults', 'Middle Aged', 'Retirees' or 'Unknown'."""
    return _map_code_to_label(as_column(segment).endswith, AGE_BANDS)


def _map_code_to_label(
    matches: Callable[[str], Column], labels: Mapping[str, str]
) -> Column:
    return F.coalesce(
        *(F.when(matches(code), label) for code, label in labels.items()),
        F.lit(UNKNOWN)
    )
