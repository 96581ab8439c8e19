"""Test exact arithmetic and calendar expressions against plain Python equivalents."""

from datetime import date, timedelta
from fractions import Fraction

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.comparing import assert_rows
from tillshift.functions import dates
from tillshift.functions.arithmetic import (
    clamp,
    percent_change,
    ratio,
    truncated_ratio,
    rounded_integer_ratio,
    to_wide_decimal,
)

MAX_LONG = 2**63 - 1
INTEGERS = st.one_of(st.integers(-400, 400), st.integers(-MAX_LONG, MAX_LONG))
TIES = [
    (201, 200),
    (-201, 200),
    (201, -200),
    (1, 8),
    (5, 2),
    (-5, 2),
    (1530, 1600),
    (201 * 10**16, 200 * 10**16),
]
NEAR_TIES = [(10**16, 2 * 10**18 + 1), (4 * 10**18, 8 * 10**18 + 1)]
EXTREMES = [
    (MAX_LONG, 1),
    (-MAX_LONG, 1),
    (MAX_LONG, -MAX_LONG),
    (4 * 10**16, -1),
    (4 * 10**16 + 1, 3),
    (0, 5),
    (5, 0),
]


def round_half_up(value: Fraction, places: int) -> Fraction:
    units = int(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(pairs=st.lists(st.tuples(INTEGERS, INTEGERS), min_size=100, max_size=200))
@example(pairs=TIES + NEAR_TIES + EXTREMES)
def test_division_is_exact_across_bigint_range(spark, pairs):
    df = spark.createDataFrame(
        pa.table({"n": [n for n, _ in pairs], "d": [d for _, d in pairs]})
    )
    expressions = [
        ratio("n", "d"),
        rounded_integer_ratio("n", "d"),
        truncated_ratio("n", "d"),
        percent_change("d", "n"),
    ]
    for n, d, *actual in df.select("n", "d", *expressions).collect():
        if d == 0:
            assert actual == [None] * 4
        else:
            exact = Fraction(n, d)
            assert actual == [
                round_half_up(exact, 2),
                round_half_up(exact, 0),
                int(exact),
                float(round_half_up(100 * (exact - 1), 2)),
            ]


def test_null_operand_returns_null(spark):
    df = spark.createDataFrame(pa.table({"n": [None, 1], "d": [1, None]}))
    assert_rows(
        df.select(ratio("n", "d"), percent_change("n", "d")), [(None, None)] * 2
    )


def test_division_is_exact_for_product_exceeding_64_bits(spark):
    product = to_wide_decimal(F.lit(MAX_LONG)) * (MAX_LONG - 1)
    assert_rows(
        spark.range(1).select(rounded_integer_ratio(product, F.lit(MAX_LONG))),
        [(MAX_LONG - 1,)],
    )


def test_clamp_preserves_null(spark):
    df = spark.createDataFrame(pa.table({"x": [-3.0, 0.5, 3.0, None]}))
    assert_rows(df.select(clamp("x", 1.0)), [(-1.0,), (0.5,), (1.0,), (None,)])


def test_calendar_expressions_over_a_leap_year(spark):
    days = [date(2019, 12, 25) + timedelta(days=offset) for offset in range(380)]
    result_df = spark.createDataFrame(pa.table({"day": [*days, None]})).select(
        "day",
        dates.week_start("day"),
        dates.week_from_new_year("day"),
        dates.day_of_week("day"),
        dates.day_name("day"),
        dates.month_name("day"),
        dates.month_from_name(dates.month_name("day")),
    )
    expected = [
        (
            day,
            day - timedelta(days=day.weekday()),
            (day - date(day.year, 1, 1)).days // 7 + 1,
            day.isoweekday() % 7,
            f"{day:%A}".lower().ljust(9),
            f"{day:%B}".lower().ljust(9),
            day.month,
        )
        for day in days
    ]
    assert_rows(result_df, [*expected, (None,) * 7])
