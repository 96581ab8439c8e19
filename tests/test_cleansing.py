"""Test cleansing and validation of raw weekly sales. All corrupt values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.building import create_clean_df, create_input_df, sale_row
from tests.support.comparing import assert_rows, row_multiset
from tillshift import Warehouse, read_input
from tillshift.business import EXPECTATIONS
from tillshift.jobs.rebuild import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    rebuild_clean_table,
    validate,
)
from tillshift.jobs.tables import clean_table
from tillshift.operators.cleansing import DateParseError, with_calendar_columns
from tillshift.sources.schemas import CLEAN_COLUMNS, WEEKLY_SALES


def parse_date_texts(spark, date_strings) -> dict:
    parsed = with_calendar_columns(
        create_input_df(
            spark, WEEKLY_SALES, [sale_row(text, 1) for text in date_strings]
        )
    ).toArrow()
    assert parsed.num_rows == len(date_strings)
    return dict(
        zip(parsed["week_date_text"].to_pylist(), parsed["week_date"].to_pylist())
    )


def test_parses_valid_dates_and_returns_null_for_invalid_dates(spark):
    def get_expected_date(day: int, month: int, year: int) -> date | None:
        try:
            return date(year + (1900 if year >= 70 else 2000), month, day)
        except ValueError:
            return None

    expected_dates = {
        text: get_expected_date(day, month, year)
        for day in range(33)
        for month in range(14)
        for year in (0, 19, 20, 69, 70, 99)
        for text in (
            f"{day}/{month}/{year:02}",
            f"{day:02}-{month:02}-{year:02}",
            f" {day}.{month:02}-{year:02} ",
        )
    }
    assert parse_date_texts(spark, expected_dates) == expected_dates


def test_unsupported_date_formats_parse_to_null(spark):
    date_strings = [
        None,
        "",
        "junk",
        "2020-06-15",
        "15-06-2020",
        "15-06-2",
        "015-06-20",
        "15--06-20",
        "15 06 20",
    ]
    date_strings += [
        "15-06-20\n",
        "\t15-06-20",
        "\u00a015-06-20",
        "+5-06-20",
        "\u0661-06-20",
        "15 -06-20",
    ]
    assert parse_date_texts(spark, date_strings) == dict.fromkeys(date_strings)


def test_derives_iso_week_with_calendar_month_and_year(spark):
    clean_df = create_clean_df(
        spark,
        [
            sale_row(text, 1)
            for text in ("15-06-20", "31-12-18", "28-12-20", "03-01-21", None)
        ],
    )
    expected = [
        (25, 6, 2020),
        (1, 12, 2018),
        (53, 12, 2020),
        (53, 1, 2021),
        (None, None, None),
    ]
    assert_rows(clean_df.select("week_number", "month_number", "year"), expected)


def test_maps_segment_codes_to_age_band_and_demographic(spark):
    expected_by_code = {
        "C1": ("C1", "Young Adults", "Couples"),
        "F2": ("F2", "Middle Aged", "Families"),
        "C3": ("C3", "Retirees", "Couples"),
        "F4": ("F4", "Retirees", "Families"),
        "null": ("Unknown", "Unknown", "Unknown"),
        "NULL": ("NULL", "Unknown", "Unknown"),
        None: (None, "Unknown", "Unknown"),
        "": ("", "Unknown", "Unknown"),
        "c1": ("c1", "Young Adults", "Unknown"),
        "C1 ": ("C1 ", "Unknown", "Couples"),
        "F12": ("F12", "Middle Aged", "Families"),
    }
    clean_df = create_clean_df(
        spark, [sale_row(25, 1, segment=code) for code in expected_by_code]
    )
    assert_rows(
        clean_df.select("segment", "age_band", "demographic"), expected_by_code.values()
    )


def test_computes_sales_per_transaction(spark):
    expected_averages = {
        (201, 200): "1.01",
        (-201, 200): "-1.01",
        (1, 8): "0.13",
        (10**18, 1): "1E18",
    }
    expected_averages |= {(10, 0): None, (None, 1): None}
    clean_df = create_clean_df(
        spark,
        [sale_row(25, sales, transactions=count) for sales, count in expected_averages],
    )
    assert_rows(
        clean_df.select("avg_transactions"),
        [(avg and Decimal(avg),) for avg in expected_averages.values()],
    )


def test_rebuild_overwrites_table_in_its_namespace(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "rebuilt")
    rebuild_clean_table(
        create_input_df(spark, WEEKLY_SALES, [sale_row(20, 1), sale_row(25, 2)]),
        warehouse,
    )
    rows = [sale_row(25, 3), sale_row(25, 3), sale_row("junk", 4)]
    stored_df = rebuild_clean_table(
        create_input_df(spark, WEEKLY_SALES, rows), warehouse
    ).read()
    assert stored_df.dtypes == list(CLEAN_COLUMNS.items())
    assert row_multiset(stored_df) == row_multiset(create_clean_df(spark, rows))
    assert row_multiset(
        spark.table("rebuilt.clean_weekly_sales").select(*CLEAN_COLUMNS)
    ) == row_multiset(stored_df)


def test_strict_rebuild_rejects_unparseable_dates_and_preserves_existing_table(
    spark, warehouse
):
    rebuild_clean_table(
        create_input_df(spark, WEEKLY_SALES, [sale_row(25, 1), sale_row(None, 2)]),
        warehouse,
        strict=True,
    )
    with pytest.raises(DateParseError, match="31-02-20"):
        rebuild_clean_table(
            create_input_df(spark, WEEKLY_SALES, [sale_row("31-02-20", 3)]),
            warehouse,
            strict=True,
        )
    assert_rows(clean_table(warehouse).read().select("sales"), [(1,), (2,)])


def test_validation_quarantines_only_fatal_violations_and_records_failed_rules(
    spark, warehouse
):
    accepted_rows = [
        sale_row(25, 5),
        sale_row(25, 5),
        sale_row(None, None, transactions=None),
        sale_row("16-06-20", -1),
    ]
    invalid_date_row = sale_row("junk", 7, region="")
    zero_transactions_row = sale_row(25, 9, transactions=0)
    report_df = validate(
        create_input_df(
            spark,
            WEEKLY_SALES,
            [*accepted_rows, invalid_date_row, zero_transactions_row],
        ),
        warehouse,
        EXPECTATIONS,
    )
    assert_rows(warehouse.table(ACCEPTED_TABLE).read(), accepted_rows)
    quarantined_df = (
        warehouse.table(QUARANTINE_TABLE)
        .read()
        .withColumn("broken_rules", F.array_join("broken_rules", " "))
    )
    assert_rows(
        quarantined_df,
        [
            (*invalid_date_row, "date_unreadable region_missing"),
            (*zero_transactions_row, "transactions_zero"),
        ],
    )
    assert_rows(
        report_df.filter("is_fatal"),
        [("date_unreadable", True, 1, 7), ("transactions_zero", True, 1, 9)],
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, warehouse, small_dir
):
    raw_df = read_input(spark, small_dir, WEEKLY_SALES)
    validate(raw_df, warehouse, EXPECTATIONS)
    accepted_df = warehouse.table(ACCEPTED_TABLE).read()
    quarantined_df = warehouse.table(QUARANTINE_TABLE).read()
    assert row_multiset(accepted_df) + row_multiset(
        quarantined_df.drop("broken_rules")
    ) == row_multiset(raw_df)
