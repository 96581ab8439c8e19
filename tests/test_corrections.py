"""Test merging corrections into the stored clean table."""

import pytest

from tests.support.building import change_row, create_input_df, sale_row
from tests.support.comparing import assert_rows
from tests.support.settings import stopping_at
from tillshift.jobs.corrections import QUARANTINE_TABLE, merge_changes
from tillshift.jobs.rebuild import rebuild_clean_table
from tillshift.jobs.tables import clean_table
from tillshift.sources.schemas import SALES_CHANGES, WEEKLY_SALES

SALES = [
    sale_row(20, 1),
    sale_row(20, 1),
    sale_row(24, 2),
    sale_row(25, 3, region=None),
    sale_row(25, 4, region=None),
    sale_row(None, 5),
]
OLDER_CHANGES = [
    change_row(9, "upsert", 1, sale_row(24, 20)),
    change_row(2, "upsert", 2, sale_row("15/6/20", 30, region=None)),
]
NEWER_CHANGES = [
    change_row(1, "delete", 2, sale_row(24, 99)),
    change_row(3, "upsert", 2, sale_row(25, 31, region=None)),
    change_row(4, "upsert", 2, sale_row(26, None)),
    change_row(5, "UPSERT", 3, sale_row(20, 99)),
    change_row(6, "delete", 3, sale_row(None, 99)),
]
EXPECTED_MERGED = [
    (20, 1, None),
    (20, 1, None),
    (25, 31, 3),
    (26, None, 4),
    (None, 5, None),
]


@pytest.fixture
def merge(spark, warehouse):
    """Seed the clean table with SALES; return a function that merges a feed and selects week, sales and change ID."""
    rebuild_clean_table(create_input_df(spark, WEEKLY_SALES, SALES), warehouse)

    def apply_changes(changes):
        table = merge_changes(create_input_df(spark, SALES_CHANGES, changes), warehouse)
        return table.read().select("week_number", "sales", "change_id")

    return apply_changes


@pytest.mark.parametrize(
    "feeds",
    [
        [OLDER_CHANGES + NEWER_CHANGES + NEWER_CHANGES] * 2,
        [OLDER_CHANGES, NEWER_CHANGES],
        [NEWER_CHANGES, OLDER_CHANGES],
    ],
    ids=["twice, with copies", "in order", "older feed last"],
)
def test_applies_latest_correction_regardless_of_feed_order_or_duplicates(
    merge, warehouse, feeds
):
    for feed in feeds:
        merged_df = merge(feed)
    assert_rows(merged_df, EXPECTED_MERGED)
    quarantined_df = (
        warehouse.table(QUARANTINE_TABLE)
        .read({"changed_month=2021-01-01"})
        .drop("changed_month")
    )
    reasons = {5: "bad_change_type", 6: "bad_date"}
    assert_rows(
        quarantined_df,
        [(*row, reasons[row[0]]) for row in max(feeds, key=len) if row[0] in reasons],
    )


def test_partitions_without_corrections_are_not_rewritten(merge, warehouse):
    partitions = {"year=2020/week_number=20"}
    files = clean_table(warehouse).read(partitions).inputFiles()
    merge(NEWER_CHANGES)
    assert files and clean_table(warehouse).read(partitions).inputFiles() == files


@pytest.mark.parametrize("table", ["current_corrections", "clean_weekly_sales"])
def test_interrupted_merge_can_be_retried(merge, warehouse, table):
    with stopping_at(table):
        merge(OLDER_CHANGES + NEWER_CHANGES)
    assert_rows(
        clean_table(warehouse).read().select("sales"), [row[-1:] for row in SALES]
    )
    assert_rows(merge(OLDER_CHANGES + NEWER_CHANGES), EXPECTED_MERGED)


def test_merge_requires_existing_clean_table(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        merge_changes(create_input_df(spark, SALES_CHANGES, NEWER_CHANGES), warehouse)
