"""Tests for parsing, loading and applying uploaded CSV lines. The malformed lines are synthetic."""

import os
from datetime import date

import pytest

from tests.support.building import change_row, create_input_df, sale_row, upload_rows
from tests.support.comparing import assert_rows
from tests.support.settings import session_settings, stopping_at
from tillshift.jobs.corrections import merge_changes
from tillshift.jobs.rebuild import rebuild_clean_table
from tillshift.jobs.tables import clean_table
from tillshift.jobs.upload_folder import load_upload_folder
from tillshift.jobs.uploads import (
    LOADED_TABLE,
    QUARANTINE_TABLE,
    apply_uploads,
    load_lines,
)
from tillshift.operators.uploads import HEADER, parse_lines
from tillshift.sources.schemas import (
    RAW_COLUMNS,
    SALES_CHANGES,
    UPLOAD_LINES,
    WEEKLY_SALES,
)

VALID_LINE = "15-06-20,NORTH,Retail,C1,New,2,10"

STATUSES = {
    None: "blank",
    "": "blank",
    "\ufeff": "blank",
    HEADER: "header",
    "\ufeff" + HEADER: "header",
    HEADER.upper(): "bad_date",
    " ": "bad_shape",
    VALID_LINE: "ok",
    "\ufeff" + VALID_LINE: "ok",
    "\ufeff\ufeff" + VALID_LINE: "bad_date",
    VALID_LINE + ",": "bad_shape",
    VALID_LINE + "\n": "bad_number",
    ",,,,,,": "ok",
    ",,,,,": "bad_shape",
    ',NO"RTH,,,,,': "bad_shape",
    ',"NORTH,,,,,': "bad_shape",
    ',"NORTH" ,,,,,': "bad_shape",
    ',""NORTH",,,,,': "bad_shape",
    ',"' + 'a,""' * 100_000 + '",,,,,': "ok",
    ',"' + 'a,""' * 100_000 + ",,,,,": "bad_shape",
    "31-02-20,,,,,n/a,": "bad_date",
    " ,,,,,,": "bad_date",
    ",,,,,,812.50": "bad_number",
    ",,,,,1e4,": "bad_number",
    ",,,,,+1,1": "bad_number",
    ",,,,,1, 1": "bad_number",
    ",,,,,,-" + "9" * 18: "ok",
    ",,,,,," + "1" * 19: "bad_number",
}

SALES = [
    sale_row(25, 1),
    sale_row(25, 2, platform="Shopify"),
    sale_row(25, 3, region="north"),
    sale_row(24, 4),
    sale_row(25, 5, None),
]
FIRST_UPLOAD = upload_rows(
    1, "15/6/20,NORTH,Retail,C1,New,1,10", "22-06-20,NORTH,Retail,C1,New,1,11"
)
LATE = upload_rows(
    2,
    *["15.06.20,NORTH,Kiosk,null,New,1,20"] * 2,
    "15-06-20,,Retail,C1,New,1,21",
    "08-06-20,NORTH,,,,x,",
)
EXPECTED_AFTER_UPLOADS = [(3, None), (4, None), (5, None), (11, 1), (20, 2), (20, 2)]


def test_parse_lines_assigns_first_matching_status(spark):
    parsed_df = parse_lines(
        create_input_df(spark, UPLOAD_LINES, upload_rows(1, *STATUSES))
    )
    assert_rows(
        parsed_df.select("line_no", "status"), enumerate(STATUSES.values(), start=1)
    )


def test_fields_are_unquoted_and_otherwise_preserved(spark):
    lines_df = create_input_df(
        spark,
        UPLOAD_LINES,
        upload_rows(
            1, '" 8/6/20","A, ""B""", Retail,null,"",,"-007"', "junk,A,B,C,D,1,2"
        ),
    )
    expected = [
        (date(2020, 6, 8), 'A, "B"', " Retail", "null", None, None, -7),
        (None,) * 7,
    ]
    assert_rows(parse_lines(lines_df).select(*RAW_COLUMNS), expected)


def test_reload_appends_only_new_lines(spark, warehouse):
    first_upload = upload_rows(1, HEADER, VALID_LINE, VALID_LINE, "junk", "")
    for lines in (first_upload, first_upload, upload_rows(2, VALID_LINE, "junk")):
        load_lines(create_input_df(spark, UPLOAD_LINES, lines), warehouse)
    assert_rows(
        warehouse.table(LOADED_TABLE).read().select("line_id", "sales"),
        [(1002, 10), (1003, 10), (2001, 10)],
    )
    quarantined_df = (
        warehouse.table(QUARANTINE_TABLE).read().drop("line_id", "file_group")
    )
    assert_rows(
        quarantined_df, [(1, 4, "junk", "bad_shape"), (2, 2, "junk", "bad_shape")]
    )


@pytest.mark.parametrize(
    "deliveries",
    [[FIRST_UPLOAD + LATE] * 2, [FIRST_UPLOAD, LATE], [LATE, FIRST_UPLOAD]],
    ids=["together, twice", "in order", "reversed"],
)
def test_latest_file_overwrites_rows_for_same_region_and_date(
    spark, warehouse, deliveries
):
    rebuild_clean_table(create_input_df(spark, WEEKLY_SALES, SALES), warehouse)
    for lines in deliveries:
        table = apply_uploads(create_input_df(spark, UPLOAD_LINES, lines), warehouse)
    assert_rows(table.read().select("sales", "file_id"), EXPECTED_AFTER_UPLOADS)


def test_interrupted_refresh_can_be_retried_and_then_corrected(spark, warehouse):
    rebuild_clean_table(create_input_df(spark, WEEKLY_SALES, SALES), warehouse)
    lines_df = create_input_df(spark, UPLOAD_LINES, FIRST_UPLOAD + LATE)
    with stopping_at("clean_weekly_sales"):
        apply_uploads(lines_df, warehouse)
    apply_uploads(lines_df, warehouse)
    table = merge_changes(
        create_input_df(
            spark, SALES_CHANGES, [change_row(7, "upsert", 1, sale_row(25, 30))]
        ),
        warehouse,
    )
    expected = [(*row, None) for row in EXPECTED_AFTER_UPLOADS] + [(30, None, 7)]
    assert_rows(table.read().select("sales", "file_id", "change_id"), expected)


def write_upload_file(
    folder, file_name: str, mtime: int, lines: list[str], ending: str = "\n"
) -> None:
    (folder / file_name).write_bytes(ending.join(lines).encode())
    os.utime(folder / file_name, (mtime, mtime))


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "uploads").mkdir()
    return tmp_path / "uploads"


def test_file_ids_follow_arrival_order_and_are_stable_after_interrupted_load(
    spark, warehouse, folder
):
    write_upload_file(
        folder,
        "z.csv",
        100,
        [HEADER, "", *(f"{VALID_LINE}{index}" for index in range(200))],
        ending="\r\n",
    )
    write_upload_file(folder, "a b.csv", 200, [VALID_LINE, "junk"])
    with stopping_at(QUARANTINE_TABLE):
        load_upload_folder(str(folder), warehouse)
    write_upload_file(folder, "late.csv", 50, [VALID_LINE])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        statuses_df = load_upload_folder(str(folder), warehouse).statuses

    assert_rows(
        statuses_df.groupBy("status").count(),
        [("ok", 202), ("header", 1), ("blank", 1), ("bad_shape", 1)],
    )
    expected = [(1, index + 3, int(f"10{index}")) for index in range(200)] + [
        (2, 1, 10),
        (3, 1, 10),
    ]
    assert_rows(
        warehouse.table(LOADED_TABLE)
        .read()
        .selectExpr("file_id", "line_id % 1024", "sales"),
        expected,
    )
    assert_rows(
        warehouse.table(QUARANTINE_TABLE)
        .read()
        .select("file_id", "line_no", "line_text"),
        [(2, 2, "junk")],
    )


def test_incremental_load_ingests_only_changed_files_and_skips_reading_untouched_files(
    spark, warehouse, folder
):
    rebuild_clean_table(create_input_df(spark, WEEKLY_SALES, []), warehouse)
    for mtime, file_name in enumerate(
        ("touched.csv", "changed.csv", "left alone.csv"), start=1
    ):
        write_upload_file(folder, file_name, mtime, [f"{VALID_LINE}{mtime}"])
    load_upload_folder(str(folder), warehouse, apply=True)

    write_upload_file(folder, "touched.csv", 9, [f"{VALID_LINE}1"])
    write_upload_file(folder, "changed.csv", 8, [f"{VALID_LINE}4"])
    # Size and mtime are unchanged, so the new content would only be detected if the file were re-read.
    write_upload_file(folder, "left alone.csv", 3, [f"{VALID_LINE}9"])
    write_upload_file(folder, "_b.csv", 7, [VALID_LINE])
    statuses_df, skipped_files = load_upload_folder(str(folder), warehouse, apply=True)

    assert skipped_files == ["_b.csv"]
    assert_rows(statuses_df.select("file_id", "sales"), [(4, 104)])
    assert_rows(
        warehouse.table(LOADED_TABLE).read().select("file_id", "sales"),
        [(1, 101), (2, 102), (3, 103), (4, 104)],
    )
    assert_rows(clean_table(warehouse).read().select("file_id", "sales"), [(4, 104)])
    assert load_upload_folder(str(folder), warehouse).statuses.isEmpty()
    with pytest.raises(ValueError, match="cannot also take upload_lines"):
        load_lines(create_input_df(spark, UPLOAD_LINES, FIRST_UPLOAD), warehouse)
