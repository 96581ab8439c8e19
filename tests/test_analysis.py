"""End-to-end tests for the resumable analysis pipeline and the CLI."""

from datetime import datetime

import pytest

from tests.support.building import (
    change_row,
    checkout_row,
    append_input_file,
    sale_row,
    upload_rows,
    weekly_sale_rows,
)
from tests.support.comparing import assert_rows
from tests.support.settings import stopping_at
from tillshift.cli import run_command
from tillshift.jobs.tables import clean_table
from tillshift.plans.analysis.queries import (
    REPORTS,
    refresh_analysis_from_feeds,
    run_full_analysis,
)
from tillshift.plans.directory import QUERIES
from tillshift.sources.schemas import (
    CHECKOUTS,
    CLEAN_WEEKLY_SALES,
    SALES_CHANGES,
    UPLOAD_LINES,
    WEEKLY_SALES,
)
from tillshift.streaming.feeds import ingest_new_files

EXPECTED_OUTPUTS = {CLEAN_WEEKLY_SALES: "cleansing"}
EXPECTED_OUTPUTS |= {
    report.__name__: section
    for section, reports in REPORTS.items()
    for report in reports
}


@pytest.fixture
def data_dir(tmp_path):
    rows = [
        row
        for year in (2018, 2019, 2020)
        for row in weekly_sale_rows({24: year, 25: 1000}, year)
    ]
    append_input_file(tmp_path / "data", WEEKLY_SALES, [*rows, sale_row("junk", 1)])
    return tmp_path / "data"


def test_standalone_section_reads_latest_stored_clean_table(spark, data_dir, warehouse):
    def compute_sales_after_change():
        assert run_full_analysis(spark, "/nowhere", warehouse, ["impact"]).count() == 5
        return (
            warehouse.table("impact_by_region").read().first().sale_12_week_after_change
        )

    with pytest.raises(FileNotFoundError):
        compute_sales_after_change()
    run_full_analysis(spark, str(data_dir), warehouse, ["cleansing"])
    assert compute_sales_after_change() == 1000
    append_input_file(data_dir, WEEKLY_SALES, [sale_row(26, 5)])
    run_full_analysis(spark, str(data_dir), warehouse, ["cleansing"])
    assert compute_sales_after_change() == 1005


def test_streaming_rebuild_and_merge_share_one_clean_table(spark, tmp_path, warehouse):
    def run_query(name: str):
        return QUERIES[name](spark, str(tmp_path), warehouse)

    def compute_percent_change(*sections: str) -> float:
        run_full_analysis(spark, str(tmp_path), warehouse, sections)
        return warehouse.table("impact_by_region").read().first().percent_change

    append_input_file(tmp_path, WEEKLY_SALES, weekly_sale_rows({24: 100, 25: 50}))
    run_query("stream_clean_weekly_sales")
    append_input_file(tmp_path, WEEKLY_SALES, [sale_row(26, 70)])
    assert compute_percent_change("cleansing", "impact") == 20.0
    append_input_file(
        tmp_path, SALES_CHANGES, [change_row(1, "upsert", 1, sale_row(25, 10))]
    )
    run_query("merge_sales_changes")
    assert compute_percent_change("impact") == -20.0
    append_input_file(tmp_path, WEEKLY_SALES, weekly_sale_rows({25: 999, 27: 5}))
    assert_rows(
        run_query("stream_clean_weekly_sales").select("sales"),
        [(100,), (10,), (70,), (5,)],
    )


INPUT_TABLES = {
    WEEKLY_SALES: [
        *weekly_sale_rows({23: 1, 24: 100, 25: 2, 26: 3, 27: 4}),
        sale_row(25, 5, platform="Shopify"),
        sale_row("junk", 6),
    ],
    UPLOAD_LINES: upload_rows(
        2, "15-06-20,NORTH,Retail,C1,New,1,20", "22-06-20,NORTH,Retail,C1,New,1,30"
    )
    + upload_rows(1, "22-06-20,NORTH,Retail,C1,New,1,31", "junk"),
    SALES_CHANGES: [
        change_row(1, "upsert", 1, sale_row(25, 50)),
        change_row(2, "delete", 1, sale_row(23, None)),
    ],
}


@pytest.mark.parametrize(
    "order",
    [
        (SALES_CHANGES, UPLOAD_LINES, WEEKLY_SALES),
        (WEEKLY_SALES, SALES_CHANGES, UPLOAD_LINES),
    ],
)
def test_precedence_is_changes_then_uploads_then_weekly_sales_in_any_arrival_order(
    tmp_path, warehouse, order
):
    append_input_file(tmp_path, WEEKLY_SALES, [])
    for feed in order:
        append_input_file(tmp_path, feed, INPUT_TABLES[feed])
        table = ingest_new_files(str(tmp_path), warehouse)
    assert_rows(
        table.read().select("week_number", "sales"),
        [(24, 100), (25, 50), (26, 30), (27, 4), (None, 6)],
    )


def test_interrupted_refresh_resumes_without_stale_reports(spark, tmp_path, warehouse):
    for feed, rows in INPUT_TABLES.items():
        append_input_file(tmp_path, feed, rows)
    refresh_analysis_from_feeds(spark, str(tmp_path), warehouse)
    append_input_file(tmp_path, WEEKLY_SALES, [sale_row(28, 7)])
    with stopping_at(CLEAN_WEEKLY_SALES, after_commit=True):
        refresh_analysis_from_feeds(spark, str(tmp_path), warehouse)
    append_input_file(
        tmp_path,
        SALES_CHANGES,
        [*INPUT_TABLES[SALES_CHANGES], change_row(3, "upsert", 2, sale_row(25, 49))],
    )

    reports_df = refresh_analysis_from_feeds(spark, str(tmp_path), warehouse)

    assert_rows(reports_df.drop("report_name", "value"), [(100, 90, -10.0)] * 5)
    load_id = clean_table(warehouse).manifest.load
    assert all(
        warehouse.table(name).source.endswith(load_id)
        for name in EXPECTED_OUTPUTS
        if name != CLEAN_WEEKLY_SALES
    )
    assert_rows(
        warehouse.table("quarantined_upload_lines").read().select("line_text"),
        [("junk",)],
    )


def test_rejects_unknown_section(spark, data_dir):
    with pytest.raises(ValueError, match="sections must be"):
        run_full_analysis(spark, str(data_dir), sections=["exploring"])


def test_cli_lists_all_queries(capsys):
    run_command(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_cli_compares_sales_around_custom_date(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "compared")
    compare_args = "--date 2020-06-17 --weeks 1 --years 2018 2019 --by year".split()
    run_command(
        [
            "compare",
            str(data_dir),
            *compare_args,
            "--output",
            output_path,
            "--format",
            "csv",
        ]
    )
    expected = [
        ("2018", "2018", "1000", "-1018", "-50.45"),
        ("2019", "2019", "1000", "-1019", "-50.47"),
    ]
    assert_rows(spark.read.csv(output_path, header=True), expected)


def test_cli_rejects_option_unsupported_by_query(data_dir):
    with pytest.raises(SystemExit, match="takes no --every"):
        run_command(["run", "impact_by_region", str(data_dir), "--every", "1 minute"])


def test_cli_recomputes_outputs_only_when_forced(data_dir, warehouse, capsys):
    command = [
        "analyse",
        str(data_dir),
        "--warehouse",
        warehouse.folder,
        "--section",
        "cleansing",
    ]
    for args, expected_version in (
        (command, 1),
        (command, 1),
        ([*command, "--afresh"], 2),
    ):
        run_command(args)
        assert clean_table(warehouse).manifest.version == expected_version
    capsys.readouterr()
    run_command(["unused", CLEAN_WEEKLY_SALES, "--warehouse", warehouse.folder])
    assert len(capsys.readouterr().out.splitlines()) == 7


def test_cli_builds_report_from_checkouts_and_uploads(spark, warehouse, tmp_path):
    sunday_night = datetime(2020, 6, 14, 23, 59, 59, 999_999)
    append_input_file(
        tmp_path,
        CHECKOUTS,
        [checkout_row(1, sunday_night, 925)] * 2 + [checkout_row(2, sunday_night, 25)],
    )
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "north.csv").write_text(
        "15-06-20,NORTH,Retail,C1,New,1,8\n"
    )
    warehouse_args = ["--warehouse", warehouse.folder]

    run_command(["run", "weekly_sales_from_checkouts", str(tmp_path), *warehouse_args])
    run_command(["clean", warehouse.folder, "--strict", *warehouse_args])
    run_command(["load-uploads", str(tmp_path / "uploads"), "--apply", *warehouse_args])
    run_command(
        [
            "run",
            "impact_by_region",
            warehouse.folder,
            "--output",
            str(tmp_path / "report"),
        ]
    )

    assert_rows(spark.read.parquet(str(tmp_path / "report")), [("NORTH", 10, 8, -20.0)])
