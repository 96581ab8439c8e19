"""The command line: run the analysis, a single query, a comparison or a load against a data folder."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillshift.jobs.upload_folder import load_upload_folder
from tillshift.operators.comparison import before_after
from tillshift.operators.periods import EventWindow
from tillshift.plans.analysis.queries import SECTIONS, run_full_analysis
from tillshift.plans.directory import QUERIES
from tillshift.plans.impact.queries import DIMENSIONS
from tillshift.plans.inputs import read_clean_sales
from tillshift.plans.loading.queries import clean_weekly_sales
from tillshift.session import build_session
from tillshift.sources.inputs import CSV_OPTIONS, FILE_FORMATS
from tillshift.sources.warehouse import Warehouse


def main() -> None:
    """Run the CLI, then stop Spark so streaming state stores are closed before their files are deleted."""
    try:
        run_command(sys.argv[1:])
    finally:
        if spark := SparkSession.getActiveSession():
            spark.stop()


def run_command(argv: Sequence[str]) -> None:
    """Parse the arguments, run the selected command, and print or write its result."""
    options = _build_parser().parse_args(argv)
    result_df = options.command(options)
    if result_df is None:
        return
    if options.output:
        result_df.write.save(
            options.output,
            options.format,
            **(CSV_OPTIONS if options.format == "csv" else {}),
        )
    else:
        result_df.show(options.show, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillshift", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    data_parser = _data_arguments()
    warehouse_parser = _warehouse_arguments(required=True)
    result_parser = _result_arguments()
    add_command("list", _list)

    analyse_parser = add_command(
        "analyse", _analyse, data_parser, warehouse_parser, result_parser
    )
    analyse_parser.add_argument(
        "--section",
        action="append",
        choices=SECTIONS,
        help="run only this; may be repeated",
    )
    analyse_parser.add_argument(
        "--afresh", action="store_true", help="also redo outputs that are up to date"
    )

    clean_parser = add_command(
        "clean", _clean, data_parser, warehouse_parser, result_parser
    )
    clean_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable date"
    )

    run_parser = add_command(
        "run", _run, _warehouse_arguments(required=False), result_parser
    )
    run_parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from 'tillshift list'"
    )
    run_parser.add_argument("data", help="the folder of input tables, or a warehouse")
    run_parser.add_argument(
        "--every",
        help="keep a stream running, with a batch at this interval, such as '10 minutes'",
    )

    compare_parser = add_command("compare", _compare, data_parser, result_parser)
    compare_parser.add_argument(
        "--date", required=True, type=date.fromisoformat, help="the event's first day"
    )
    compare_parser.add_argument(
        "--weeks", required=True, type=int, help="how many weeks to take on each side"
    )
    compare_parser.add_argument(
        "--by",
        nargs="+",
        default=[],
        choices=("year", *DIMENSIONS),
        help="group by these",
    )
    compare_parser.add_argument(
        "--years",
        nargs="+",
        type=int,
        help="take the same weeks of these years instead",
    )
    compare_parser.add_argument(
        "--measure", default="sales", choices=("sales", "transactions")
    )

    uploads_parser = add_command(
        "load-uploads", _load_uploads, warehouse_parser, result_parser
    )
    uploads_parser.add_argument("folder", help="the folder of uploaded CSV files")
    uploads_parser.add_argument(
        "--apply",
        action="store_true",
        help="also replace their weeks in the clean table",
    )

    add_command("unused", _unused, warehouse_parser).add_argument(
        "table", help="the name of a stored table"
    )
    return parser


def _data_arguments() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("data", help="the folder of input tables, or a warehouse")
    return parser


def _warehouse_arguments(required: bool) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=required, help="the folder of stored tables"
    )
    parser.add_argument(
        "--namespace", help="also show stored tables in the catalog, under this name"
    )
    return parser


def _result_arguments() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--show", type=int, default=25, metavar="ROWS", help="how many rows to print"
    )
    parser.add_argument(
        "--output",
        help="a new folder to write the whole result to, instead of printing",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=FILE_FORMATS,
        help="the format of that output",
    )
    return parser


def _list(_: Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _analyse(options: Namespace) -> DataFrame:
    """Rebuild the clean table and store the standard reports, going on where a stopped run left off."""
    warehouse = _warehouse(options)
    sections = options.section or SECTIONS
    return run_full_analysis(
        warehouse.spark, options.data, warehouse, sections, resume=not options.afresh
    )


def _clean(options: Namespace) -> DataFrame:
    """Rebuild the clean table from the raw weekly report."""
    warehouse = _warehouse(options)
    return clean_weekly_sales(warehouse.spark, options.data, warehouse, options.strict)


def _run(options: Namespace) -> DataFrame:
    """Run one named query."""
    query = QUERIES[options.query]
    query_kwargs = {}
    if options.warehouse:
        query_kwargs["warehouse"] = _warehouse(options)
    if options.every:
        query_kwargs["every"] = options.every
    unsupported_options = (
        query_kwargs.keys() - inspect.signature(query).parameters.keys()
    )
    if unsupported_options:
        raise SystemExit(f"{options.query} takes no --{min(unsupported_options)}.")
    return query(build_session(options.master), options.data, **query_kwargs)


def _compare(options: Namespace) -> DataFrame:
    """Compare the weeks before any date with the weeks from it on."""
    window = EventWindow(options.date, options.weeks)
    clean_df = read_clean_sales(build_session(options.master), options.data)
    return before_after(clean_df, window, options.by, options.years, options.measure)


def _load_uploads(options: Namespace) -> DataFrame:
    """Load a folder's new and changed CSV files, and count their lines by status."""
    statuses_df, skipped_files = load_upload_folder(
        options.folder, _warehouse(options), options.apply
    )
    for file_name in skipped_files:
        print(
            f"Skipped {file_name}: a name that begins with '_' or '.' counts as hidden.",
            file=sys.stderr,
        )
    return statuses_df.groupBy("status").count().orderBy("status")


def _unused(options: Namespace) -> None:
    """List a stored table's superseded and half-written folders. Nothing is removed."""
    for folder in _warehouse(options).table(options.table).unused_folders():
        print(folder)


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(
        build_session(options.master), options.warehouse, options.namespace
    )
