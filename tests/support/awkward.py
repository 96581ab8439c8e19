"""Generate a small synthetic dataset with every kind of invalid data the input schemas allow.

Most values are small so that ties, zero divisors and halfway rounding cases are common.
"""

from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

from tests.support.building import (
    append_input_file,
    monday,
    sale_row,
    upload_rows,
    weekly_sale_rows,
)
from tillshift.operators.uploads import HEADER
from tillshift.sources import schemas

# The two accented names look alike but use different Unicode normalization forms.
REGIONS = [
    "NORTH",
    "north",
    "NORTH ",
    "",
    "CAF\u00c9",
    "CAFE\u0301",
    'A, "B"',
    "\uff21",
    "\U0001f34e",
    None,
]
PLATFORMS = ["Retail"] * 6 + ["Shopify"] * 4 + ["retail", "", None]
SEGMENTS = ["C1", "F2", "C3", "F4", "null"] * 3 + [
    "Unknown",
    "NULL",
    "c1",
    "F12",
    "C9",
    " F2",
    "C1 ",
    "",
    None,
]
CUSTOMER_TYPES = ["New"] * 6 + ["Existing"] * 3 + ["Guest", "null", None]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "junk",
        "31-02-20",
        "29-02-19",
        "29-02-20",
        "0-6-20",
        "15-13-20",
        "015-06-20",
        "15-06-2020",
    ),
    *(
        "15-06-20\n",
        "\t15-06-20",
        "15 06 20",
        "\uff11-06-20",
        "01-01-70",
        "31-12-69",
        "31-12-18",
        "03-01-21",
    ),
    *("15-06-17", "22-06-21"),
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write all seven input tables, splitting weekly sales across two files."""
    rng = Random(seed)
    sales_rows = _weekly_sales(rng)
    append_input_file(data_dir, schemas.WEEKLY_SALES, sales_rows[::2])
    append_input_file(data_dir, schemas.WEEKLY_SALES, sales_rows[1::2])
    append_input_file(data_dir, schemas.SALES_CHANGES, _changes(rng, sales_rows))
    append_input_file(data_dir, schemas.UPLOAD_LINES, _upload_lines(rng))
    append_input_file(data_dir, schemas.CHECKOUTS, _checkouts(rng))
    append_input_file(data_dir, schemas.SALES_AREAS, _areas(rng))
    append_input_file(data_dir, schemas.BUSINESS_EVENTS, _events())
    append_input_file(data_dir, schemas.EVENT_ROLLOUTS, _rollouts(rng))


def _random_sale_row(rng: Random, week_start: date) -> tuple:
    day = week_start + timedelta(days=rng.choice([0] * 9 + [3, 6]))
    date_strings = [
        f"{day:%d-%m-%y}",
        f"{day.day}/{day.month}/{day:%y}",
        f" {day:%d.%m}-{day:%y}  ",
    ]
    return sale_row(
        rng.choice(date_strings),
        rng.choice([None, 0, -3, 1, 2, 5, 8, 8, 16, 40]),
        *(
            rng.choice(values)
            for values in (REGIONS, PLATFORMS, SEGMENTS, CUSTOMER_TYPES)
        ),
        transactions=rng.choice([None, 0, -2, 1, 1, 2, 8, 200]),
    )


def _weekly_sales(rng: Random) -> list[tuple]:
    week_starts = [monday(week) for week in (*range(-4, 5), *range(12, 38))]
    week_starts += [
        monday(week, year) for year in (2018, 2019) for week in (13, 24, 25, 36)
    ]
    rows = [
        _random_sale_row(rng, week_start)
        for week_start in week_starts
        for _ in range(30)
    ]
    rows += [
        sale_row(text, 7, region=rng.choice(REGIONS[:3])) for text in EDGE_CASE_DATES
    ]
    rows += rng.sample(rows, 60)
    rows += _boundary_case_rows(rng)
    rng.shuffle(rows)
    return rows


def _boundary_case_rows(rng: Random) -> list[tuple]:
    """Build sales rows in which each region exercises a boundary condition of a business rule."""
    constant_sales = dict.fromkeys(range(13, 37), 10)
    sales_2020_by_region = {
        "FLAT": constant_sales,
        "VAST": {week: 10**14 + rng.randrange(9) for week in constant_sales},
        "SPIKE": {week: 10 + week % 3 for week in constant_sales} | {14: 900, 17: 21},
        "ONE IDLE WEEK": constant_sales | {30: 0},
        "LATE START": constant_sales | {13: 0, 14: 0, 15: 0, 16: 0, 17: -1},
        "SILENT": {20: None, 30: None},
        "FROM ZERO": {20: 0, 30: 5},
        "TO ZERO": {20: 5, 30: 0},
        "CLOSED": {20: 4},
        "OPENED": {30: 4},
    }
    rows = [
        row
        for region, sales in sales_2020_by_region.items()
        for row in weekly_sale_rows(sales, region=region)
    ]
    for year in (2018, 2019):
        rows += weekly_sale_rows(
            {week: week % 5 + year % 2 for week in range(18, 28)}, year, region="FLAT"
        )
        rows += weekly_sale_rows(
            {week: 10**14 // week for week in (20, 30)}, year, region="VAST"
        )
        rows += weekly_sale_rows({20: 5, 30: 5}, year, region="TO ZERO")
    return rows


def _changes(rng: Random, sales_rows: list[tuple]) -> list[tuple]:
    keys = [row[:5] for row in rng.sample(sales_rows, 60)] + [
        _random_sale_row(rng, monday(25))[:5] for _ in range(20)
    ]
    keys += [sale_row(text, 0)[:5] for text in EDGE_CASE_DATES[:4]]
    changes = [
        (
            change_id,
            rng.choice(["upsert"] * 5 + ["delete"] * 3 + ["UPSERT", "review"]),
            datetime(2021, 1, rng.randint(1, 3)),
            *rng.choice(keys),
            rng.choice([None, 0, 3]),
            rng.choice([None, -1, 50]),
        )
        for change_id in rng.sample(range(1000), 200)
    ]
    return changes + rng.sample(changes, 30)


def _upload_lines(rng: Random) -> list[tuple]:
    def format_csv_field(value) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.5 else text

    def generate_csv_line() -> str:
        text = ",".join(
            map(
                format_csv_field,
                _random_sale_row(rng, monday(rng.choice([24, 25, 45]))),
            )
        )
        offset = rng.randrange(len(text) + 1)
        return (
            text[:offset]
            + rng.choice([""] * 8 + ['"', ",", " ", ".", "\n", "\ufeff"])
            + text[offset:]
        )

    first_lines = [
        HEADER,
        "\ufeff" + HEADER,
        HEADER.upper(),
        "",
        None,
        "\ufeff",
        "\ufeff\ufeff",
        ",,,,,,",
    ]
    rows = []
    for file_id, first_line in enumerate(first_lines, start=1):
        lines = [generate_csv_line() for _ in range(25)]
        rows += upload_rows(file_id, first_line, *lines, lines[0])
    return rows


def _checkouts(rng: Random) -> list[tuple]:
    rows = []
    for checkout_id in range(500):
        week_start = datetime.combine(
            monday(rng.choice([12, 13, 24, 25, 36, 37])), time()
        )
        paid_at = week_start + rng.choice(
            [timedelta(), timedelta(days=3), timedelta(days=7, microseconds=-1)]
        )
        sent_at = week_start + timedelta(
            days=rng.choice([-1, 7, 10, 40]), microseconds=rng.choice([0, -1])
        )
        rows.append(
            (
                checkout_id,
                rng.choice([None, *range(120)]),
                rng.choice([paid_at] * 20 + [None]),
                sent_at,
                *(
                    rng.choice(values)
                    for values in (REGIONS, PLATFORMS, SEGMENTS, CUSTOMER_TYPES)
                ),
                rng.choice([None, 0, -250, -50, 49, 50, 150, 10**13]),
            )
        )
    return rows + rng.sample(rows, 80)


def _areas(rng: Random) -> list[tuple]:
    chain = [(f"STEP {step}", f"STEP {step + 1}") for step in range(9)]
    cycles = [
        ("NORTH", "north"),
        ("north", "RING"),
        ("RING", "NORTH"),
        ("FLAT", "FLAT"),
        ("IDLE", "EMPTY"),
    ]
    parents = [None, "STEP 0", "STEP 4", "RING", "FLAT", "SPIKE"]
    other_regions = [*REGIONS[2:-1], "SPIKE", "SILENT", "CLOSED"]
    return chain + cycles + [(region, rng.choice(parents)) for region in other_regions]


def _events() -> list[tuple]:
    return [
        (1, "Main", date(2020, 6, 15), 12, None),
        (2, "Sunday start", date(2020, 6, 21), 1, "Retail"),
        (3, "New Year", date(2020, 1, 1), 3, "Shopify"),
        (4, "Undated", None, 4, None),
        (5, "No width", date(2020, 6, 15), None, None),
        (6, "Zero width", date(2020, 6, 15), 0, None),
        (7, "Negative width", date(2020, 6, 15), -(2**31), None),
        (8, "Endless", date(2019, 7, 1), 2**31 - 1, ""),
        (9, "Far off", date(2200, 1, 1), 2, None),
    ]


def _rollouts(rng: Random) -> list[tuple]:
    start_dates = [
        None,
        date(2020, 1, 1),
        date(2020, 6, 14),
        date(2020, 6, 15),
        date(2020, 7, 2),
        date(1960, 1, 1),
    ]
    regions = [*REGIONS, "FLAT", "SILENT", "NOWHERE"]
    return [
        (
            rollout_id,
            rng.choice([2, 3, 4, 5, 6, 7, 8, 99]),
            rng.choice(regions),
            rng.choice(start_dates),
        )
        for rollout_id in range(70)
    ]
