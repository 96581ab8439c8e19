"""Tests comparing distributed ranks, medians and hierarchy rollups with brute-force results."""

from random import Random
from statistics import median_low

import pyarrow as pa
import pytest

from tests.support.building import create_clean_df, create_input_df, weekly_sale_rows
from tests.support.comparing import assert_rows
from tests.support.settings import session_settings
from tillshift.business import FOUR_WEEKS
from tillshift.operators.attribution import find_worst_slices
from tillshift.operators.hierarchy import roll_up
from tillshift.operators.outliers import find_mad_outliers
from tillshift.operators.ranking import with_row_index, with_rank
from tillshift.sources.schemas import SALES_AREAS


def create_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def test_rank_handles_ties_nulls_and_mixed_signs(spark):
    rng = Random(1)
    values = [
        None,
        0,
        *(
            sign * (magnitude + offset)
            for sign in (1, -1)
            for magnitude in (1, 5000, 2**62)
            for offset in range(9)
        ),
    ]
    rows = [(rng.choice(["a", "b", None]), rng.choice(values)) for _ in range(400)]

    def compute_expected_rank(group, value):
        non_null_values = [
            other for key, other in rows if key == group and other is not None
        ]
        return 1 + sum(value is None or other < value for other in non_null_values)

    ranked_df = with_rank(
        create_df(spark, rows, "group", "value"), "value", "rank", ["group"]
    )
    assert_rows(ranked_df, [(*row, compute_expected_rank(*row)) for row in rows])


def test_row_index_is_contiguous_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = with_row_index(spark.range(500).repartition(5), ["id"], "position")
    assert_rows(indexed_df, [(index, index) for index in range(500)])


def test_worst_slices_include_ties_at_cutoff(spark):
    losses = {"A": 9, "B": 5, "C": 5, "D": 5, "E": 1, None: 99}
    rows = [
        row
        for region, loss in losses.items()
        for row in weekly_sale_rows({24: loss, 25: 0}, region=region)
    ]
    worst_df = find_worst_slices(
        create_clean_df(spark, rows), FOUR_WEEKS, ["region"], max_fixed=1, count=2
    )
    assert_rows(
        worst_df.select("region", "loss_rank"), [("A", 1), ("B", 2), ("C", 2), ("D", 2)]
    )


def test_mad_outliers_use_exact_medians_for_any_group_size(spark):
    rng = Random(2)
    group_sizes = {"hot": 300, None: 61, "even": 20, "odd": 21, "lone": 1}
    groups = {
        name: [int(20 * rng.paretovariate(1)) - 30 for _ in range(size)]
        for name, size in group_sizes.items()
    }
    groups["flat"] = [7] * 80 + [900]
    expected = []
    for name, values in groups.items():
        median = median_low(values)
        mad = median_low(abs(value - median) for value in values)
        expected += [
            (name, value, median, mad)
            for value in values
            if 0 < 3 * mad < abs(value - median)
        ]
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    assert_rows(
        find_mad_outliers(
            create_df(spark, rows, "name", "value"), ["name"], "value", 3
        ),
        expected,
    )


def chain_links(length: int) -> dict[int, int]:
    return {node: node + 1 for node in range(length)}


def cycle_links(size: int, start_node: int) -> dict[int, int]:
    return {
        start_node + offset: start_node + (offset + 1) % size for offset in range(size)
    }


def random_links(num_areas: int) -> dict[int, int | None]:
    rng = Random(3)
    return {area: rng.choice([None, *range(num_areas)]) for area in range(num_areas)}


@pytest.mark.parametrize(
    "parents",
    [
        chain_links(70),
        {
            **cycle_links(1, 0),
            **cycle_links(2, 1),
            **cycle_links(3, 3),
            **cycle_links(8, 6),
            **cycle_links(21, 14),
        },
        random_links(120),
    ],
    ids=["deep chain", "only loops", "loops with tails"],
)
def test_roll_up_counts_each_value_once_per_ancestor(spark, parents):
    values_by_area = {area: area * area + 1 for area in parents if area % 3}
    expected = {}
    for area, value in values_by_area.items():
        visited = set()
        while area is not None and area not in visited:
            visited.add(area)
            expected[str(area)] = expected.get(str(area), 0) + value
            area = parents.get(area)
    links = [
        (str(area), None if parent is None else str(parent))
        for area, parent in parents.items()
    ]
    values_df = create_df(
        spark,
        [(str(area), value) for area, value in values_by_area.items()],
        "area",
        "figure",
    )
    assert_rows(
        roll_up(
            values_df, create_input_df(spark, SALES_AREAS, links), ["figure"]
        ).dropna(),
        expected.items(),
    )
