"""Bootstrap confidence intervals for sales changes, resampling by region."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import to_wide_decimal
from tillshift.operators.comparison import before_after
from tillshift.operators.periods import EventWindow
from tillshift.operators.ranking import with_row_index

NUM_RESAMPLES = 2000
MIN_REGIONS = 8

# Number of regions resampled together in one task.
REGIONS_PER_BLOCK = 5000

_SALES_COLUMNS = ("sales_before", "sales_after")


def compute_bootstrap_interval(
    clean_sales: DataFrame,
    window: EventWindow,
    by: Sequence[str],
    confidence: float = 0.95,
    resamples: int = NUM_RESAMPLES,
    block_regions: int = REGIONS_PER_BLOCK,
) -> DataFrame:
    """Compute a percentile interval for each group's percent change by sampling its regions with replacement.

    Regions need positive sales in both periods, and a group needs at least `MIN_REGIONS` such regions. Sampling
    is seeded by the group key, so the result does not depend on the order or partitioning of the input.
    """
    region_sales = before_after(clean_sales, window, [*by, "region"]).filter(
        "sales_before > 0 AND sales_after > 0"
    )
    regions = with_row_index(
        region_sales.select(*by, "region", *_SALES_COLUMNS), [*by, "region"], "position"
    )
    groups = (
        regions.groupBy(*by)
        .agg(
            F.count("*").alias("region_count"),
            _percent_change().alias("percent_change"),
            F.min("position").alias("first_position"),
        )
        .filter(F.col("region_count") >= MIN_REGIONS)
    )
    block_index = F.expr(f"(position - first_position) div {block_regions}")
    blocks = regions.join(groups, list(by)).withColumns(
        {"block": block_index, "seed": F.xxhash64(*by)}
    )
    groups = groups.drop("first_position")
    group_columns = groups.columns

    def resample_block(block: pa.Table) -> pa.Table:
        return _compute_resampled_totals(block, group_columns, resamples, block_regions)

    block_totals = blocks.groupBy(*by, "block").applyInArrow(
        resample_block, _build_resample_schema(groups)
    )
    tail_probability = (1 - confidence) / 2
    sorted_changes = F.sort_array(F.collect_list("resampled"))
    return (
        block_totals.groupBy(*group_columns, "resample")
        .agg(_percent_change().alias("resampled"))
        .groupBy(*group_columns)
        .agg(
            F.get(sorted_changes, int(tail_probability * resamples)).alias(
                "low_percent"
            ),
            F.get(F.reverse(sorted_changes), int(tail_probability * resamples)).alias(
                "high_percent"
            ),
        )
    )


def sample_block_draw_counts(
    seed: int, num_regions: int, block: int, block_regions: int, resamples: int
) -> np.ndarray:
    """Sample how many of each resample's `num_regions` draws fall in the given block.

    Draws are split binomially between the two halves of the block range, recursively. Each split is seeded by
    its position in that tree, so tasks agree without coordination and block counts sum to exactly `num_regions`.
    """
    counts = np.full(resamples, num_regions)
    low, high = 0, -(-num_regions // block_regions)
    while high - low > 1:
        middle = (low + high) // 2
        left_fraction = (
            (middle - low)
            * block_regions
            / (min(high * block_regions, num_regions) - low * block_regions)
        )
        left_counts = np.random.default_rng([seed, low, high]).binomial(
            counts, left_fraction
        )
        low, high, counts = (
            (low, middle, left_counts)
            if block < middle
            else (middle, high, counts - left_counts)
        )
    return counts


def _percent_change() -> Column:
    before, after = (F.sum(to_wide_decimal(name)) for name in _SALES_COLUMNS)
    return F.try_divide((100 * (after - before)).cast("double"), before.cast("double"))


def _build_resample_schema(groups: DataFrame) -> str:
    return f"{groups.schema.toNullable().toDDL()}, resample bigint, sales_before double, sales_after double"


def _compute_resampled_totals(
    block: pa.Table, group_columns: Sequence[str], resamples: int, block_regions: int
) -> pa.Table:
    """Compute one block's before and after sales totals for each resample."""
    num_rows = block.num_rows
    sorted_block = block.sort_by("region")
    sales = np.array(
        [sorted_block[name].to_numpy() for name in _SALES_COLUMNS], dtype=float
    )
    seed, num_regions, block_index = (
        abs(block[name][0].as_py()) for name in ("seed", "region_count", "block")
    )
    counts = sample_block_draw_counts(
        seed, num_regions, block_index, block_regions, resamples
    )
    rng = np.random.default_rng([seed, block_index, block_index + 1])
    totals = np.array(
        [
            sales.take(rng.integers(num_rows, size=count), axis=1).sum(axis=1)
            for count in counts
        ]
    )
    result = block.select(group_columns).take(np.zeros(resamples, dtype=int))
    for name, values in zip(
        ("resample", *_SALES_COLUMNS), (np.arange(resamples), *totals.T)
    ):
        result = result.append_column(name, pa.array(values))
    return result
