"""Per-group outlier detection using the exact median absolute deviation (MAD)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshift.functions.columns import not_null
from tillshift.operators.joins import join_null_safe, split_by_keys
from tillshift.sources.scratch import materialize


def find_mad_outliers(
    df: DataFrame, by: Sequence[str], value_col: str, deviations: int
) -> DataFrame:
    """Return rows more than `deviations` median absolute deviations from their group's median.

    Adds `median` and `median_deviation`, both computed as lower medians. Null keys form their own groups, and
    a group with a MAD of 0 has no outliers.

    The first scan computes value counts per group, from which both medians are derived. Tasks therefore sort only
    distinct values, and monetary amounts have low cardinality regardless of row count. The counts also identify
    the outlying values, so a second scan selects the outliers without shuffling the remaining rows.
    """
    df = df.filter(not_null(value_col))
    abs_deviation = F.abs(F.col(value_col) - F.col("median"))
    is_outlier = abs_deviation > F.col("median_deviation") * deviations
    # Sorting by a hash first resolves most comparisons without reading the keys. The hash is added after the shuffle.
    group_cols = ["group_hash", *by]
    value_counts = (
        df.groupBy(*by, value_col)
        .count()
        .repartition(*by)
        .withColumn("group_hash", F.xxhash64(*by))
    )
    group_window = Window.partitionBy(*group_cols)
    deviation_counts = (
        _with_cumulative_count(value_counts, group_cols, value_col, with_total=True)
        .withColumn(
            "median",
            F.first(
                F.when(_contains_median(), F.col(value_col)), ignorenulls=True
            ).over(group_window),
        )
        .select(
            *group_cols,
            value_col,
            "count",
            "total",
            abs_deviation.alias("distance"),
            "median"
        )
    )
    mad_and_outlier_values = materialize(
        _with_cumulative_count(deviation_counts, group_cols, "distance")
        .withColumn(
            "median_deviation",
            F.first(
                F.when(_contains_median(), F.col("distance")), ignorenulls=True
            ).over(group_window),
        )
        .select(
            *by,
            value_col,
            "median",
            "median_deviation",
            _contains_median().alias("is_middle")
        )
        .filter((F.col("median_deviation") > 0) & (F.col("is_middle") | is_outlier))
    )
    group_stats = mad_and_outlier_values.filter("is_middle").select(
        *by, "median", "median_deviation"
    )
    candidates, _ = split_by_keys(df, mad_and_outlier_values.select(*by, value_col))
    return join_null_safe(candidates, group_stats, by).filter(is_outlier)


def _with_cumulative_count(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    with_total: bool = False,
) -> DataFrame:
    """Add the per-group cumulative count `rows_up_to` and, optionally, the group's `total` in one pass.

    Values are compared as doubles first, since reading a high-precision decimal is much more expensive.
    """
    ordered_window = Window.partitionBy(*group_cols).orderBy("roughly", value_col)
    frame_ends = {"rows_up_to": Window.currentRow} | (
        {"total": Window.unboundedFollowing} if with_total else {}
    )
    frames = {
        name: ordered_window.rowsBetween(Window.unboundedPreceding, end)
        for name, end in frame_ends.items()
    }
    with_sort_key = counts.withColumn("roughly", F.col(value_col).cast("double"))
    return with_sort_key.withColumns(
        {name: F.sum("count").over(frame) for name, frame in frames.items()}
    )


def _contains_median() -> Column:
    """Return a condition that is true for the value-count row containing its group's lower median."""
    return F.expr("2 * rows_up_to >= total AND 2 * (rows_up_to - count) < total")
