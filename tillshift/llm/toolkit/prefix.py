"""Prefix sums and binary search over ordered rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshift.functions.columns import ColumnOrName
from tillshift.operators.joins import join_null_safe
from tillshift.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in `amounts`, computed per `within` group.

    Rows are range-partitioned into roughly equal partitions, so a large group can span several. Each partition
    is summed locally, then offset by its group's total from the preceding partitions. Only a partition's first
    group can have started earlier, so at most one offset row per partition is broadcast. The input partition id
    breaks ties, so tied rows can span partitions too. Amounts must not be null, and `df` is scanned twice.
    """
    partitioned = df.withColumn("range_no", F.spark_partition_id()).repartitionByRange(
        *within, *order_by, "range_no"
    )
    partitioned = materialize(
        partitioned.withColumn("range_no", F.spark_partition_id())
    )
    offset_cols = {name: f"carried_{name}" for name in amounts}
    prior_ranges = (
        Window.partitionBy(*within)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("range_no", *within)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "range_no",
            *within,
            *(
                F.sum(name).over(prior_ranges).alias(offset_cols[name])
                for name in amounts
            ),
        )
        .dropna(subset=list(offset_cols.values()))
    )
    prior_rows = (
        Window.partitionBy("range_no", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.coalesce(F.sum(amount).over(prior_rows), F.lit(0))
        + F.coalesce(offset_cols[name], F.lit(0))
        for name, amount in amounts.items()
    }
    joined = join_null_safe(
        partitioned, F.broadcast(offsets), ["range_no", *within], "left"
    )
    return joined.withColumns(prefix_sums).drop("range_no", *offset_cols.values())


def search_sorted(boundaries: Sequence[int] | Sequence[str], value: Column) -> Column:
    """Count the `boundaries` that are <= `value` using binary search. They must be sorted in ascending order."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.lit(list(boundaries))
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
