"""Exact ranks, running totals and row numbers, computed without sorting an entire group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillshift.functions.columns import sum_columns
from tillshift.operators.joins import join_null_safe
from tillshift.sources.scratch import materialize

# Values are bucketed into log-scale bands 0.1% wide (minimum 0.001). The bigint range needs under 90,000 bands.
_BANDS_PER_LOG_UNIT = 1000

# Number of low bits that monotonically_increasing_id uses for the row's position within its partition.
_POSITION_BITS = 33


def with_running_totals(
    df: DataFrame,
    value_col: str,
    measures: Sequence[str],
    within: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add `running_<measure>`, ordered by the numeric `value_col` with nulls last, and `overall_<measure>`.

    `df` must have one row per `within` group and value. Values are bucketed into narrow bands, each summed in
    its own window partition, so the group-level window processes only one subtotal per band.
    """
    numeric_value = F.col(value_col).cast("double")
    band = F.floor(
        F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * _BANDS_PER_LOG_UNIT
    )
    sort_order = F.desc_nulls_last if descending else F.asc_nulls_last
    banded = df.withColumn("band", band)

    group_window = Window.partitionBy(*within).orderBy(sort_order("band"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = banded.groupBy(*within, "band").agg(*sum_columns(*measures))
    band_offsets = subtotals.select(
        *within,
        "band",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in measures
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"overall_{name}")
            for name in measures
        ),
    )

    band_window = Window.partitionBy(*within, "band").orderBy(sort_order(value_col))
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(band_window)
        for name in measures
    }
    return (
        join_null_safe(banded, band_offsets, [*within, "band"])
        .withColumns(running_totals)
        .drop("band")
    )


def with_rank(
    df: DataFrame, value_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a bigint rank by the numeric `value_col`, ascending with nulls last. Ties share a rank and leave gaps.

    Only distinct values are sorted, so frequent values do not skew the sort.
    """
    value_counts = df.groupBy(*within, value_col).agg(F.count("*").alias("ties"))
    rank = F.col("running_ties") - F.col("ties") + 1
    ranks = with_running_totals(value_counts, value_col, ["ties"], within).select(
        *within, value_col, rank.alias(output_col)
    )
    return join_null_safe(df, ranks, [*within, value_col])


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index ordered by `order_by`, which must be a unique key.

    Rows are sorted across partitions and materialized. Each partition's indexes are then offset by the total
    size of the preceding partitions, so only one count per partition is collected to the driver.
    """
    sorted_rows = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    row_counts = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=0,
        )
    )
    return sorted_rows.withColumn(
        output_col,
        F.get(F.lit(offsets), partition_id) + F.col(output_col) % (1 << _POSITION_BITS),
    )
