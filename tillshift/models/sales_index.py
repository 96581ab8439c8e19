"""A weekly sales index that is robust to regions opening, closing or failing to report.

Sales are modelled as a level per region times an index per week, fitted to match every region total and
weekly total over the observed region-weeks. This is the Poisson two-way fixed effects model.

Given the index, each region's level has a closed form, so the only unknowns are one index value per
calendar week, regardless of the number of regions. Each iteration aggregates the gradient and Hessian
of the log-likelihood over the regions and takes a Newton step. Unlike iterative proportional fitting,
this converges quickly even when weeks are connected by only a few small regions.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshift.operators.series import compute_weekly_totals
from tillshift.sources.scratch import materialize

# Tolerance on the Newton step in the log index. The remaining error is roughly the square of that step.
_CONVERGENCE_TOLERANCE = 1e-5
_MAX_ITERATIONS = 500

# Number of regions loaded into a dense matrix at a time.
_REGIONS_PER_BLOCK = 1024


def sales_index(sales_df: DataFrame, base_week: date) -> DataFrame:
    """Return `region_count`, `total_sales` and `sales_index` per week, using region-weeks with positive sales.

    The index is 100 at `base_week`, a Monday. It is null for weeks not connected to it through shared regions.
    """
    region_weeks_df = compute_weekly_totals(sales_df, ["region"]).where(
        "total_sales > 0"
    )
    week_struct = F.struct("week_start", "total_sales")
    regions_df = materialize(
        region_weeks_df.groupBy("region")
        .agg(F.collect_list(week_struct).alias("cells"))
        .select("cells")
    )
    weekly_totals = (
        regions_df.select(F.inline("cells"))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("region_count"),
            F.sum("total_sales").alias("total_sales"),
        )
        .toArrow()
        .sort_by("week_start")
    )
    index_values = pa.array(
        100 * np.exp(_fit_log_index(regions_df, weekly_totals, base_week)),
        from_pandas=True,
    )
    return sales_df.sparkSession.createDataFrame(
        weekly_totals.append_column("sales_index", index_values)
    )


def _fit_log_index(
    regions_df: DataFrame, weekly_totals: pa.Table, base_week: date
) -> np.ndarray:
    """Return each week's log index relative to the base week, or NaN where it is undefined."""
    mondays = weekly_totals["week_start"].to_numpy()
    is_base = mondays == np.datetime64(base_week)
    if not is_base.any():
        return np.full(len(mondays), np.nan)
    log_index = np.log(
        weekly_totals["total_sales"].to_numpy()
        / weekly_totals["region_count"].to_numpy()
    )
    for _ in range(_MAX_ITERATIONS):
        residuals, link_weights = _compute_residuals_and_links(
            regions_df, mondays, log_index
        )
        is_connected = _find_reachable_nodes(link_weights > 0, is_base)
        is_free_param = is_connected & ~is_base
        neg_hessian = np.diag(link_weights.sum(axis=1)) - link_weights
        step = np.zeros(len(mondays))
        step[is_free_param] = np.linalg.solve(
            neg_hessian[np.ix_(is_free_param, is_free_param)], residuals[is_free_param]
        )
        step_range = np.ptp(step)
        if step_range < _CONVERGENCE_TOLERANCE:
            return np.where(is_connected, log_index + step - log_index[is_base], np.nan)
        # This damping guarantees that every step improves the fit without a line search (Sun and Tran-Dinh, 2019).
        log_index = log_index + step * np.log1p(step_range) / step_range
    raise ArithmeticError(
        f"The sales index did not settle in {_MAX_ITERATIONS} passes."
    )


def _compute_residuals_and_links(
    regions_df: DataFrame, mondays: np.ndarray, log_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return weekly residuals (actual minus fitted sales) and the week-to-week link weights from shared regions."""
    partial_sums_df = regions_df.mapInArrow(
        partial(_compute_partial_sums, mondays, log_index), "slot bigint, amount double"
    )
    entries = (
        partial_sums_df.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    )
    sums = np.zeros((len(mondays) + 1, len(mondays)))
    sums.flat[entries["slot"].to_numpy()] = entries["amount"].to_numpy()
    residuals, link_weights = sums[0], sums[1:]
    np.fill_diagonal(link_weights, 0)
    return residuals, link_weights


def _compute_partial_sums(
    mondays: np.ndarray, log_index: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sums for `_compute_residuals_and_links` as a sparse matrix with residuals in row 0."""
    sums = np.zeros((len(mondays) + 1, len(mondays)))
    for batch in batches:
        for offset in range(0, batch.num_rows, _REGIONS_PER_BLOCK):
            block = batch["cells"].slice(offset, _REGIONS_PER_BLOCK)
            week_start, total_sales = (
                field.to_numpy(zero_copy_only=False)
                for field in block.flatten().flatten()
            )
            region_indices = np.repeat(
                np.arange(len(block)), block.value_lengths().to_numpy()
            )
            sales = np.zeros((len(block), len(mondays)))
            sales[region_indices, np.searchsorted(mondays, week_start)] = total_sales
            masked_log_index = np.where(sales > 0, log_index, -np.inf)
            shares = np.exp(
                masked_log_index - masked_log_index.max(axis=1, keepdims=True)
            )
            shares /= shares.sum(axis=1, keepdims=True)
            fitted = shares * sales.sum(axis=1, keepdims=True)
            sums[0] += (sales - fitted).sum(axis=0)
            sums[1:] += fitted.T @ shares
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch(
        {"slot": nonzero_indices, "amount": sums.flat[nonzero_indices]}
    )


def _find_reachable_nodes(adjacency: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
    visited, frontier = start_mask.copy(), start_mask
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited |= frontier
    return visited
