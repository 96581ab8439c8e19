"""Matched-pairs trial design: pair regions with similar sales profiles and randomly assign one as the pilot.

Global greedy matching would require all pairwise distances. Instead, a k-d tree partitions similar regions into
fixed-size blocks, and each block is matched greedily on its own. The worst-matched quarter of each block is pooled
and rematched over progressively wider neighbourhoods, until the remaining regions fit in a single block.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshift.operators.periods import EventWindow
from tillshift.operators.ranking import with_row_index
from tillshift.operators.series import aggregate_observed_weeks
from tillshift.sources.scratch import materialize

REGIONS_PER_BLOCK = 2048
_BRANCHING_FACTOR = 4
_PROFILE_COLUMNS = ("region", "mean_sales", "profile")
_PAIRED_SCHEMA = "region string, mean_sales double, profile array<double>, partner_region string, pair_distance double"


def design_pilot(
    sales_df: DataFrame,
    window: EventWindow,
    seed: int = 0,
    block_regions: int = REGIONS_PER_BLOCK,
) -> DataFrame:
    """Assign a `role` and a `partner_region` to each region with positive sales in every week of the window.

    `pair_distance` is the Euclidean distance between the partners' weekly sales, each normalized by its own
    `mean_sales`. With an odd number of regions, the unmatched one gets the role 'spare'.
    """
    if block_regions < 4:
        raise ValueError("block_regions must be at least 4.")
    unmatched_df = materialize(_build_sales_profiles(sales_df, window))
    matched_dfs = []
    while (n_regions := unmatched_df.count()) > block_regions:
        match_results_df = _match_within_blocks(
            _assign_blocks(unmatched_df, n_regions, block_regions), share=0.75
        )
        matched_dfs.append(match_results_df.filter("partner_region IS NOT NULL"))
        unmatched_df = match_results_df.filter("partner_region IS NULL").select(
            *_PROFILE_COLUMNS
        )
    pairs_df = reduce(
        DataFrame.unionByName,
        matched_dfs,
        _match_within_blocks(unmatched_df.withColumn("block", F.lit("all")), share=1),
    )

    pair_key = F.least("region", "partner_region")
    is_pilot = (F.col("region") == pair_key) == (F.xxhash64(pair_key, F.lit(seed)) < 0)
    role = (
        F.when(F.isnull("partner_region"), "spare")
        .when(is_pilot, "pilot")
        .otherwise("control")
    )
    return pairs_df.select(
        "region", "mean_sales", role.alias("role"), "partner_region", "pair_distance"
    )


def match_closest_pairs(points: np.ndarray) -> np.ndarray:
    """Greedily match the closest unmatched rows and return their index pairs in ascending order of distance.

    Greedy matching always pairs mutual nearest neighbours eventually, so each iteration matches all of them at once.
    """
    squared_norms = np.square(points).sum(axis=1)
    squared_distances = squared_norms[:, None] + squared_norms - 2 * points @ points.T
    squared_distances = np.minimum(squared_distances, squared_distances.T) + np.diag(
        np.full(len(points), np.inf)
    )
    unmatched = np.arange(len(points))
    pairs = np.empty((0, 2), int)
    while len(unmatched) > 1:
        nearest = squared_distances[np.ix_(unmatched, unmatched)].argmin(axis=1)
        indices = np.arange(len(unmatched))
        is_mutual = nearest[nearest] == indices
        pairs = np.vstack(
            [
                pairs,
                np.column_stack([unmatched, unmatched[nearest]])[
                    is_mutual & (indices < nearest)
                ],
            ]
        )
        unmatched = unmatched[~is_mutual]
    return pairs[np.argsort(squared_distances[pairs[:, 0], pairs[:, 1]], kind="stable")]


def _build_sales_profiles(sales_df: DataFrame, window: EventWindow) -> DataFrame:
    sales_by_week = F.sort_array(
        F.collect_list(F.struct("week_offset", "total_sales"))
    )["total_sales"]
    return (
        aggregate_observed_weeks(sales_df, window, ["region"])
        .filter("total_sales > 0")
        .groupBy("region")
        .agg(
            (F.sum("total_sales") / F.count("*")).alias("mean_sales"),
            sales_by_week.alias("totals"),
        )
        .filter(F.size("totals") == 2 * window.weeks)
        .selectExpr(
            "region",
            "mean_sales",
            "transform(totals, total -> total / mean_sales) AS profile",
        )
    )


def _assign_blocks(
    profiles_df: DataFrame, n_regions: int, block_regions: int
) -> DataFrame:
    """Add a `block` column by repeatedly splitting each block into equal parts along its highest-variance week."""
    block_size = block_regions
    while block_size * _BRANCHING_FACTOR < n_regions:
        block_size *= _BRANCHING_FACTOR
    blocks_df = materialize(profiles_df.withColumn("block", F.lit(0)))
    while block_size >= block_regions:
        exploded_df = blocks_df.select(
            "block", F.posexplode("profile").alias("week", "level")
        )
        # Cast to single precision so that summation order does not affect which week is chosen.
        variances_df = exploded_df.groupBy("block", "week").agg(
            F.var_pop("level").cast("float").alias("spread")
        )
        split_weeks_df = materialize(
            variances_df.groupBy("block").agg(
                F.max(F.struct("spread", "week"))["week"].alias("week")
            )
        )
        keyed_df = blocks_df.join(split_weeks_df, "block").withColumn(
            "level", F.get("profile", "week")
        )
        indexed_df = with_row_index(keyed_df, ["block", "level", "region"], "position")
        blocks_df = indexed_df.selectExpr(
            *_PROFILE_COLUMNS, f"position div {block_size} AS block"
        )
        block_size = block_size // _BRANCHING_FACTOR
    return blocks_df


def _match_within_blocks(blocks_df: DataFrame, share: float) -> DataFrame:
    """Match regions within each block, keeping the closest `share` of pairs. Other regions get a null partner."""

    def match_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("region").select(_PROFILE_COLUMNS)
        points = np.array(block["profile"].to_pylist())
        pairs = match_closest_pairs(points)
        left, right = pairs[: int(share * len(pairs))].T
        partner_indices = np.full(len(points), -1)
        partner_indices[left], partner_indices[right] = right, left
        distances = pa.array(
            np.linalg.norm(points - points[partner_indices], axis=1),
            mask=partner_indices < 0,
        )
        partner_regions = block["region"].take(
            pa.array(partner_indices, mask=partner_indices < 0)
        )
        return block.append_column("partner_region", partner_regions).append_column(
            "pair_distance", distances
        )

    return materialize(
        blocks_df.groupBy("block").applyInArrow(match_block, _PAIRED_SCHEMA)
    )
