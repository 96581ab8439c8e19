"""Roll up measures over a hierarchy of arbitrary depth, which may contain cycles.

Uses pointer jumping (Wyllie, 1979): each area stores a pointer to its ancestor k levels up, and the sum
over itself and its descendants fewer than k levels down. Each iteration doubles k. A hierarchy of depth d
takes about log2(d) iterations over one row per area, without building the transitive closure.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import percent_change, to_wide_decimal
from tillshift.functions.columns import not_null, sum_columns
from tillshift.operators.periods import EventWindow, period_sums
from tillshift.sources.scratch import materialize, release


def compute_impact_by_area(
    clean: DataFrame, areas: DataFrame, window: EventWindow
) -> DataFrame:
    """Compute the sales change for each region with rows in the window, and for all of its ancestor areas."""
    region_totals = (
        window.rows(clean)
        .filter(not_null("region"))
        .groupBy(F.col("region").alias("area"))
        .agg(F.lit(1).alias("region_count"), *period_sums())
    )
    totals = roll_up(
        region_totals, areas, ["region_count", "sales_before", "sales_after"]
    ).filter("region_count > 0")
    return totals.withColumn(
        "percent_change", percent_change("sales_before", "sales_after")
    )


def roll_up(df: DataFrame, areas: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum integer measures over each area and all of its descendants.

    `df` has `area` and the measures; `areas` has at most one `parent_area` per `area`. Areas in a cycle
    are all ancestors of one another, and each of them counts every contributing value once.
    """
    edges = areas.filter("area != parent_area").select(
        "area", F.col("parent_area").alias("above")
    )
    area_values = df.select(
        "area", *(to_wide_decimal(name).alias(name) for name in measures)
    )
    parents = edges.select(F.col("above").alias("area"))
    initial_state = materialize(
        _aggregate_by_area([area_values, edges, parents], ["above"], measures)
    )

    state = initial_state.withColumn("first_name", F.col("area"))
    target_count = None
    while target_count != 0:
        previous_state = state
        state = materialize(_jump_pointers(state, measures))
        release(previous_state)
        previous_target_count = target_count
        target_count, label_change_count = state.agg(
            F.count_distinct("above"), F.count_if("is_renamed")
        ).first()
        # Once the pointer targets and labels have converged, all remaining pointers lead into cycles.
        if target_count == previous_target_count and label_change_count == 0:
            previous_state = state
            state = materialize(_resolve_cycles(initial_state, state, measures))
            release(previous_state)
            break
    release(initial_state)
    return state.select("area", *(F.col(name).cast("bigint") for name in measures))


def _jump_pointers(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Propagate each area's sums to the ancestor it points to, then double the pointer distance.

    `first_name` is the minimum area name along the path. Within a cycle, it converges to the cycle's label.
    """
    ancestors = state.select(
        F.col("area").alias("above"),
        F.col("above").alias("further"),
        F.col("first_name").alias("name_ahead"),
    )
    pointers = state.join(ancestors.filter(not_null("further")), "above").select(
        "area",
        F.col("further").alias("above"),
        F.least("first_name", "name_ahead").alias("first_name"),
        (F.col("name_ahead") < F.col("first_name")).alias("is_renamed"),
    )
    current_sums = state.select("area", *measures)
    incoming_sums = state.filter(not_null("above")).select(
        F.col("above").alias("area"), *measures
    )
    return _aggregate_by_area(
        [current_sums, incoming_sums, pointers],
        ["above", "first_name", "is_renamed"],
        measures,
    )


def _resolve_cycles(
    initial_state: DataFrame, state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Replace the overcounted sums of cycle members with the total over the cycle and its descendants."""
    contributions = (
        state.filter(not_null("above"))
        .select("area", "above")
        .join(initial_state.drop("above"), "area")
    )
    target_totals = contributions.groupBy(F.col("above").alias("area")).agg(
        *sum_columns(*measures)
    )
    cycle_members = materialize(
        target_totals.join(state.select("area", "first_name"), "area")
    )
    cycle_totals = cycle_members.groupBy("first_name").agg(*sum_columns(*measures))
    resolved = (
        cycle_members.select("area", "first_name")
        .join(cycle_totals, "first_name")
        .select("area", *measures)
    )
    return (
        state.join(cycle_members, "area", "left_anti")
        .select("area", *measures)
        .unionByName(resolved)
    )


def _aggregate_by_area(
    dfs: Sequence[DataFrame], pointer_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return combined.groupBy("area").agg(
        *(F.max(name).alias(name) for name in pointer_columns), *sum_columns(*measures)
    )
