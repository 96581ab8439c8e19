"""Per-group least-squares regression that separates an event's effect from yearly growth and weekly seasonality."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillshift.operators.periods import EventWindow, when_after, when_before
from tillshift.operators.series import aggregate_observed_weeks


def estimate_event_effect(
    sales_df: DataFrame,
    window: EventWindow,
    by: Sequence[str],
    control_years: Sequence[int],
) -> DataFrame:
    """Regress log sales on year fixed effects, week fixed effects and a post-event indicator.

    `effect_factor` is the event's multiplicative effect on sales. To ensure it is identifiable, a group is
    returned only if at least one pre-event week and one post-event week have positive sales in every year.

    Demeaning by week absorbs the week fixed effects (Frisch-Waugh-Lovell). The few remaining normal
    equations are aggregated per group and solved as column expressions.
    """
    years = [*control_years, window.year]
    year = F.col("year")
    terms = {
        **{
            f"year_{control_year}": (year == control_year).cast("double")
            for control_year in control_years
        },
        "effect": ((year == window.year) & (F.col("week_offset") >= 0)).cast("double"),
        "sales": F.log("total_sales"),
    }
    week_window = Window.partitionBy(*by, "week_offset")
    centred_df = (
        aggregate_observed_weeks(sales_df, window, by, years)
        .filter("total_sales > 0")
        .repartition(*by)
        .withColumns(
            {name: term - F.avg(term).over(week_window) for name, term in terms.items()}
        )
        .withColumn("in_every_year", F.count("*").over(week_window) == len(years))
    )
    cross_products = [
        F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}")
        for a, b in combinations_with_replacement(terms, 2)
    ]
    is_identifiable = F.bool_or(when_before("in_every_year")) & F.bool_or(
        when_after("in_every_year")
    )
    equations_df = (
        centred_df.groupBy(*by)
        .agg(
            F.count("*").cast("int").alias("observations"),
            is_identifiable.alias("is_determined"),
            *cross_products,
        )
        .filter("is_determined")
    )
    term_names = list(terms)
    for pivot_index in range(len(control_years)):
        equations_df = _eliminate_pivot(
            equations_df, term_names[pivot_index], term_names[pivot_index + 1 :]
        )
    effect_factor = F.exp(F.try_divide("effect_sales", "effect_effect"))
    return equations_df.select(
        *by, "observations", effect_factor.alias("effect_factor")
    )


def _eliminate_pivot(
    equations_df: DataFrame, pivot: str, remaining_terms: Sequence[str]
) -> DataFrame:
    """Apply one Gaussian elimination step to the cross-product columns, which are named `<term>_<later term>`."""
    return equations_df.withColumns(
        {
            f"{a}_{b}": F.expr(
                f"{a}_{b} - try_divide({pivot}_{a} * {pivot}_{b}, {pivot}_{pivot})"
            )
            for a, b in combinations_with_replacement(remaining_terms, 2)
        }
    )
