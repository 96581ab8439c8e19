"""Sales before and after the packaging change of 2020-06-15, and around other business events.

The change took effect in ISO week 25. The 4-week window compares weeks 21-24 with 25-28, and the
12-week window compares weeks 13-24 with 25-36.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshift.business import (
    CHANGE_DATE,
    CONTROL_YEARS,
    FOUR_WEEKS,
    TWELVE_WEEKS,
    YEARS,
)
from tillshift.operators.attribution import rank_impact
from tillshift.operators.comparison import (
    before_after,
    build_before_after_grid,
    year_over_year,
)
from tillshift.operators.events import (
    compute_event_impacts,
    compare_pilots_to_controls,
    estimate_pooled_pilot_effects,
)
from tillshift.operators.hierarchy import compute_impact_by_area
from tillshift.operators.periods import ALL_YEARS
from tillshift.plans.inputs import read_clean_sales
from tillshift.sources.inputs import read_input
from tillshift.sources.schemas import BUSINESS_EVENTS, EVENT_ROLLOUTS, SALES_AREAS

DIMENSIONS = (
    "region",
    "platform",
    "age_band",
    "demographic",
    "customer_type",
    "segment",
)
YEARLY_GROUP_COLUMNS = ("region", "platform", "age_band", "demographic")


def event_week_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows for the date of the packaging change."""
    # The year and week filters are implied by the date, but enable partition pruning on a stored table.
    is_event_week = (F.col("year") == CHANGE_DATE.year) & (
        F.col("week_number") == TWELVE_WEEKS.week_number
    )
    return read_clean_sales(spark, data_dir).filter(
        is_event_week & (F.col("week_date") == CHANGE_DATE)
    )


def before_after_4w_event_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall sales change, as an amount and a percentage, for the 4 weeks before and after the event."""
    return before_after(read_clean_sales(spark, data_dir), FOUR_WEEKS)


def before_after_12w_event_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall sales change, as an amount and a percentage, for the 12 weeks before and after the event."""
    return before_after(read_clean_sales(spark, data_dir), TWELVE_WEEKS)


def before_after_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 4-week and 12-week before/after comparisons for each year from 2018 to 2020."""
    window_sizes = (FOUR_WEEKS.weeks, TWELVE_WEEKS.weeks)
    return build_before_after_grid(
        read_clean_sales(spark, data_dir), CHANGE_DATE, window_sizes, YEARS
    )


def before_after_4w_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 4-week before/after comparison with all years pooled."""
    totals_df = before_after(
        read_clean_sales(spark, data_dir), FOUR_WEEKS, years=ALL_YEARS
    )
    return _rename_report_columns(
        totals_df, "sale_4_week_{}", "growth_or_decline_in_sales"
    )


def before_after_12w_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-week before/after comparison with all years pooled."""
    totals_df = before_after(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, years=ALL_YEARS
    )
    return _rename_report_columns(
        totals_df, "sale_12_week_{}", "growth_decline_in_sales"
    )


def before_after_12w_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-week before/after comparison for the control year 2019."""
    return _build_control_year_report(read_clean_sales(spark, data_dir), 2019)


def before_after_12w_2018(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-week before/after comparison for the control year 2018."""
    return _build_control_year_report(read_clean_sales(spark, data_dir), 2018)


def yoy_event_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both 12-week periods of 2020 with 2019 and 2018 by region, platform and customer group."""
    return year_over_year(
        read_clean_sales(spark, data_dir),
        TWELVE_WEEKS,
        YEARLY_GROUP_COLUMNS,
        CONTROL_YEARS,
    )


def yoy_before_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales pooled across all years with 2019 and 2018 for the 12 weeks before week 25."""
    return _compare_pooled_to_controls(read_clean_sales(spark, data_dir), "before")


def yoy_after_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales pooled across all years with 2019 and 2018 for the 12 weeks starting at week 25."""
    return _compare_pooled_to_controls(read_clean_sales(spark, data_dir), "after")


def impact_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-week sales change in 2020 by region."""
    return _build_impact_report(read_clean_sales(spark, data_dir), "region")


def impact_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-week sales change in 2020 by platform."""
    return _build_impact_report(read_clean_sales(spark, data_dir), "platform")


def impact_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-week sales change in 2020 by age band."""
    return _build_impact_report(read_clean_sales(spark, data_dir), "age_band")


def impact_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-week sales change in 2020 by demographic."""
    return _build_impact_report(read_clean_sales(spark, data_dir), "demographic")


def impact_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-week sales change in 2020 by customer type."""
    return _build_impact_report(read_clean_sales(spark, data_dir), "customer_type")


def impact_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-week sales change in 2020 by segment."""
    return _build_impact_report(read_clean_sales(spark, data_dir), "segment")


def impact_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of six business dimensions by their 12-week sales change, worst first."""
    return rank_impact(read_clean_sales(spark, data_dir), TWELVE_WEEKS, DIMENSIONS)


def impact_by_area_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the 12-week sales change through the region, district and market hierarchy."""
    return compute_impact_by_area(
        read_clean_sales(spark, data_dir),
        read_input(spark, data_dir, SALES_AREAS),
        TWELVE_WEEKS,
    )


def impact_of_each_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regional sales before and after each business event, using its own date, window size and platform."""
    events_df = read_input(spark, data_dir, BUSINESS_EVENTS)
    return compute_event_impacts(
        read_clean_sales(spark, data_dir), events_df, ["region"]
    )


def rollout_impact_vs_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pilot region's sales change around its rollout date with that of the control regions."""
    events_df, rollouts_df = (
        read_input(spark, data_dir, name) for name in (BUSINESS_EVENTS, EVENT_ROLLOUTS)
    )
    return compare_pilots_to_controls(
        read_clean_sales(spark, data_dir), events_df, rollouts_df
    )


def pilot_effect_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each piloted event's pooled effect against its controls, and count negatively affected pilots."""
    return estimate_pooled_pilot_effects(rollout_impact_vs_control(spark, data_dir))


def _rename_report_columns(
    totals_df: DataFrame, sales_col_template: str, percent_col: str
) -> DataFrame:
    """Drop `change` and rename the comparison columns to match the published report schema."""
    column_mapping = {
        f"sales_{period}": sales_col_template.format(period)
        for period in ("before", "after")
    }
    return totals_df.drop("change").withColumnsRenamed(
        {**column_mapping, "percent_change": percent_col}
    )


def _build_control_year_report(clean_df: DataFrame, year: int) -> DataFrame:
    totals_df = before_after(clean_df, TWELVE_WEEKS, years=[year])
    return _rename_report_columns(
        totals_df, f"sale_12_week_{{}}_change_{year}", "percent_change_before_and_after"
    )


def _build_impact_report(clean_df: DataFrame, dimension: str) -> DataFrame:
    return _rename_report_columns(
        before_after(clean_df, TWELVE_WEEKS, [dimension]),
        "sale_12_week_{}_change",
        "percent_change",
    )


def _compare_pooled_to_controls(clean_df: DataFrame, period: str) -> DataFrame:
    """Compare pooled sales with each control year for the given period.

    The column labeled 2020 includes all years. Use `yoy_event_year` to compare 2020 alone.
    """
    yoy_df = year_over_year(
        clean_df, TWELVE_WEEKS, YEARLY_GROUP_COLUMNS, CONTROL_YEARS, pool_all_years=True
    )
    column_mapping = {
        **{f"sales_{year}": f"sale_12_week_{period}_change_{year}" for year in YEARS},
        **{
            f"percent_change_since_{year}": f"per_cent_change_in_sales_since_{year}"
            for year in CONTROL_YEARS
        },
    }
    return (
        yoy_df.filter(F.col("period") == period)
        .drop("period")
        .withColumnsRenamed(column_mapping)
    )
