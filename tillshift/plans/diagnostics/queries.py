"""Diagnostics that attribute the 12-week sales change in 2020 and check for seasonality, data gaps and noise."""

from pyspark.sql import DataFrame, SparkSession

from tillshift.business import CONTROL_YEARS, FOUR_WEEKS, TWELVE_WEEKS
from tillshift.operators import attribution, evidence
from tillshift.operators.comparison import (
    compute_event_study,
    estimate_pre_event_drift,
    compute_seasonally_adjusted_impact,
)
from tillshift.operators.series import fill_gaps, compute_recovery
from tillshift.plans.inputs import read_clean_sales

SLICE_DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")


def event_study_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's weekly sales around the event with the same weeks of the control years."""
    return compute_event_study(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["platform"], CONTROL_YEARS
    )


def seasonally_adjusted_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales impact by region and platform, seasonally adjusted using the control years."""
    return compute_seasonally_adjusted_impact(
        read_clean_sales(spark, data_dir),
        TWELVE_WEEKS,
        ["region", "platform"],
        CONTROL_YEARS,
    )


def drift_before_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's pre-event trend relative to the control years and the spurious effect it implies."""
    return estimate_pre_event_drift(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["region"], CONTROL_YEARS
    )


def impact_volume_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's sales change into transaction volume and transaction size effects."""
    return attribution.decompose_volume_and_size(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["region"]
    )


def transaction_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's change in transaction size into platform mix and rate effects."""
    return attribution.decompose_mix_and_rate(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["region"], mix="platform"
    )


def like_for_like_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's sales change using only customer groups active in all 24 weeks."""
    return attribution.compare_like_for_like(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["region"]
    )


def worst_hit_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 slices of up to three business dimensions with the largest sales losses."""
    clean_df = read_clean_sales(spark, data_dir)
    return attribution.find_worst_slices(
        clean_df, TWELVE_WEEKS, SLICE_DIMENSIONS, max_fixed=3, count=100
    )


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank declining region and customer group combinations by loss, with the cumulative share of total losses."""
    return attribution.loss_concentration(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS
    )


def gap_filled_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's sales for the 24 weeks around the event, with missing weeks imputed."""
    return fill_gaps(read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["region"])


def recovery_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's worst post-event week and the week its sales recovered to the pre-event baseline."""
    return compute_recovery(read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["region"])


def placebo_event_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 4-week placebo tests at every candidate date to check whether a region's observed drop is unusual."""
    return evidence.run_placebo_tests(
        read_clean_sales(spark, data_dir), ["region"], FOUR_WEEKS.weeks
    )


def impact_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on each region's post-event versus pre-event weekly sales."""
    return evidence.run_welch_test(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["region"]
    )


def impact_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's p-value and whether it is significant after false discovery rate (FDR) correction."""
    test_results_df = impact_significance(spark, data_dir).drop(
        "weeks_before", "weeks_after"
    )
    return evidence.apply_fdr_correction(test_results_df, false_discovery_rate=0.05)


def sales_break_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest change point in each region's weekly sales without assuming it falls on the event date."""
    return evidence.break_week(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["region"]
    )
