"""Model-based and bootstrap estimates for the packaging change."""

from pyspark.sql import DataFrame, SparkSession

from tillshift.business import CHANGE_DATE, CHANGE_EVENT_ID, CONTROL_YEARS, TWELVE_WEEKS
from tillshift.models.bootstrap import compute_bootstrap_interval
from tillshift.models.change_risk import predict_change_risk
from tillshift.models.clustering import compute_cluster_curves, cluster_regions
from tillshift.models.demographic import predict_family_probability
from tillshift.models.forecast import forecast_counterfactual, compute_forecast_errors
from tillshift.models.pilot_design import design_pilot
from tillshift.models.regression import estimate_event_effect
from tillshift.models.sales_index import sales_index
from tillshift.models.synthetic_control import fit_synthetic_control
from tillshift.plans.inputs import read_clean_sales
from tillshift.sources.inputs import read_input
from tillshift.sources.schemas import BUSINESS_EVENTS, EVENT_ROLLOUTS

NUM_RESPONSE_CLUSTERS = 4


def weekly_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly sales index (last pre-event week = 100) that is robust to openings, closures and gaps."""
    return sales_index(
        read_clean_sales(spark, data_dir), base_week=TWELVE_WEEKS.monday(-1)
    )


def impact_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each platform's 12-week sales change by resampling its regions."""
    return compute_bootstrap_interval(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["platform"]
    )


def counterfactual_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's counterfactual sales for the 12 post-event weeks, with 2019 as a backtest."""
    years = (CHANGE_DATE.year - 1, CHANGE_DATE.year)
    return forecast_counterfactual(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, years
    )


def forecast_error_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly forecast errors, which measure backtest accuracy in 2019 and the event's effect in 2020."""
    return compute_forecast_errors(counterfactual_sales_forecast(spark, data_dir))


def event_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the event's multiplicative effect on each region's sales, controlling for growth and seasonality."""
    return estimate_event_effect(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["region"], CONTROL_YEARS
    )


def cluster_regions_by_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regions into four clusters by the shape of their post-event sales curves."""
    return cluster_regions(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, NUM_RESPONSE_CLUSTERS
    ).drop("profile")


def response_kind_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical weekly sales curve for each of the four region clusters (pre-event baseline = 1)."""
    return compute_cluster_curves(
        cluster_regions(
            read_clean_sales(spark, data_dir), TWELVE_WEEKS, NUM_RESPONSE_CLUSTERS
        )
    )


def predict_unknown_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each 2020 row's customers are families, training on 2018 and 2019."""
    scored_df = predict_family_probability(
        read_clean_sales(spark, data_dir), CONTROL_YEARS, CHANGE_DATE.year
    )
    input_cols = (
        "week_date",
        "region",
        "platform",
        "customer_type",
        "transactions",
        "sales",
    )
    return scored_df.select(*input_cols, "demographic", "families_probability")


def synthetic_control_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pilot's effect against a synthetic control fitted on similar non-pilot regions."""
    events_df, rollouts_df = (
        read_input(spark, data_dir, name) for name in (BUSINESS_EVENTS, EVENT_ROLLOUTS)
    )
    return fit_synthetic_control(
        read_clean_sales(spark, data_dir), events_df, rollouts_df
    )


def predict_next_change_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sales risk of another packaging change by region and customer group, and assign rollout waves."""
    events_df, rollouts_df = (
        read_input(spark, data_dir, name) for name in (BUSINESS_EVENTS, EVENT_ROLLOUTS)
    )
    clean_df = read_clean_sales(spark, data_dir)
    return predict_change_risk(
        clean_df,
        events_df,
        rollouts_df,
        like_event=CHANGE_EVENT_ID,
        active_since=CHANGE_DATE,
    )


def design_next_pilot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design a matched-pair trial: pair regions with similar sales trends and randomly assign pilot and control."""
    return design_pilot(read_clean_sales(spark, data_dir), TWELVE_WEEKS)
