"""Predict which regions and customer groups are most at risk from a future change, using past events and pilots.

1. Estimate each past event's effect on every exposed series over the event's own window, net of that series'
   change over the same weeks of a control year (difference-in-differences).
2. Weight each event by how well its effects correlate with those of a reference event resembling the change.
3. Predict each series' effect as the reference event's mean effect plus a customer group effect and a region
   effect. Both are shrunk towards 0 according to the estimated noise, and also apply to unexposed series.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import clamp
from tillshift.functions.columns import not_null
from tillshift.functions.dates import add_weeks, week_start
from tillshift.operators.cleansing import MIN_DATE, MAX_DATE
from tillshift.operators.events import (
    filter_to_matching_weeks,
    get_started_pilots,
    explode_window_weeks,
)
from tillshift.operators.joins import broadcast_if_small
from tillshift.operators.periods import when_after, when_before
from tillshift.operators.ranking import with_rank
from tillshift.operators.series import compute_weekly_totals
from tillshift.sources.schemas import SERIES_KEY
from tillshift.sources.scratch import materialize, release

MAX_EFFECT = 0.7

_GROUP_COLUMNS = ["platform", "segment", "customer_type"]
_PERIOD_COLUMNS = ["event_id", "start_week", "width_weeks"]
_WEEKS_PER_YEAR = 52


def predict_change_risk(
    clean_sales: DataFrame,
    events: DataFrame,
    rollouts: DataFrame,
    like_event: int,
    active_since: date,
    num_waves: int = 4,
    max_effect: float = MAX_EFFECT,
) -> DataFrame:
    """Predict the effect of a change that resembles `like_event` on every series with sales since `active_since`.

    `risk_rank` 1 is the most negatively affected series. `rollout_wave` 1 holds the safest series, to start with.
    `region_evidence` is roughly the number of measured series supporting the region effect.
    Measured log effects are clamped to +/- `max_effect`, since larger ones are assumed to reflect an opening,
    a closure or a data error.
    """
    effects = materialize(
        estimate_past_effects(clean_sales, events, rollouts, like_event, max_effect)
    )
    mean_effect, residuals = _compute_weighted_residuals(effects, like_event)
    group_effects = _compute_shrunken_means(residuals, _GROUP_COLUMNS, "group")
    group_adjusted = residuals.join(group_effects, _GROUP_COLUMNS).withColumn(
        "surprise", F.col("surprise") - F.col("group_effect")
    )
    region_effects = _compute_shrunken_means(group_adjusted, ["region"], "region")

    relative_change = F.expm1(
        F.zeroifnull("group_effect") + F.zeroifnull("region_effect") + mean_effect
    )
    predictions = materialize(
        _get_positive_sales_weeks(
            clean_sales.filter(F.col("year") >= active_since.year).filter(
                F.col("week_date") >= active_since
            )
        )
        .filter(F.col("week_start") >= active_since)
        .groupBy(*SERIES_KEY)
        .agg(F.avg("total_sales").alias("weekly_sales"))
        .join(group_effects, _GROUP_COLUMNS, "left")
        .join(region_effects, "region", "left")
        .select(
            *SERIES_KEY,
            "weekly_sales",
            F.round(F.zeroifnull("region_evidence"), 2).alias("region_evidence"),
            F.round(100 * relative_change, 2).alias("predicted_percent"),
            F.round(F.col("weekly_sales") * relative_change, 2).alias(
                "predicted_weekly_change"
            ),
        )
    )
    release(effects, residuals)
    wave = num_waves - F.floor(
        (F.col("risk_rank") - 1) * num_waves / max(predictions.count(), 1)
    )
    ranked = with_rank(predictions, "predicted_percent", "risk_rank")
    return ranked.withColumn("rollout_wave", wave.cast("int"))


def estimate_past_effects(
    clean_sales: DataFrame,
    events: DataFrame,
    rollouts: DataFrame,
    preferred_event: int,
    max_effect: float = MAX_EFFECT,
) -> DataFrame:
    """Estimate the log-scale `effect` of each event on each exposed series.

    An event with pilots applies only to its pilot regions, each from its own start date. Other events apply to
    every region. The control is the same window in the nearest earlier year in which it ends before the event
    starts, falling back to the nearest later year in which it starts after the event window.

    Events that start in the same week in a series are confounded, so only one is kept for that series:
    `preferred_event` if it is among them, otherwise the one with the widest window.
    """
    global_events = events.join(rollouts, "event_id", "left_anti").withColumn(
        "start_week", week_start("event_date")
    )
    global_weeks = _explode_control_weeks(
        global_events.selectExpr(*_PERIOD_COLUMNS, "platform AS scope")
    )
    pilots = get_started_pilots(events, rollouts)
    pilot_weeks = _explode_control_weeks(
        pilots.select("start_week", "width_weeks").distinct()
    )

    # Partition by series so that replicating weeks per event and averaging them needs no further shuffle.
    required_weeks = global_weeks.select("week_start").union(
        pilot_weeks.select("week_start")
    )
    weekly = materialize(
        _get_positive_sales_weeks(filter_to_matching_weeks(clean_sales, required_weeks))
        .repartition(*SERIES_KEY)
        .sortWithinPartitions(*SERIES_KEY)
    )
    global_sales = weekly.join(broadcast_if_small(global_weeks), "week_start").filter(
        "scope IS NULL OR scope = platform"
    )
    pilot_sales = (
        weekly.join(_explode_control_years(pilots), "region")
        .withColumn("week_offset", F.datediff("week_start", "opening") / 7)
        .filter("week_offset >= -width_weeks AND week_offset < width_weeks")
    )
    precedence = F.struct(
        F.col("event_id") != preferred_event,
        -F.col("width_weeks"),
        "event_id",
        "effect",
    )
    return (
        _aggregate_effects(global_sales)
        .union(_aggregate_effects(pilot_sales))
        .groupBy(*SERIES_KEY, "start_week")
        .agg(F.min(precedence).alias("one"))
        .select(
            "one.event_id", *SERIES_KEY, clamp("one.effect", max_effect).alias("effect")
        )
    )


def _get_positive_sales_weeks(clean_sales: DataFrame) -> DataFrame:
    return compute_weekly_totals(clean_sales, SERIES_KEY).filter("total_sales > 0")


def _explode_control_years(periods: DataFrame) -> DataFrame:
    """Explode each period into its own year and two control years, with offset `years_away` and start `opening`."""
    width_years = F.col("width_weeks") / _WEEKS_PER_YEAR
    return (
        periods.withColumn(
            "years_away",
            F.explode(F.array(-F.ceil(width_years), F.lit(0), F.ceil(2 * width_years))),
        )
        .filter(F.abs("years_away") <= MAX_DATE.year - MIN_DATE.year)
        .withColumn(
            "opening", add_weeks("start_week", F.col("years_away") * _WEEKS_PER_YEAR)
        )
    )


def _explode_control_weeks(periods: DataFrame) -> DataFrame:
    return explode_window_weeks(_explode_control_years(periods), "opening")


def _aggregate_effects(weekly: DataFrame) -> DataFrame:
    def compute_log_change(year_sign: int) -> Column:
        log_sales = F.when(F.signum("years_away") == year_sign, F.log("total_sales"))
        return F.avg(when_after(log_sales)) - F.avg(when_before(log_sales))

    effect = (
        compute_log_change(0)
        - F.coalesce(compute_log_change(-1), compute_log_change(1))
    ).alias("effect")
    return (
        weekly.groupBy(*SERIES_KEY, *_PERIOD_COLUMNS)
        .agg(effect)
        .filter(not_null("effect"))
    )


def _compute_weighted_residuals(
    effects: DataFrame, like_event: int
) -> tuple[float, DataFrame]:
    """Return the expected mean effect and each series' weighted residual from the event means, with a `weight`.

    An event's weight is its correlation with `like_event` over their shared series, minus a correction for
    chance. If `like_event` has no measured effects, all events are weighted equally.
    """
    reference = effects.filter(F.col("event_id") == like_event).select(
        *SERIES_KEY, F.col("effect").alias("model_effect")
    )
    (mean_effect,) = reference.agg(F.avg("model_effect")).first()
    if mean_effect is None:
        (mean_effect,) = effects.agg(F.zeroifnull(F.avg("effect"))).first()
        weight = F.lit(1.0)
    else:
        denominator = F.sqrt(
            F.regr_sxx("effect", "model_effect") * F.regr_syy("effect", "model_effect")
        )
        correlation = F.try_divide(F.regr_sxy("effect", "model_effect"), denominator)
        chance_correlation = F.try_divide(F.lit(1), F.sqrt(F.count("model_effect")))
        weight = F.when(F.col("event_id") == like_event, 1.0).otherwise(
            correlation - chance_correlation
        )
    similar_events = materialize(
        effects.join(reference, list(SERIES_KEY), "left")
        .groupBy("event_id")
        .agg(F.avg("effect").alias("event_effect"), weight.alias("weight"))
        .filter("weight > 0")
    )
    residuals = (
        effects.join(similar_events, "event_id")
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("sum(weight * (effect - event_effect)) / sum(weight) AS surprise"),
            F.expr("least(sum(weight), 1) AS weight"),
        )
    )
    return mean_effect, materialize(residuals)


def _compute_shrunken_means(
    residuals: DataFrame, by: Sequence[str], prefix: str
) -> DataFrame:
    """Return each group's empirical Bayes mean residual as `<prefix>_effect` and its weight as `<prefix>_evidence`.

    Series in a group share its true effect but have independent noise. The mean pairwise product of their
    residuals, computed from sums, therefore estimates the variance of true effects. The remainder is noise.
    """
    moments = materialize(
        residuals.groupBy(*by).agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(weight * surprise) AS total"),
            F.expr("sum(weight * surprise * surprise) AS squares"),
            F.expr(
                "pow(sum(weight * surprise), 2) - sum(pow(weight * surprise, 2)) AS products"
            ),
            F.expr("pow(sum(weight), 2) - sum(pow(weight, 2)) AS product_weight"),
        )
    )
    (raw_signal_fraction,) = moments.agg(
        F.expr(
            "try_divide(sum(products) * sum(weight), sum(product_weight) * sum(squares))"
        )
    ).first()
    # With one series per group, signal and noise cannot be separated, so assume an even split.
    signal_fraction = (
        0.5 if raw_signal_fraction is None else min(max(raw_signal_fraction, 0.0), 1.0)
    )
    effect = (
        F.col("total")
        * signal_fraction
        / (F.col("weight") * signal_fraction + (1 - signal_fraction))
    )
    return moments.select(
        *by,
        effect.alias(f"{prefix}_effect"),
        F.col("weight").alias(f"{prefix}_evidence"),
    )
