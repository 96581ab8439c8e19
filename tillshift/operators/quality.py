"""Data quality checks for the raw weekly report."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.functions.columns import not_null
from tillshift.functions.segments import AGE_BANDS, DEMOGRAPHICS, MISSING_SEGMENT
from tillshift.operators.cleansing import with_calendar_columns, restore_raw_date
from tillshift.sources.schemas import WEEKLY_KEY
from tillshift.sources.scratch import materialize

# Rows that violate these rules cannot be fully cleaned: their date or transaction size cannot be derived.
FATAL_RULES = ("date_unreadable", "transactions_zero")


@dataclass(frozen=True)
class Expectations:
    """Accepted values for validating the weekly report."""

    years: Sequence[int]
    platforms: Sequence[str]
    customer_types: Sequence[str]

    def rules(self) -> dict[str, Column]:
        """Map each rule name to its violation condition, evaluated on raw rows with calendar columns."""
        segments = [
            demographic + age_band
            for demographic in DEMOGRAPHICS
            for age_band in AGE_BANDS
        ]
        return {
            "date_null": F.isnull("week_date_text"),
            "date_unreadable": F.isnotnull("week_date_text") & F.isnull("week_date"),
            "date_not_monday": F.weekday("week_date") != 0,
            "year_unexpected": ~F.col("year").isin(*self.years),
            "region_missing": F.isnull("region") | (F.col("region") == ""),
            "platform_unexpected": _is_null_or_not_in("platform", self.platforms),
            "segment_unexpected": _is_null_or_not_in(
                "segment", [*segments, MISSING_SEGMENT]
            ),
            "customer_type_unexpected": _is_null_or_not_in(
                "customer_type", self.customer_types
            ),
            "figure_null": F.isnull("transactions") | F.isnull("sales"),
            "figure_negative": F.least("transactions", "sales") < 0,
            "transactions_zero": F.col("transactions") == 0,
        }


def get_invalid_rows(raw: DataFrame, expectations: Expectations) -> DataFrame:
    """Return the raw rows that violate any rule, unchanged, with the rule names in `broken_rules`."""
    rules = expectations.rules()
    violated_rules = F.split(
        F.concat_ws(
            ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
        ),
        ",",
    )
    invalid_rows = (
        with_calendar_columns(raw)
        .filter(F.greatest(*rules.values()))
        .withColumn("broken_rules", violated_rules)
    )
    return restore_raw_date(invalid_rows).select(*raw.columns, "broken_rules")


def get_fatal_rows(invalid_rows: DataFrame) -> DataFrame:
    """Return the invalid rows that violate a fatal rule."""
    return invalid_rows.filter(
        F.arrays_overlap("broken_rules", F.lit(list(FATAL_RULES)))
    )


def drop_fatal_rows(raw: DataFrame, expectations: Expectations) -> DataFrame:
    """Drop the raw rows that violate a fatal rule and return the rest unchanged."""
    rules = expectations.rules()
    is_fatal = F.greatest(F.lit(False), *(rules[name] for name in FATAL_RULES))
    return restore_raw_date(with_calendar_columns(raw).filter(~is_fatal)).select(
        *raw.columns
    )


def summarize_rule_violations(
    invalid_rows: DataFrame, expectations: Expectations
) -> DataFrame:
    """Return one row per rule with the count and total sales of the rows that violate it."""

    def summarize_rule(rule: str) -> Column:
        is_violated = F.array_contains("broken_rules", rule)
        return F.struct(
            F.lit(rule).alias("rule_name"),
            F.lit(rule in FATAL_RULES).alias("is_fatal"),
            F.count_if(is_violated).alias("bad_rows"),
            F.zeroifnull(F.sum(F.when(is_violated, F.col("sales")))).alias("bad_sales"),
        )

    return invalid_rows.agg(
        F.array(*map(summarize_rule, expectations.rules())).alias("findings")
    ).select(F.inline("findings"))


def repeated_keys(clean: DataFrame) -> DataFrame:
    """Return duplicate weekly keys with their sales before and after removing exact duplicates.

    Rows with a null date are ignored. Most keys are unique, so they are filtered out by counting key hashes,
    and only the remaining rows are grouped by the full key.
    """
    hashed = clean.filter(not_null("week_date")).withColumn(
        "key_hash", F.xxhash64(*WEEKLY_KEY)
    )
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    record_counts = (
        hashed.join(duplicate_hashes, "key_hash", "left_semi")
        .groupBy(*WEEKLY_KEY, "transactions", "sales")
        .count()
    )
    key_stats = record_counts.groupBy(*WEEKLY_KEY).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.col("sales") * F.col("count")).alias("total_sales"),
        F.sum("sales").alias("distinct_sales"),
    )
    return key_stats.filter("row_count > 1")


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values that differ from their most frequent form, `usual_spelling`, only in case or surrounding spaces.

    Reports compare strings exactly, so each variant's sales end up in a separate group.
    """
    spellings = materialize(
        df.filter(not_null(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"), F.sum("sales").alias("total_sales"))
        .withColumn("folded", F.upper(F.trim(column)))
    )
    most_frequent = F.min(F.struct(-F.col("row_count"), column))[column].alias(
        "usual_spelling"
    )
    return (
        spellings.join(spellings.groupBy("folded").agg(most_frequent), "folded")
        .filter(F.col(column) != F.col("usual_spelling"))
        .select(column, "usual_spelling", "row_count", "total_sales")
    )


def _is_null_or_not_in(column: str, values: Sequence[str]) -> Column:
    return F.isnull(column) | ~F.col(column).isin(*values)
