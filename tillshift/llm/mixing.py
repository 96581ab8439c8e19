"""Mix sources to target weights with systematic sampling, using only DataFrame operations.

All documents in a source have the same sampling rate (expected number of copies): the source's target divided by
its size. A cumulative sum of the rates is computed per source and shifted by one random offset, and a document is
sampled once for each integer its interval crosses. Documents are sorted by size, so a source's sampled word count
differs from its target by less than the length of its longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshift.llm.toolkit.prefix import with_prefix_sums
from tillshift.llm.toolkit.rows import join_by_row_key, column, row_key, text_or_empty
from tillshift.llm.toolkit.skew import join_salted
from tillshift.sources.scratch import materialize, release

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sum fractions as decimals so that results do not depend on summation order.
_DECIMAL_TYPE = "decimal(24, 12)"

Weights = Mapping[str | None, float] | DataFrame


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = docs.select(column(source_col).alias("source")).distinct()
    ranked = with_prefix_sums(
        sources, [F.asc_nulls_last("source")], {"place": F.lit(1)}
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        F.get(weights, (F.col("place") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many times each document is sampled into the mix.

    `weights` is a mapping or a DataFrame with `source` and `weight` columns. The word budget, `share` times the
    total word count, is allocated to sources by weight. Each source is capped at `max_epochs` times its size, and
    the excess is redistributed to the others.

    For each input row, returns `id`, `source`, `size` (word count), `source_size`, `target` (per source), `copies`,
    `taken` (sampled words) and `row_key`. Null is treated as a regular source. A source with no positive weight or
    no words gets target 0 and no copies. Rows with null or duplicate ids are sampled individually, and ties on size
    are broken by a hash, so the result is deterministic for the same rows and seed.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    doc_sizes = materialize(
        docs.select(
            row_key(id_col, text_col, source_col),
            F.struct(column(source_col).cast("string").alias("source")).alias("origin"),
            F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("words"),
        )
    )
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    targets = materialize(_source_targets(doc_sizes, weights, share, max_epochs))

    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0)), F.lit(max_epochs)
    ).cast(_DECIMAL_TYPE)
    doc_rates = join_salted(
        doc_sizes, targets.withColumn("expected", rate), ["origin"], "row_key"
    ).drop("size")
    sort_keys = [F.desc("words"), F.xxhash64("row_key", F.lit(seed)), "row_key"]
    cumulative_rates = with_prefix_sums(
        doc_rates, sort_keys, {"expected_before": "expected"}, within=["origin"]
    )
    release(doc_sizes, targets)

    offset = (F.pmod(F.xxhash64("origin", F.lit(seed)), F.lit(10**9)) / 10**9).cast(
        _DECIMAL_TYPE
    )
    start = F.col("expected_before") + offset
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    return cumulative_rates.select(
        "row_key.id",
        "origin.source",
        F.col("words").alias("size"),
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("words")).alias("taken"),
        "row_key",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed dataset: each row of `docs`, unchanged, repeated as many times as `plan_mix` samples it."""
    plan = plan_mix(
        docs, weights, share, max_epochs, seed, id_col, text_col, source_col
    )
    sample_counts = plan.filter(F.col("copies") > 0).select("row_key", "copies")
    sampled_docs = join_by_row_key(
        docs, [id_col, text_col, source_col], sample_counts, row_keys=plan
    )
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Return each source's row count (`size`), word count (`source_size`) and `target`, allocated by water-filling.

    Sources reach their cap in order of size-to-weight ratio. For each source, assume all earlier ones are capped
    and divide the remaining word budget by the remaining weight. The water level is the maximum of these values.
    """
    valid_weights = weights.withColumn(
        "weight", F.col("weight").cast(_DECIMAL_TYPE)
    ).filter(F.col("weight") > 0)
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.count("*").alias("size"), F.sum("words").alias("source_size"))
        .join(
            valid_weights.groupBy(source_key).agg(F.max("weight").alias("weight")),
            "origin",
            "left",
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    prefix_sums = with_prefix_sums(
        sources.filter(F.col("weight").isNotNull()),
        [F.col("source_size") / F.col("weight").cast("double"), "origin"],
        {"words_before": "source_size", "weight_before": "weight"},
    )
    remaining_words = F.lit(float(share) * (total_words or 0)) - float(
        max_epochs
    ) * F.col("words_before")
    (water_level,) = prefix_sums.agg(
        F.max(remaining_words / (F.lit(total_weight) - F.col("weight_before")))
    ).first()
    uncapped_target = F.coalesce(F.col("weight").cast("double"), F.lit(0.0)) * (
        water_level or 0.0
    )
    target = F.least(uncapped_target, float(max_epochs) * F.col("source_size"))
    return sources.select("origin", "size", "source_size", target.alias("target"))
