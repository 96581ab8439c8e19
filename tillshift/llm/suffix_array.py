"""Repeat detection in symbol sequences using a distributed suffix array and longest common prefix (LCP) intervals.

Only symbols that occur more than once can be part of a repeat, so unique symbols are dropped, splitting each
sequence into *runs* (the `stretch` column). A suffix extends from its position to the end of its run. Identical
runs have identical suffixes, so runs are deduplicated before the array is built.

Suffixes are ranked by prefix doubling: the keys of two adjacent prefixes form the key of a prefix twice as long,
and sorting converts these keys to ranks. A rank is the number of suffixes that sort strictly earlier, so it
stays valid while others are refined. Runs shorter than the current prefix length are skipped in later rounds.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillshift.llm.toolkit.batches import chunked, iter_rows
from tillshift.llm.toolkit.prefix import with_prefix_sums
from tillshift.llm.toolkit.skew import join_salted
from tillshift.sources.scratch import materialize, release

# Doubling needs no shuffle, but ranking the doubled prefixes does. Ranking is deferred for this many doublings,
# trading wider keys for fewer sorts (Dementiev, Kärkkäinen, Mehnert and Sanders, 2008).
DOUBLINGS_PER_SORT = 4

# The number of consecutive ranks that one task scans for LCP intervals.
BLOCK_RANKS = 1 << 12

_SCAN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("position", "repeated", "rank", "lcp")]
)
_UNBOUNDED = 1 << 62


def longest_earlier_repeats(
    symbols: DataFrame,
    doublings: int = DOUBLINGS_PER_SORT,
    block_ranks: int = BLOCK_RANKS,
    with_counts: bool = False,
) -> DataFrame:
    """Return the length (`repeated`) of the longest substring at each `position` that also starts earlier.

    `symbols` must have `sequence`, `symbol` and a unique `position` that is consecutive within a sequence, with
    a gap between sequences. A repeat never crosses a sequence boundary but may overlap its earlier occurrence.
    Positions with no repeat are omitted. `with_counts` adds `occurrences`, the symbol's count across all sequences.
    """
    recurring = _find_recurring_symbols(symbols)
    runs = materialize(_build_recurring_runs(recurring))
    distinct_runs = runs.groupBy("heads").agg(F.min("stretch").alias("stretch"))
    levels = {
        1: materialize(
            _double_prefixes(_build_suffixes(distinct_runs), "head", 1, doublings)
        )
    }
    max_run_len, suffix_count = (
        levels[1].agg(F.zeroifnull(F.max("stretch_size")), F.count("*")).first()
    )
    finished, prefix_len = [], 1
    while prefix_len == 1 or prefix_len < max_run_len:
        finished.append(levels[prefix_len].filter(F.col("stretch_size") < prefix_len))
        ranked = _refine_ranks(
            levels[prefix_len].filter(F.col("stretch_size") >= prefix_len)
        )
        prefix_len <<= doublings
        levels[prefix_len] = materialize(
            _double_prefixes(ranked, "rank", prefix_len, doublings)
            if prefix_len < max_run_len
            else ranked
        )
    suffixes = reduce(DataFrame.unionByName, finished, levels[prefix_len])

    # Identical suffixes share a rank. All but the first are full repeats, so only the first needs an LCP search.
    suffix_array = materialize(
        suffixes.groupBy("rank", "head").agg(
            F.min("position").alias("position"), F.count("*").alias("size")
        )
    )
    duplicates = (
        _build_suffixes(runs)
        .join(suffix_array, "position", "left_anti")
        .selectExpr("position", "length AS repeated")
    )
    with_lcp = _with_lcp(
        suffix_array,
        {width: level for width, level in levels.items() if width < prefix_len},
    )
    repeats = duplicates.unionByName(
        _search_intervals(with_lcp, block_ranks, suffix_count)
    )
    if with_counts:
        repeats = repeats.join(recurring.select("position", "occurrences"), "position")
    repeats = materialize(repeats)
    release(recurring, runs, suffix_array, *levels.values())
    return repeats


def _find_recurring_symbols(symbols: DataFrame) -> DataFrame:
    """Return the positions of non-unique symbols, with each symbol's first position (`head`) and `occurrences`."""
    symbol_counts = symbols.groupBy("symbol").agg(
        F.min("position").alias("head"), F.count("*").alias("size")
    )
    recurring = join_salted(
        symbols,
        materialize(symbol_counts.filter(F.col("size") > 1)),
        ["symbol"],
        "position",
    )
    return materialize(
        recurring.selectExpr("sequence", "position", "head", "size AS occurrences")
    )


def _build_recurring_runs(recurring: DataFrame) -> DataFrame:
    """Group consecutive positions into runs, each with its start position (`stretch`) and symbol ids (`heads`)."""
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    run_start = F.when(
        ~F.lag("position").over(sequence_window).eqNullSafe(F.col("position") - 1),
        F.col("position"),
    )
    return (
        recurring.withColumn("opening", run_start)
        .withColumn("stretch", F.max("opening").over(sequence_window))
        .groupBy("sequence", "stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "head")))["head"].alias(
                "heads"
            )
        )
        .drop("sequence")
    )


def _build_suffixes(runs: DataFrame) -> DataFrame:
    """Explode runs into suffixes with `position`, `length`, first symbol (`head`) and an initial `rank` of 0."""
    sized_runs = runs.select("stretch", F.size("heads").alias("stretch_size"), "heads")
    return sized_runs.select(
        "stretch", "stretch_size", F.posexplode("heads").alias("step", "head")
    ).selectExpr(
        "stretch",
        "stretch_size",
        "head",
        "stretch + step AS position",
        "stretch_size - step AS length",
        "0L AS rank",
    )


def _double_prefixes(
    suffixes: DataFrame, key_col: str, prefix_len: int, doublings: int
) -> DataFrame:
    """Build a longer `prefix` as an array of `key_col` values, each identifying a block of `prefix_len` symbols."""
    run_window = Window.partitionBy("stretch").orderBy("position")
    suffixes = suffixes.withColumn("prefix", F.array(key_col))
    for step in range(doublings):
        next_prefix = F.coalesce(
            F.lead("prefix", prefix_len << step).over(run_window), F.array()
        )
        suffixes = suffixes.withColumn("prefix", F.concat("prefix", next_prefix))
    return suffixes


def _refine_ranks(suffixes: DataFrame) -> DataFrame:
    """Break rank ties using the doubled prefixes. Prefixes are deduplicated before sorting."""
    prefixes = suffixes.groupBy("rank", "prefix").agg(F.count("*").alias("size"))
    rank_offsets = materialize(
        with_prefix_sums(prefixes, ["prefix"], {"move": "size"}, ["rank"]).filter(
            F.col("move") > 0
        )
    )
    with_offsets = join_salted(
        suffixes, rank_offsets.drop("rank"), ["prefix"], "position", "left"
    )
    return with_offsets.withColumn("rank", F.expr("rank + coalesce(move, 0)")).select(
        suffixes.columns
    )


def _with_lcp(suffix_array: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Add `lcp`, the length of the longest common prefix of each suffix and its predecessor in the suffix array.

    Suffixes are compared by their block keys, level by level from the longest blocks to the shortest.
    """
    previous = suffix_array.selectExpr(
        "rank + size AS rank", "head", "position AS other"
    )
    pairs = suffix_array.join(previous, ["rank", "head"]).select(
        "position", "other", F.lit(0).cast("long").alias("lcp")
    )
    for width in sorted(levels, reverse=True):
        for side in ("position", "other"):
            blocks = levels[width].selectExpr(
                "position AS reached", f"prefix AS {side}_blocks"
            )
            pairs = pairs.withColumn("reached", F.col(side) + F.col("lcp")).join(
                blocks, "reached", "left"
            )
        # The arrays always contain a mismatch, unless a suffix is exhausted, in which case its array is null.
        num_matched = (
            F.array_position(
                F.zip_with("position_blocks", "other_blocks", F.equal_null), False
            )
            - 1
        )
        pairs = pairs.select(
            "position",
            "other",
            (F.col("lcp") + F.coalesce(num_matched, F.lit(0)) * width).alias("lcp"),
        )
    return suffix_array.join(pairs, "position", "left").fillna({"lcp": 0})


def _search_intervals(
    suffix_array: DataFrame, block_ranks: int, num_ranks: int
) -> DataFrame:
    """Find each suffix's repeat length from the deepest LCP interval it shares with an earlier position.

    Blocks of the array are scanned independently. An interval that reaches a block boundary carries its first
    position forward. These few suffixes are rescanned in wider blocks until one block covers the whole array.
    """
    schema = ", ".join(f"{name} long" for name in _SCAN_SCHEMA.names)
    scans, width = [], 1
    while not scans or width < num_ranks:
        width *= block_ranks
        blocks = suffix_array.selectExpr(
            f"rank div {width} AS block", "rank", "position", "lcp"
        ).repartition("block")
        scans.append(
            materialize(
                blocks.sortWithinPartitions("rank").mapInArrow(_scan_blocks, schema)
            )
        )
        suffix_array = scans[-1].filter(F.col("rank").isNotNull())
    repeats = reduce(DataFrame.unionByName, scans).filter(F.col("repeated") > 0)
    return repeats.groupBy("position").agg(F.max("repeated").alias("repeated"))


def _scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (
        list(block)
        for _, block in groupby(iter_rows(batches), key=lambda suffix: suffix["block"])
    )
    for chunk in chunked((row for block in blocks for row in _scan_block(block)), len):
        yield pa.RecordBatch.from_pylist(chunk, _SCAN_SCHEMA)


def _scan_block(suffixes: list[dict]) -> Iterator[dict]:
    """Yield repeat lengths within a block, carrying forward suffixes that may have a longer match outside it.

    Carried suffixes, which always include the last in the block, keep their `rank`. Their `lcp` is recomputed
    against the previous carried suffix.
    """
    positions = [suffix["position"] for suffix in suffixes]
    lcps = [suffix["lcp"] for suffix in suffixes]
    left_lcps = _lcp_with_earlier_suffixes(positions, lcps)
    right_lcps = _lcp_with_earlier_suffixes(
        positions[::-1], [_UNBOUNDED, *lcps[:0:-1]]
    )[::-1]
    carry_lcp = _UNBOUNDED
    for suffix, (left_lcp, left_boundary_lcp), (right_lcp, right_boundary_lcp) in zip(
        suffixes, left_lcps, right_lcps
    ):
        repeat_len = max(left_lcp, right_lcp)
        carry_lcp = min(carry_lcp, suffix["lcp"])
        if max(left_boundary_lcp, right_boundary_lcp) > repeat_len:
            yield suffix | {"repeated": repeat_len, "lcp": carry_lcp}
            carry_lcp = _UNBOUNDED
        elif repeat_len:
            yield {"position": suffix["position"], "repeated": repeat_len}


def _lcp_with_earlier_suffixes(
    positions: list[int], lcps: list[int]
) -> list[tuple[int, int]]:
    """Return each suffix's LCP with the nearest preceding suffix at a smaller position, and with the start boundary."""
    # Monotonic stack of increasing positions, each paired with its LCP with the entry below it.
    stack, results, boundary_lcp = [], [], _UNBOUNDED
    for position, lcp in zip(positions, lcps):
        boundary_lcp = min(boundary_lcp, lcp)
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        results.append((lcp if stack else 0, boundary_lcp))
        stack.append((position, lcp))
    return results
