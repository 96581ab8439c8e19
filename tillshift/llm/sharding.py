"""Size-balanced sharding using minimax contiguous partitioning.

Documents are sorted by text digest, which shuffles the corpus deterministically and groups identical texts.
Shard boundaries may fall only between groups. A binary search finds the smallest capacity at which greedy packing
fits within the requested number of shards, and the sorted corpus is split at that capacity.

Greedy packing looks up only one group end offset per shard, so the search runs on a summary of those offsets.
Spark refines the summary only where a cut can still fall, until the lower and upper bounds on capacity converge.
"""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshift.llm.toolkit.prefix import search_sorted, with_prefix_sums
from tillshift.llm.toolkit.rows import (
    join_by_row_key,
    digest_of,
    row_key,
    text_or_empty,
)
from tillshift.sources.scratch import materialize, release

# Each refinement pass collects this many spans, or two per unresolved span if that is more. The number of
# unresolved spans is quadratic in the shard count and does not grow with corpus size.
SPANS_PER_PASS = 1 << 15


def assign_shards(
    docs: DataFrame,
    shards: int,
    row_overhead: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a shard index with `id`, `size`, `text_crc32`, `shard`, `slot` and `row_key` for each input row.

    A row's size is its text's UTF-8 byte length plus `row_overhead`. The cuts minimise the largest shard for the
    given sort order. Identical texts always share a shard, with null treated as empty. Trailing shards are empty
    only if there are fewer distinct texts than shards. Slots are consecutive from 0, ordered by digest and then
    id. Rows with null or duplicate ids each get their own slot.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be at least 1")
    text = text_or_empty(text_col)
    row_sizes = materialize(
        docs.select(
            row_key(id_col, text_col),
            F.substring(digest_of(text), 1, 16).alias("digest"),
            (F.octet_length(text).cast("long") + row_overhead).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
    )
    layout = materialize(
        with_prefix_sums(
            row_sizes, ["digest", "row_key"], {"start": "size", "place": F.lit(1)}
        )
    )
    group_ends = materialize(
        layout.groupBy("digest")
        .agg(F.max(F.expr("start + size")).alias("end"))
        .select("end")
    )
    cuts = minimax_cuts(group_ends, shards)
    release(row_sizes, group_ends)

    assigned = layout.withColumn("shard", search_sorted(cuts, F.col("start")))
    shard_start_rows = sorted(
        start_row
        for _, start_row in assigned.groupBy("shard").agg(F.min("place")).collect()
    )
    slot = F.col("place") - F.get(F.lit(shard_start_rows).cast("array<long>"), "shard")
    return assigned.select(
        "row_key.id", "size", "text_crc32", "shard", slot.alias("slot"), "row_key"
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write `docs` as Parquet to a new directory, partitioned by `shard` and sorted by `slot` within each shard."""
    index = assign_shards(docs, shards, id_col=id_col, text_col=text_col).select(
        "row_key", "shard", "slot"
    )
    sharded_docs = join_by_row_key(
        docs.drop("shard", "slot"), [id_col, text_col], index
    ).select("row.*", "shard", "slot")
    sorted_docs = sharded_docs.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(folder)


def minimax_cuts(
    group_ends: DataFrame, shards: int, spans_per_pass: int = SPANS_PER_PASS
) -> list[int]:
    """Return the start offset of each shard after the first, chosen from the distinct, positive offsets in `end`."""
    first_end, total_size, count = group_ends.agg(
        F.min("end"), F.max("end"), F.count("*")
    ).first()
    if not count:
        return []
    unresolved = [_Span(first_end, total_size, count)]
    width_bits = total_size.bit_length()
    summary = _SpanSummary([_Span(0, 0, 1), *unresolved], shards)
    while unresolved:
        finer_bits = max(
            0, width_bits - max(1, (spans_per_pass // len(unresolved)).bit_length() - 1)
        )
        resolved = set(summary.spans) - set(unresolved)
        summary = _SpanSummary(
            [*resolved, *_refine_spans(group_ends, unresolved, width_bits, finer_bits)],
            shards,
        )
        unresolved = summary.doubtful_spans()
        width_bits = finer_bits
    return _balanced_cuts(
        summary.known_ends, summary.smallest_capacity(hopeful=False), shards
    )


class _Span(NamedTuple):
    """A run of consecutive group end offsets, summarised by the first, the last and their count (`ends`)."""

    first: int
    last: int
    ends: int


class _SpanSummary:
    """All group end offsets, as spans. Cuts fall on known offsets, or anywhere in a span if `hopeful` is set."""

    def __init__(self, spans: list[_Span], shards: int):
        self.spans, self.shards = sorted(spans), shards
        self.firsts = [span.first for span in self.spans]
        self.known_ends = sorted(
            {end for span in spans for end in (span.first, span.last)}
        )

    def greedy_ends(self, capacity: int, hopeful: bool) -> list[int]:
        """Return each shard's end offset when packed greedily up to `capacity`."""
        ends = [0]
        for _ in range(self.shards):
            limit = ends[-1] + capacity
            span = self.spans[bisect_right(self.firsts, limit) - 1]
            ends.append(
                span.last
                if span.last <= limit
                else limit if hopeful and span.ends > 2 else span.first
            )
        return ends[1:]

    def smallest_capacity(self, hopeful: bool) -> int:
        """Return a lower bound on the optimal capacity if `hopeful`, otherwise a feasible upper bound."""
        total = self.known_ends[-1]
        return bisect_left(
            range(total + 1),
            total,
            key=lambda capacity: self.greedy_ends(capacity, hopeful)[-1],
        )

    def doubtful_spans(self) -> list[_Span]:
        """Return the unresolved spans, whose interior offsets could still affect the cuts."""
        if len(self.known_ends) <= self.shards:
            return [span for span in self.spans if span.ends > 2]
        low = self.smallest_capacity(hopeful=True)
        high = self.smallest_capacity(hopeful=False)
        if low == high:
            return []
        candidates = set()
        for earliest, latest in zip(
            self.greedy_ends(low, hopeful=False), self.greedy_ends(high, hopeful=True)
        ):
            candidates.update(
                self.spans[
                    bisect_right(self.firsts, earliest)
                    - 1 : bisect_right(self.firsts, latest)
                ]
            )
        return [span for span in candidates if span.ends > 2]


def _refine_spans(
    group_ends: DataFrame, spans: list[_Span], width_bits: int, finer_bits: int
) -> list[_Span]:
    """Split spans into buckets of 2^`finer_bits` bytes. Each must lie within one bucket of 2^`width_bits` bytes."""
    buckets = group_ends.sparkSession.createDataFrame(
        [(span.first >> width_bits,) for span in spans], "cell long"
    )
    matched_ends = group_ends.join(
        F.broadcast(buckets),
        F.shiftright("end", width_bits) == F.col("cell"),
        "left_semi",
    )
    refined = matched_ends.groupBy(F.shiftright("end", finer_bits)).agg(
        F.min("end"), F.max("end"), F.count("*")
    )
    return [_Span(*row[1:]) for row in refined.collect()]


def _balanced_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Choose each cut as close to an even split of the remaining bytes as `capacity` allows.

    Greedy packing would give the same maximum shard size but leave the last shards underfilled.
    """
    last_idx = len(ends) - 1
    shards = min(shards, last_idx)
    min_cut_indices = [last_idx]
    for _ in range(shards - 1):
        min_cut_indices.append(bisect_left(ends, ends[min_cut_indices[-1]] - capacity))
    cut_idx, cuts = 0, []
    for remaining_shards in range(shards - 1, 0, -1):
        low = max(min_cut_indices[remaining_shards], cut_idx + 1)
        high = min(
            bisect_right(ends, ends[cut_idx] + capacity) - 1,
            last_idx - remaining_shards,
        )
        target = ends[cut_idx] + (ends[last_idx] - ends[cut_idx]) // (
            remaining_shards + 1
        )
        ceil_idx = bisect_left(ends, target, low, high)
        cut_idx = (
            ceil_idx - 1
            if ceil_idx > low and target - ends[ceil_idx - 1] < ends[ceil_idx] - target
            else ceil_idx
        )
        cuts.append(ends[cut_idx])
    return cuts
