"""Line-level deduplication: remove runs of lines that occur earlier in the corpus.

Each document is converted to a sequence of line ids. For each line, a suffix array over these sequences gives the
longest run starting there that also starts at an earlier position. Later occurrences of maximal runs are removed
in full, so a short line that repeats by chance is kept unless it is part of a duplicated passage.
Lines that are frequent in the corpus are treated as boilerplate and deduplicated regardless of length.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.llm.suffix_array import longest_earlier_repeats
from tillshift.llm.toolkit.batches import chunked, iter_rows
from tillshift.llm.toolkit.rows import (
    join_by_row_key,
    digest_of,
    row_key,
    text_or_empty,
)
from tillshift.operators.ranking import with_row_index
from tillshift.sources.scratch import materialize, release

# A position packs the document index into the high bits and the line index into this many low bits.
# A Spark row cannot hold more line ids than these bits can address.
_LINE_BITS = 27

_GAP_TYPE = pa.struct([("first_line", pa.int32()), ("lines", pa.int32())])
_REMOVAL_RESULT_TYPE = pa.struct([("text", pa.binary()), ("gaps", pa.list_(_GAP_TYPE))])


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_occurrences: int = 4,
) -> DataFrame:
    """Remove duplicate runs of lines from each document's text, adding `removed_runs` and `removed_lines`.

    Lines are split on line feeds and compared exactly. A run is removed if it has at least `min_lines` lines and
    `min_bytes` UTF-8 bytes, excluding each line's leading and trailing whitespace, and the same run starts in a
    document with a smaller id or earlier in the same document. `removed_runs` lists the zero-based `first_line`
    and the number of `lines` of each removed span.

    `min_bytes` protects only rare lines, which occur fewer than `min_occurrences` times in the corpus. Within a
    duplicate run below `min_bytes`, any span of at least `min_lines` lines with no rare line is also removed.
    Blank lines never count as rare, but an entirely blank span is kept.

    The first occurrence of a line is always kept. A document with all lines removed is returned with empty text,
    and null text stays null. Null ids sort first, rows with the same id are ordered by a hash of their text, and a
    duplicate row is treated like any other later occurrence.
    """
    if min_lines < 1 or min_bytes < 1 or min_occurrences < 1:
        raise ValueError("min_lines, min_bytes and min_occurrences must be at least 1")
    line_ids = F.transform(
        F.split(text_or_empty(text_col), "\n"),
        lambda line: F.substring(digest_of(line), 1, 16),
    )
    hashed = materialize(
        docs.select(row_key(id_col, text_col), line_ids.alias("line_ids"))
    )
    indexed = with_row_index(
        hashed.withColumn("task", F.spark_partition_id()),
        ["row_key", "task"],
        "sequence",
    )
    release(hashed)
    lines = indexed.select("sequence", F.posexplode("line_ids").alias("line", "symbol"))
    lines = lines.select(
        "sequence",
        "symbol",
        (F.shiftleft("sequence", _LINE_BITS) + F.col("line")).alias("position"),
    )
    doc_runs = _maximal_runs(
        longest_earlier_repeats(lines, with_counts=True), min_occurrences
    )

    runs = materialize(
        doc_runs.join(indexed, "sequence", "right").select(
            "row_key", "sequence", "runs", "frequent"
        )
    )
    release(indexed)
    df = join_by_row_key(docs, [id_col, text_col], runs)
    text = F.col("row")[text_col]
    affected_text = F.when(F.col("runs").isNotNull(), text.cast("binary"))
    df = df.withColumn(
        "cut",
        _make_remove_runs_udf(min_lines, min_bytes)(affected_text, "runs", "frequent"),
    )
    output_cols = {name: F.col("row")[name] for name in docs.columns} | {
        text_col: F.coalesce(F.col("cut.text").cast("string"), text),
        "removed_runs": F.col("cut.gaps"),
        "removed_lines": F.aggregate(
            "cut.gaps.lines", F.lit(0), lambda acc, x: acc + x
        ),
    }
    return df.select(*(expr.alias(name) for name, expr in output_cols.items()))


def _maximal_runs(repeats: DataFrame, min_occurrences: int) -> DataFrame:
    """Return each document's maximal `runs` (the longest repeat per end line) and `frequent` line indices."""
    line_index = (F.col("position") % (1 << _LINE_BITS)).cast("int")
    frequent_lines = F.collect_list(
        F.when(F.col("occurrences") >= min_occurrences, line_index)
    )
    run = F.struct(
        F.min(line_index).alias("first_line"),
        F.max("repeated").cast("int").alias("lines"),
    )
    group_keys = F.shiftright("position", _LINE_BITS).alias("sequence"), F.expr(
        "position + repeated"
    ).alias("end")
    maximal_runs = repeats.groupBy(*group_keys).agg(
        run.alias("run"), frequent_lines.alias("frequent")
    )
    return maximal_runs.groupBy("sequence").agg(
        F.sort_array(F.collect_list("run")).alias("runs"),
        F.flatten(F.collect_list("frequent")).alias("frequent"),
    )


def _make_remove_runs_udf(min_lines: int, min_bytes: int) -> Callable[..., Column]:
    @F.arrow_udf(
        "struct<text: binary, gaps: array<struct<first_line: int, lines: int>>>"
    )
    def remove_runs_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        rows = (
            row
            for columns in batches
            for row in zip(*(iter_rows([values]) for values in columns))
        )
        for chunk in chunked(rows, lambda row: len(row[0] or b"")):
            yield pa.array(
                [
                    _remove_runs(*row, min_lines, min_bytes) if row[0] else {"gaps": []}
                    for row in chunk
                ],
                _REMOVAL_RESULT_TYPE,
            )

    return remove_runs_udf


def _remove_runs(
    text: bytes,
    runs: list[dict],
    frequent_lines: list[int],
    min_lines: int,
    min_bytes: int,
) -> dict:
    """Remove runs that are large or frequent enough. Return the text (None if unchanged) and the removed spans."""
    lines = text.split(b"\n")
    kept_lines, removed_spans, cursor = [], [], 0
    for start, end in sorted(
        _find_spans_to_remove(lines, runs, set(frequent_lines), min_bytes)
    ):
        if end - start >= min_lines and end > cursor:
            if start > cursor or not removed_spans:
                kept_lines += lines[cursor:start]
                removed_spans.append({"first_line": start})
            removed_spans[-1]["lines"], cursor = (
                end - removed_spans[-1]["first_line"],
                end,
            )
    return {
        "text": b"\n".join(kept_lines + lines[cursor:]) if removed_spans else None,
        "gaps": removed_spans,
    }


def _find_spans_to_remove(
    lines: list[bytes], runs: list[dict], frequent_lines: set[int], min_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) line ranges that are eligible for removal.

    Runs of at least `min_bytes` are yielded whole. Smaller runs are split on rare lines, skipping all-blank spans.
    """
    line_sizes = [len(line.strip()) for line in lines]
    prefix_bytes = [0, *accumulate(line_sizes)]
    for run in runs:
        start = run["first_line"]
        end = run["first_line"] + run["lines"]
        if prefix_bytes[end] - prefix_bytes[start] >= min_bytes:
            yield start, end
            continue
        for is_rare, indices in groupby(
            range(start, end), lambda i: line_sizes[i] > 0 and i not in frequent_lines
        ):
            span = list(indices)
            if not is_rare and any(line_sizes[i] for i in span):
                yield span[0], span[-1] + 1
