"""Format conversations as training windows that fit a token budget.

Prefix sums of per-turn token counts determine each window's span of complete turns. Later windows start with the
conversation's system turn and a limited history. The loss mask covers assistant text only in the window where
it first appears, so every target is trained on exactly once.

Turns are shuffled once, by conversation. A conversation too large for one task is first split into parts using
distributed prefix sums, and each part receives the context turns it must repeat. Splits fall only on window
boundaries, so they do not change the windows. To find the boundaries, only token counts stream through one task.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillshift.llm.chat_template import ChatTemplate
from tillshift.llm.piece_model import SentencePieceModel
from tillshift.llm.toolkit.batches import chunked, iter_rows
from tillshift.llm.toolkit.prefix import with_prefix_sums
from tillshift.llm.toolkit.rows import text_or_empty
from tillshift.operators.joins import broadcast_if_small, join_null_safe
from tillshift.sources.scratch import materialize

PART_BYTES = 4 * 1024**2
_TURN_OVERHEAD_BYTES = 256

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "is_whole": pa.bool_(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_CUT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "block", "previous_cut", "cut"), pa.int64())
)
_COUNT_COLS = ("n_windows", "n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLS = {"turns_sha256": "turns", "loss_sha256": "loss"}
_AUDIT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *_COUNT_COLS), pa.int64())
    | dict.fromkeys(_DIGEST_COLS, pa.string())
)
_PARSED_WINDOW_SCHEMA = pa.schema(
    [
        *_AUDIT_SCHEMA,
        ("first_turn", pa.int64()),
        ("turns", pa.binary()),
        ("loss", pa.binary()),
    ]
)


@dataclass(frozen=True)
class WindowBudget:
    """A window's token budget, and the limits on how much preceding history it may repeat."""

    tokens: int = 4096
    history_turns: int = 2
    history_tokens: int = 1024

    def __post_init__(self):
        if self.tokens < 1 or self.history_turns < 0 or self.history_tokens < 0:
            raise ValueError(
                "tokens must be positive, and the history must not be negative"
            )


def format_chats(
    turns_df: DataFrame,
    model: SentencePieceModel,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Build training windows from a table of `conv_id`, `turn`, `role` and `text`.

    Each window has `conv_id`, the formatted `text`, `loss_spans` (code point offsets, end-exclusive),
    `repeated_turns` (number of leading context turns), `first_turn` (conversation index of the first new turn),
    `is_whole` (whether it covers the entire conversation) and `n_tokens` (each formatted turn tokenized separately).

    Turns are never truncated: one that does not fit alongside the system turn gets an over-budget window. Turns are
    ordered by number, nulls last, then by role and text. Duplicate rows are kept, a null role or text is treated
    as empty, and rows with a null `conv_id` form one conversation.
    """
    text_cols = text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    normalized_df = turns_df.select(F.col("conv_id").cast("long"), "turn", *text_cols)
    normalized_df = normalized_df.withColumns(
        {name: F.make_valid_utf8(name) for name in ("role", "text")}
    )
    parts_df = _split_long_conversations(
        normalized_df, model, budget, template, part_bytes
    ).repartition("conv_id", "part_start")
    sorted_df = parts_df.sortWithinPartitions(
        "conv_id", "part_start", "place", *_turn_order()
    )
    format_partition = partial(
        _format_parts, model=model, budget=budget, template=template
    )
    return sorted_df.drop("turn").mapInArrow(
        format_partition, from_arrow_schema(_WINDOW_SCHEMA)
    )


def audit_windows(
    windows_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and digests from formatted text and masks, to reconcile with the source.

    `n_turns` and `turns_sha256` cover each non-repeated turn, serialized as role, line feed, text, line feed.
    `loss_chars` and `loss_sha256` cover the unescaped text in the loss spans, and `formatted_chars` all `n_windows`.
    Digests must be computed sequentially, so the windows of a multi-window conversation stream through one task.
    """
    parsed_df = windows_df.mapInArrow(
        partial(_parse_windows, template=template),
        from_arrow_schema(_PARSED_WINDOW_SCHEMA),
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(
        _digest_conversations, from_arrow_schema(_AUDIT_SCHEMA)
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_windows",
    )


def choose_windows(
    token_counts: list[int], start: int, has_system: bool, budget: WindowBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield each window's repeated and new turns as indices into `token_counts`. Turns before `start` are context."""
    prefix_sums = [0, *accumulate(token_counts)]
    while start < len(token_counts):
        system_indices = [0] if has_system and start > 0 else []
        available_tokens = budget.tokens - sum(
            token_counts[idx] for idx in system_indices
        )
        # The first new turn takes priority over history, and the system turn is never split into its own window.
        history_budget = min(
            budget.history_tokens, available_tokens - token_counts[start]
        )
        min_history_start = min(
            start, max(int(has_system), start - budget.history_turns)
        )
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, min_history_start, start
        )
        end = min(
            len(token_counts),
            max(
                bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
                - 1,
                start + 1,
                has_system + 1,
            ),
        )
        yield [*system_indices, *range(history_start, start)], range(start, end)
        start = end


def _turn_order() -> list:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _split_long_conversations(
    turns_df: DataFrame,
    model: SentencePieceModel,
    budget: WindowBudget,
    template: ChatTemplate,
    part_bytes: int,
) -> DataFrame:
    """Add `place`, `tokens` and `part_start` to turns of long conversations, with one row per part that needs them."""
    turn_bytes = (
        F.octet_length("text").cast("long")
        + F.octet_length("role")
        + _TURN_OVERHEAD_BYTES
    )
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    long_conv_ids_df = materialize(
        sizes_df.where(F.col("size") > part_bytes).select("conv_id")
    )
    null_part_cols = dict.fromkeys(
        ("place", "tokens", "part_start"), F.lit(None).cast("long")
    )
    if long_conv_ids_df.isEmpty():
        return turns_df.withColumns(null_part_cols)

    long_conv_ids_df = broadcast_if_small(long_conv_ids_df)
    long_turns_df = join_null_safe(turns_df, long_conv_ids_df, ["conv_id"], "left_semi")
    indexed_df = with_prefix_sums(
        long_turns_df,
        _turn_order(),
        {"place": F.lit(1), "bytes_before": turn_bytes},
        ["conv_id"],
    )
    token_count = _make_token_count_udf(model, template)("role", "text")
    indexed_df = materialize(
        indexed_df.withColumns(
            {"block": F.expr(f"bytes_before div {part_bytes}"), "tokens": token_count}
        )
    )
    cuts_df = materialize(_compute_window_cuts(indexed_df, budget))
    part_starts_df = cuts_df.select(
        "conv_id", F.col("cut").alias("part_start")
    ).distinct()
    history_indices = F.sequence(
        F.greatest(F.col("part_start") - budget.history_turns, F.lit(0)), "part_start"
    )
    context_keys_df = part_starts_df.select(
        "conv_id",
        "part_start",
        F.explode(F.array_union(F.array(F.lit(0)), history_indices)).alias("place"),
    )
    assigned_df = join_null_safe(indexed_df, cuts_df, ["conv_id", "block"])
    assigned_df = assigned_df.withColumn(
        "part_start", F.expr("IF(place < cut, previous_cut, cut)")
    ).drop("previous_cut", "cut")
    context_df = join_null_safe(
        indexed_df, context_keys_df.where("place < part_start"), ["conv_id", "place"]
    )
    unsplit_df = join_null_safe(
        turns_df, long_conv_ids_df, ["conv_id"], "left_anti"
    ).withColumns(null_part_cols)
    return unsplit_df.unionByName(
        assigned_df.unionByName(context_df).select(unsplit_df.columns)
    )


def _token_counts(
    model: SentencePieceModel, rendered_turns: list[tuple[str, str, str]]
) -> list[int]:
    return (
        [
            len(ids)
            for ids, _ in model.encode(
                ["".join(turn).encode() for turn in rendered_turns]
            )
        ]
        if rendered_turns
        else []
    )


def _make_token_count_udf(
    model: SentencePieceModel, template: ChatTemplate
) -> Callable[..., Column]:
    @F.arrow_udf("long")
    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        turns = (
            turn
            for roles, texts in batches
            for turn in zip(iter_rows([roles]), iter_rows([texts]))
        )
        for chunk in chunked(
            (template.render(*turn) for turn in turns), lambda turn: sum(map(len, turn))
        ):
            yield pa.array(_token_counts(model, chunk), pa.int64())

    return count_tokens


def _compute_window_cuts(indexed_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Compute each block's `cut` (the start of the window containing its last turn) and the previous block's cut."""
    blocks_df = indexed_df.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("place", "tokens")))["tokens"].alias(
            "tokens"
        ),
        F.expr("bool_or(place = 0 AND role = 'system')").alias("has_system"),
    )
    sorted_df = blocks_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block"
    )
    return sorted_df.mapInArrow(
        partial(_cut_conversations, budget=budget), from_arrow_schema(_CUT_SCHEMA)
    )


def _cut_conversations(
    batches: Iterable[pa.RecordBatch], budget: WindowBudget
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
    for chunk in chunked(
        (
            cut
            for _, blocks in conversations
            for cut in _cut_conversation(blocks, budget)
        ),
        len,
    ):
        yield pa.RecordBatch.from_pylist(chunk, _CUT_SCHEMA)


def _cut_conversation(blocks: Iterable[dict], budget: WindowBudget) -> list[dict]:
    """Return a conversation's cut points. They are null if it has a single window, which is then marked `is_whole`."""
    cuts, token_counts, has_system, start, cut = [], [], False, 0, 0
    for block in blocks:
        token_counts += block["tokens"]
        has_system |= block["has_system"]
        last_start = max(
            new_indices.start
            for _, new_indices in choose_windows(
                token_counts, start, has_system, budget
            )
        )
        previous_cut, cut = cut, cut + last_start - start
        cuts.append(
            {
                "conv_id": block["conv_id"],
                "block": block["block"],
                "previous_cut": previous_cut,
                "cut": cut,
            }
        )
        # The last window may extend into the next block, so carry it over with the context turns it may repeat.
        context_token_counts = (
            token_counts[: min(1, last_start)]
            + token_counts[max(1, last_start - budget.history_turns) : last_start]
        )
        token_counts, start = context_token_counts + token_counts[last_start:], len(
            context_token_counts
        )
    return cuts if cut else [row | {"previous_cut": None, "cut": None} for row in cuts]


def _format_parts(
    batches: Iterable[pa.RecordBatch],
    model: SentencePieceModel,
    budget: WindowBudget,
    template: ChatTemplate,
) -> Iterator[pa.RecordBatch]:
    turns = (
        turn | {"text": template.render(turn["role"], turn["text"])}
        for turn in iter_rows(batches)
    )
    parts = (
        list(part) for _, part in groupby(turns, itemgetter("conv_id", "part_start"))
    )
    for chunk in chunked(
        parts,
        lambda part: sum(len(turn["text"][1]) + _TURN_OVERHEAD_BYTES for turn in part),
    ):
        chunk_turns = [turn for part in chunk for turn in part]
        computed_counts = iter(
            _token_counts(
                model, [turn["text"] for turn in chunk_turns if turn["tokens"] is None]
            )
        )
        token_counts = (
            next(computed_counts) if turn["tokens"] is None else turn["tokens"]
            for turn in chunk_turns
        )
        windows = [
            window
            for part in chunk
            for window in _build_windows(
                part, list(islice(token_counts, len(part))), budget
            )
        ]
        yield pa.RecordBatch.from_pylist(windows, _WINDOW_SCHEMA)


def _build_windows(
    part: list[dict], token_counts: list[int], budget: WindowBudget
) -> Iterator[dict]:
    part_start = part[0]["part_start"]
    num_context_turns = (
        0 if part_start is None else sum(turn["place"] < part_start for turn in part)
    )
    for repeated_indices, new_indices in choose_windows(
        token_counts, num_context_turns, part[0]["role"] == "system", budget
    ):
        turn_indices = [*repeated_indices, *new_indices]
        segments = [segment for idx in turn_indices for segment in part[idx]["text"]]
        end_offsets = list(accumulate(map(len, segments)))
        target_positions = [
            pos
            for pos, idx in enumerate(turn_indices)
            if idx in new_indices and part[idx]["role"] == "assistant"
        ]
        yield {
            "conv_id": part[0]["conv_id"],
            "first_turn": (part_start or 0) + new_indices.start - num_context_turns,
            "repeated_turns": len(repeated_indices),
            "is_whole": part_start is None and len(new_indices) == len(part),
            "n_tokens": sum(token_counts[idx] for idx in turn_indices),
            "text": "".join(segments),
            "loss_spans": [
                {"start": end_offsets[3 * pos], "end": end_offsets[3 * pos + 1]}
                for pos in target_positions
            ],
        }


def _parse_windows(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for chunk in chunked(iter_rows(batches), lambda window: len(window["text"])):
        yield pa.RecordBatch.from_pylist(
            [_parse_window(window, template) for window in chunk], _PARSED_WINDOW_SCHEMA
        )


def _parse_window(window: dict, template: ChatTemplate) -> dict:
    """Return a window's counts, plus its digests if it is an entire conversation, or otherwise the bytes to hash."""
    text = window["text"]
    turns = template.parse(text)[window["repeated_turns"] :]
    loss_text = "".join(
        template.unescape(text[span["start"] : span["end"]])
        for span in window["loss_spans"]
    )
    digest_fields = {
        "turns": "".join(
            f"{role}\n{turn_text}\n" for role, turn_text in turns
        ).encode(),
        "loss": loss_text.encode(),
    }
    if window["is_whole"]:
        digest_fields = {
            name: sha256(digest_fields[source]).hexdigest()
            for name, source in _DIGEST_COLS.items()
        }
    return (
        window
        | digest_fields
        | dict(zip(_COUNT_COLS, (1, len(turns), len(loss_text), len(text))))
    )


def _digest_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    audits = (
        _digest_conversation(windows)
        for _, windows in groupby(iter_rows(batches), itemgetter("conv_id"))
    )
    for chunk in chunked(audits, len):
        yield pa.RecordBatch.from_pylist(chunk, _AUDIT_SCHEMA)


def _digest_conversation(windows: Iterable[dict]) -> dict:
    audit, digests = dict.fromkeys(_COUNT_COLS, 0), {
        name: sha256() for name in _DIGEST_COLS
    }
    for window in windows:
        if window["turns_sha256"]:
            return window
        audit = {"conv_id": window["conv_id"]} | {
            name: audit[name] + window[name] for name in _COUNT_COLS
        }
        for name, source in _DIGEST_COLS.items():
            digests[name].update(window[source])
    return audit | {name: digest.hexdigest() for name, digest in digests.items()}
