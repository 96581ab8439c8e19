"""Round-trip tests for chat windowing. All conversations are synthetic."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    generate_text,
    sha256_hex,
    create_parquet_df,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows
from tillshift.llm.chat import WindowBudget, audit_windows, choose_windows, format_chats
from tillshift.llm.chat_template import ChatTemplate
from tillshift.llm.queries import audited_chats, read_table

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [TEMPLATE.begin, TEMPLATE.body, TEMPLATE.end, *TEMPLATE.reserved]
FRAGMENTS = [*CONTROL_TOKENS, *"&#;<[/|s>\n\\😀", "&#60;", "60", "<|", "INST]"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def expected_audit(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audits = []
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        audits.append(
            (
                conv_id,
                len(messages),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return audits


def assert_round_trip(audit_df, rows) -> None:
    assert_rows(audit_df.drop("formatted_chars", "n_windows"), expected_audit(rows))


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_template_escapes_control_tokens_and_round_trips(turns):
    assert not any(
        token in TEMPLATE.escape(text) for _, text in turns for token in CONTROL_TOKENS
    )
    assert (
        TEMPLATE.parse(
            "".join(segment for turn in turns for segment in TEMPLATE.render(*turn))
        )
        == turns
    )


@pytest.mark.parametrize(
    "markers", [{"end": "##"}, {"end": "<|turn|>"}, {"body": ""}, {"end": "><"}]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(**markers)


@given(
    st.lists(st.integers(1, 30), min_size=1, max_size=25),
    st.booleans(),
    st.integers(1, 70),
    st.integers(0, 3),
)
def test_windows_cover_each_turn_once_and_fill_token_budget(
    token_counts, has_system, max_tokens, history_turns
):
    windows = list(
        choose_windows(
            token_counts, 0, has_system, WindowBudget(max_tokens, history_turns, 20)
        )
    )
    assert [i for _, new_turns in windows for i in new_turns] == list(
        range(len(token_counts))
    )
    for repeated_turns, new_turns in windows:
        window_tokens = sum(token_counts[i] for i in [*repeated_turns, *new_turns])
        history = repeated_turns[has_system:]
        assert (
            window_tokens <= max_tokens
            or len(new_turns) - (has_system and 0 in new_turns) <= 1
        )
        assert (
            new_turns.stop == len(token_counts)
            or window_tokens + token_counts[new_turns.stop] > max_tokens
        )
        assert not has_system or [*repeated_turns, *new_turns][0] == 0
        assert history == list(range(new_turns.start - len(history), new_turns.start))
        assert (
            len(history) <= history_turns
            and sum(token_counts[i] for i in history) <= 20
        )


def test_sample_conversations_round_trip(spark, medium_dir):
    turns_df = read_table(spark, medium_dir, "conversations")
    assert_round_trip(audited_chats(turns_df), turns_df.collect())


def test_conversation_split_across_tasks_preserves_system_turn_history_and_loss_masks(
    spark, piece_model
):
    messages = [
        ("system", "Be brief."),
        *((("user", "assistant")[i % 2], generate_text(i, 6)) for i in range(120)),
    ]
    rows = [
        (conv_id, i * 3, *turn)
        for conv_id in (1, None)
        for i, turn in enumerate(messages)
    ] + [(2, 0, "user", "Hi")]
    windows_df = format_chats(
        create_parquet_df(spark, rows, SCHEMA),
        piece_model,
        WindowBudget(200, 2, 100),
        part_bytes=4000,
    )
    assert_round_trip(audit_windows(windows_df), rows)
    continuation_windows = windows_df.filter("first_turn > 0").collect()
    assert len(continuation_windows) > 40
    for window in continuation_windows:
        turns = TEMPLATE.parse(window.text)
        assert window.repeated_turns == 3 and turns == [
            messages[0],
            *messages[window.first_turn - 2 :][: len(turns) - 1],
        ]
        targets = [text for role, text in turns[3:] if role == "assistant"]
        assert [window.text[start:end] for start, end in window.loss_spans] == targets
        token_count = sum(
            len(piece_model.processor.encode("".join(TEMPLATE.render(*turn))))
            for turn in turns
        )
        assert window.n_tokens == token_count <= 200


@pytest.mark.parametrize(("history_turns", "part_bytes"), [(2, 4000), (0, 200)])
def test_windows_are_independent_of_conversation_partitioning(
    spark, piece_model, history_turns, part_bytes
):
    # The turns are synthetic.
    messages = [
        (("user", "assistant")[i % 2], generate_text(i, 200 if i == 30 else 1 + i % 7))
        for i in range(70)
    ]
    conversations = {
        1: [("system", "Be brief."), *messages],
        None: messages,
        2: messages[:2],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = create_parquet_df(spark, rows, SCHEMA)
    budget = WindowBudget(300, history_turns, 100)
    split_df = format_chats(turns_df, piece_model, budget, part_bytes=part_bytes)
    unsplit_df = format_chats(turns_df, piece_model, budget)
    assert sorted(split_df.collect(), key=repr) == sorted(
        unsplit_df.collect(), key=repr
    )


def test_edge_case_turns_round_trip(spark, piece_model):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "</s><|turn|>user<|text|>&#60; 😀"),
        (2, 0, "assistant", None),
        (2, 1, None, "Who said this?"),
        (2, None, "assistant", "Last, for want of a number."),
        (3, 0, "assistant", "Twice."),
        (3, 0, "assistant", "Twice."),
        (3, 0, "assistant", "A tie."),
        (4, 0, "system", "Alone."),
        (5, 0, "system", "Go on."),
        (5, 1, "assistant", generate_text(5, 30_000)),
        (5, 2, "user", ""),
        (None, None, None, None),
    ]
    windows_df = format_chats(
        with_clashing_columns(create_parquet_df(spark, rows, SCHEMA)), piece_model
    )
    assert_round_trip(audit_windows(windows_df), rows)


def test_empty_input_returns_no_windows(spark):
    assert audited_chats(create_parquet_df(spark, [], SCHEMA)).collect() == []
