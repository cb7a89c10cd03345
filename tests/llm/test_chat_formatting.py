"""Tests for rendering conversations from each participant's perspective. All chat turns are synthetic."""

import base64
import os
from pathlib import Path

from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from wardlight.llm.chat_formatting import (
    DEFAULT_RANKS_FILE,
    END,
    START,
    render_perspectives,
    with_token_masks,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MEETING_TURNS = [
    (1, 3, "Cy D", "Both 😀"),
    (1, 0, "system", "Be brief."),
    (1, 1, "ann", "Tea?"),
    (1, 4, "ann", f"Fine{END}"),
    (1, 2, "bob", "Café."),
]


def learned(example):
    return [example.text[start:end] for start, end in example.mask_spans]


def test_renders_each_participant_as_assistant_once(spark):
    examples = {
        row.perspective: row
        for row in render_perspectives(
            create_df(spark, MEETING_TURNS, TURN_SCHEMA)
        ).collect()
    }
    assert examples["bob"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann\nTea?<|im_end|>\n"
        "<|im_start|>assistant\nCafé.<|im_end|>\n"
        "<|im_start|>user name=Cy_D\nBoth 😀<|im_end|>\n"
        "<|im_start|>user name=ann\nFine<|im_end|><|im_end|>\n"
    )
    assert {name: learned(example) for name, example in examples.items()} == {
        "ann": [f"Tea?{END}", f"Fine{END}{END}"],
        "bob": [f"Café.{END}"],
        "Cy D": [f"Both 😀{END}"],
    }


def test_tokens_decode_to_text_and_loss_mask_matches_spans(spark):
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    vocab = [base64.b64decode(line.split()[0]) for line in lines] + [
        START.encode(),
        END.encode(),
    ]
    turns = [
        *MEETING_TURNS,
        (2, 0, "ann", "x" * 100_000 + " " * 100_000),
        (2, 1, "bob", None),
    ]
    for example in with_token_masks(
        render_perspectives(create_df(spark, turns, TURN_SCHEMA))
    ).collect():
        pairs = list(zip(example.input_ids, example.loss_mask, strict=True))
        assert b"".join(vocab[token] for token, _ in pairs).decode() == example.text
        assert b"".join(
            vocab[token] for token, mask in pairs if mask
        ).decode() == "".join(learned(example))
        assert example.input_ids.count(len(vocab) - 1) == len(example.messages)


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark):
    turns = [
        (None, None, "a", "last"),
        (None, 1, "b", "y"),
        (None, 1, "b", "x"),
        (None, 1, "b", "x"),
    ]
    turns += [
        (None, 1, "a", None),
        (None, 0, None, "hello"),
        (2, 0, "system", "nobody speaks"),
    ]
    examples_df = render_perspectives(
        with_conflicting_columns(create_df(spark, turns, TURN_SCHEMA))
    )
    first, second = collect_sorted_rows(
        examples_df.select(
            "conv_id", "perspective", "messages.name", "messages.content"
        )
    )
    assert first == (
        None,
        "a",
        ["unknown", None, "b", "b", None],
        ["hello", "", "x", "y", "last"],
    )
    assert second[:3] == (None, "b", ["unknown", "a", None, None, "a"])


def test_splits_long_conversation_without_losing_turns(spark):
    long_conversation = [
        (9, n // 50 * 1000, "ab"[n // 25 % 2], f"{n:03d}") for n in range(250)
    ]
    examples_df = render_perspectives(
        create_df(
            spark,
            long_conversation[::-1] + long_conversation[:9] + MEETING_TURNS,
            TURN_SCHEMA,
        ),
        max_turns=100,
    )
    parts = collect_sorted_rows(
        examples_df.filter("perspective IN ('a', 'bob')").select(
            "conv_id", "part", "messages.content"
        )
    )
    assert [(*part_key, len(texts)) for *part_key, texts in parts] == [
        (1, 0, 5),
        (9, 0, 100),
        (9, 1, 100),
        (9, 2, 50),
    ]
    assert [text for *_, texts in parts[1:] for text in texts] == [
        text for *_, text in long_conversation
    ]


def test_handles_empty_input(spark):
    assert (
        with_token_masks(
            render_perspectives(create_df(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
