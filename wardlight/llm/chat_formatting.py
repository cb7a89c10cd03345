"""Convert multi-party dialogues into chat training examples, one from each participant's perspective.

In each example, the participant's messages get the assistant role and the other participants
appear as named users. The loss mask covers the assistant's messages, so every participant message
is a training target exactly once across a dialogue's examples.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import sizes_to_offsets, to_list_array, to_struct_array
from wardlight.llm.columns import column, with_struct_fields
from wardlight.operators.ordering import add_row_ids
from wardlight.operators.partitioning import size_aware_join
from wardlight.sources.scratch import freeze

# ChatML special tokens and roles.
START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so very long runs are encoded in chunks.
_LONG_RUN_PATTERN = re.compile(r"(\s{2048}|\S{2048})")


def render_perspectives(
    turns_df: DataFrame,
    max_turns: int = 512,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation once per participant (any speaker other than ``system``).

    Returns ``conv_id``, ``part``, ``perspective`` (the participant), ``messages`` (each with ``role``,
    ``name`` for users, and ``content``), the ChatML ``text``, and ``mask_spans``: the half-open
    character spans to train on, each covering an assistant message's content and end token.

    Conversations longer than ``max_turns`` messages are split into consecutive parts of up to that
    size, and each part is rendered for its own participants. Splitting never drops or truncates
    a message.

    Messages are ordered by turn (nulls last), with ties broken by speaker and then text. Duplicate
    rows are removed. Null text is treated as an empty string. A null speaker becomes a user named
    ``unknown`` and is not a participant. Rows with a null ID are grouped into one conversation.
    Conversations without participants produce no rows. Other columns are ignored.
    """
    turn = column(turn_column)
    message = F.struct(
        turn.isNull().alias("unnumbered"),
        turn.alias("turn"),
        column(speaker_column).cast("string").alias("speaker"),
        F.coalesce(F.make_valid_utf8(column(text_column)), F.lit("")).alias("content"),
    )
    conversation_key = F.struct(column(id_column).alias("conv_id"))
    messages_df = turns_df.select(
        conversation_key.alias("conversation"), message.alias("message")
    )
    dialogues_df = (
        _with_part_numbers(messages_df, max_turns)
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_set("message")).alias("dialogue"))
    )
    participants = F.array_distinct(
        F.filter("dialogue.speaker", lambda speaker: speaker != SYSTEM)
    )
    return (
        dialogues_df.withColumn("perspective", F.explode(participants))
        .select(
            "conversation.conv_id",
            "part",
            "perspective",
            F.transform("dialogue", _apply_perspective).alias("messages"),
        )
        .withColumn("text", F.array_join(F.transform("messages", _render_message), ""))
        .withColumn("mask_spans", _compute_mask_spans(F.col("messages")))
    )


def with_token_masks(
    examples_df: DataFrame, ranks_path: str | None = None
) -> DataFrame:
    """Add ``input_ids`` and ``loss_mask`` (1 for target tokens) to the output of ``render_perspectives``.

    ``ranks_path`` is a tiktoken rank file, defaulting to one in the ``TOKENIZER_DIR`` directory. The
    start and end tokens get the next two IDs after its vocabulary. Special token strings inside a
    message are encoded as ordinary text, so a message cannot inject a turn.
    """
    ranks_bytes = Path(
        ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    ).read_bytes()

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_bytes.splitlines())
        }
        encoding = tiktoken.Encoding(
            "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for batch in batches:
            yield _tokenize(batch, encoding)

    def prepare_turn(message: Column) -> Column:
        return message.withField("header", _render_header(message)).withField(
            "learned", message["role"] == ASSISTANT
        )

    tokens = F.arrow_udf(tokenize, "input_ids array<int>, loss_mask array<tinyint>")(
        F.transform("messages", prepare_turn)
    )
    return with_struct_fields(examples_df, tokens, ["input_ids", "loss_mask"])


def _with_part_numbers(messages_df: DataFrame, max_turns: int) -> DataFrame:
    """Add each message's ``part`` number. Messages in long conversations are numbered with a distributed sort."""
    long_conversations_df = freeze(
        messages_df.groupBy("conversation").count().filter(F.col("count") > max_turns)
    )
    unsplit_df = messages_df.withColumn("part", F.lit(0).cast("bigint"))
    if long_conversations_df.isEmpty():
        return unsplit_df
    joined_df = size_aware_join(unsplit_df, long_conversations_df, ["conversation"])
    deduplicated_df = (
        joined_df.filter("count IS NOT NULL")
        .select("conversation", "message")
        .distinct()
    )
    indexed_df = add_row_ids(deduplicated_df, F.struct("conversation", "message"))
    first_ids_df = indexed_df.groupBy("conversation").agg(F.min("id").alias("first_id"))
    part = F.floor((F.col("id") - F.col("first_id")) / max_turns)
    split_df = size_aware_join(indexed_df, first_ids_df, ["conversation"]).withColumn(
        "part", part
    )
    return (
        joined_df.filter("count IS NULL")
        .select(unsplit_df.columns)
        .union(split_df.select(unsplit_df.columns))
    )


def _apply_perspective(message: Column) -> Column:
    """Assign a message's role and name, treating the ``perspective`` participant as the assistant."""
    speaker = message["speaker"]
    role = (
        F.when(speaker == F.col("perspective"), ASSISTANT)
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(USER)
    )
    name = F.regexp_replace(
        F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)), r"[\s<|>]+", "_"
    )
    return F.struct(
        role.alias("role"),
        F.when(role == USER, name).alias("name"),
        message["content"].alias("content"),
    )


def _render_header(message: Column) -> Column:
    return F.concat(
        F.concat_ws(" name=", message["role"], message["name"]), F.lit("\n")
    )


def _render_message(message: Column) -> Column:
    return F.concat(
        F.lit(START), _render_header(message), message["content"], F.lit(END + "\n")
    )


def _compute_mask_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + len(START) + F.length(_render_header(message))
        end = start + F.length(message["content"]) + len(END)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == ASSISTANT, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    acc_type = (
        "struct<length: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    return F.aggregate(
        messages, F.struct(F.lit(0), F.array()).cast(acc_type), accumulate_spans
    )["spans"]


def _tokenize(dialogues: pa.ListArray, encoding: tiktoken.Encoding) -> pa.StructArray:
    """Tokenize each turn as five segments: start token, header, content, end token and newline."""

    @cache
    def encode(text: str) -> np.ndarray:
        return np.fromiter(
            chain.from_iterable(
                map(encoding.encode_ordinary, _LONG_RUN_PATTERN.split(text))
            ),
            np.int32,
        )

    start_token, end_token = np.array(
        [[encoding.n_vocab], [encoding.n_vocab + 1]], np.int32
    )
    segments, is_target = [], []
    for turn in dialogues.flatten().to_pylist():
        segments += [
            start_token,
            encode(turn["header"]),
            encode(turn["content"]),
            end_token,
            encode("\n"),
        ]
        is_target += [False, False, turn["learned"], turn["learned"], False]
    sizes = np.array([len(segment) for segment in segments], np.int64)
    offsets = sizes_to_offsets(sizes)[
        5 * sizes_to_offsets(dialogues.value_lengths().fill_null(0).to_numpy())
    ]
    return to_struct_array(
        input_ids=to_list_array(np.concatenate([encode(""), *segments]), offsets),
        loss_mask=to_list_array(
            np.repeat(np.array(is_target, np.int8), sizes), offsets
        ),
    )
