"""Tests for n-best segmentation against brute force and SentencePiece, and for lossless round trips."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import TEXT_SCHEMA, generate_words, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from wardlight.llm.sentencepiece_coding import (
    DEFAULT_MODEL_FILE,
    SentencePieceTokenizer,
    apply_edits,
)


@pytest.fixture(scope="module")
def coder():
    return SentencePieceTokenizer()


@pytest.fixture(scope="module")
def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes):
    return sentencepiece.SentencePieceProcessor(model_proto=model_bytes)


def get_ranked_segmentations(encoded):
    """Yield the score and full token ID list of each segmentation of an encoded text, best first."""
    yield encoded["score"], encoded["ids"]
    for alternative in encoded["alternatives"]:
        ids = list(encoded["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["start"] : edit["start"] + edit["replaced"]] = edit["ids"]
        yield alternative["score"], ids


def enumerate_segmentations(text, processor):
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        prefix_ids = [processor.piece_to_id(text[:length])]
        if processor.is_unknown(prefix_ids[0]):
            prefix_ids = (
                [processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()]
                if length == 1
                else None
            )
        if prefix_ids:
            yield from (
                prefix_ids + suffix_ids
                for suffix_ids in enumerate_segmentations(text[length:], processor)
            )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("the ar\né😀ꙮ", min_size=1, max_size=11), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_n_best_matches_brute_force(coder, library, texts, n_best):
    for text, encoded in zip(
        texts, coder.encode_batch(pa.array(texts), n_best).to_pylist()
    ):
        candidates = enumerate_segmentations(f" {text}".replace(" ", "▁"), library)
        scores = {tuple(ids): coder.vocabulary.scores[ids].sum() for ids in candidates}
        actual = [
            (score, tuple(ids)) for score, ids in get_ranked_segmentations(encoded)
        ]
        assert [score for score, _ in actual] == sorted(scores.values(), reverse=True)[
            :n_best
        ]
        assert all(scores[ids] == score for score, ids in actual) and len(
            set(actual)
        ) == len(actual)


def test_ranking_matches_sentencepiece_unigram_model(model_bytes, library):
    # The appended bytes set the model type to unigram, since a later protobuf field overrides an earlier one.
    unigram = sentencepiece.SentencePieceProcessor(
        model_proto=model_bytes + b"\x12\x02\x18\x01"
    )
    tokenizer = SentencePieceTokenizer()
    tokenizer.vocabulary.scores[:] = [
        library.get_score(token_id) for token_id in range(len(library))
    ]
    text = "the international weather station"
    (encoded,) = tokenizer.encode_batch(pa.array([text]), 8).to_pylist()
    expected = [
        sum(map(library.get_score, ids))
        for ids in unigram.nbest_encode(text, nbest_size=8)
    ]
    assert [score for score, _ in get_ranked_segmentations(encoded)] == expected


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_every_segmentation_decodes_to_original_text(coder, library, texts):
    for text, encoded in zip(texts, coder.encode_batch(pa.array(texts), 3).to_pylist()):
        assert encoded["round_trip"]
        assert {
            library.decode(ids) for _, ids in get_ranked_segmentations(encoded)
        } == {text}


def test_round_trips_edge_case_long_and_duplicate_texts_with_conflicting_columns(
    spark, coder
):
    long_text = " ".join(generate_words(random.Random(0), 50_000))
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "▁ marks ▁",
        "<s> \0\r\n",
        "same text",
        "same text",
        "a" * 5000,
        long_text,
    ]
    encoded_df = coder.encode(
        with_conflicting_columns(create_df(spark, enumerate(texts), TEXT_SCHEMA))
    )
    last_alternative_ids = apply_edits(
        F.col("ids"), F.try_element_at("alternatives", F.lit(-1))["edits"]
    )
    decoded_columns = (coder.decode("ids"), coder.decode(last_alternative_ids))
    rows = collect_sorted_rows(
        encoded_df.select(
            "doc_id", "ids", "alternatives", "round_trip", "fields", *decoded_columns
        )
    )
    assert [row[-2] for row in rows] == [text or "" for text in texts]
    assert [row[-1] for row in rows] == [None, None, *texts[2:]]
    assert rows[0][1:5] == ([], [], True, "mine") and rows[6][1:] == rows[7][1:]
    assert coder.encode(create_df(spark, [], TEXT_SCHEMA)).collect() == []


def test_decode_skips_control_null_and_out_of_range_ids(spark, coder, library):
    ids = [
        None,
        [],
        [1, *library.encode("hi"), None, -5, 10**6, 2],
        [library.piece_to_id("<0xFF>")],
    ]
    df = create_df(spark, enumerate(ids), "n int, ids array<int>")
    assert collect_sorted_rows(df.select("n", coder.decode("ids"))) == [
        (0, None),
        (1, ""),
        (2, "hi"),
        (3, "�"),
    ]
