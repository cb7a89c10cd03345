"""Tests for base counts against a pure Python reference, and for per-group outlier thresholds."""

import random

import numpy as np
import pytest

from tests.llm.brute_force import compute_base_counts
from tests.llm.corpora import (
    generate_words,
    generate_rows_with_duplicates,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wardlight.llm import queries
from wardlight.llm.quality_rules import (
    COUNT_COLUMNS,
    ThresholdConfig,
    QualitySignal,
    filter_documents,
    compute_group_thresholds,
    evaluate_quality,
)
from wardlight.llm.tables import LABELS

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def generate_text_with_symbols(rng, n_symbols):
    words = generate_words(rng, 100)
    return " ".join([f"{word}#" for word in words[:n_symbols]] + words[n_symbols:])


def test_base_counts_and_base_rule_boundaries(spark):
    words = [f"w{n}" for n in range(100)]
    boundary_cases = [
        words[:19],
        words[:20],
        words[:85] + words[:15],
        words[:84] + words[:15],
    ]
    texts = ["a\n\n \n \na\na \na\r\n#<|>\n#<|>", *map(" ".join, boundary_cases)]
    rows = [*generate_rows_with_duplicates(1), *enumerate(texts, 2000)]
    evaluated_df = evaluate_quality(
        create_df(spark, [(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    )
    actual = collect_sorted_rows(
        evaluated_df.select("doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept")
    )
    assert [row[:6] for row in actual] == sorted(
        (doc_id, *compute_base_counts(text)) for doc_id, text in rows
    )
    assert [row[6] for row in actual[-4:]] == [True, False, False, True]
    assert not any(base_failed and kept for *_, base_failed, kept in actual)


def test_outlier_thresholds_depend_on_source(spark):
    rng = random.Random(0)
    rows = [(generate_text_with_symbols(rng, 0), "en", "news") for _ in range(300)]
    rows += [
        (generate_text_with_symbols(rng, rng.randint(30, 50)), "en", None)
        for _ in range(60)
    ]
    noisy_text = generate_text_with_symbols(rng, 40)
    rows = [
        (noisy_text, "en", "news"),
        (noisy_text, "en", "tiny"),
        (noisy_text, None, "tiny"),
        (noisy_text, "en", None),
        *rows,
    ]
    evaluated_df = evaluate_quality(
        create_df(spark, [(n, *row) for n, row in enumerate(rows)], DOCUMENT_SCHEMA)
    )
    rejected = collect_sorted_rows(
        evaluated_df.filter("NOT kept").select("doc_id", "outliers")
    )
    assert rejected == [(n, ["symbols_per_word"]) for n in range(3)]

    signal = QualitySignal(
        "symbols", "n_symbols", "n_words", least_spread=0, low_is_bad=True
    )
    (bounds,) = (
        compute_group_thresholds(
            evaluated_df.repartition(5), ThresholdConfig([signal], reach=2)
        )
        .filter("source IS NULL")
        .first()
        .fences
    )
    ratios = [text.count("#") / 100 for text, _, source in rows if source is None]
    q1, q3 = np.quantile(ratios, [0.25, 0.75], method="inverted_cdf")
    assert tuple(bounds) == pytest.approx((q1 - 2 * (q3 - q1), q3 + 2 * (q3 - q1)))


def test_rejects_low_quality_and_keeps_high_quality_documents(spark, medium_data):
    rows = (
        queries.quality_rules(spark, medium_data)
        .join(LABELS.read(spark, medium_data), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.98
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.05


def test_filter_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    clean_text = generate_text_with_symbols(random.Random(0), 0)
    rows = [
        (None, clean_text, "en", "s"),
        *[(1, clean_text, None, None)] * 2,
        (2, None, "en", "s"),
        (3, "", "en", "s"),
    ]
    df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    assert collect_sorted_rows(filter_documents(df)) == collect_sorted_rows(
        df.filter("doc_id = 1")
    )


def test_handles_empty_input(spark):
    assert filter_documents(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
