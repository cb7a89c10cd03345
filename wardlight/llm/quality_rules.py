"""Document quality rules with adaptive thresholds per language and source.

Text statistics are computed once. Mergeable quantile sketches then summarise each signal per
language and source, and are rolled up for groups with too few documents. A document is an outlier
if a signal falls outside thresholds based on its group's interquartile range (Tukey fences). Unlike
a percentile cutoff, these thresholds reject nothing from a group with only clean documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import (
    factorize,
    count_per_segment,
    spans_to_mask,
    factorize_rows,
    to_struct_array,
    get_window_starts,
    gather_windows,
)
from wardlight.llm.columns import column, make_text_udf, unique_column_name
from wardlight.llm.quantile_sketches import merge, quantiles, sketch
from wardlight.llm.texts import WORD_PATTERN, Texts, Words
from wardlight.operators.partitioning import size_aware_join, repartition_small_input
from wardlight.sources.scratch import freeze

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_doubled_words",
)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two count columns, with flags for whether low or high values are outliers.

    ``least_spread`` is a lower bound on the interquartile range (IQR), needed for example when
    most texts have a ratio of zero.
    """

    name: str
    count: str
    per: str
    least_spread: float
    low_is_bad: bool = False
    high_is_bad: bool = True

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return F.try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, low_is_bad=True),
    QualitySignal("symbols_per_word", "n_symbols", "n_words", 0.03),
    QualitySignal(
        "letter_share",
        "n_letters",
        "word_chars",
        0.06,
        low_is_bad=True,
        high_is_bad=False,
    ),
    QualitySignal("capital_share", "n_capitals", "n_letters", 0.06),
    QualitySignal("duplicate_line_share", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("doubled_word_share", "n_doubled_words", "n_words", 0.04),
)


@dataclass(frozen=True)
class ThresholdConfig:
    """Settings for deriving outlier thresholds from the quantile sketches.

    Each threshold lies ``reach`` IQRs beyond the nearer quartile. A (language, source) group with fewer
    than ``min_documents`` usable documents falls back to language-level, then corpus-level thresholds.
    Quartile estimates have a relative error of at most ``relative_error``.
    """

    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    reach: float = 5.0
    min_documents: int = 50
    relative_error: float = 0.01


def evaluate_quality(
    documents: DataFrame,
    config: ThresholdConfig = ThresholdConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Evaluate the quality rules for each document. Requires ``lang`` and ``source`` columns.

    Returns ``doc_id``, ``lang``, ``source``, the ``COUNT_COLUMNS``, ``base_failed`` (too few words or
    too much repetition), ``outliers`` (signals outside their thresholds) and ``kept`` (passed both
    checks). Documents that fail the base rules are excluded when computing the thresholds.

    Null or empty texts have no words and fail. A null language or source forms its own group, and
    ids are passed through. Duplicate rows are each counted and get the same result. Values equal to
    a threshold are kept. Texts are never truncated, and other columns are ignored.
    """
    input_df = documents.select(
        column(id_column).alias("doc_id"),
        "lang",
        "source",
        column(text_column).alias("text"),
    )
    counts_udf = make_text_udf(
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        1 << 18,
    )
    counts_df = freeze(
        repartition_small_input(input_df)
        .withColumn("text", counts_udf("text"))
        .select("doc_id", "lang", "source", "text.*")
    )

    thresholds_df = compute_group_thresholds(counts_df, config).select(
        _null_safe_group_key().alias("group"), "fences"
    )
    joined_df = size_aware_join(
        counts_df.withColumn("group", _null_safe_group_key()), thresholds_df, ["group"]
    )
    outlier_exprs = [
        F.when(
            (signal.value() < thresholds["low"])
            | (signal.value() > thresholds["high"]),
            signal.name,
        )
        for signal in config.signals
        for thresholds in [F.col("fences")[signal.name]]
    ]
    evaluated_df = joined_df.select(
        *counts_df.columns,
        _fails_base_rules().alias("base_failed"),
        F.array_compact(F.array(*outlier_exprs)).alias("outliers"),
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def filter_documents(
    documents: DataFrame,
    config: ThresholdConfig = ThresholdConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the unchanged rows whose id passes ``evaluate_quality``. Rows with a null id are dropped."""
    kept_id_column = unique_column_name(documents, "kept_id")
    evaluated_df = evaluate_quality(
        documents, config, id_column=id_column, text_column=text_column
    )
    kept_ids_df = evaluated_df.filter("kept").select(
        F.col("doc_id").alias(kept_id_column)
    )
    return documents.join(
        kept_ids_df, column(id_column) == F.col(kept_id_column), "left_semi"
    )


def compute_group_thresholds(
    counts_df: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Compute each signal's low and high thresholds per ``lang`` and ``source`` from per-document counts."""
    exploded_signals = F.posexplode(
        F.array(*(signal.value() for signal in config.signals))
    ).alias("signal", "value")
    values_df = counts_df.filter(~_fails_base_rules()).select(
        F.struct("lang").alias("language"), "source", exploded_signals
    )
    sketches_df = freeze(
        sketch(values_df, ["language", "source", "signal"], config.relative_error)
    )

    def compute_quartiles(
        output_column: str, keys: list[str], min_count: int
    ) -> DataFrame:
        """Roll the sketches up to ``keys`` and return a map of signal index to quartiles per group."""
        quartiles_df = quantiles(
            merge(sketches_df, [*keys, "signal"]), [*keys, "signal"], [0.25, 0.75]
        )
        entry = F.struct(
            "signal", F.when(F.col("count") >= min_count, F.col("quantiles"))
        )
        return quartiles_df.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(entry)).alias(output_column)
        )

    source_quartiles_df = compute_quartiles(
        "of_source", ["language", "source"], config.min_documents
    )
    language_quartiles_df = compute_quartiles(
        "of_language", ["language"], config.min_documents
    )
    groups_df = size_aware_join(
        source_quartiles_df, language_quartiles_df, ["language"]
    )
    groups_df = groups_df.withColumn(
        "of_corpus", compute_quartiles("of_corpus", [], 1).scalar()
    )

    def resolve_quartiles(signal_index: int) -> Column:
        return F.coalesce(
            *(
                F.col(level)[signal_index]
                for level in ("of_source", "of_language", "of_corpus")
            )
        )

    thresholds = [
        _compute_signal_thresholds(signal, resolve_quartiles(i), config.reach)
        for i, signal in enumerate(config.signals)
    ]
    return groups_df.select(
        "language.lang", "source", F.struct(*thresholds).alias("fences")
    )


def _compute_signal_thresholds(
    signal: QualitySignal, quartiles: Column, iqr_multiplier: float
) -> Column:
    margin = iqr_multiplier * F.greatest(
        quartiles[1] - quartiles[0], F.lit(signal.least_spread)
    )
    low = quartiles[0] - margin if signal.low_is_bad else F.lit(float("-inf"))
    high = quartiles[1] + margin if signal.high_is_bad else F.lit(float("inf"))
    return F.struct(low.alias("low"), high.alias("high")).alias(signal.name)


def _null_safe_group_key() -> Column:
    """Return a null-safe join key on language and source."""
    return F.struct("lang", "source")


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _compute_text_counts(batch: pa.Array) -> pa.StructArray:
    """Compute the ``COUNT_COLUMNS`` for each text. All non-ASCII characters count as letters."""
    texts = Texts.of(batch)
    words = Words(texts)
    codes = words.codes()

    window_starts, window_rows = get_window_starts(words.bounds, REPEAT_WINDOW)
    windows = gather_windows(codes, window_starts, REPEAT_WINDOW + 1)
    windows[:, -1] = window_rows
    window_codes = factorize_rows(windows)
    repeat_starts = window_starts[np.bincount(window_codes)[window_codes] > 1]
    bigram_starts, bigram_rows = get_window_starts(words.bounds, 2)
    n_lines, n_distinct_lines = _count_lines(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return count_per_segment(mask, texts.bounds)

    word_chars = texts.sizes - count_per_text(texts.blank() | texts.continuing())
    is_ascii_non_letter = (
        (texts.data < 128) & ~texts.blank() & ~texts.lower().in_range("a", "z")
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=word_chars,
        n_symbols=count_per_text(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=count_per_segment(
            spans_to_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
            words.bounds,
        ),
        n_lines=n_lines,
        n_letters=word_chars - count_per_text(is_ascii_non_letter),
        n_capitals=count_per_text(texts.in_range("A", "Z")),
        n_doubled_words=np.bincount(
            bigram_rows[codes[bigram_starts] == codes[bigram_starts + 1]],
            minlength=len(texts),
        ),
    )


def _count_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct line counts per text, ignoring lines with no words."""
    lines = pc.split_pattern(texts.to_arrow(), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    line_rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_line_rows = (
        np.unique(line_rows << 32 | factorize(lines.flatten().filter(has_word))) >> 32
    )
    return np.bincount(line_rows, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )
