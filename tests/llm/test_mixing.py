"""Tests that raking (iterative proportional fitting) matches the target marginals and sampling follows its rates."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from wardlight.llm.mixing import (
    BALANCED_MIXTURE,
    Mixture,
    TemperedTarget,
    with_mixing_columns,
)

CELL_SCHEMA = "source string, lang string, topic int, n_tokens bigint"
DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, lang string"


def test_rates_match_dense_raking_reference(spark):
    token_counts = np.random.default_rng(0).integers(100, 2000, (3, 2, 2))
    cells = list(product(["a", "b", None], ["en", "fr"], [0, 1]))
    tempered = np.sqrt(token_counts.sum(axis=(0, 1)))
    fitted = token_counts.astype(float)
    targets = [
        np.array([0.5, 0.3, 0.2]),
        np.array([0.5, 0.5]),
        tempered / tempered.sum(),
    ]
    for axis, shares in list(enumerate(targets)) * 100:
        other_axes = tuple({0, 1, 2} - {axis})
        fitted *= np.expand_dims(
            0.2 * token_counts.sum() * shares / fitted.sum(axis=other_axes), other_axes
        )

    source_weights = {"a": 5, "b": 3, None: 2, "absent": 9}
    mixture = Mixture(
        {
            "source": source_weights,
            "lang": TemperedTarget(0),
            "topic": TemperedTarget(0.5),
        },
        0.2,
    )
    rates_df = mixture.rates(
        create_df(
            spark,
            [(*cell, int(count)) for cell, count in zip(cells, token_counts.flat)],
            CELL_SCHEMA,
        )
    )
    actual = {tuple(row.cell): row.rate for row in rates_df.collect()}
    assert actual == pytest.approx(
        dict(zip(cells, (fitted / token_counts).flat)), rel=1e-4
    )


def test_sample_matches_target_shares_and_is_independent_of_partitioning(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN 'rare' ELSE 'unwanted' END AS source",
        "if(id % 7 < 5, 'en', 'fr') AS lang",
        "50 + id % 101 AS n_tokens",
    )
    mixture = Mixture(
        {"source": {"hot": 1, "rare": 1}, "lang": {"en": 0.6, "fr": 0.4}},
        token_share=0.8,
        max_epochs=4,
    )
    sample_df = mixture.sample(docs_df)
    sampled_rows = collect_sorted_rows(
        sample_df.select("doc_id", "copy", "source", "lang", "n_tokens")
    )
    shares = Counter()
    for *_, source, lang, n_tokens in sampled_rows:
        shares.update({source: n_tokens / 2_400_000, lang: n_tokens / 2_400_000})
    assert shares == pytest.approx(
        {"hot": 0.5, "rare": 0.5, "en": 0.6, "fr": 0.4}, abs=0.01
    )
    assert (
        len(set(sampled_rows)) == len(sampled_rows)
        and max(copy for _, copy, *_ in sampled_rows) == 2
    )
    assert collect_sorted_rows(
        mixture.sample(docs_df.repartition(3)).select("doc_id", "copy")
    ) == [row[:2] for row in sampled_rows]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(sample_df)
    )


def test_infeasible_target_is_approximated_and_logged(spark, caplog):
    cells_df = create_df(
        spark, [("big", "en", 0, 900), ("small", "en", 0, 100)], CELL_SCHEMA
    )
    rates_df = Mixture({"source": TemperedTarget(0)}).rates(cells_df)
    assert dict(
        collect_sorted_rows(rates_df.select("cell.source", "rate"))
    ) == pytest.approx({"big": 250 / 900, "small": 1})
    assert "out of reach" in caplog.text


def test_handles_nulls_long_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a b", None, None),
        (1, None, "s", "en"),
        (2, " ", "s", "en"),
        (4, "lengthy " * 50_000, "s", "en"),
    ]
    df = with_conflicting_columns(
        create_df(spark, rows + [(3, "lengthy\tone", "s", "en")] * 2, DOCUMENT_SCHEMA)
    )
    identity_mixture = Mixture(
        {name: TemperedTarget(1) for name in ("source", "lang", "topic")}, token_share=1
    )
    sample_df = identity_mixture.sample(with_mixing_columns(df))
    assert collect_sorted_rows(
        sample_df.select(
            "doc_id", "n_tokens", F.isnull("topic"), "copy", "cell", "`a.b`"
        )
    ) == [
        (doc_id, n_tokens, doc_id is None, 0, "mine", "mine")
        for doc_id, n_tokens in [(None, 2), (3, 2), (3, 2), (4, 50_000)]
    ]


def test_handles_empty_input(spark):
    assert (
        BALANCED_MIXTURE.sample(
            with_mixing_columns(create_df(spark, [], DOCUMENT_SCHEMA))
        ).collect()
        == []
    )


def test_distributed_rates_match_single_task_rates(spark):
    rows = [
        (n, f"host{n % 41}", ["en", "en", "de", None][n % 4], 10 + n % 7)
        for n in range(500)
    ]
    df = create_df(
        spark, rows, "doc_id bigint, source string, lang string, n_tokens bigint"
    )
    targets = {"source": TemperedTarget(0.5), "lang": {"en": 2, "de": 2, None: 1}}
    mixtures = [
        Mixture(targets, tolerance=-1, max_sweeps=12, cells_per_task=n_cells)
        for n_cells in (1000, 10)
    ]
    single_task_rates, distributed_rates = (
        dict(mixture.rates(df).select("cell", "rate").collect()) for mixture in mixtures
    )
    assert len(single_task_rates) == 123 and distributed_rates == pytest.approx(
        single_task_rates
    )
