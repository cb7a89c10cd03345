"""End-to-end pipeline tests on a synthetic corpus with injected defects."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, create_df, collect_sorted_rows
from wardlight.llm.sentencepiece_coding import SentencePieceTokenizer
from wardlight.llm.tables import DOCUMENTS
from wardlight.sources.scratch import freeze


def documents(texts):
    return [
        (n, text, ["en", None][n % 2], ["a", "a", None][n % 3], len(text or ""))
        for n, text in texts.items()
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = {n: generate_words(rng, 200) for n in range(80)} | {
        80: generate_words(rng, 30_000)
    }
    unique_text = " ".join(generate_words(rng, 150))
    defective_docs = {
        100: clean_docs[0],
        101: apply_random_edits(rng, clean_docs[1], 2),
        102: [f"{unique_text}!", *clean_docs[2][:60]],
    }
    defective_docs |= {
        103: ["spam"] * 90,
        104: [f"{word}###" for word in generate_words(rng, 90)],
        105: [],
        106: clean_docs[3][:100],
    }
    texts = {
        n: " ".join(words) for n, words in (clean_docs | defective_docs).items()
    } | {107: None}
    pq.write_table(
        create_arrow_table(documents(texts), DOCUMENTS.schema),
        DOCUMENTS.path(str(tmp_path)),
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), output=f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(
        df.dtypes == DOCUMENTS.read(spark, str(tmp_path)).dtypes for df in stage_dfs
    )
    filtered, jaccard_deduped, substring_deduped, mixed = (
        dict(collect_sorted_rows(df.select("doc_id", "text"))) for df in stage_dfs
    )
    assert filtered == {n: texts[n] for n in (*clean_docs, 100, 101, 102, 106)}
    assert jaccard_deduped == {n: texts[n] for n in (*clean_docs, 102, 106)}
    assert substring_deduped == {n: texts[n] for n in clean_docs} | {
        102: f"{unique_text}! "
    }
    assert mixed.items() < substring_deduped.items() and mixed
    assert (
        dict(
            collect_sorted_rows(
                encoded_df.select("doc_id", SentencePieceTokenizer().decode("ids"))
            )
        )
        == mixed
    )
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()


def test_every_stage_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = " ".join(generate_words(random.Random(0), 60))
    rows = [(None, text, None, None, None), *documents({1: text, 2: None, 3: ""}) * 2]
    df = freeze(with_conflicting_columns(create_df(spark, rows, DOCUMENTS.schema)))
    filtered, jaccard_deduped, substring_deduped, mixed, encoded = (
        [
            doc_id
            for doc_id, in collect_sorted_rows(stage(spark, df, "").select("doc_id"))
        ]
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    )
    assert filtered == substring_deduped == [1, 1]
    assert jaccard_deduped == encoded == [None, 1, 1, 2, 2, 3, 3]
    assert set(mixed) <= {None, 1}


def test_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], DOCUMENTS.schema), DOCUMENTS.path(str(tmp_path))
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
