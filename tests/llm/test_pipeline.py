from random import Random

import pytest

import corpus_pipeline
from starloom.llm import jobs
from starloom.runtime.scratch import materialize
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    generate_toxic_text,
    table,
    write_tables,
)
from tests.support import to_multiset, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEMS_SCHEMA = "item_id bigint, text string"


def write_corpus(spark, output_dir, texts, labels=(), benchmark_items=()) -> str:
    rows = [
        (doc_id, text, None, "web" if doc_id else None, text and len(text) or None)
        for doc_id, text in texts
    ]
    tables = {
        "documents": (rows, DOCUMENTS_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
        "benchmark": (benchmark_items, ITEMS_SCHEMA),
    }
    write_tables(
        output_dir,
        **{
            name: table(spark, *rows_and_schema)
            for name, rows_and_schema in tables.items()
        },
    )
    return str(output_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = Random(14)
    texts = {
        doc_id: (
            " ".join(generate_words(rng, 150))
            if doc_id % 5
            else generate_toxic_text(rng, 150)
        )
        for doc_id in range(200)
    }
    benchmark_text = " ".join(generate_words(rng, 25))
    texts |= {
        300: texts[1],
        301: " ".join(apply_random_edits(rng, texts[2].split(), 1)),
        302: texts[5],
    }
    texts |= {
        400: f"{' '.join(generate_words(rng, 30_000))} {benchmark_text}",
        **dict(enumerate(EDGE_CASE_TEXTS, 600)),
    }
    # Fake password, used only for this test.
    texts[500] = "log in with password=Zq8vLm2xTw today"
    rows = [*texts.items(), (3, texts[3]), (None, "no id")]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, labels, [(1, benchmark_text), (None, None)]
    )

    docs_df, affected_ids = jobs.read_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        docs_df, affected_ids[name] = output_df, {
            row[0] for row in to_multiset(docs_df) - to_multiset(output_df)
        }
    assert affected_ids == {
        "toxicity": {*range(0, 200, 5), 302},
        "near_duplicates": {300, 301},
        "decontamination": {400},
        "secrets": {500},
    }
    redacted_df = docs_df.filter("doc_id = 500").select("text", "n_chars")
    assert collect_rows(redacted_df) == [("log in with password=<SECRET> today", 35)]
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(
        jobs.sequence_layout(docs_df)
    )


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_empty_or_blank_corpus_passes_through(spark, tmp_path, texts):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert to_multiset(packed_df.select("doc_id", "length")) == to_multiset(
        (doc_id, 1) for doc_id, _ in texts
    )


def test_all_stages_handle_invalid_utf8(spark, tmp_path):
    # Intentionally malformed: the middle byte is not valid UTF-8.
    docs_df = spark.sql(
        "SELECT 1L doc_id, string(X'61FF62') text, 'en' lang, 'web' source, 3L n_chars"
    )
    corpus_dir = write_corpus(spark, tmp_path, [], labels=[(1, 0)])
    assert [
        stage(spark, docs_df, corpus_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [1] * 5
