"""The rude texts here are made up for the tests."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import jobs
from starloom.llm.toxicity import (
    drop_toxic,
    subword_hashes,
    toxicity_score,
    train_toxicity,
)
from tests.llm.corpus import (
    INSULTS,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_toxic_text,
    table,
    write_tables,
)
from tests.support import to_multiset, collect_rows


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(10)
    texts = [
        (
            " ".join(generate_words(rng, 150))
            if doc_id % 5
            else generate_toxic_text(rng, 150)
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    docs_df = documents(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (None, "no id"), (3, texts[3])]
    )
    return docs_df, table(
        spark, [*labels, (None, 1), (1, None), (2, 7), (5, 1), (400, 0)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_subwords_are_character_ngrams_with_word_boundary_markers():
    hashes, word_indices = subword_hashes(["été".encode(), "étés".encode(), b"a"])
    assert np.bincount(word_indices).tolist() == [6, 10, 1]
    assert len(set(hashes[word_indices == 0]) & set(hashes[word_indices == 1])) == len(
        ["<ét", "été", "<été"]
    )


def test_classifies_held_out_texts_and_unseen_misspellings(model):
    rng = Random(11)
    misspellings = ["nincompoooop", "bl0ckhead", "DUNDERHAED", "numbskul"]
    assert not set(misspellings) & set(INSULTS)
    assert (
        model.score(
            pa.array(
                [" ".join(generate_words(rng, n_words)) for n_words in range(1, 300, 3)]
            )
        ).max()
        < 0.5
    )
    assert (
        model.score(pa.array([generate_toxic_text(rng, 150) for _ in range(50)])).min()
        > 0.5
    )
    assert (
        model.score(
            pa.array([generate_toxic_text(rng, 100, misspellings) for _ in range(50)])
        )
        > 0.5
    ).mean() >= 0.9


def test_detects_toxicity_at_end_of_long_text(model):
    clean_text = " ".join(generate_words(Random(12), 100_000))
    clean_score, toxic_score = model.score(
        pa.array([clean_text, f"{clean_text} {' '.join(INSULTS * 1000)}"])
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "fine"),
            (None, "fine"),
            (-1, generate_toxic_text(Random(13), 60)),
        ],
    )
    scores = dict(
        collect_rows(docs_df.select("doc_id", toxicity_score(docs_df, model)))
    )
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM -1")
    )


def test_training_with_max_examples_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    first_model, second_model = (
        train_toxicity(
            docs_df.repartition(n_partitions), labels_df, max_examples=60, steps=50
        )
        for n_partitions in (1, 7)
    )
    assert len(first_model.vocabulary) and np.array_equal(
        first_model.embeddings, second_model.embeddings
    )


@pytest.mark.parametrize(
    "texts, labels",
    [({}, []), ({1: "blockhead"}, []), ({1: "blockhead", 2: None}, [(1, 0), (2, 0)])],
)
def test_drops_no_rows_without_toxic_training_examples(spark, texts, labels):
    docs_df = documents(spark, texts)
    assert to_multiset(
        drop_toxic(
            docs_df, train_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
        )
    ) == to_multiset(docs_df)


def test_classifies_sample_corpus_without_label_leakage(spark, sample_dir, tmp_path):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = collect_rows(jobs.toxicity_scores(spark, sample_dir))
    true_labels = dict(collect_rows(labels_df.select("doc_id", "toxic")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scores
    )
    held_out_results = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in true_labels
    ]
    assert np.mean([predicted for toxic, predicted in held_out_results if toxic]) >= 0.8
    assert (
        np.mean([predicted for toxic, predicted in held_out_results if not toxic])
        <= 0.03
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic",
        F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    write_tables(
        tmp_path, documents=docs_df.select("doc_id", "text"), labels=flipped_labels_df
    )
    assert to_multiset(jobs.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        scores
    )
