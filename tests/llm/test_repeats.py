from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from starloom.llm import jobs, repeats
from starloom.llm.repeats import plan_prefixes, remove_repeats, repeated_spans
from starloom.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import (
    NO_BROADCAST_CONFIG,
    to_multiset,
    simulate_shuffle_loss,
    collect_rows,
    create_isolated_session,
)


def remove_repeats_reference(texts, window_size):
    seen_windows = set()
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen_windows:
                removed_positions.update(range(start, start + window_size))
            seen_windows.add(window)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, deduped_text, len(words), len(removed_positions)


def test_shared_passages_duplicates_and_edge_cases_match_reference(spark):
    rng = Random(2)
    passage = generate_words(rng, 60)
    long_text = generate_words(rng, 10_000)
    word_lists = [
        generate_words(rng, 30)
        + passage[: rng.choice([19, 20, 21, 60])]
        + generate_words(rng, 9)
        for _ in range(60)
    ]
    word_lists += (
        [apply_random_edits(rng, passage, 1) for _ in range(20)]
        + [passage] * 40
        + [long_text, long_text[5:]]
    )
    word_lists += [
        ["la"] * 20,
        ["do"] * 21,
        ["re", "mi"] * 300,
        passage[:10],
        passage[10:20],
        ["y" * 9000] * 22,
    ]
    texts = [" ".join(words) for words in word_lists] + [
        "\n\t".join(passage),
        " ".join(passage).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    deduped_df = remove_repeats(documents(spark, texts), keep_spacing=False)
    assert to_multiset(deduped_df) == to_multiset(remove_repeats_reference(texts, 20))


@pytest.mark.parametrize("size", [1, 2, 9])
def test_small_vocabulary_and_group_size_match_reference(spark, size):
    rng = Random(size)
    session = create_isolated_session(
        spark,
        {**NO_BROADCAST_CONFIG, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    )
    word_lists = [
        rng.choices(["a", "a\0", "é"], [6, 3, 1], k=rng.randrange(60))
        for _ in range(80)
    ]
    texts = dict(enumerate(map(" ".join, word_lists)))
    deduped_df = remove_repeats(
        documents(session, texts), size, keep_spacing=False, group_size=10
    )
    assert to_multiset(deduped_df) == to_multiset(remove_repeats_reference(texts, size))
    simulate_shuffle_loss(session)
    assert to_multiset(deduped_df) == to_multiset(remove_repeats_reference(texts, size))


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    docs_df = documents(
        spark, {1: " a b c d  e f", 2: "x\n\na b  c d\ty z d e f ", 3: "a b c"}
    )
    assert sorted(collect_rows(repeated_spans(docs_df, 3))) == [
        (2, [1, 7], [5, 10]),
        (3, [0], [3]),
    ]
    deduped_rows = sorted(collect_rows(remove_repeats(docs_df, 3)))
    assert deduped_rows == [
        (1, " a b c d  e f", 6, 0),
        (2, "x\n\ny z ", 10, 7),
        (3, "", 3, 3),
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_pass_through(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "x y a b c"), (2, "z")]
    )
    deduped_df = remove_repeats(docs_df, 3).select("doc_id", "text")
    assert to_multiset(deduped_df) == to_multiset(
        [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "x y "), (2, "z")]
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "too short"}])
def test_removes_nothing_when_no_text_reaches_window_size(spark, texts):
    assert to_multiset(remove_repeats(documents(spark, texts))) == to_multiset(
        remove_repeats_reference(texts, 20)
    )


@pytest.mark.parametrize("most", [repeats.MAX_CROWDED_PREFIXES, 2])
def test_skewed_prefixes_are_extended_until_within_size_limit(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MAX_CROWDED_PREFIXES", most)
    texts = [
        " ".join(f"of the {word}" for word in generate_words(Random(seed), 200))
        for seed in range(12)
    ]
    words = Words.of(pa.array(texts))
    window_starts = words.window_starts(20)[0]
    prefixes = plan_prefixes(
        documents(spark, enumerate(texts)), 20, len(window_starts), n_groups=16
    )
    assert 0 < len(prefixes.crowded) <= most
    assert (
        max(Counter(prefixes.of(words, window_starts)).values())
        <= len(window_starts) / 32
    )


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        jobs.repeat_removal(spark, sample_dir), "repeat_removal", sample_dir
    )
