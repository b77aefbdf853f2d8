from collections import Counter
from itertools import combinations
from random import Random

import pytest

from starloom.llm import jobs
from starloom.llm.near_duplicates import Banding, JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    ngrams,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows, to_multiset, collect_rows


def find_expected_duplicate_pairs(texts):
    words_by_id = {
        doc_id: split_words((text or "").lower())
        for doc_id, text in sorted(texts.items())
    }
    shingles_by_id = {
        doc_id: ngrams(words, min(5, len(words)))
        for doc_id, words in words_by_id.items()
        if words
    }
    for (left, left_shingles), (right, right_shingles) in combinations(
        shingles_by_id.items(), 2
    ):
        if 5 * min(len(left_shingles), len(right_shingles)) >= 4 * max(
            len(left_shingles), len(right_shingles)
        ):
            intersection_size = len(left_shingles & right_shingles)
            if 5 * intersection_size >= 4 * (
                union_size := len(left_shingles)
                + len(right_shingles)
                - intersection_size
            ):
                yield left, right, intersection_size / union_size


def find_expected_clusters(texts):
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = Counter()
    for left, right, _ in find_expected_duplicate_pairs(texts):
        degrees.update([left, right])
        if right not in clusters[left]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), degrees[doc_id]) for doc_id, members in clusters.items()
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(3)
    base_doc, *edit_chain, boundary_doc, long_doc = (
        generate_words(rng, size) for size in (150, 100, 104, 20_000)
    )
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    word_lists = [
        apply_random_edits(rng, base_doc, rng.randint(0, 4)) for _ in range(120)
    ] + edit_chain
    word_lists += [
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[21:],
        long_doc,
        apply_random_edits(rng, long_doc, 100),
        long_doc[:9000],
    ]
    word_lists += [generate_words(rng, rng.randrange(1, 80)) for _ in range(60)] + [
        ["two", "words"],
        ["Two\n", "WORDS"],
    ]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.choose(0.8, 0.9999, 128)
    assert banding == Banding(bands=24, rows=5)
    assert (
        Banding(23, 5).recall(0.8) < 0.9999 <= banding.recall(0.8)
        and Banding(21, 6).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError, match="needs at least"):
        Banding.choose(0.01, 0.9999, 128)


def test_clusters_and_link_counts_match_brute_force(spark, texts):
    assert to_multiset(JaccardJoin().classes(documents(spark, texts))) == to_multiset(
        find_expected_clusters(texts)
    )


def test_splitting_group_across_tiles_preserves_all_links(shuffling, texts):
    assert to_multiset(
        JaccardJoin(block_size=8).classes(documents(shuffling, texts))
    ) == to_multiset(find_expected_clusters(texts))


def test_pairs_link_representatives_and_members_map_exact_duplicates(spark, texts):
    pairs, members = JaccardJoin(block_size=32).pairs(documents(spark, texts))
    all_pairs = list(find_expected_duplicate_pairs(texts))
    representative_by_id = {doc_id: doc_id for doc_id in texts} | {
        right: left for left, right, similarity in all_pairs[::-1] if similarity == 1
    }
    assert dict(collect_rows(members)) == representative_by_id
    assert_same_rows(
        collect_rows(pairs),
        [
            pair
            for pair in all_pairs
            if all(representative_by_id[doc_id] == doc_id for doc_id in pair[:2])
        ],
    )


def test_deduplication_preserves_columns_repeated_rows_and_null_ids(spark):
    docs = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "A  b"),
            (None, "a b"),
            (3, "c"),
            (3, "d"),
            (4, ""),
            (5, ""),
        ],
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated) == to_multiset(
        docs.filter("doc_id IS DISTINCT FROM 2")
    )


def test_deduplication_with_small_blocks_keeps_min_id_per_cluster(shuffling, texts):
    deduplicated = JaccardJoin(block_size=8).deduplicate(documents(shuffling, texts))
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        {(cluster_id,) for _, cluster_id, _ in find_expected_clusters(texts)}
    )


def test_deduplicating_large_group_assigns_each_shingle_set_to_two_tiles(
    spark, monkeypatch
):
    rng = Random(22)
    base_doc = generate_words(rng, 150)
    docs = documents(
        spark,
        enumerate(" ".join(apply_random_edits(rng, base_doc, 1)) for _ in range(2000)),
    )
    captured_dfs = []
    original_tiles = JaccardJoin._tiles
    monkeypatch.setattr(
        JaccardJoin,
        "_tiles",
        lambda *args: captured_dfs.append(original_tiles(*args)) or captured_dfs[-1],
    )
    assert collect_rows(
        JaccardJoin(block_size=32).deduplicate(docs).select("doc_id")
    ) == [(0,)]
    assert sum(df.count() for df in captured_dfs) == 2 * 2000


@pytest.mark.parametrize("blank", [{}, {1: None, 2: ""}])
def test_empty_or_blank_input_produces_no_links(spark, blank):
    assert to_multiset(JaccardJoin().classes(documents(spark, blank))) == to_multiset(
        find_expected_clusters(blank)
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    sample = dict(
        collect_rows(
            jobs.read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    assert to_multiset(jobs.near_duplicate_classes(spark, sample_dir)) == to_multiset(
        find_expected_clusters(sample)
    )
