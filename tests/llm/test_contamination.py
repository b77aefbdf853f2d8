import re
from random import Random

import pyarrow as pa
import pytest

from starloom.llm import jobs
from starloom.llm.contamination import ContainmentSearch, ItemIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    ngrams,
    generate_words,
    table,
)
from tests.support import assert_same_rows, to_multiset, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def find_expected_matches(docs, items, threshold=0.8):
    def extract_shingles(text):
        return ngrams(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()), 5)

    item_shingles = [(item_id, extract_shingles(text)) for item_id, text in items]
    for doc_id, text in docs:
        doc_shingles = extract_shingles(text)
        scored_pairs = [
            (doc_id, item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
            if shingles
        ]
        yield from (pair for pair in scored_pairs if pair[2] >= threshold)


@pytest.fixture(scope="module")
def planted():
    rng = Random(4)
    items = [
        generate_words(rng, size)
        for size in (5, 6, 14, 20, 21, 36, 37, 60, 69, 200, 1500)
    ] + [["ha", "ho"] * 40]
    docs = [generate_words(rng, 200) for _ in range(20)] + [
        generate_words(rng, 40_000) + items[0],
        items[3],
    ]
    for item in items:
        for excerpt in (
            item,
            apply_random_edits(rng, item, 1),
            item[: len(item) * 5 // 6],
            item[: len(item) // 2],
        ):
            docs.append(
                generate_words(rng, rng.randrange(300))
                + excerpt
                + generate_words(rng, rng.randrange(300))
            )
    texts = [" ".join(words) for words in docs] + [
        "!! | ".join(items[4]).upper(),
        *EDGE_CASE_TEXTS,
    ]
    return list(enumerate(texts)), list(
        enumerate([*map(" ".join, items), "only four short words", *EDGE_CASE_TEXTS])
    )


@pytest.mark.parametrize(
    "search",
    [ContainmentSearch(), ContainmentSearch(threshold=0.4, shard_bytes=30_000)],
)
def test_items_of_every_size_match_brute_force(spark, planted, search):
    docs, items = planted
    expected = list(find_expected_matches(docs, items, search.threshold))
    assert len(expected) > 25
    assert_same_rows(
        collect_rows(
            search.matches(documents(spark, docs), table(spark, items, ITEMS_SCHEMA))
        ),
        expected,
    )


def test_clean_documents_produce_no_candidates(planted):
    docs, items = planted
    search = ContainmentSearch()
    index = ItemIndex(pa.table(list(zip(*items)), names=["item_id", "text"]), search)
    assert not list(
        index.search(*search.shingles(pa.array([text for _, text in docs[:20]])))
    )


def test_finds_items_at_containment_threshold_at_any_offset():
    rng, search = Random(16), ContainmentSearch()
    items = [generate_words(rng, 4 + 5 * rng.randint(1, 30)) for _ in range(2000)]
    excerpts = [item[: 4 + (len(item) - 4) * 4 // 5] for item in items]
    texts = [
        " ".join(
            generate_words(rng, rng.randrange(300)) + excerpt + generate_words(rng, 200)
        )
        for excerpt in excerpts
    ]
    index = ItemIndex(
        pa.table({"item_id": range(2000), "text": list(map(" ".join, items))}), search
    )
    results = index.search(*search.shingles(pa.array(texts)))
    assert (
        sum(
            row in candidates[containment >= 0.8]
            for row, candidates, containment in results
        )
        >= 1999
    )


def test_duplicate_and_null_ids_are_reported_once_and_removed(shuffling):
    leaked_text = "which of these five is right"
    docs = documents(
        shuffling,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, leaked_text),
            (2, "clean"),
            (2, "clean"),
            (3, None),
        ],
    )
    items = table(
        shuffling,
        [(7, leaked_text), (7, leaked_text), (None, leaked_text)],
        ITEMS_SCHEMA,
    )
    search = ContainmentSearch()
    assert to_multiset(search.matches(docs, items)) == to_multiset(
        (doc_id, item_id, 1.0) for doc_id in (1, None) for item_id in (7, None)
    )
    assert to_multiset(search.decontaminate(docs, items)) == to_multiset(
        docs.filter("doc_id > 1")
    )


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a b c d e")]), ([(1, "a b c d e")], []), ([(1, None)], [(1, None)])],
)
def test_empty_inputs_return_no_matches(spark, docs, items):
    assert (
        ContainmentSearch()
        .matches(documents(spark, docs), table(spark, items, ITEMS_SCHEMA))
        .count()
        == 0
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = collect_rows(
        jobs.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    contaminated_ids = {
        doc_id
        for doc_id, *_ in find_expected_matches(
            docs, collect_rows(jobs.read_table(spark, sample_dir, "benchmark"))
        )
    }
    report = jobs.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids and to_multiset(report) == to_multiset(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in docs
    )
