import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.arrays import HashIndex, sizes_to_offsets, mix64
from starloom.llm.overlaps import overlap_matrix, label_components
from starloom.llm.suffix_tree import Subtree
from starloom.llm.words import ALPHANUMERIC, Words
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "🏠",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    ".",
    "abcdefgh",
    "z" * 31,
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_reference(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    words = Words.of(sliced)
    alphanumeric_words = Words.of(sliced, ALPHANUMERIC)
    joined = words.joined(np.arange(words.bounds[-1]), words.bounds)
    assert joined.to_pylist() == [" ".join(split_words(text)) for text in texts]
    expected = [
        word.encode()
        for text in texts
        for word in re.findall(r"[a-z\x80-\U0010ffff]+", text or "")
    ]
    assert alphanumeric_words.to_arrow().to_pylist() == expected


@given(TEXTS_STRATEGY)
def test_splits_words_at_character_class_boundary(texts):
    letter_mask, period_mask = (
        bytes(byte in charset for byte in range(256)) for charset in (b"abhz", b".")
    )
    words = Words.of(pa.array(texts, pa.string())).parted(letter_mask, period_mask)
    expected = [
        " ".join(split_words(re.sub(r"(?<=[abhz])\.", " .", text or "")))
        for text in texts
    ]
    assert (
        words.joined(np.arange(words.bounds[-1]), words.bounds).to_pylist() == expected
    )


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_match(texts, shingle_size):
    hashes, offsets = Words.of(pa.array(texts, pa.string())).shingles(
        shingle_size, keep_short=True
    )
    shingles_per_text = [
        [
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        ]
        for words in map(split_words, texts)
    ]
    shingles = sum(shingles_per_text, [])
    assert np.diff(offsets).tolist() == list(map(len, shingles_per_text))
    assert len(set(zip(hashes, shingles))) == len(set(hashes)) == len(set(shingles))


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 12)))
def test_hash_index_returns_all_matching_pairs(keys, probes):
    matches = HashIndex(mix64(np.array(keys, np.uint64))).matches(
        mix64(np.array(probes, np.uint64))
    )
    expected = [
        (i, j)
        for i, probe in enumerate(probes)
        for j, key in enumerate(keys)
        if probe == key
    ]
    assert list(zip(*matches)) == expected


@given(
    st.lists(st.text("ab\0é", max_size=12), max_size=25),
    st.sampled_from([1, 40, 10**6]),
)
def test_subtree_has_sorted_leaves_and_correct_branch_depths(texts, range_bytes):
    suffixes = [f"{text} ".encode() for text in texts]
    tree = Subtree.of(pa.array(suffixes, pa.binary()), range_bytes)
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[leaf] for leaf in tree.leaves] == sorted_suffixes
    assert tree.branches.tolist() == [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert tree.deepest_nodes().tolist() == [
        sorted(set(suffixes)).index(suffix) for suffix in suffixes
    ]


def test_overlaps_are_exact_for_common_and_rare_elements():
    rng = np.random.default_rng(0)
    sets = [
        np.union1d(rng.integers(3000, size=size), rng.integers(10**5, size=300))
        for size in [2500, 0] * 20
    ]
    left, right = sets[:25], sets[25:]
    flattened_sides = [
        (np.concatenate(side), sizes_to_offsets(list(map(len, side))))
        for side in (left, right)
    ]
    assert overlap_matrix(*flattened_sides).tolist() == [
        [len(np.intersect1d(left_set, right_set)) for right_set in right]
        for left_set in left
    ]


def test_shuffled_path_graph_is_one_connected_component():
    path = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert label_components(501, path[1:], path[:-1]).tolist() == [0, *[1] * 499, 500]
