import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import jobs, packing
from starloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from starloom.llm.patterns import (
    fit_repeats,
    full_patterns,
    plan_sequences,
    round_repeats,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, table
from tests.support import to_multiset, collect_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


def build_expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(piece), piece.tobytes()


def count_gapless_sequences(packed, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and list(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@given(st.lists(st.integers(0, 50), min_size=1, max_size=40))
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts = Counter()
    for pattern, repeats in plan_sequences(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(pattern.elements()) <= len(counts)
        assigned_counts.update(
            {length: n_pieces * repeats for length, n_pieces in pattern.items()}
        )
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_fit_recovers_mixture_of_full_patterns():
    mixture = {(60, 40, 0): 700, (50, 30, 20): 1200, (45, 35, 20): 300, (100, 0, 0): 50}
    histogram = np.bincount(
        np.ravel(list(mixture)), np.repeat(list(mixture.values()), 3), 101
    ).astype(int)
    histogram[0] = 0
    patterns = full_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    assert (patterns.sum(axis=1) == 100).all() and (repeats >= 0).all()
    assert (
        round_repeats(patterns, repeats, histogram)[1].sum() <= 0.01 * histogram.sum()
    )


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1, 10**5).clip(1, 4096).astype(int)
    )
    plan = plan_sequences(
        np.bincount(lengths, minlength=4097) * 10**7, max_patterns=20_000
    )
    assert len(plan) < 40_000
    assert sum(repeats for _, repeats in plan) <= 1.0001 * lengths.sum() * 10**7 / 4096


@pytest.mark.parametrize("by_word", [False, True])
def test_edge_case_rows_match_reference_tokenizer_and_assemble_into_sequences(
    spark, tokenizer_file, by_word
):
    tokenizer_edge_cases = [
        "it's <|endoftext|>A<|endoftext|> 12,5 ΟΔΟΣ \u0301a \x1c\x85b",
        "a " * 63,
    ]
    tokenizer_edge_cases.append(" ".join(generate_words(Random(1), 3000)))
    rows = [
        *enumerate(EDGE_CASE_TEXTS + tokenizer_edge_cases),
        (None, "no id"),
        (3, "one"),
        (3, "another text"),
    ]
    packed = pack_pieces(
        tokenize_and_split(documents(spark, rows), tokenizer_file, 64, 1, by_word), 64
    )
    assert to_multiset(packed.drop("sequence_id", "offset")) == to_multiset(
        build_expected_pieces(rows, tokenizer_file, 64)
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    assert len(sequences) == count_gapless_sequences(packed, 64)
    for sequence_id, offset, token_ids in collect_rows(
        packed.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


def test_cached_word_tokenization_matches_full_text_under_unicode_normalization(
    spark, tokenizer_file
):
    rng = Random(15)
    alphabet = "aJİẞΣ'1. \n\u00a0\u0301\u030c\u0323\u0344\u0958\u0f73\u1100\u1161\u11a8\u2000\u212b\ufb01\ufb2c🏠\U0001d160"
    rows = [
        (doc_id, "".join(rng.choices(alphabet + " " * 8, k=40)))
        for doc_id in range(3000)
    ]
    pieces = tokenize_and_split(
        documents(spark, rows), tokenizer_file, 4096, 1, by_word=True
    )
    assert to_multiset(pieces) == to_multiset(
        build_expected_pieces(rows, tokenizer_file, 4096)
    )


def test_word_cache_eviction_does_not_change_token_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "MAX_REMEMBERED_BYTES", 2000)
    encoder = packing._Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    for size in (0, 300, 5, 300, 300):
        texts = pa.array(
            [" ".join(generate_words(Random(size), size)), "y" * 10 * size]
        )
        assert encoder.by_word(texts) == encoder.whole(texts)


def test_packing_handles_skewed_lengths_and_preserves_columns(spark):
    pieces = table(
        spark,
        [(doc_id, 0, 1 if doc_id % 10 else 7) for doc_id in range(5000)],
        PIECES_SCHEMA,
    )
    packed = pack_pieces(pieces, 16)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert count_gapless_sequences(packed, 16) == 500
    assert to_multiset(packed) == to_multiset(pack_pieces(packed.repartition(5), 16))


def test_empty_input_returns_no_pieces(spark):
    assert jobs.sequence_layout(documents(spark, [])).count() == 0


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_piece_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(table(spark, [(1, 0, length)], PIECES_SCHEMA), 16)


def test_sample_corpus_packs_into_minimum_number_of_sequences(
    spark, sample_dir, tokenizer_file
):
    packed = jobs.packed_documents(spark, sample_dir)
    rows = collect_rows(
        jobs.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in build_expected_pieces(rows, tokenizer_file, 4096)
    ]
    assert to_multiset(packed.drop("sequence_id", "offset")) == to_multiset(expected)
    assert count_gapless_sequences(packed, 4096) == -(
        -sum(piece[3] for piece in expected) // 4096
    )
