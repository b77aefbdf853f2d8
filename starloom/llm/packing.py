"""Pack tokenized documents into training sequences with minimal padding.

Spark splits the documents into pieces and counts them by length. A packing plan is built from that histogram
(see `patterns`), and each piece is then assigned a slot based on its rank by length.
"""

import string
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.arrays import sizes_to_offsets, to_list_array
from starloom.llm.documents import select_texts
from starloom.llm.patterns import PackingPlan, plan_sequences
from starloom.llm.tasks import map_slices, task_schema
from starloom.llm.words import Words
from starloom.operators.numbering import number_rows
from starloom.runtime.scratch import materialize

TOKEN = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 2**24
WORDS_PER_CALL = 1024
# Each distinct word is looked up once per slice, so large slices amortize the cost.
SLICE_BYTES = 2**21

_LETTERS = bytes(bytes([byte]).isalpha() for byte in range(256))
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the tokens into pieces of at most `capacity`.

    The result has `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian unsigned 32-bit). A null or empty text gives one piece containing only `eos_id`.
    Every row is split independently, including duplicates and rows with a null id.

    Set `by_word` only for a tokenizer that drops whitespace, never looks across it, and splits a letter from
    the punctuation after it. The ids are then the same, but tokenization is many times faster because each
    worker caches the token ids of the words it has seen.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = np.array(eos_id, TOKEN).tobytes()
    bytes_per_piece = capacity * TOKEN.itemsize

    def tokenize_batch(batch: pa.RecordBatch):
        encoder = _get_encoder(definition.value)
        pieces = []
        encoded = (
            encoder.by_word(batch["text"]) if by_word else encoder.whole(batch["text"])
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            ids += eos_bytes
            for piece_index, start in enumerate(range(0, len(ids), bytes_per_piece)):
                piece = ids[start : start + bytes_per_piece]
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        piece_index * capacity,
                        len(piece) // TOKEN.itemsize,
                        piece,
                    )
                )
        return zip(*pieces)

    return map_slices(select_texts(docs), tokenize_batch, _PIECE_SCHEMA, SLICE_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and `offset` in a gapless sequence of at most `capacity` tokens.

    Pieces need `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns are preserved, and
    existing assignments are overwritten. Ties in length are broken by `doc_id` and `piece`; duplicate rows each
    get their own slot. Empty input returns no rows. The driver holds one count per length and the plan,
    whose size is bounded by `capacity` and `patterns.MAX_PATTERNS`.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in materialized.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    slots = spark.sparkContext.broadcast(_slot_runs(plan_sequences(histogram)))
    field_names = task_schema(spark, _PLACEMENT_SCHEMA).names

    @F.arrow_udf(_PLACEMENT_SCHEMA)
    def assign_slots(ranks: pa.Array) -> pa.Array:
        first_ranks, runs = slots.value
        run_index = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        length, first_sequence, first_offset, copies = runs[run_index].T
        sequence_index, copy_index = np.divmod(
            ranks.to_numpy() - first_ranks[run_index], copies
        )
        return pa.StructArray.from_arrays(
            [first_sequence + sequence_index, first_offset + copy_index * length],
            field_names,
        )

    sort_keys = ["length", "doc_id", "piece"]
    ranked = number_rows(
        materialized.select(*sort_keys, F.struct("*").alias("row")),
        "rank",
        order_by=sort_keys,
    )
    return ranked.select("row", assign_slots(F.col("rank") - 1).alias("place")).select(
        "row.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with `ids` and the pieces' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids,
        F.expr("parts.doc_id AS doc_ids"),
        F.expr("parts.offset AS offsets"),
    )


def _slot_runs(plan: PackingPlan) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the plan's slots, sorted by length, with one run per pattern and length.

    Returns each run's first rank, and its length, first sequence, first offset and copies per sequence.
    """
    runs, sequence_id = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length, copies in pattern.items():
            runs.append((length, sequence_id, offset, copies, copies * repeats))
            offset += length * copies
        sequence_id += repeats
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return sizes_to_offsets(table[:, 4])[:-1], table[:, :4]


class _Encoder:
    """Encodes texts as token id bytes, caching words and their ids in two Arrow arrays of bounded size."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._punctuation = bytes(
            chr(byte) in set(string.punctuation) - set(added_token_chars)
            for byte in range(256)
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.binary())

    def whole(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, TOKEN).tobytes() for encoding in encodings]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        words = Words.of(texts).parted(_LETTERS, self._punctuation)
        dict_array = words.to_arrow().dictionary_encode()
        cache_indices = self._learn(dict_array.dictionary)[
            dict_array.indices.to_numpy()
        ]
        encoded = pc.binary_join(
            to_list_array(self._ids.take(cache_indices), words.bounds), b""
        ).to_pylist()
        cumulative_bytes = np.cumsum(
            pc.binary_length(self._words).to_numpy()
            + pc.binary_length(self._ids).to_numpy()
        )
        if cumulative_bytes.max(initial=0) > MAX_REMEMBERED_BYTES:
            # Frequent words are cached early, so evict the newest entries to free a quarter of the cache.
            n_retained = np.searchsorted(
                cumulative_bytes, MAX_REMEMBERED_BYTES * 3 // 4
            )
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return encoded

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Add any missing words to the cache and return the cache index of each word."""
        hits = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._each(new_words[start : start + WORDS_PER_CALL])
            for start in range(0, len(new_words), WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return cache_indices

    def _each(self, word_array: pa.Array) -> pa.Array:
        """Return each word's token ids. Encoding one joined string costs a third less than encoding a word list."""
        words = word_array.view(pa.large_string()).to_pylist()
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoding.ids, TOKEN).tobytes()
        word_starts = sizes_to_offsets([len(word) + 1 for word in words])
        byte_offsets = (
            np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            * TOKEN.itemsize
        )
        return pa.array(
            [ids[start:end] for start, end in pairwise(byte_offsets.tolist())],
            pa.binary(),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
