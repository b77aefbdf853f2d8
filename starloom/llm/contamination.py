"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which for a fixed containment decreases as two sets diverge in size
(Zhu et al., LSH Ensemble, 2016). Items are therefore partitioned by size, and each partition is compared
with overlapping document windows of about twice that size. This gives a lower bound on the similarity
regardless of document length, and that bound determines how many hash functions the partition needs.
Each candidate is then verified against the shingles of the whole document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from starloom.llm.documents import select_texts, exclude_documents
from starloom.llm.tasks import map_slices
from starloom.llm.words import ALPHANUMERIC, Words, minhash_multipliers
from starloom.operators.stacking import union_all

# Number of shingles per document block. Partition `k` holds items of up to `BLOCK << k` shingles.
BLOCK = 16
_NO_HASH = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents that contain at least a `threshold` fraction of an item's distinct `n`-word shingles.

    Case and ASCII punctuation are ignored. If the shared shingles fall within a span no longer than the item,
    it is detected with probability `recall` at the threshold, and with higher probability above it. Null texts
    and texts with fewer than `n` words never match. Items must have `item_id` and `text` columns.

    The item index is broadcast, so the corpus is never shuffled. Large item sets are split into shards of
    about `shard_bytes` of text, with one corpus scan per shard.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    shard_bytes: int = 2**24

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per matching `doc_id` and `item_id` pair, with its exact `containment`.

        Duplicate ids get their maximum containment, and null ids are reported like any other id. The result
        is empty if either input is empty.
        """
        items = items.select(F.col("item_id").cast("bigint"), "text")
        n_shards = (
            1
            + items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
            // self.shard_bytes
        )
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shards = (
            items.filter((shard_id == shard) & (F.col("text") != "")).distinct()
            for shard in range(n_shards)
        )
        matches_df = union_all(
            [self._search(docs, ItemIndex(shard.toArrow(), self)) for shard in shards]
        )
        return matches_df.groupBy("doc_id", "item_id").agg(
            F.max("containment").alias("containment")
        )

    def decontaminate(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Drop contaminated documents, keeping all columns. Rows sharing an id (even null) are filtered together."""
        return exclude_documents(
            docs, self.matches(docs, items).select("doc_id").distinct()
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return Words.of(pc.utf8_lower(texts), ALPHANUMERIC).shingles(self.n)

    def hashes_needed(self, item_size: int, window_size: int) -> int:
        """Return the number of single-row LSH bands needed to reach `recall` for a window at the threshold."""
        overlap = self.threshold * item_size
        return math.ceil(
            math.log1p(-self.recall)
            / math.log1p(-overlap / (window_size + item_size - overlap))
        )

    def _search(self, docs: DataFrame, index: ItemIndex) -> DataFrame:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

        def search_batch(batch: pa.RecordBatch):
            results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            for row, items, containment in broadcast_index.value.search(
                *self.shingles(batch["text"])
            ):
                is_match = containment >= self.threshold
                results.append(
                    (
                        np.full(is_match.sum(), row),
                        items[is_match],
                        containment[is_match],
                    )
                )
            rows, items, containment = map(np.concatenate, zip(*results))
            return (
                batch["doc_id"].take(rows),
                broadcast_index.value.ids.take(items),
                containment,
            )

        return map_slices(
            select_texts(docs),
            search_batch,
            "doc_id bigint, item_id bigint, containment double",
        )


class ItemIndex:
    """Index of item shingle sets and their MinHash signatures, with one signature length per size partition."""

    def __init__(self, items: pa.Table, search: ContainmentSearch):
        self.ids = items["item_id"].combine_chunks()
        hashes, offsets = search.shingles(items["text"].combine_chunks())
        shingle_sets = [
            np.unique(hashes[start:end]) for start, end in pairwise(offsets)
        ]
        self._sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        self._shingles, self._starts = np.concatenate(
            [hashes[:0], *shingle_sets]
        ), sizes_to_offsets(self._sizes)
        partitions = np.array(
            [(int(length - 1) // BLOCK).bit_length() for length in np.diff(offsets)],
            np.int64,
        )
        self._n_hashes: dict[int, int] = {}
        keys = [np.empty(0, np.uint32)]
        item_indices = [np.empty(0, np.int64)]
        for partition in np.unique(partitions[self._sizes > 0]).tolist():
            members = np.flatnonzero((partitions == partition) & (self._sizes > 0))
            n_hashes = search.hashes_needed(
                self._sizes[members].min(), 2 * BLOCK << partition
            )
            values, starts = (
                _truncate_hashes(self._sets_of(members)),
                sizes_to_offsets(self._sizes[members])[:-1],
            )
            signatures = [
                np.minimum.reduceat(values * factor, starts)
                for factor in minhash_multipliers(n_hashes)
            ]
            keys.append(_band_keys(np.array(signatures), partition))
            item_indices.append(np.tile(members, n_hashes))
            self._n_hashes[partition] = n_hashes
        self._bands = HashIndex(np.concatenate(keys))
        self._holders = np.concatenate(item_indices)

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the row index, candidate items and their exact containment for each document with candidates.

        Documents are processed one at a time, so memory stays bounded by the index size when many items share text.
        """
        hits = np.sort(
            np.concatenate([np.empty(0, np.int64), *self._band_hits(hashes, offsets)])
        )
        hit_offsets = np.searchsorted(hits >> 32, np.arange(len(offsets)))
        for row in np.flatnonzero(np.diff(hit_offsets)):
            entries = self._bands.matches(
                hits[hit_offsets[row] : hit_offsets[row + 1]].astype(np.uint32)
            )[1]
            if entries.size:
                items = np.unique(self._holders[entries])
                doc_hashes = np.sort(hashes[offsets[row] : offsets[row + 1]])
                item_hashes = self._sets_of(items)
                sizes = self._sizes[items]
                in_doc = (
                    doc_hashes.take(
                        np.searchsorted(doc_hashes, item_hashes), mode="clip"
                    )
                    == item_hashes
                )
                yield row, items, np.add.reduceat(
                    in_doc, sizes_to_offsets(sizes)[:-1]
                ) / sizes

    def _sets_of(self, items: np.ndarray) -> np.ndarray:
        return self._shingles[concat_ranges(self._starts[items], self._sizes[items])]

    def _band_hits(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each partition's candidate band keys for two-block windows, with the row index in the high 32 bits."""
        n_blocks = -(-np.diff(offsets) // BLOCK)
        rows = parent_indices(sizes_to_offsets(n_blocks))
        block_ids = concat_ranges(np.zeros_like(n_blocks), n_blocks)
        indices = np.minimum(
            offsets[rows] + block_ids * BLOCK + np.arange(BLOCK)[:, None],
            offsets[rows + 1] - 1,
        )
        blocks = _truncate_hashes(hashes)[indices]
        factors = minhash_multipliers(max(self._n_hashes.values(), default=0))
        signatures = np.array([(blocks * factor).min(axis=0) for factor in factors])
        for partition in range(max(self._n_hashes, default=-1) + 1):
            next_signatures = np.where(
                rows[1:] == rows[:-1], signatures[:, 1:], _NO_HASH
            )
            np.minimum(signatures[:, :-1], next_signatures, out=signatures[:, :-1])
            if partition in self._n_hashes and len(rows):
                keys = _band_keys(signatures[: self._n_hashes[partition]], partition)
                candidates = self._bands.likely(keys)
                yield (rows[candidates % len(rows)] << 32) | keys[candidates]
            # Even-numbered windows become the blocks of the next partition.
            is_even = block_ids % 2 == 0
            rows = rows[is_even]
            block_ids = block_ids[is_even] // 2
            signatures = signatures.compress(is_even, axis=1)


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _band_keys(signatures: np.ndarray, partition: int) -> np.ndarray:
    """Flatten signatures into band keys in hash function order, salted so only values from one function match."""
    return (
        signatures + (partition + 1) * minhash_multipliers(len(signatures))[:, None]
    ).ravel()
