"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

Documents with the same n-gram set are first collapsed into one representative. Representatives are shuffled
by their band hashes, and those that share a bucket are verified on their full sets.

Buckets are never expanded into pairs. Their members are assigned to blocks of bounded size, and each pair of
blocks that share a bucket (a tile) is compared in one task. Every candidate pair lies in exactly one tile, so
a large group of near-duplicates is spread over many tasks without losing or double-counting any links.

Counting those links is quadratic in the group's size, but deduplication needs only the connected components.
It first merges most of a skewed group into a cluster (the `clan` column) in linear time, and then skips the
pairs within that cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    from_list_array,
    mix64,
    run_starts,
    to_list_array,
)
from starloom.llm.documents import select_texts, exclude_documents
from starloom.llm.overlaps import overlap_matrix, label_components
from starloom.llm.tasks import map_groups, map_slices
from starloom.llm.words import Words, minhash_multipliers
from starloom.operators.graphs import connected_components
from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import materialize

# N-gram budget for each of a block's `block_size` slots. Longer texts take up more than one slot.
SHINGLES_PER_PLACE = 512
# Up to this many blocks, verifying all their tiles costs no more than pre-clustering them.
FEW_BLOCKS = 4


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    @classmethod
    def choose(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding within `max_hashes` that reaches `recall` at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
        raise ValueError(
            f"a recall of {recall} at {threshold} needs at least {required_hashes} hashes"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of band hashes for each non-empty set, given the sets' start offsets."""
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        keys = np.repeat(
            np.arange(1, self.bands + 1, dtype=np.uint64)[:, None], len(starts), axis=1
        )
        for i, multiplier in enumerate(minhash_multipliers(self.bands * self.rows)):
            minhashes = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
            keys[i // self.rows] = keys[i // self.rows] * GOLDEN + minhashes
        return mix64(keys).view(np.int64).T


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `n` consecutive words have a Jaccard similarity of `threshold` or more.

    Texts are lowercased and split on ASCII whitespace; n-grams are compared by 64-bit hash. A text of fewer
    than `n` words is one n-gram. A null or blank text matches nothing. Rows with a null id are ignored, and
    rows that share an id count as one document, represented by one of their texts, chosen by hash.
    A pair at the threshold is found with probability `recall`, and more similar pairs with higher probability.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_size: int = 1024

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per `doc_id` with its `class_id` and `n_links` to other documents, including duplicates.

        The class id is the smallest id in the document's connected component. Empty input returns no rows.
        """
        sketches, sets = self._sketch(docs)
        return _propagate_classes(
            sketches,
            sets,
            self._linked(docs, sets, self._routes(_assign_home_buckets(sets))),
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between representatives (`left_id` < `right_id`, `jaccard`) and each `doc_id`'s `set_id`.

        A representative is the smallest id with its n-gram set. A group of near-duplicates has quadratically
        many links, so prefer `classes` unless you need the pairs themselves.
        """
        sketches, sets = self._sketch(docs)

        def list_links(tile: pa.Table):
            tile, left, right, similarity = self._verify(tile)
            pair_ids = tile["set_id"].to_numpy()[np.stack([left, right])]
            return pair_ids.min(axis=0), pair_ids.max(axis=0), similarity

        ddl = "left_id bigint, right_id bigint, jaccard double"
        members = join_lookup(
            sketches,
            sets.filter("copies > 1").select("digest", "set_id"),
            ["digest"],
            "left",
        )
        return (
            map_groups(
                self._tiles(docs, sets, self._routes(_assign_home_buckets(sets))),
                ["low", "high"],
                list_links,
                ddl,
            ),
            members.select("doc_id", F.coalesce("set_id", "doc_id").alias("set_id")),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the rows whose id is the smallest in their class or is null, preserving all columns.

        The classes are exactly those of `classes`: a pair is skipped only if verified links already connect it.
        """
        sketches, sets = self._sketch(docs)
        assignments = _assign_home_buckets(sets)
        skewed_buckets = self._parts(assignments).filter(F.col("parts") > FEW_BLOCKS)
        if skewed_buckets.isEmpty():
            linked_sets = self._linked(docs, sets, self._routes(assignments))
        else:
            clusters = self._clans(
                docs, sets, join_lookup(assignments, skewed_buckets, ["home"])
            )
            assignments = materialize(
                assignments.drop("clan")
                .join(clusters, "set_id", "left")
                .withColumn("home", _cluster_home_bucket())
            )
            cluster_links = clusters.selectExpr(
                "set_id", "clan AS root", "1L AS n_links"
            )
            linked_sets = self._linked(
                docs, sets, self._routes(assignments)
            ).unionByName(cluster_links)
        return exclude_documents(
            docs,
            _propagate_classes(sketches, sets, linked_sets).filter(
                "doc_id != class_id"
            ),
        )

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = Words.of(pc.utf8_lower(texts)).shingles(
            self.n, keep_short=True
        )
        return [
            sorted_hashes[run_starts(sorted_hashes)]
            for sorted_hashes in map(np.sort, np.split(hashes, offsets[1:-1]))
        ]

    def _sketch(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's set digest, and each distinct set's representative, copy count, size and bands."""
        banding = Banding.choose(self.threshold, self.recall, self.max_hashes)

        def sketch_batch(batch: pa.RecordBatch):
            sets = self._shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets])
            keys = banding.keys(
                np.concatenate(sets), sizes_to_offsets(sizes)[:-1][sizes > 0]
            )
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            bands = to_list_array(
                keys.ravel(), sizes_to_offsets((sizes > 0) * banding.bands)
            )
            return batch["doc_id"], batch["version"], digests, sizes, bands

        ddl = "doc_id bigint, version bigint, digest binary, size bigint, bands array<bigint>"
        row_sketches = map_slices(_with_text_hash(docs), sketch_batch, ddl)
        first = F.min(F.struct("version", "digest", "size", "bands")).alias("first")
        sketches = materialize(
            row_sketches.groupBy("doc_id").agg(first).select("doc_id", "first.*")
        )
        first = F.min(
            F.struct(F.col("doc_id").alias("set_id"), "version", "size", "bands")
        ).alias("first")
        sets = (
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(first, F.count("*").alias("copies"))
        )
        return sketches.select("doc_id", "digest"), materialize(
            sets.select("digest", "first.*", "copies")
        )

    def _clans(
        self, docs: DataFrame, sets: DataFrame, skewed_sets: DataFrame
    ) -> DataFrame:
        """Pre-cluster skewed buckets and return the `clan` of each `set_id` whose cluster exceeds one block.

        The sets are hashed into blocks twice with different salts, and each block is compared only with itself.
        The two assignments overlap at random, which connects the blocks of a group of near-duplicates.
        """
        blocks = skewed_sets.select(
            "set_id", F.explode(F.array(_block(deal=0), _block(deal=1))).alias("block")
        )
        linked_sets = self._linked(
            docs, sets, blocks.withColumn("mates", F.array("block"))
        )
        members = (
            _merge_components(linked_sets)
            .join(sets, "set_id")
            .select("set_id", "size", F.col("component").alias("home"))
        )
        members = materialize(members)
        large_clusters = join_lookup(
            members, self._parts(members), ["home"], "left_semi"
        )
        return materialize(large_clusters.select("set_id", F.col("home").alias("clan")))

    def _linked(self, docs: DataFrame, sets: DataFrame, routes: DataFrame) -> DataFrame:
        """Return one row per tile and linked `set_id`, with its link count and smallest connected id in that tile."""
        ddl = "set_id bigint, root bigint, n_links bigint"
        return materialize(
            map_groups(
                self._tiles(docs, sets, routes), ["low", "high"], self._summarize, ddl
            )
        )

    def _tiles(self, docs: DataFrame, sets: DataFrame, routes: DataFrame) -> DataFrame:
        """Replicate each candidate's full shingle set to every tile (`low`, `high`) in which it shares a bucket."""
        routes = (
            sets.join(routes, "set_id")
            .withColumn("doc_id", F.col("set_id"))
            .drop("digest", "size")
        )
        passthrough_ddl = "set_id bigint, copies bigint, bands array<bigint>, block bigint, mates array<bigint>"

        def shingle_batch(batch: pa.RecordBatch):
            shingle_sets = self._shingle_sets(batch["text"])
            shingle_lists = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                sizes_to_offsets([len(shingles) for shingles in shingle_sets]),
            )
            return (
                *batch.select(["set_id", "copies", "bands", "block", "mates"]).columns,
                shingle_lists,
            )

        candidates = join_lookup(
            _with_text_hash(docs), routes, ["doc_id", "version"], screen=True
        )
        shingled = map_slices(
            candidates, shingle_batch, f"{passthrough_ddl}, shingles array<bigint>"
        )
        shingled = shingled.withColumn("mate", F.explode("mates"))
        tile_keys = {
            "low": F.least("block", "mate"),
            "high": F.greatest("block", "mate"),
        }
        return shingled.withColumns(tile_keys).drop("mate", "mates")

    def _parts(self, assignments: DataFrame) -> DataFrame:
        """Return each `home` bucket that exceeds one block, with the number of `parts` to split it into."""
        slots = F.greatest(F.col("size") / SHINGLES_PER_PLACE, F.lit(1))
        return (
            assignments.groupBy("home")
            .agg(F.ceil(F.sum(slots) / self.block_size).alias("parts"))
            .filter("parts > 1")
        )

    def _routes(self, assignments: DataFrame) -> DataFrame:
        """For each set with candidates outside its cluster, return its `block` and their blocks (`mates`)."""
        blocks = join_lookup(assignments, self._parts(assignments), ["home"], "left")
        blocks = materialize(
            blocks.select("set_id", "clan", "bands", _block(deal=0).alias("block"))
        )
        entries = blocks.select(
            "set_id", "clan", "block", F.explode("bands").alias("band")
        )
        band_blocks = entries.groupBy("band").agg(
            F.collect_set(F.struct("clan", "block")).alias("present")
        )
        band_blocks = band_blocks.filter(F.size("present") > 1).withColumn(
            "clan", F.explode(F.array_distinct("present.clan"))
        )
        outside_cluster = F.filter(
            "present",
            lambda other: F.coalesce(other["clan"] != F.col("clan"), F.lit(True)),
        )
        band_blocks = band_blocks.select(
            "band", "clan", outside_cluster["block"].alias("mates")
        ).filter(F.size("mates") > 0)
        joined = join_lookup(
            entries, band_blocks, ["band", "clan"], "left", null_safe=["clan"]
        )
        own_block = F.array_compact(
            F.array(F.when(F.col("clan").isNull(), F.col("block")))
        )
        candidate_blocks = F.array_union(
            F.flatten(F.collect_list("mates")), own_block
        ).alias("mates")
        return (
            joined.groupBy("set_id", "clan", "block")
            .agg(candidate_blocks)
            .filter(F.size("mates") > 0)
            .drop("clan")
        )

    def _verify(
        self, tile: pa.Table
    ) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        """Compute the exact Jaccard similarity of the tile's pairs that share a band.

        Returns the tile deduplicated and sorted by `set_id`, and the row indices and similarity of each
        pair that meets the threshold.
        """
        tile = tile.take(np.unique(tile["set_id"].to_numpy(), return_index=True)[1])
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        block_rows = [
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        ]
        is_candidate = np.zeros((len(block_rows[0]), len(block_rows[1])), bool)
        for keys in from_list_array(tile["bands"])[0].reshape(len(tile), -1).T:
            is_candidate |= keys[block_rows[0], None] == keys[block_rows[1]]
        left, right = np.nonzero(
            np.triu(is_candidate, 1) if low == high else is_candidate
        )
        left_sets, right_sets = (
            from_list_array(tile["shingles"].take(rows)) for rows in block_rows
        )
        overlaps = overlap_matrix(left_sets, right_sets)[left, right]
        similarity = overlaps / (
            np.diff(left_sets[1])[left] + np.diff(right_sets[1])[right] - overlaps
        )
        is_match = similarity >= self.threshold
        return (
            tile,
            block_rows[0][left[is_match]],
            block_rows[1][right[is_match]],
            similarity[is_match],
        )

    def _summarize(self, tile: pa.Table):
        """Return each linked set's id, smallest connected id and number of linked documents within a tile."""
        tile, left, right, _ = self._verify(tile)
        ids = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        roots = label_components(len(ids), left, right)
        has_links = n_links > 0
        return (
            ids[has_links],
            ids[roots[has_links]],
            n_links[has_links].astype(np.int64),
        )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    """Select texts with a non-null id and add a `version` hash to distinguish those that share an id."""
    return (
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("version", F.xxhash64("text"))
    )


def _assign_home_buckets(sets: DataFrame) -> DataFrame:
    """For each set that shares a bucket, return its `size`, shared `bands`, `home` bucket and a null `clan`.

    Any assignment gives the same links. Grouping sets by the smallest id within two bucket hops
    co-locates candidate pairs, so that few sets are replicated to more than one tile.
    """
    entries = sets.select("set_id", "size", F.explode("bands").alias("band"))
    buckets = (
        entries.groupBy("band")
        .agg(F.min("set_id").alias("home"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    entries = materialize(join_lookup(entries, buckets.drop("n"), ["band"]))

    def aggregate_by_set(df: DataFrame) -> DataFrame:
        return df.groupBy("set_id", "size").agg(
            F.min("home").alias("home"), F.collect_list("band").alias("bands")
        )

    second_hop = (
        aggregate_by_set(entries)
        .withColumn("band", F.explode("bands"))
        .groupBy("band")
        .agg(F.min("home").alias("home"))
    )
    assignments = materialize(
        aggregate_by_set(join_lookup(entries.drop("home"), second_hop, ["band"]))
    )
    return assignments.withColumn("clan", F.lit(None).cast("bigint"))


def _cluster_home_bucket() -> Column:
    """Give each cluster its own home bucket, so that the remaining unclustered sets fill few blocks."""
    return F.when(F.col("clan").isNull(), F.col("home")).otherwise(F.xxhash64("clan"))


def _block(deal: int) -> Column:
    """Return a block id by hashing the set into one of its home bucket's `parts`, salted with `deal`."""
    part = F.pmod(F.xxhash64("set_id", F.lit(deal)), F.coalesce("parts", F.lit(1)))
    return F.xxhash64("home", F.lit(deal), part)


def _merge_components(linked_sets: DataFrame) -> DataFrame:
    """Merge per-tile results into one row per `set_id`, with its `component` and link count (`near`)."""
    totals = materialize(
        linked_sets.groupBy("set_id").agg(
            F.min("root").alias("node"), F.sum("n_links").alias("near")
        )
    )
    global_components = connected_components(
        linked_sets.join(totals, "set_id").select("root", "node")
    )
    merged = join_lookup(totals, global_components, ["node"], "left")
    return merged.select(
        "set_id", F.coalesce("component", "node").alias("component"), "near"
    )


def _propagate_classes(
    sketches: DataFrame, sets: DataFrame, linked_sets: DataFrame
) -> DataFrame:
    """Propagate each representative's class and link count to all documents with the same n-gram set."""
    set_results = sets.join(_merge_components(linked_sets), "set_id", "left").select(
        "digest",
        F.coalesce("component", "set_id").alias("component"),
        "set_id",
        (F.col("copies") - 1 + F.zeroifnull("near")).alias("n_links"),
    )
    set_results = materialize(set_results.filter("n_links > 0"))
    class_ids = set_results.groupBy("component").agg(F.min("set_id").alias("class_id"))
    set_results = join_lookup(set_results, class_ids, ["component"]).select(
        "digest", "class_id", "n_links"
    )
    return join_lookup(sketches, set_results, ["digest"], "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
