"""Exact substring deduplication using prefix-partitioned, word-level suffix trees.

1. Prune suffixes, most of which become unique near the root. A suffix is dropped if its minimizer (the seed
   with the smallest hash in its first `min_words` words) is selected nowhere else. This never drops a repeat.
2. Count the prefixes of the remaining suffixes. A hot prefix is extended until its suffixes fit in a group.
3. Build each group's subtree from the actual words, truncated at `min_words`. Under an internal node at
   that depth, every leaf except the earliest is a repeat. Leaves at consecutive positions, which suffix
   links would connect, are merged into maximal repeated spans.

Hashes are only used for pruning and partitioning, so collisions cannot change the result. Identical suffixes are
deduplicated before the shuffle, so even a passage that makes up a third of the corpus emits one leaf per slice.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from starloom.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    from_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
    to_list_array,
)
from starloom.llm.documents import select_texts
from starloom.llm.suffix_tree import Prefixes, Subtree, prefix_hashes
from starloom.llm.tasks import map_groups, map_slices, task_schema
from starloom.llm.words import Words, rolling_hashes
from starloom.operators.joins import join_lookup
from starloom.operators.numbering import sort_rows
from starloom.runtime.scratch import materialize
from starloom.runtime.sizes import needs_shuffle, get_shuffle_partitions

GROUP_SIZE = 100_000
# There is about one seed for every 40 bytes of prose.
BYTES_PER_SEED = 40
MAX_PASSAGE_SUFFIXES = 4096
MAX_CROWDED_PREFIXES = 2**20

# Word spans are shuffled as arrays, one row per slice and group. A span with a null key is already resolved.
_SPANS_SCHEMA = "doc_ids array<bigint>, starts array<int>, ends array<int>"
_SPAN_COLUMNS = ["doc_ids", "starts", "ends"]

# Given keyed spans, returns the indices of the repeats and of the representatives to compare later spans with.
SpanClassifier = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def repeated_spans(
    docs: DataFrame, min_words: int = 20, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Find the spans covered by windows of `min_words` words that also occur earlier, by `doc_id` then position.

    Words are split on ASCII whitespace and compared exactly. Returns one row per document with repeats:
    `doc_id` and the `starts` and exclusive `ends` of its maximal spans, as zero-based word offsets.
    A task holds about `group_size` suffixes at a time. Null and short texts have no spans, and rows with
    a null id are ignored. Rows that share an id count as one document, so a duplicate row is not a repeat.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    # Map-side results depend on the rows in each slice, so a retried task must produce the same slices.
    texts = materialize(texts) if needs_shuffle(texts) else texts
    passages = materialize(_find_candidate_passages(texts, min_words, group_size))
    n_suffixes = passages.agg(F.zeroifnull(F.sum("n_suffixes"))).first()[0]
    n_groups = _count_groups(texts, n_suffixes, group_size)
    prefixes = docs.sparkSession.sparkContext.broadcast(
        plan_prefixes(passages, min_words, n_suffixes, n_groups)
    )

    def partition_suffixes(batch: pa.RecordBatch):
        words = Words.of(batch["text"])
        window_starts, bounds = words.window_starts(min_words)
        starts = concat_ranges(batch["start"].to_numpy(), np.diff(bounds))
        leaves = _build_span_table(
            batch["doc_id"].to_numpy()[parent_indices(bounds)],
            starts,
            starts + min_words,
        )
        leaves = leaves.append_column("keys", words.windows(window_starts, min_words))
        *spans, suffixes = _partition_spans(
            leaves,
            prefixes.value.of(words, window_starts),
            _find_repeated_suffixes,
            n_groups,
        )
        return *spans, _compress_suffixes(suffixes)

    clustered_passages = sort_rows(passages, ["likeness", "doc_id", "start"])
    blocks = map_slices(
        clustered_passages,
        partition_suffixes,
        f"group int, {_SPANS_SCHEMA}, keys binary",
    )
    return _resolve_groups(blocks, _find_repeated_suffixes, n_groups, group_size)


def remove_repeats(
    docs: DataFrame, min_words: int = 20, keep_spacing: bool = True, **options
) -> DataFrame:
    """Remove the `repeated_spans` from each row, returning `doc_id`, `text`, `n_words` and `n_removed`.

    Words are removed along with their trailing whitespace. If `keep_spacing` is false, the remaining words are
    joined by single spaces. Null text becomes an empty string, and empty input produces empty output.
    """

    def remove_spans(batch: pa.RecordBatch):
        words = Words.of(batch["text"])
        rows, starts, ends = _word_ranges(batch, words.bounds[:-1], words.counts)
        keep_mask = np.ones(words.bounds[-1], bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        kept_bounds = sizes_to_offsets(keep_mask)[words.bounds]
        if keep_spacing:
            texts = _remove_word_ranges(batch["text"], words, rows, starts, ends)
        else:
            texts = words.joined(np.flatnonzero(keep_mask), kept_bounds)
        return batch["doc_id"], texts, words.counts, words.counts - np.diff(kept_bounds)

    docs_with_spans = join_lookup(
        select_texts(docs),
        repeated_spans(docs, min_words, **options),
        ["doc_id"],
        "left",
        screen=True,
    )
    return map_slices(
        docs_with_spans,
        remove_spans,
        "doc_id bigint, text string, n_words bigint, n_removed bigint",
    )


def plan_prefixes(
    passages: DataFrame, depth: int, n_suffixes: int, n_groups: int
) -> Prefixes:
    """Find hot prefixes (those that would fill half a group) in a single pass over all suffixes.

    Each slice reports the prefixes that reach half that frequency locally, so a hot prefix retains at least half
    its count. If there are more than `MAX_CROWDED_PREFIXES`, the shortest prefix lengths are skipped entirely.
    """
    min_fraction = 1 / (4 * n_groups)

    def count_prefixes(batch: pa.RecordBatch):
        words = Words.of(batch["text"])
        partial_counts = []
        for length, hashes in prefix_hashes(
            words, words.window_starts(depth)[0], depth
        ):
            prefixes, counts = np.unique(hashes.view(np.int64), return_counts=True)
            is_frequent = (counts >= min_fraction * len(hashes)) & (length < depth)
            partial_counts.append(
                (
                    np.full(is_frequent.sum(), length),
                    prefixes[is_frequent],
                    counts[is_frequent],
                )
            )
        return map(np.concatenate, zip(*partial_counts))

    counts = map_slices(
        passages.select("text"),
        count_prefixes,
        "length bigint, prefix bigint, n bigint",
    )
    totals = counts.groupBy("length", "prefix").agg(F.sum("n").alias("n"))
    hot_prefixes = totals.filter(F.col("n") >= min_fraction * n_suffixes).orderBy(
        F.desc("length")
    )
    hot_prefixes = hot_prefixes.limit(MAX_CROWDED_PREFIXES).toArrow()
    min_length = (
        1
        if len(hot_prefixes) < MAX_CROWDED_PREFIXES
        else pc.min(hot_prefixes["length"]).as_py() + 1
    )
    return Prefixes(
        HashIndex(np.unique(hot_prefixes["prefix"].to_numpy()).view(np.uint64)),
        min_length,
        depth,
    )


def _find_candidate_passages(
    texts: DataFrame, min_words: int, group_size: int
) -> DataFrame:
    """Extract passages whose suffixes may start a repeat. Similar passages usually share a MinHash (`likeness`)."""
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_groups = _count_groups(texts, n_bytes // BYTES_PER_SEED, group_size)
    seeds = map_slices(
        texts,
        partial(_partition_seeds, min_words, n_groups),
        f"group int, {_SPANS_SCHEMA}, keys array<bigint>",
    )
    candidate_spans = _resolve_groups(seeds, _find_shared_seeds, n_groups, group_size)

    def extract_passages(batch: pa.RecordBatch):
        words = Words.of(batch["text"])
        rows, starts, ends = _word_ranges(
            batch, words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        n_parts = -((starts - ends) // MAX_PASSAGE_SUFFIXES)
        rows = np.repeat(rows, n_parts)
        ends = np.repeat(ends, n_parts)
        starts = (
            np.repeat(starts, n_parts)
            + concat_ranges(np.zeros_like(n_parts), n_parts) * MAX_PASSAGE_SUFFIXES
        )
        n_suffixes = np.minimum(ends - starts, MAX_PASSAGE_SUFFIXES)
        sizes = n_suffixes + min_words - 1
        hashes = rolling_hashes(words.fingerprints(), min_words)[
            concat_ranges(starts, n_suffixes)
        ]
        minhashes = mix64(
            np.minimum.reduceat(hashes, sizes_to_offsets(n_suffixes)[:-1])
        ).view(np.int64)
        text = words.joined(concat_ranges(starts, sizes), sizes_to_offsets(sizes))
        return (
            batch["doc_id"].take(rows),
            starts - words.bounds[rows],
            n_suffixes,
            minhashes,
            text,
        )

    ddl = "doc_id bigint, start bigint, n_suffixes bigint, likeness bigint, text string"
    return map_slices(
        join_lookup(texts, candidate_spans, ["doc_id"], screen=True),
        extract_passages,
        ddl,
    )


def _partition_seeds(min_words: int, n_groups: int, batch: pa.RecordBatch) -> list:
    """Build and partition one span per run of suffixes sharing a minimizer (the seed with the smallest hash)."""
    words = Words.of(batch["text"])
    seed_words = (min_words + 1) // 2
    seeds = rolling_hashes(words.fingerprints(), seed_words)
    window_starts, bounds = words.window_starts(min_words)
    minimizers = seeds.copy()
    for step in range(1, min_words - seed_words + 1):
        np.minimum(minimizers[:-step], seeds[step:], out=minimizers[:-step])
    minimizers = minimizers[window_starts]
    rows = parent_indices(bounds)
    span_starts = run_starts(rows, minimizers)
    # In periodic text, an identical seed replaces the one leaving the window, which counts as a second selection.
    span_starts[1:] |= (seeds[window_starts] == minimizers)[:-1]
    span_starts = np.flatnonzero(span_starts)
    starts = span_starts - bounds[rows[span_starts]]
    spans = _build_span_table(
        batch["doc_id"].to_numpy()[rows[span_starts]],
        starts,
        starts + np.diff(span_starts, append=len(window_starts)),
    )
    keys = minimizers[span_starts]
    return _partition_spans(
        spans.append_column("keys", pa.array(keys.view(np.int64))),
        mix64(keys),
        _find_shared_seeds,
        n_groups,
    )


def _find_shared_seeds(spans: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    seeds = spans["keys"].combine_chunks().dictionary_encode().indices.to_numpy()
    counts = np.bincount(seeds)
    representatives = np.empty(len(counts), np.int64)
    representatives[seeds] = np.arange(len(seeds))
    return np.flatnonzero(counts[seeds] > 1), representatives


def _find_repeated_suffixes(spans: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    nodes = Subtree.of(spans["keys"].combine_chunks()).deepest_nodes()
    doc_ids = spans["doc_ids"].to_numpy()
    starts = spans["starts"].to_numpy()
    order = np.lexsort((starts, doc_ids, nodes))
    is_earliest = run_starts(nodes[order])
    return (
        order[run_starts(doc_ids[order], starts[order]) & ~is_earliest],
        order[is_earliest],
    )


def _partition_spans(
    spans: pa.Table, partition_keys: np.ndarray, classify: SpanClassifier, n_groups: int
) -> list:
    """Resolve repeats within a slice, and assign the unresolved spans to groups by partition key."""
    repeated, representatives = classify(spans)
    resolved = _merge_spans(spans.select(_SPAN_COLUMNS).take(repeated))
    combined = pa.concat_tables(
        [resolved, spans.take(representatives)], promote_options="default"
    )
    return _pack_blocks(
        combined,
        np.concatenate(
            [mix64(resolved["doc_ids"].to_numpy()), partition_keys[representatives]]
        ),
        n_groups,
    )


def _resolve_groups(
    blocks: DataFrame, classify: SpanClassifier, n_groups: int, group_size: int
) -> DataFrame:
    """Classify the spans in each group, then aggregate the repeated spans by document."""
    ddl = f"group int, {_SPANS_SCHEMA}"
    schema = task_schema(blocks.sparkSession, ddl)

    def classify_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unresolved = []
        for spans in _iter_span_batches(batches, 2 * group_size):
            keyed = pa.concat_tables([*unresolved, spans.drop_null()])
            repeated, representatives = classify(keyed)
            unresolved = [keyed.take(representatives)]
            already_resolved = spans.select(_SPAN_COLUMNS).filter(
                spans["keys"].is_null()
            )
            resolved = _merge_spans(
                pa.concat_tables(
                    [already_resolved, keyed.select(_SPAN_COLUMNS).take(repeated)]
                )
            )
            yield pa.record_batch(
                _pack_blocks(resolved, mix64(resolved["doc_ids"].to_numpy()), n_groups),
                schema=schema,
            )

    def aggregate_by_document(group: pa.Table):
        doc_ids, starts, ends = (
            column.to_numpy() for column in _merge_spans(_unpack_blocks(group)).columns
        )
        bounds = np.append(np.flatnonzero(run_starts(doc_ids)), len(doc_ids))
        return (
            doc_ids[bounds[:-1]],
            to_list_array(starts, bounds),
            to_list_array(ends, bounds),
        )

    repeated_blocks = _repartition_round_robin(
        _repartition_round_robin(blocks)
        .groupBy("group")
        .applyInArrow(classify_group, ddl)
    )
    return map_groups(
        repeated_blocks,
        ["group"],
        aggregate_by_document,
        "doc_id bigint, starts array<int>, ends array<int>",
    )


def _iter_span_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Yield a group's spans in batches of about `size`, since a passage present in every slice can skew a group."""
    buffered = []
    for batch in batches:
        buffered.append(_unpack_blocks(batch))
        if sum(map(len, buffered)) >= size:
            yield pa.concat_tables(buffered)
            buffered = []
    if buffered:
        yield pa.concat_tables(buffered)


def _count_groups(rows: DataFrame, n_spans: int, group_size: int) -> int:
    """Return the number of groups needed for each to fit in memory, with at least one per shuffle partition."""
    return max(get_shuffle_partitions(rows), n_spans // group_size)


def _repartition_round_robin(blocks: DataFrame) -> DataFrame:
    """Assign groups to partitions round-robin. Hash partitioning would give some several groups and others none."""
    return blocks.repartitionById(get_shuffle_partitions(blocks), "group")


def _build_span_table(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    return pa.table(
        [doc_ids, starts.astype(np.int32), ends.astype(np.int32)], names=_SPAN_COLUMNS
    )


def _merge_spans(spans: pa.Table) -> pa.Table:
    """Sort the spans and merge those that are adjacent or overlapping within a document."""
    doc_ids, doc_indices = np.unique(spans["doc_ids"].to_numpy(), return_inverse=True)
    starts, ends = (
        np.sort((doc_indices << 32) | spans[name].to_numpy())
        for name in ("starts", "ends")
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return _build_span_table(
        doc_ids[starts[is_new_span] >> 32],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )


def _pack_blocks(spans: pa.Table, partition_keys: np.ndarray, n_groups: int) -> list:
    groups = (partition_keys % np.uint64(n_groups)).astype(np.min_scalar_type(n_groups))
    order = np.argsort(groups, kind="stable")
    bounds = np.append(np.flatnonzero(run_starts(groups[order])), len(order))
    lists = [
        to_list_array(column.combine_chunks(), bounds)
        for column in spans.take(order).columns
    ]
    return [groups[order[bounds[:-1]]].astype(np.int32), *lists]


def _unpack_blocks(blocks: pa.Table | pa.RecordBatch) -> pa.Table:
    columns = {name: blocks[name] for name in blocks.column_names if name != "group"}
    if "keys" in columns and columns["keys"].type == pa.binary():
        columns["keys"] = _decompress_suffixes(columns["keys"])
    return pa.table({name: pc.list_flatten(lists) for name, lists in columns.items()})


def _compress_suffixes(suffixes: pa.ListArray) -> list[bytes]:
    """Compress each list as newline-delimited Zstandard. Suffixes dominate the shuffle, and LZ4 barely shrinks them."""
    lines = to_list_array(
        suffixes.values.cast(pa.binary()).fill_null(b""), suffixes.offsets
    )
    return list(
        map(ZstdCompressor().compress, pc.binary_join(lines, b"\n").to_pylist())
    )


def _decompress_suffixes(blocks: pa.Array) -> pa.ListArray:
    texts = list(map(ZstdDecompressor().decompress, blocks.to_pylist()))
    lines = pc.split_pattern(pa.array(texts, pa.large_binary()), b"\n")
    return to_list_array(
        pc.if_else(pc.equal(pc.binary_length(lines.values), 0), None, lines.values),
        lines.offsets,
    )


def _word_ranges(
    batch: pa.RecordBatch, row_offsets: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each span's row index and word range within the slice, clipped to the row's limit."""
    (starts, bounds), (ends, _) = from_list_array(batch["starts"]), from_list_array(
        batch["ends"]
    )
    rows = parent_indices(bounds)
    in_bounds = starts < limits[rows]
    rows = rows[in_bounds]
    return (
        rows,
        row_offsets[rows] + starts[in_bounds],
        row_offsets[rows] + np.minimum(ends[in_bounds], limits[rows]),
    )


def _remove_word_ranges(
    texts: pa.Array,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list[bytes]:
    """Remove the given word ranges from the texts, leaving everything else unchanged."""
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    text_ends = text_starts[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[rows]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[starts], byte_ends - words.starts[starts])] = (
        False
    )
    data = np.frombuffer(words.data, np.uint8)
    return [
        data[start:end][keep_mask[start:end]].tobytes()
        for start, end in zip(text_starts, text_ends)
    ]
