"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word vector is the sum of its character n-gram embeddings, and a text vector is the mean of its word
vectors. A linear softmax layer is trained jointly with the embeddings. An unseen misspelling still
shares most of its n-grams, and therefore most of its vector, with the original word.

Spark samples the examples, counts their subwords and converts them to bags. NumPy fits the model on
those bags, and Spark scores each full text without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    GOLDEN,
    HashIndex,
    sizes_to_offsets,
    from_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from starloom.llm.documents import select_texts
from starloom.llm.learning import Adam, softmax
from starloom.llm.tasks import map_slices, text_score
from starloom.llm.words import ALPHANUMERIC, Words
from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import materialize, scope

SHORTEST_SUBWORD, LONGEST_SUBWORD = 3, 6
# Smoothing term added to each text's word count when averaging, so very short texts don't get noisy scores.
BLANK_WORDS = 50
# A subword gets an embedding if it is at least twice as frequent in toxic texts, with this G statistic (p < 0.001).
MIN_LIFT, MIN_EVIDENCE = 2.0, 12.0
BATCH_SIZE = 128
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-6
DROPOUT = 0.3
# Subwords are extracted once per distinct word in a slice, so larger slices are more efficient.
SLICE_BYTES = 2**21


@dataclass(frozen=True)
class EmbeddingBags:
    """The embedding table indices of each text, and the weights used to average them."""

    subwords: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: HashIndex) -> EmbeddingBags:
        words, word_term_ids, terms = _tokenize(texts)
        hashes, subword_term_ids = subword_hashes(terms)
        matched, embedding_ids = vocabulary.matches(hashes)
        embedding_ids = embedding_ids[
            np.argsort(subword_term_ids[matched], kind="stable")
        ]
        sizes = np.bincount(subword_term_ids[matched], minlength=len(terms))
        text_ids, term_ids, counts = _count_pairs(
            parent_indices(words.bounds), word_term_ids, sizes[word_term_ids] > 0
        )
        subwords = embedding_ids[
            concat_ranges(sizes_to_offsets(sizes)[term_ids], sizes[term_ids])
        ]
        pairs, pair_ids = np.unique(
            (np.repeat(text_ids, sizes[term_ids]) << 32) | subwords, return_inverse=True
        )
        weights = np.bincount(
            pair_ids,
            np.repeat(counts / (words.counts[text_ids] + BLANK_WORDS), sizes[term_ids]),
        )
        return cls(
            pairs.astype(np.int32),
            weights,
            np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
        )

    def matrix(self, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a dense weight matrix for the given texts, and the subword index of each column."""
        sizes = self.bounds[text_ids + 1] - self.bounds[text_ids]
        entries = concat_ranges(self.bounds[text_ids], sizes)
        subwords, columns = np.unique(self.subwords[entries], return_inverse=True)
        matrix = np.zeros((len(text_ids), len(subwords)), np.float32)
        matrix[parent_indices(sizes_to_offsets(sizes)), columns] = self.weights[entries]
        return matrix, subwords


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings and a softmax output layer over the clean and toxic classes."""

    vocabulary: HashIndex
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bags = EmbeddingBags.of(texts, self.vocabulary)
        text_ids = parent_indices(bags.bounds)
        averages = [
            np.bincount(text_ids, bags.weights * axis[bags.subwords], len(texts))
            for axis in self.embeddings.T
        ]
        logits = sum(
            np.outer(average, weights)
            for average, weights in zip(averages, self.output)
        )
        return softmax(logits + self.bias)[:, 1]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    vocabulary_size: int = 8192,
    dimensions: int = 16,
    steps: int = 1000,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`). Text is the only feature.

    Samples up to `max_examples` full texts per label by hash, after removing exact duplicates and most
    near-duplicates. Null ids and other labels are ignored, and a document with conflicting labels is toxic.
    An empty text is always added as a clean example, so a model trained without toxic examples flags nothing.
    Training is deterministic regardless of how the input is partitioned.
    """
    with scope(docs.sparkSession):
        examples, label_counts = _sample_training_examples(docs, labels, max_examples)
        vocabulary = HashIndex(_select_vocabulary(examples, vocabulary_size))

        def to_bags(batch: pa.RecordBatch):
            bags = EmbeddingBags.of(batch["text"], vocabulary)
            lists = [
                to_list_array(values, bags.bounds)
                for values in (bags.subwords, bags.weights.astype(np.float32))
            ]
            return batch["toxic"], batch["draw"], *lists

        ddl = "toxic int, draw bigint, subwords array<int>, weights array<float>"
        table = map_slices(examples, to_bags, ddl, SLICE_BYTES).toArrow()
    table = table.sort_by([("toxic", "ascending"), ("draw", "ascending")])
    (subwords, bounds), (weights, _) = from_list_array(
        table["subwords"]
    ), from_list_array(table["weights"])
    bags = EmbeddingBags(subwords, weights, np.append(bounds, bounds[-1]))
    targets = np.append(table["toxic"].to_numpy(), 0)
    # Sample batches using the class distribution of all labelled texts, not that of the capped sample.
    sample_weights = (
        np.array([label_counts.get(0, 0) + 1, label_counts.get(1, 0)])[targets]
        / np.bincount(targets)[targets]
    )
    return ToxicityModel(
        vocabulary,
        *_fit(
            bags,
            targets,
            sample_weights / sample_weights.sum(),
            len(vocabulary),
            dimensions,
            steps,
        ),
    )


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """Return a toxicity score from 0 to 1 for each row's full `text`. Null text is scored as an empty string."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return text_score(
        docs.sparkSession, lambda texts: broadcast_model.value.score(texts), SLICE_BYTES
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows scoring below `threshold`, with all columns. Rows are scored independently, regardless of id."""
    return docs.filter(toxicity_score(docs, model) < threshold)


def subword_hashes(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each character n-gram of `<term>`, and the index of the term it came from."""
    delimited = (b"<" + b"><".join(terms) + b">" if terms else b"").decode(
        errors="replace"
    )
    characters = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    char_term_ids = np.cumsum(characters == ord("<"), dtype=np.int32) - 1
    rolling_hash = characters
    hashes = []
    term_ids = []
    for size in range(2, LONGEST_SUBWORD + 1):
        rolling_hash = rolling_hash[:-1] * GOLDEN + characters[size - 1 :]
        if size >= SHORTEST_SUBWORD:
            valid_starts = np.flatnonzero(
                char_term_ids[: len(rolling_hash)] == char_term_ids[size - 1 :]
            )
            hashes.append(mix64(rolling_hash[valid_starts]))
            term_ids.append(char_term_ids[valid_starts])
    return np.concatenate(hashes), np.concatenate(term_ids)


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray, list[bytes]]:
    """Return the lowercased words, the term id of each word, and the distinct terms."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    return words, *words.spellings()


def _count_pairs(
    text_ids: np.ndarray, term_ids: np.ndarray, selection: np.ndarray | slice
) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(
        (text_ids[selection] << 32) | term_ids[selection], return_counts=True
    )
    return pairs >> 32, pairs.astype(np.int32), counts


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the materialized sample and the total number of deduplicated texts per label."""
    doc_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("int")
    ).filter("toxic IN (0, 1)")
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    example_id = F.xxhash64("doc_id", "text")
    labelled = join_lookup(
        select_texts(docs), doc_labels, ["doc_id"], screen=True
    ).withColumn("example", example_id)

    def compute_sample_keys(batch: pa.RecordBatch):
        # Key each text by its minimum shingle hash (MinHash), which near-duplicates usually share.
        hashes, bounds = Words.of(batch["text"]).shingles(5, keep_short=True)
        minhashes = np.zeros(len(batch), np.uint64)
        has_shingles = np.diff(bounds) > 0
        minhashes[has_shingles] = np.minimum.reduceat(hashes, bounds[:-1][has_shingles])
        return batch["toxic"], mix64(minhashes).view(np.int64), batch["example"]

    sample_keys = map_slices(
        labelled, compute_sample_keys, "toxic int, draw bigint, example bigint"
    )
    sample_keys = materialize(
        sample_keys.groupBy("toxic", "draw").agg(F.min("example").alias("example"))
    )
    clean, toxic = (
        sample_keys.filter(F.col("toxic") == label).orderBy("draw").limit(max_examples)
        for label in (0, 1)
    )
    sampled = (
        select_texts(docs)
        .withColumn("example", example_id)
        .join(F.broadcast(clean.union(toxic)), "example")
    )
    label_counts = dict(sample_keys.groupBy("toxic").count().collect())
    return materialize(sampled.select("toxic", "draw", "text").distinct()), label_counts


def _select_vocabulary(examples: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Select the subwords that are significantly more frequent in toxic texts. All others map to the zero vector."""

    def count_subwords(batch: pa.RecordBatch):
        words, word_term_ids, terms = _tokenize(batch["text"])
        text_ids, term_ids, _ = _count_pairs(
            parent_indices(words.bounds), word_term_ids, slice(None)
        )
        hashes, subword_term_ids = subword_hashes(terms)
        subwords = pa.array(hashes.view(np.int64)).dictionary_encode()
        labels = batch["toxic"].to_numpy()[text_ids]
        doc_freqs = [
            np.bincount(term_ids[labels == label], minlength=len(terms))
            for label in (0, 1)
        ]
        return subwords.dictionary, *[
            np.bincount(subwords.indices, freqs[subword_term_ids])
            for freqs in doc_freqs
        ]

    counts = map_slices(
        examples,
        count_subwords,
        "subword bigint, clean double, toxic double",
        SLICE_BYTES,
    )
    counts = materialize(
        counts.groupBy("subword").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (total_clean and total_toxic):
        return np.empty(0, np.uint64)
    clean, toxic = F.col("clean"), F.col("toxic")
    rate = (clean + toxic) / (total_clean + total_toxic)
    g_statistic = 2 * (
        toxic * F.ln(toxic / total_toxic / rate)
        + F.zeroifnull(clean * F.ln(clean / total_clean / rate))
    )
    significant = counts.filter(
        (toxic / total_toxic >= MIN_LIFT * clean / total_clean)
        & (g_statistic >= MIN_EVIDENCE)
    )
    top_subwords = (
        significant.orderBy(g_statistic.desc(), "subword")
        .limit(vocabulary_size)
        .toArrow()
    )
    return np.sort(top_subwords["subword"].to_numpy().view(np.uint64))


def _fit(
    bags: EmbeddingBags,
    targets: np.ndarray,
    sample_probs: np.ndarray,
    vocabulary_size: int,
    dimensions: int,
    steps: int,
) -> list[np.ndarray]:
    """Minimise cross-entropy over the embeddings, softmax weights and bias. Subword dropout simulates misspellings."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((vocabulary_size, dimensions))
    output = rng.normal(size=(dimensions, 2))
    bias = np.zeros(2)
    optimizer = Adam([embeddings, output, bias], LEARNING_RATE, steps)
    for batch in rng.choice(len(targets), (steps, BATCH_SIZE), p=sample_probs):
        weights, subwords = bags.matrix(batch)
        weights *= (rng.random(len(subwords)) >= DROPOUT) / (1 - DROPOUT)
        averages = weights @ embeddings[subwords]
        error = (
            softmax(averages @ output + bias) - np.eye(2)[targets[batch]]
        ) / BATCH_SIZE
        embedding_grad = WEIGHT_DECAY * embeddings
        embedding_grad[subwords] += weights.T @ (error @ output.T)
        optimizer.step(
            [
                embedding_grad,
                averages.T @ error + WEIGHT_DECAY * output,
                error.sum(axis=0),
            ]
        )
    return [embeddings, output, bias]
