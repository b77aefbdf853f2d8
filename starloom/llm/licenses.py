"""Detect licence notices using a positional inverted index of their rare words.

Template words are weighted by their inverse document frequency (IDF) in the corpus. The rarest words that
a text shares with a template serve as anchors. Each anchor posting implies a start position for the
template. Where enough anchors agree, the key phrases are verified and the whole notice is scored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import parent_indices
from starloom.llm.documents import select_texts
from starloom.llm.license_notices import BASE_PHRASES, NOTICE_TEMPLATES, Template
from starloom.llm.tasks import map_slices
from starloom.llm.words import ALPHANUMERIC, Words

NUM_ANCHORS = 3
MIN_MATCHING_ANCHORS = 2
# How far inserted or missing words, such as a copyright holder's name, may shift the rest of a notice.
POSITION_TOLERANCE = 4

_UNKNOWN_WORD_ID = -1
_SHIFTS = sorted(range(-POSITION_TOLERANCE, POSITION_TOLERANCE + 1), key=abs)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + NOTICE_TEMPLATES,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and licence `matches`, with matches sorted by position.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A match holds the
    zero-based `word` position of its first key phrase, the `template` index, the template's `label`, and a
    `score` of at least `min_score`: the weighted fraction of template words found near their expected
    positions. A null text has no words. Each row is scanned in full and independently, regardless of its
    id, and contributes to the IDF weights. The driver holds one count per template word.
    """
    texts = select_texts(docs)
    index = LicenseIndex(templates)

    def count_doc_freqs(batch: pa.RecordBatch):
        freqs = index.holders(*index.encode(batch["text"])).sum(axis=0)
        return np.append(np.flatnonzero(freqs), _UNKNOWN_WORD_ID), np.append(
            freqs[freqs > 0], len(batch)
        )

    counts = (
        map_slices(texts.select("text"), count_doc_freqs, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n"))
    )
    counts = defaultdict(int, counts.collect())
    weights = np.log1p(
        (1 + counts[_UNKNOWN_WORD_ID])
        / (1 + np.array([counts[word] for word in range(len(index.vocabulary))]))
    )

    def scan_batch(batch: pa.RecordBatch):
        word_ids, offsets = index.encode(batch["text"])
        matches = [[] for _ in range(len(batch))]
        for row, template_id in zip(*index.possible(index.holders(word_ids, offsets))):
            for start, score in index.locate(
                word_ids[offsets[row] : offsets[row + 1]], template_id, weights
            ):
                if score >= min_score:
                    matches[row].append(
                        (start, template_id, templates[template_id].label, score)
                    )
        return (
            batch["doc_id"],
            np.diff(offsets),
            [sorted(row_matches) for row_matches in matches],
        )

    ddl = "doc_id bigint, n_words bigint, matches array<struct<word bigint, template int, label string, score double>>"
    return map_slices(texts, scan_batch, ddl)


class LicenseIndex:
    """A positional index of the words and key phrases in each template, encoded as word ids."""

    def __init__(self, templates: Sequence[Template]):
        texts = pa.array([template.text for template in templates], pa.string())
        self.vocabulary = (
            Words.of(pc.ascii_lower(texts), ALPHANUMERIC).to_arrow().unique()
        )
        self._words = [self._numbers(template.text) for template in templates]
        self._postings = [
            {word: np.flatnonzero(words == word) for word in words.tolist()}
            for words in self._words
        ]
        self._key_phrases = [
            self._placed_phrases(template, words)
            for template, words in zip(templates, self._words)
        ]
        self._required = np.zeros((len(self.vocabulary), len(templates)), np.float32)
        for template_id, phrases in enumerate(self._key_phrases):
            self._required[
                np.concatenate([phrase for _, phrase in phrases]), template_id
            ] = 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary id (-1 if unknown) and the offsets that delimit each text."""
        words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC)
        return (
            pc.index_in(words.to_arrow(), self.vocabulary)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy(),
            words.bounds,
        )

    def holders(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean document-term matrix over the vocabulary."""
        doc_terms = np.zeros((len(offsets) - 1, len(self.vocabulary) + 1), bool)
        doc_terms[parent_indices(offsets), word_ids] = True
        return doc_terms[:, :_UNKNOWN_WORD_ID]

    def possible(self, doc_terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and template indices of pairs where the text contains every key phrase word."""
        return np.nonzero((~doc_terms).astype(np.float32) @ self._required == 0)

    def locate(
        self, word_ids: np.ndarray, template_id: int, weights: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield the position of the first key phrase and the score for each match of the template in a text."""
        (first_offset, first_phrase), *other_phrases = self._key_phrases[template_id]
        positions = {
            _find_phrase(first_phrase, word_ids, start + first_offset)
            for start in self._agreed_starts(word_ids, template_id, weights)
        }
        for position in positions - {None}:
            start = position - first_offset
            if all(
                _find_phrase(phrase, word_ids, start + offset) is not None
                for offset, phrase in other_phrases
            ):
                yield position, _coverage(
                    self._words[template_id], word_ids, start, weights
                )

    def _agreed_starts(
        self, word_ids: np.ndarray, template_id: int, weights: np.ndarray
    ) -> list[int]:
        """Return the candidate start positions on which enough anchors (the rarest shared words) agree."""
        postings = self._postings[template_id]
        shared_words = np.intersect1d(
            word_ids[word_ids != _UNKNOWN_WORD_ID], list(postings)
        )
        anchors = shared_words[
            np.argsort(-weights[shared_words], kind="stable")[:NUM_ANCHORS]
        ].tolist()
        starts_by_anchor = [
            np.sort(
                (np.flatnonzero(word_ids == word)[:, None] - postings[word]).ravel()
            )
            for word in anchors
        ]
        candidates = np.unique(np.concatenate(starts_by_anchor))
        votes = sum(
            starts.searchsorted(candidates + POSITION_TOLERANCE, "right")
            > starts.searchsorted(candidates - POSITION_TOLERANCE)
            for starts in starts_by_anchor
        )
        return candidates[votes >= min(MIN_MATCHING_ANCHORS, len(anchors))].tolist()

    def _numbers(self, text: str) -> np.ndarray:
        return self.encode(pa.array([text]))[0]

    def _placed_phrases(
        self, template: Template, word_ids: np.ndarray
    ) -> list[tuple[int, list[int]]]:
        located_phrases = []
        for text in template.key_phrases or [template.text]:
            phrase = self._numbers(text).tolist()
            offsets = [
                start
                for start in range(len(word_ids))
                if word_ids[start : start + len(phrase)].tolist() == phrase
            ]
            if not (phrase and offsets):
                raise ValueError(
                    f"the template of {template.label} lacks its key phrase {text!r}"
                )
            located_phrases.append((offsets[0], phrase))
        return located_phrases


def _find_phrase(
    phrase: list[int], word_ids: np.ndarray, expected_start: int
) -> int | None:
    """Return the phrase's start nearest to `expected_start` within `POSITION_TOLERANCE`, or None."""
    starts = (
        expected_start + shift for shift in _SHIFTS if expected_start + shift >= 0
    )
    return next(
        (
            start
            for start in starts
            if word_ids[start : start + len(phrase)].tolist() == phrase
        ),
        None,
    )


def _coverage(
    template_words: np.ndarray, word_ids: np.ndarray, start: int, weights: np.ndarray
) -> float:
    positions = start + np.arange(len(template_words))[:, None] + _SHIFTS
    is_match = (
        (word_ids.take(positions, mode="clip") == template_words[:, None])
        & (positions >= 0)
        & (positions < len(word_ids))
    )
    return (
        1
        - weights[template_words[~is_match.any(axis=1)]].sum()
        / weights[template_words].sum()
    )
