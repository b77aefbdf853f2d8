from random import Random

import pytest

from starloom.llm import jobs
from starloom.llm.license_notices import NOTICE_TEMPLATES, Template
from starloom.llm.licenses import LicenseIndex, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    generate_words,
    write_tables,
)
from tests.support import collect_rows


def find_license_matches(spark, texts):
    matches_by_id = dict(
        collect_rows(
            scan_licenses(documents(spark, enumerate(texts)), NOTICE_TEMPLATES).select(
                "doc_id", "matches"
            )
        )
    )
    return [matches_by_id[doc_id] for doc_id in range(len(texts))]


def test_base_phrases_match_sql_on_near_misses_and_edge_cases(spark, tmp_path):
    rng = Random(6)
    fragments = [
        "cc",
        "CC by",
        "BY",
        "general",
        "General Public",
        "public license",
        "all rights",
        "RESERVED",
        "é",
        "7",
    ]
    separators = [" ", " ", "-", "_", "\n", "", "\u00a0", "`"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(size % 40)
        )
        for size in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by " * 2000,
        "la " * 200_000 + "all rights reserved",
        "cc",
        "by",
    ]
    write_tables(tmp_path, documents=documents(spark, enumerate(texts)))
    assert_matches_corpus_sql(
        jobs.document_licenses(spark, str(tmp_path)),
        "base_license_phrases",
        str(tmp_path),
    )


def test_each_notice_matches_only_its_own_label(spark):
    filler = " ".join(generate_words(Random(7), 50))
    results = find_license_matches(
        spark,
        [
            f"{filler}\n# {notice.text.upper()}.\n{filler}"
            for notice in NOTICE_TEMPLATES
        ],
    )
    assert [
        {(match["label"], match["score"]) for match in matches} for matches in results
    ] == [{(notice.label, 1.0)} for notice in NOTICE_TEMPLATES]


def test_reworded_notice_scores_lower_and_key_phrases_are_required(spark):
    mit_notice = NOTICE_TEMPLATES[1].text
    reworded, restricted, scattered, other_version = find_license_matches(
        spark,
        [
            mit_notice.replace("any person", "any private or legal person").replace(
                "associated", "related"
            ),
            mit_notice.replace(
                "without restriction", "with restriction, and not without a fee"
            ),
            " la la la la la la la la la la ".join(mit_notice.split()),
            "Licensed under the Apache License, Version 1.1, like 0 of my 2 other programs",
        ],
    )
    assert [(match["label"], match["word"]) for match in reworded] == [
        ("mit", 4)
    ] and 0.8 < reworded[0]["score"] < 1
    assert restricted == scattered == other_version == []


def test_scans_duplicate_rows_and_null_ids(spark):
    scanned = scan_licenses(
        documents(spark, [(1, "cc by"), (1, "cc by"), (None, "a cc by")])
    )
    assert sorted(
        collect_rows(scanned.select("n_words", "doc_id", "matches.word"))
    ) == [(2, 1, [0])] * 2 + [(3, None, [1])]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_template_missing_its_key_phrase():
    with pytest.raises(ValueError, match="lacks its key phrase"):
        LicenseIndex([Template("mine", "do as you like", ("you do",))])


def test_sample_corpus_matches_sql_and_has_additional_labels(spark, sample_dir):
    report = jobs.document_licenses(spark, sample_dir)
    assert_matches_corpus_sql(report, "base_license_phrases", sample_dir)
    labels = set(collect_rows(report.select("base_labels", "labels", "score")))
    assert {("", "", 0.0), ("", "mit", 1.0), ("gpl", "gpl,gpl-3.0", 1.0)} <= labels
