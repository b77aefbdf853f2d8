"""Tests for secret detection. All credentials are fake and grant no access."""

import hashlib
import re
from random import Random

from starloom.llm import jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import to_multiset, collect_rows

FILES_SCHEMA = "doc_id bigint, source string, text string"
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def make_fake_secret(seed: str, length: int = 40) -> str:
    return "".join(
        Random(seed).choices("GHJKLMNPQRSTUVWXYZghjkmnpqrstuvwxyz", k=length)
    )


def build_expected_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(BASE_RULES))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_base_findings_match_regex_reference(spark, tmp_path):
    rng = Random(5)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        "\t",
        " ",
        "🏠",
        "é",
        "AKIA",
        "Q7" * 6,
    ]
    fragments += ["short", "0f" * 8, "0f" * 15 + "a", "token=", "secret='"]
    texts = (
        ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
        + EDGE_CASE_TEXTS
        + ["é " * 300_000 + "ab" * 16]
    )
    rows = [
        (doc_id, rng.choice(["a", "b", None]), text)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[0], (None, None, texts[1])]
    table(spark, rows, FILES_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.document_secrets(spark, str(tmp_path))
    assert to_multiset(report_df.select(report_df.columns[:5])) == to_multiset(
        build_expected_report(doc_id, text) for doc_id, _, text in rows
    )
    assert report_df.filter("sha2(spans, 256) != base_sha256").isEmpty()


def test_sample_corpus_matches_regex_reference(spark, sample_dir):
    docs = collect_rows(
        jobs.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    report_df = jobs.document_secrets(spark, sample_dir)
    assert to_multiset(report_df.select(report_df.columns[:5])) == to_multiset(
        build_expected_report(*doc) for doc in docs
    )
