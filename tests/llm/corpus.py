"""Small corpora and plain versions of what the operators compute. All texts are made up for the tests."""

import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import load_job_sql
from starloom.sources.seeds import create_seed_table
from tests.support import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["nincompoop", "blockhead", "dunderhead", "numbskull"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "nul\0byte \u00a0 no-break\u2003spaces 🏠 İß e\u0301",
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "rank",
    "digest",
    "version",
    "content",
    "group",
    "starts",
    "toxic",
    "count",
    "_match_0",
    "_salt",
]

_SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "hä",
    "jo",
    "ka",
    "lé",
    "mi",
    "no",
    "pu",
    "ra",
    "se",
    "ti",
    "vo",
]


def generate_words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def generate_toxic_text(
    rng: Random, n_words: int, insults: Sequence[str] = INSULTS
) -> str:
    words = generate_words(rng, n_words) + rng.choices(insults, k=4)
    return " ".join(rng.sample(words, len(words)))


def apply_random_edits(rng: Random, words: Sequence[str], n_edits: int) -> list[str]:
    edited = list(words)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.randrange(10**6)}"
    return edited


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: Sequence[str], n: int) -> set[tuple[str, ...]]:
    return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = create_seed_table(spark, list(rows), schema)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    ).repartition(3)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    return table(
        spark, texts.items() if isinstance(texts, Mapping) else texts, DOCUMENTS_SCHEMA
    )


def write_tables(corpus_dir: Path, **tables: DataFrame) -> None:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), corpus_dir / f"{name}.parquet")


def assert_matches_corpus_sql(
    result: DataFrame, job_name: str, corpus_dir: str
) -> None:
    """Assert that the result matches the job's reference SQL, comparing only the columns the query returns."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(corpus_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(load_job_sql(job_name)).to_arrow_table()
    actual = result.select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))
