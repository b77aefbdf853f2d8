"""Helpers for selecting document text and joining operator findings back to the documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookup


def sanitized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), sanitized_text())


def join_findings(
    docs: DataFrame, findings: DataFrame, on: Mapping[str, Column], how: str
) -> DataFrame:
    """Join findings to documents, nesting the document columns in a `row` struct to avoid name collisions.

    `on` maps join keys in `findings` to expressions over `docs`, and the join is null-safe. Documents are
    shuffled only if the measured size of `findings` is too large to broadcast, and are prefiltered first.
    """
    nested_df = docs.select(
        F.struct("*").alias("row"), *[key.alias(name) for name, key in on.items()]
    )
    return join_lookup(
        nested_df, findings, list(on), how, null_safe=list(on), screen=True
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_df` on `doc_id`, keeping all columns. Ids in `excluded_df` must be unique."""
    return join_findings(
        docs, excluded_df.select("doc_id"), {"doc_id": F.col("doc_id")}, "left_anti"
    ).select("row.*")
