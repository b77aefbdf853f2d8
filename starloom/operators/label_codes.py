"""Dictionary-encode a row's string labels into a single integer for shuffling and sorting.

Files store a label once for many rows, but a shuffle repeats it in every row. Labels get sequential
IDs instead of hashes, so codes never collide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.operators.stacking import unpivot_columns
from starloom.runtime.sizes import get_broadcast_limit, choose_num_partitions

CODE, BLOCK = "_label_code", "_label_block"
CODE_BITS, BLOCK_ROWS, ENTRY_BYTES = 63, 500, 32


@dataclass(frozen=True)
class _Codebook:
    """A column's labels (`_label`), row counts (`_rows`) and 1-based IDs in label order (`_number`). Null encodes as 0."""

    column: str
    entries: DataFrame
    bits: int


@dataclass(frozen=True)
class LabelCodes:
    """Codebooks for a set of columns, highest cardinality first. Columns without a codebook are left unencoded."""

    columns: Sequence[str]
    books: Sequence[_Codebook]

    @classmethod
    def of(cls, stored_df: DataFrame, columns: Sequence[str]) -> LabelCodes:
        """Build codebooks in one scan for as many string columns as fit within the broadcast limit together."""
        string_cols = [
            column
            for column in columns
            if stored_df.schema[column].dataType == StringType()
        ]
        if not string_cols:
            return cls(columns, [])
        grouped_labels = (
            unpivot_columns(stored_df, string_cols, "_column", "_label")
            .dropna()
            .groupBy("_column", "_label")
        )
        label_counts_df = (
            grouped_labels.agg(F.count("*").alias("_rows"))
            .coalesce(choose_num_partitions(stored_df))
            .persist()
        )
        try:
            bit_widths = _allocate_bit_widths(label_counts_df)
            selected_labels = (
                label_counts_df.filter(F.col("_column").isin(list(bit_widths)))
                .toArrow()
                .sort_by("_label")
            )
        finally:
            label_counts_df.unpersist()
        codebooks = []
        for column, bits in reversed(bit_widths.items()):
            entries = selected_labels.filter(
                pc.equal(selected_labels["_column"], column)
            ).drop_columns("_column")
            entries = entries.append_column(
                "_number", pa.array(range(1, len(entries) + 1), pa.int64())
            )
            codebooks.append(
                _Codebook(
                    column,
                    F.broadcast(stored_df.sparkSession.createDataFrame(entries)),
                    bits,
                )
            )
        return cls(columns, codebooks)

    def encode(self, stored_df: DataFrame) -> DataFrame:
        """Prepend `CODE` and `BLOCK` to the DataFrame scanned by `of`. `CODE` sorts like the labels it replaces.

        Rows with equal values in `columns` share a block. Each label in the first codebook gets one block per
        `BLOCK_ROWS` rows, so partitioning by block keeps a rare label in one file and spreads a frequent one across tasks.
        """
        if not self.books:
            return stored_df.select(F.hash(*self.columns).alias(BLOCK), "*")
        encoded_df = stored_df.withColumn(CODE, F.lit(0).cast("bigint"))
        label_id = F.zeroifnull("_number")
        for codebook in self.books:
            encoded_df = encoded_df.join(
                codebook.entries, F.col(codebook.column) == F.col("_label"), "left"
            )
            if codebook is self.books[0]:
                key_hash = F.xxhash64(*self.columns)
                salt = F.coalesce(
                    F.pmod(key_hash, F.ceil(F.col("_rows") / BLOCK_ROWS)), key_hash
                )
                encoded_df = encoded_df.withColumn(BLOCK, F.hash(label_id, salt))
            encoded_df = encoded_df.withColumn(
                CODE, F.shiftleft(CODE, codebook.bits) + label_id
            ).drop(*codebook.entries.columns)
        return encoded_df.select(CODE, BLOCK, *stored_df.columns).drop(
            *[codebook.column for codebook in self.books]
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Restore the label columns without shuffling or reordering rows."""
        for codebook in reversed(self.books):
            label_id = F.col(CODE).bitwiseAND(2**codebook.bits - 1)
            rows = rows.join(codebook.entries, label_id == F.col("_number"), "left")
            rows = rows.withColumns(
                {
                    codebook.column: F.col("_label"),
                    CODE: F.shiftright(CODE, codebook.bits),
                }
            )
            rows = rows.drop(*codebook.entries.columns)
        return rows.drop(CODE, BLOCK)


def _allocate_bit_widths(label_counts_df: DataFrame) -> dict[str, int]:
    """Return bit widths for the columns that fit within `CODE_BITS` and the broadcast limit, lowest cardinality first."""
    size_bytes = F.sum(F.octet_length("_label") + ENTRY_BYTES)
    column_stats_df = label_counts_df.groupBy("_column").agg(
        F.count("*").alias("n_labels"), size_bytes.alias("n_bytes")
    )
    bit_widths = {}
    remaining_bytes = get_broadcast_limit(label_counts_df)
    for n_labels, n_bytes, column in sorted(
        column_stats_df.select("n_labels", "n_bytes", "_column").collect()
    ):
        if (
            n_bytes <= remaining_bytes
            and sum(bit_widths.values()) + n_labels.bit_length() <= CODE_BITS
        ):
            bit_widths[column], remaining_bytes = (
                n_labels.bit_length(),
                remaining_bytes - n_bytes,
            )
    return bit_widths
