"""Test that dictionary encoding round-trips labels, regardless of how many columns can be encoded."""

import pytest
from pyspark.sql import functions as F

from starloom.catalog import jobs
from starloom.operators import label_codes
from starloom.operators.cells import cell_history
from starloom.operators.label_codes import BLOCK, CODE, LabelCodes
from starloom.runtime.sizes import BROADCAST_LIMIT_SETTING
from starloom.sources.seeds import create_seed_table
from tests.support import assert_matches_sql, to_multiset, create_isolated_session


@pytest.mark.parametrize(
    ("limit", "bits", "spelled_out"),
    [
        (10_000, 63, []),
        (100, 63, ["many"]),
        (10_000, 4, ["many"]),
        (-1, 63, ["few", "many"]),
    ],
)
def test_columns_exceeding_broadcast_or_bit_limit_stay_unencoded(
    spark, monkeypatch, limit, bits, spelled_out
):
    monkeypatch.setattr(label_codes, "CODE_BITS", bits)
    labels = [None, "", " ", "a", "A", "a ", "a\0", "à", "à"]
    input_rows = [
        (few, many, year)
        for few in labels[:3]
        for many in labels
        for year in (None, 2020)
    ] * 2
    session = create_isolated_session(spark, {BROADCAST_LIMIT_SETTING: str(limit)})
    df = create_seed_table(session, input_rows, "few string, many string, year int")
    codes = LabelCodes.of(df, df.columns)
    encoded_df = codes.encode(df)
    assert encoded_df.drop(CODE, BLOCK).columns == [*spelled_out, "year"]
    assert set(to_multiset(encoded_df).values()) == {2}
    assert to_multiset(codes.decode(encoded_df).select(df.columns)) == to_multiset(
        input_rows
    )


def test_round_trip_preserves_invalid_utf8_bytes(spark):
    # Synthetic invalid UTF-8 input.
    input_rows = [(b"\xff",), (b"\xfe",), ("�".encode(),)]
    df = create_seed_table(spark, input_rows, "label binary").select(
        F.col("label").cast("string")
    )
    codes = LabelCodes.of(df, ["label"])
    assert to_multiset(
        codes.decode(codes.encode(df)).select(F.col("label").cast("binary"))
    ) == to_multiset(input_rows)


@pytest.mark.parametrize("limit", [-1, 400])
def test_as_of_query_matches_sql_with_partial_or_no_encoding(spark, awkward_dir, limit):
    session = create_isolated_session(spark, {BROADCAST_LIMIT_SETTING: str(limit)})
    assert_matches_sql(
        jobs()["crime_reports_as_of"](session, awkward_dir),
        "crime_reports_as_of",
        awkward_dir,
    )


def test_cell_history_handles_computed_input_without_string_columns(spark):
    df = spark.range(6).selectExpr(
        "id % 2 AS cell", "id DIV 4 AS figure", "id AS imported"
    )
    history_df = cell_history(df, ["cell"], "figure", "imported")
    assert to_multiset(history_df) == to_multiset(
        [(0, 1, 0, 0, 4), (0, 2, 1, 4, None), (1, 1, 0, 1, 5), (1, 2, 1, 5, None)]
    )
