"""Shared test helpers for comparing results and working with Spark sessions."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import load_job_sql
from starloom.runtime.sizes import BROADCAST_LIMIT_SETTING
from starloom.sources.layout import TABLES

NO_BROADCAST_CONFIG = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def to_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    return Counter(
        collect_rows(result) if isinstance(result, DataFrame | pa.Table) else result
    )


def query(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against a directory of landing tables."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLES:
            path = Path(source_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within the given tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [value for value in row if isinstance(value, float)]

    def is_close(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    extra_rows = sorted(extra.elements(), key=sort_key)
    missing_rows = sorted(missing.elements(), key=sort_key)
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:3]}, lacking {missing_rows[:3]}"
    for left, right in zip(extra_rows, missing_rows):
        assert len(left) == len(right) and all(
            map(is_close, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(
    result: DataFrame | pa.Table, job_name: str, source_dir: str
) -> None:
    """Assert that the result matches the job's reference SQL on the columns that query returns."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query(source_dir, load_job_sql(job_name))
    assert_same_rows(
        collect_rows(actual.select(expected.column_names)), collect_rows(expected)
    )


def assert_consecutive_ids(ids: Iterable[int]) -> None:
    sorted_ids = sorted(ids)
    assert sorted_ids == list(range(1, len(sorted_ids) + 1))


def create_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a separate session so that the given settings don't leak into other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister all shuffle map outputs, as Spark does when an executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
