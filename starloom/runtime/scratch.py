"""Materialize intermediate tables in the cluster's shared directory so that they survive executor loss.

Only directories created by this module are deleted, either when their `scope` exits or when the application ends.
"""

import re
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime.files import resolve_hadoop_path
from starloom.runtime.parallel import run_in_parallel

Key = TypeVar("Key")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_ID = uuid4().hex
_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory. The path is deleted when the application ends."""
    run_dir = f"{get_shared_folder(spark)}/starloom-{_RUN_ID}"
    fs, path = resolve_hadoop_path(spark, run_dir)
    if not fs.exists(path):
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return f"{run_dir}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving the optimizer a known size."""
    spark = rows.sparkSession
    scratch_dir = allocate_scratch_folder(spark, "rows")
    if (scoped_dirs := _scoped_tables.get()) is not None:
        scoped_dirs.append(scratch_dir)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_all(tables: Mapping[Key, DataFrame]) -> dict[Key, DataFrame]:
    """Materialize multiple DataFrames in parallel."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_in_parallel(
                spark, *[partial(materialize, df) for df in tables.values()]
            ),
        )
    )


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. They must not be read afterwards."""
    scoped_dirs: list[str] = []
    token = _scoped_tables.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for scratch_dir in scoped_dirs:
            fs, path = resolve_hadoop_path(spark, scratch_dir)
            fs.delete(path, True)
