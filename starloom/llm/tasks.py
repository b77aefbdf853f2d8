"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of text."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.documents import sanitized_text
from starloom.runtime.files import resolve_hadoop_path
from starloom.runtime.scratch import allocate_scratch_folder

# Intermediate arrays are about 20x the size of the input text; at this slice size they fit in the CPU cache.
SLICE_BYTES = 2**20
# Each task holds several copies of a batch off-heap, and the default batch size limit is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23


def task_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    """Return the Arrow schema for a task's output, and prepare the session to run Arrow tasks."""
    _prepare_session(spark)
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of about `slice_bytes` of `text`, with output schema `ddl`. Texts are never split."""
    schema = task_schema(df.sparkSession, ddl)

    def process_partition(batches):
        for batch in batches:
            for start, end in _iter_slice_bounds(batch["text"], slice_bytes):
                yield pa.record_batch(list(func(batch[start:end])), schema=schema)
            _release_memory()

    return df.mapInArrow(process_partition, ddl)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Apply `func` to each Arrow batch, with output schema `ddl`."""
    schema = task_schema(df.sparkSession, ddl)

    def process_partition(batches):
        for batch in batches:
            yield pa.record_batch(list(func(batch)), schema=schema)

    return df.mapInArrow(process_partition, ddl)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Sequence], ddl: str
) -> DataFrame:
    """Apply `func` to each group, with output schema `ddl`. The caller must ensure each group fits in memory."""
    schema = task_schema(df.sparkSession, ddl)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=schema), ddl
    )


def text_score(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], slice_bytes: int
) -> Column:
    """Return a column expression that scores each `text` with `func`, leaving the other columns in the JVM."""
    _prepare_session(spark)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slice_scores = [
            func(texts[start:end])
            for start, end in _iter_slice_bounds(texts, slice_bytes)
        ]
        _release_memory()
        return pa.array(np.concatenate([np.empty(0), *slice_scores]))

    return score(sanitized_text())


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across stages and would otherwise hold their peak allocation."""
    pa.default_memory_pool().release_unused()


def _iter_slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // slice_bytes
    )
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )


def _prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors, and limit the Arrow batch size unless it is already configured."""
    _ship_library(spark.sparkContext)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


@cache
def _ship_library(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if not package.is_dir():
        # Imported from an archive, which spark-submit has already distributed to the executors.
        return
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    location = f"{allocate_scratch_folder(spark, 'library')}.zip"
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(fs.makeQualified(path).toString())
