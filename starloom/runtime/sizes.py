"""Table size estimates and plan inspection for broadcast and partitioning decisions."""

import math
import re
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from starloom.runtime.files import read_bytes

BROADCAST_LIMIT_SETTING = "spark.starloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
BYTES_PER_TASK = 2**19
# Within these file count and size limits, reading Parquet footers is faster than starting a Spark job.
FEW_FILES, SMALL_FILE_BYTES = 8, 2**16

# Matches any function call other than a cast in a plan's projection list.
_COMPUTED_COLUMN = re.compile(r"(?<!cast)\(")


def get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`, which is based on its input files and ignores filter selectivity."""
    return int(str(_get_optimized_plan(df).stats().sizeInBytes()))


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` only projects and filters a file scan or local relation, making it cheap to recompute."""
    return _steps(df)[-1].nodeName() in ("LogicalRelation", "LocalRelation")


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether `df` requires a shuffle, making it too expensive to recompute."""
    return " Exchange " in df._jdf.queryExecution().executedPlan().toString()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table's decoded size is within the broadcast limit.

    File size can't establish this, because repeated values can compress by an arbitrary ratio. The decoded
    size is therefore computed from the data, unless the Parquet footers already prove that it fits.
    """
    limit = get_broadcast_limit(df)
    if estimate_size_bytes(df) > limit:
        return False
    if _get_size_upper_bound(df) <= limit:
        return True
    row_bytes = sum(map(_decoded_bytes, df.schema), F.lit(8).cast("bigint"))
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= limit


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(df: DataFrame) -> int:
    """Return a partition count based on estimated size, capped at the session's shuffle partition count."""
    return min(
        get_shuffle_partitions(df), 1 + estimate_size_bytes(df) // BYTES_PER_TASK
    )


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _steps(df: DataFrame) -> list:
    """Return the Project and Filter nodes at the top of the optimized plan, followed by their input node."""
    nodes = [_get_optimized_plan(df)]
    while nodes[-1].nodeName() in ("Project", "Filter"):
        nodes.append(nodes[-1].child())
    return nodes


def _get_size_upper_bound(df: DataFrame) -> float:
    """Bound the decoded size of columns selected from a few small Parquet files, or return infinity otherwise.

    The bound holds because no value is larger than its uncompressed column chunk.
    """
    *nodes, source = _steps(df)
    projections = (
        node.projectList().mkString(",")
        for node in nodes
        if node.nodeName() == "Project"
    )
    if source.nodeName() != "LogicalRelation" or any(
        map(_COMPUTED_COLUMN.search, projections)
    ):
        return math.inf
    files, total_bytes = df.inputFiles(), 0
    if len(files) > FEW_FILES:
        return math.inf
    for file in files:
        content = read_bytes(df.sparkSession, unquote(file), SMALL_FILE_BYTES)
        if len(content) == SMALL_FILE_BYTES or not content.endswith(b"PAR1"):
            return math.inf
        footer = pq.read_metadata(pa.BufferReader(content))
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            for chunk in map(row_group.column, range(row_group.num_columns)):
                max_value_bytes = (
                    chunk.total_uncompressed_size
                    if chunk.physical_type == "BYTE_ARRAY"
                    else 0
                )
                total_bytes += chunk.num_values * (16 + max_value_bytes)
    return total_bytes


def _decoded_bytes(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, AtomicType):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(8)
    return 8 + F.zeroifnull(F.octet_length(value))
