"""Helpers for reading and writing small files on Spark's configured file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_bytes(spark: SparkSession, location: str, max_bytes: int = 2**31 - 1) -> bytes:
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def row_groups(spark: SparkSession, location: str, *columns: str) -> list[tuple]:
    """Read each row group's row count and the minimum of each given integer column from a Parquet footer.

    A minimum is None if the file was written without statistics.
    """
    _, path = resolve_hadoop_path(spark, location)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, hadoop_conf)
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf, path)
        .build()
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file, options
    )
    try:
        row_group_stats = []
        for row_group in reader.getRowGroups().toArray():
            chunks = {
                chunk.getPath().toDotString(): chunk
                for chunk in row_group.getColumns().toArray()
            }
            column_stats = [chunks[column].getStatistics() for column in columns]
            min_values = [
                stats.genericGetMin() if stats.hasNonNullValue() else None
                for stats in column_stats
            ]
            row_group_stats.append((row_group.getRowCount(), *min_values))
        return row_group_stats
    finally:
        reader.close()


def read_text(spark: SparkSession, location: str) -> str:
    return read_bytes(spark, location).decode()


def create_text_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. Raises FileExistsError if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)
