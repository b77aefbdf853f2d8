"""Read and write WARC archives as a chunk table, with one row per record ID and chunk number.

Payloads of any size are streamed in rows of at most `chunk_bytes`, each with a running digest, so
neither the reader nor the writer holds a whole record in memory. The columns match `warc_format.Chunk`.
Tasks access the archives through `pyarrow.fs`, which supports mounted directories, HDFS and object stores.
"""

import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from os.path import abspath
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import task_schema
from starloom.llm.warc_format import (
    Chunk,
    compress_chunks,
    chunk_payload,
    field_pattern,
    read_chunks,
)
from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import materialize

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**27
BATCH_BYTES = 2**22
# Below this size a revisit record would be no smaller than the response it replaces.
MIN_REVISIT_BYTES = 100

CHUNK_SCHEMA = (
    "record_id string, chunk_number int, is_last boolean, warc_header string, http_header binary, data binary, "
    "bytes_so_far bigint, digest_so_far string"
)
# Defined by the WARC 1.1 standard.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def header_field(name: str) -> Column:
    """Extract a field from `warc_header`, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract("warc_header", field_pattern(name), 1), F.lit(""))


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one record (`warc_header`, `http_header`, `payload`) for each (`page_id`, `url`, `html`) row.

    Payloads of at least `min_revisit_bytes` are deduplicated: the pages with the smallest ID become responses
    and the rest become revisit records that refer to one of them. Null HTML is treated as empty, a null URL
    becomes `about:blank`, and control characters in a URL become `%20`. The ID is stored in the `Page-ID`
    field; a page without one is always a response. Duplicate rows produce identical records.
    """
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        F.regexp_replace(
            F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20"
        ).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    payloads = payloads.withColumn(
        "identity", F.md5(F.concat_ws(" ", "digest", "url", "page_id"))
    )
    eligible = payloads.filter(
        (F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()
    )
    original = F.min(F.struct("page_id", "identity")).alias("original")
    duplicates = (
        eligible.groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = F.coalesce(F.col("page_id") > F.col("original.page_id"), F.lit(False))
    records = join_lookup(
        payloads, duplicates, ["digest"], "left", screen=True
    ).withColumns(
        {
            "http_header": F.format_string(_HTTP_HEADER, F.length("payload")).cast(
                "binary"
            ),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _uuid_urn(F.col("identity")),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _uuid_urn(F.col("original.identity"))),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_header") + F.length("payload"),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""))
    return records.select(header.alias("warc_header"), "http_header", "payload")


def to_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split complete records, such as those from `build_page_records`, into a chunk table."""
    schema = task_schema(records.sparkSession, CHUNK_SCHEMA)

    def chunk_partition(batches: Iterator[pa.RecordBatch]):
        chunks = (
            chunk_payload(warc, http, io.BytesIO(payload), chunk_bytes)
            for warc, http, payload in _rows(batches)
        )
        return _iter_record_batches(chain.from_iterable(chunks), schema)

    return records.select("warc_header", "http_header", "payload").mapInArrow(
        chunk_partition, CHUNK_SCHEMA
    )


def gather_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition chunks by record, deduplicate them and restore their order after storage or a shuffle."""
    deduplicated = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_number"]
    )
    return deduplicated.sortWithinPartitions("record_id", "chunk_number")


def write_archives(
    chunks: DataFrame, out_dir: str, archive_bytes: int = ARCHIVE_BYTES, level: int = 1
) -> DataFrame:
    """Write `.warc.gz` files of about `archive_bytes` and return a manifest of `path`, `n_records` and `n_bytes`.

    Each record's chunks must be contiguous and in order, as they are after `to_chunks`, `read_archives` and
    `gather_chunks`; otherwise the write fails. Every task attempt writes its own files, and only files from
    attempts that Spark commits are listed, so rely on the manifest rather than a directory listing.
    Empty input produces no files.
    """
    ddl = "path string, n_records bigint, n_bytes bigint"
    schema, out_dir = task_schema(chunks.sparkSession, ddl), (
        out_dir if urlsplit(out_dir).scheme else abspath(out_dir)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]):
        compressed_chunks = compress_chunks(map(Chunk._make, _rows(batches)), level)
        for first_chunk in compressed_chunks:
            location = f"{out_dir}/{uuid4().hex}.warc.gz"
            n_records = 0
            n_bytes = 0
            fs, path = _resolve_filesystem(location)
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(
                path, compression=None, buffer_size=BATCH_BYTES
            ) as archive:
                for data, ends_record in chain([first_chunk], compressed_chunks):
                    n_records, n_bytes = (
                        n_records + ends_record,
                        n_bytes + archive.write(data),
                    )
                    if ends_record and n_bytes >= archive_bytes:
                        break
            yield pa.record_batch([[location], [n_records], [n_bytes]], schema=schema)

    return materialize(chunks.select(*Chunk._fields).mapInArrow(write_partition, ddl))


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives in column `path` into a chunk table. A corrupt archive fails the read."""
    schema = task_schema(manifest.sparkSession, CHUNK_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]):
        for (location,) in _rows(batches):
            fs, path = _resolve_filesystem(location)
            with fs.open_input_stream(path) as archive:
                yield from _iter_record_batches(
                    read_chunks(io.BufferedReader(archive, CHUNK_BYTES), chunk_bytes),
                    schema,
                )

    paths = manifest.select("path").dropna()
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return each record's `record_id`, `record_type`, `page_id`, `url`, `payload_bytes` and `payload_digest`.

    A revisit record takes the size and digest of the referenced record, and that record's page ID as
    `refers_to`. All three are null if the referenced record is not in `chunks`.
    """
    records = chunks.filter("is_last").select(
        "record_id",
        header_field("WARC-Type").alias("record_type"),
        header_field("Page-ID").try_cast("bigint").alias("page_id"),
        header_field("WARC-Target-URI").alias("url"),
        header_field("WARC-Refers-To").alias("target"),
        F.expr(
            "struct(bytes_so_far AS payload_bytes, digest_so_far AS payload_digest) AS own"
        ),
    )
    records = materialize(records)
    is_revisit = F.col("record_type") == "revisit"
    targets = records.filter(is_revisit).select("target").distinct()
    originals = join_lookup(
        records, targets, {"target": "record_id"}, "left_semi"
    ).groupBy("record_id")
    originals = originals.agg(F.min(F.struct("page_id", "own")).alias("original"))
    resolved = join_lookup(
        records, originals, {"record_id": F.when(is_revisit, F.col("target"))}, "left"
    )
    resolved = resolved.withColumn(
        "own", F.when(is_revisit, F.col("original.own")).otherwise(F.col("own"))
    )
    return resolved.selectExpr(
        "record_id",
        "record_type",
        "page_id",
        "url",
        "own.*",
        "original.page_id AS refers_to",
    )


def _uuid_urn(md5: Column) -> Column:
    """Format an MD5 digest as a name-based (version 3) UUID URN."""
    return F.regexp_replace(
        md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path. Hadoop locations are not percent-encoded and use `s3a` for S3."""
    if urlsplit(location).scheme:
        location = quote(re.sub(r"\As3a:", "s3:", location), safe="/:@")
    return FileSystem.from_uri(location)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting each batch in slices to avoid copying all its payloads at once."""
    for batch in batches:
        step = max(len(batch) * BATCH_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), step):
            yield from zip(
                *[column.to_pylist() for column in batch[start : start + step].columns]
            )


def _iter_record_batches(
    chunks: Iterator[Chunk], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for first_chunk in chunks:
        buffer, buffered_bytes = [], 0
        for chunk in chain([first_chunk], chunks):
            buffer.append(chunk)
            buffered_bytes += (
                len(chunk.data) + len(chunk.warc_header) + len(chunk.http_header)
            )
            if buffered_bytes >= BATCH_BYTES:
                break
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
