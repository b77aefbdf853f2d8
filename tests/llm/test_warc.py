import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from starloom.llm import jobs, warc
from starloom.llm.warc_format import (
    CorruptArchiveError,
    compress_chunks,
    chunk_payload,
    read_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    table,
    write_tables,
)
from tests.support import to_multiset, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2025, 3, 1, tzinfo=UTC)
# Synthetic WARC record, formatted as a third-party tool might write it.
SAMPLE_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\ncontent-length:7\r\n\r\nab\r\n\r\nc\r\n\r\n"


def make_page_chunks(spark, rows, chunk_bytes=warc.CHUNK_BYTES):
    return warc.to_chunks(
        warc.build_page_records(table(spark, rows, PAGES_SCHEMA), CAPTURED_AT),
        chunk_bytes,
    )


def test_revisits_and_edge_case_pages_match_sql(shuffling, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "a" * 99,
        SAMPLE_RECORD.decode() * 3,
        "🏠" * 200_000,
    ] * 2 + ["<p>hot</p>" * 20] * 200
    urls = [
        None,
        "",
        "http://a.invalid/x y\r\nContent-Length: 1\r\n\r\n",
        "http://é.invalid/",
    ]
    rows = [
        (500 - 7 * index, urls[index % 4], html) for index, html in enumerate(payloads)
    ]
    write_tables(tmp_path, pages=table(shuffling, rows, PAGES_SCHEMA))
    records_df = jobs.archived_pages(
        shuffling, str(tmp_path), str(tmp_path / "my archives")
    )
    assert_matches_corpus_sql(records_df, "archived_pages", str(tmp_path))


def test_payloads_round_trip_with_shuffle_and_different_chunk_sizes(spark, tmp_path):
    payloads = {page_id: f"page {page_id} é " * page_id * 9 for page_id in range(25)}
    chunks_df = make_page_chunks(
        spark,
        [(page_id, "http://a.invalid/", html) for page_id, html in payloads.items()],
        100,
    )
    manifest_df = warc.write_archives(
        warc.gather_chunks(chunks_df.union(chunks_df).repartition(4)),
        str(tmp_path),
        1000,
    )
    assert (
        manifest_df.count() > 4
        and manifest_df.groupBy().sum("n_records").first()[0] == 25
    )
    for path, n_records, n_bytes in collect_rows(manifest_df):
        archive = Path(path).read_bytes()
        assert (
            len(archive) == n_bytes
            and gzip.decompress(archive).count(b"WARC/1.1\r\n") == n_records
        )
    read_chunks_df = warc.read_archives(manifest_df, 64).withColumn(
        "page", warc.header_field("Page-ID").cast("int")
    )
    reassembled = dict.fromkeys(payloads, b"")
    columns = ["page", "chunk_number", "data", "bytes_so_far", "digest_so_far"]
    for page_id, _, data, size, digest in sorted(
        collect_rows(read_chunks_df.select(columns))
    ):
        reassembled[page_id] += data
        assert len(data) <= 64 and (size, digest) == (
            len(reassembled[page_id]),
            hashlib.sha256(reassembled[page_id]).hexdigest(),
        )
    assert reassembled == {page_id: html.encode() for page_id, html in payloads.items()}


def test_duplicate_rows_and_null_ids_each_produce_a_record(spark, tmp_path):
    chunks_df = make_page_chunks(
        spark,
        [(page_id, "http://a.invalid/", "x" * 100) for page_id in (1, 1, 2, 2, None)],
    )
    records_df = warc.list_records(
        warc.read_archives(warc.write_archives(chunks_df, str(tmp_path)))
    )
    expected = [(1, "response", None), (2, "revisit", 1)] * 2 + [
        (None, "response", None)
    ]
    assert to_multiset(
        records_df.select("page_id", "record_type", "refers_to")
    ) == to_multiset(expected)


def test_manifest_excludes_output_of_failed_task_attempts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    chunks_df = make_page_chunks(
        spark, [(page_id, None, str(page_id)) for page_id in range(50)]
    )
    chunks_df = chunks_df.mapInArrow(fail_first_attempt, warc.CHUNK_SCHEMA)
    records_df = warc.list_records(
        warc.read_archives(warc.write_archives(chunks_df, str(tmp_path), 2000))
    )
    assert sorted(collect_rows(records_df.select("page_id"))) == [
        (page_id,) for page_id in range(50)
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    manifest_df = warc.write_archives(make_page_chunks(spark, []), str(tmp_path))
    assert (
        manifest_df.count()
        == warc.list_records(warc.read_archives(manifest_df)).count()
        == 0
    )


def test_oversized_record_is_streamed_with_bounded_memory():
    class ZeroStream:
        def read(self, size):
            return bytes(size)

    size = 2**27
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: {size}\r\n"
    tracemalloc.start()
    archive = b"".join(
        data
        for data, _ in compress_chunks(
            chunk_payload(header, b"", ZeroStream(), 2**16), 1
        )
    )
    [last_chunk] = [
        chunk
        for chunk in read_chunks(gzip.open(io.BytesIO(archive)), 2**16)
        if chunk.is_last
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (last_chunk.chunk_number, last_chunk.digest_so_far) == (
        2047,
        hashlib.sha256(bytes(size)).hexdigest(),
    )
    assert peak_bytes < size / 20


def test_reads_records_from_third_party_tools():
    assert [
        (chunk.record_id, chunk.data)
        for chunk in read_chunks(io.BytesIO(SAMPLE_RECORD * 2), 99)
    ] == [("<urn:x:1>", b"ab\r\n\r\nc")] * 2


# Each input is intentionally corrupted.
@pytest.mark.parametrize(
    "damaged",
    [
        SAMPLE_RECORD[:30],
        SAMPLE_RECORD[:-6],
        SAMPLE_RECORD + b"<html>",
        SAMPLE_RECORD.replace(b":7", b":6"),
        SAMPLE_RECORD.replace(b":7", b":-7"),
        SAMPLE_RECORD.replace(
            b"warc-type", b"WARC-Payload-Digest: sha256:" + b"0" * 64 + b"\r\nwarc-type"
        ),
    ],
)
def test_corrupt_archive_raises_on_read(damaged):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(damaged), 4))


@pytest.mark.parametrize("order", [[0, 2], [1, 2], [0, 1], [0, 0, 1, 2]])
def test_invalid_chunk_sequence_raises_on_write(order):
    chunks = list(read_chunks(io.BytesIO(SAMPLE_RECORD), 3))
    with pytest.raises(CorruptArchiveError):
        list(compress_chunks([chunks[index] for index in order], 1))


def test_sample_pages_match_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        jobs.archived_pages(spark, sample_dir), "archived_pages", sample_dir
    )
