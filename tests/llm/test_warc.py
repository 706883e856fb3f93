import base64
import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstream.llm.warc import archive_pages, read_archived_pages, read_warc
from haulstream.llm.warc_format import CorruptArchiveError, serialize_record
from haulstream.llm.warc_source import SCHEMA, WarcReader, WarcWriter
from tests.llm.corpora import prose

# Synthetic records that mimic the output of a third-party WARC writer.
HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http; msgtype=response\r\n"
THIRD_PARTY_RECORDS = [
    ("warcinfo", "", b"software: other\r\n"),
    (
        "response",
        f"WARC-Target-URI: http://a.example/\r\n{HTTP_CONTENT_TYPE_HEADER}",
        b"HTTP/1.1 200 OK\r\nA: 1\r\n\r\nWARC/1.0\r\n\r\n",
    ),
    (
        "response",
        f"warc-target-uri:\r\n http://b.example/\r\n{HTTP_CONTENT_TYPE_HEADER}",
        b"HTTP/1.1 404 No\r\n\r\n",
    ),
    (
        "response",
        HTTP_CONTENT_TYPE_HEADER,
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
    ),
]
ENCODED_RECORDS = [
    f"WARC/1.0\r\nWARC-Type: {warc_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n".encode()
    + block
    + b"\r\n\r\n"
    for warc_type, extra_headers, block in THIRD_PARTY_RECORDS
]
COMPRESSION_VARIANTS = {
    "plain": b"".join(ENCODED_RECORDS),
    "a member each": b"".join(map(gzip.compress, ENCODED_RECORDS)),
    "one member": gzip.compress(b"".join(ENCODED_RECORDS)),
}


def read(spark, path, *filters, **options):
    reader = WarcReader(StructType.fromDDL(SCHEMA), {"path": str(path), **options})
    assert not list(reader.pushFilters(list(filters)))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    duplicate_html = "<p>é</p>"
    long_text = prose("long", 200_000)
    cases = [(n, f"http://a.example/{n}", duplicate_html, 99) for n in range(99)] + [
        (99, "http://a.example/", duplicate_html, None)
    ]
    cases += [
        (100, None, None, 101),
        (101, "", "", None),
        (102, "x", long_text, None),
        (None, "y", long_text, 102),
    ]
    cases += [(103, "z", "WARC/1.1\r\n\r\n", None)] * 2
    cases += [(None, None, "no id", None), (103, "a\r\nB: c", "other", None)]
    pages_df = spark.createDataFrame(
        [case[:3] for case in cases], "page_id long, url string, html string"
    )
    archive_dir = tmp_path / "web archives"
    archive_pages(
        pages_df.withColumns({"payload": F.lit(1), "content": F.lit(2)}),
        str(archive_dir),
        fileBytes=2000,
    )

    def build_expected_row(page_id, url, html, original_id):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        warc_type = "revisit" if original_id else "response"
        return (
            page_id,
            url and url.replace("\r\n", "%0D%0A"),
            warc_type,
            original_id,
            payload,
            len(payload),
            digest,
        )

    actual = read_archived_pages(spark, str(archive_dir)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(*case) for case in cases
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()
    )
    assert archive_bytes.count(duplicate_html.encode()) == 1 and archive_bytes.count(
        b"WARC-Type: "
    ) == len(cases)


@pytest.mark.parametrize("packing", COMPRESSION_VARIANTS)
def test_reads_third_party_archives(spark, tmp_path, packing):
    (tmp_path / "a.warc.gz").write_bytes(COMPRESSION_VARIANTS[packing])
    assert [
        (row["warc_target_uri"], row["http_status"], row["payload"])
        for row in read(spark, tmp_path)
    ] == [
        (None, None, b"software: other\r\n"),
        ("http://a.example/", 200, b"WARC/1.0\r\n\r\n"),
        ("http://b.example/", 404, b""),
        (None, 200, b"abc"),
    ]
    assert (
        len(
            read(
                spark,
                tmp_path,
                ds.EqualTo(("http_status",), 200),
                ds.IsNull(("warc_target_uri",)),
            )
        )
        == 1
    )


def test_predicate_pushdown_matches_spark_filter(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(ENCODED_RECORDS))
    predicate = "warc_type in ('response', 'revisit') and not warc_target_uri like 'http://b%' and content_length > 5"
    pushdown_df = read_warc(spark, str(tmp_path), predicate)
    unfiltered_df = read_warc(spark, str(tmp_path))
    assert "Filter (" not in pushdown_df._jdf.queryExecution().executedPlan().toString()
    assert pushdown_df.collect() == unfiltered_df.where(predicate).collect() != []
    assert unfiltered_df.count() == len(ENCODED_RECORDS)


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    # The middle of the first payload is corrupted on purpose.
    corrupt_record = bytearray(
        serialize_record(
            {"warc-type": "resource"}, random.Random(0).randbytes(200_000), gzipped=True
        )
    )
    corrupt_record[100_000:100_100] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record
        + serialize_record({"warc-type": "metadata"}, b"fine", gzipped=True)
    )
    assert [
        row["payload"]
        for row in read(spark, tmp_path, ds.EqualTo(("warc_type",), "metadata"))
    ] == [b"fine"]
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        read(spark, tmp_path)


def test_truncated_file_raises_unless_skip_damaged_is_set(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(ENCODED_RECORDS)[:-20])
    with pytest.raises(CorruptArchiveError):
        read(spark, tmp_path)
    assert len(read(spark, tmp_path, skipDamaged="true")) == len(ENCODED_RECORDS) - 1


def test_files_are_packed_into_partitions_and_pruned_by_name(spark, tmp_path):
    for name, size in {
        "a.warc": 150,
        "b.warc": 60,
        "c.warc": 40,
        "d.warc": 30,
        "_e.warc": 9,
        "notes.txt": 9,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        StructType.fromDDL(SCHEMA), {"path": str(tmp_path), "partitionBytes": "100"}
    )
    assert [
        [path[-6] for path in partition.value] for partition in reader.partitions()
    ] == [["a"], ["b", "c"], ["d"]]
    unsupported = ds.IsNotNull(("payload",))
    assert list(
        reader.pushFilters([ds.StringEndsWith(("file",), "d.warc"), unsupported])
    ) == [unsupported]
    assert [len(partition.value) for partition in reader.partitions()] == [1]


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    writer = WarcWriter({"path": str(tmp_path), "compression": "none"})
    attempts = [
        writer.write(iter([pa.record_batch({"payload": [b"once"]})])) for _ in range(2)
    ]
    assert read(spark, tmp_path) == []
    writer.commit(attempts[1:])
    assert [(row["warc_type"], row["payload"]) for row in read(spark, tmp_path)] == [
        ("resource", b"once")
    ]
