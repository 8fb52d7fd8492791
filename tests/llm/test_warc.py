"""Tests for WARC round trips, compatibility with other writers, filter pushdown and column pruning."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from tallyhound.llm.warc_format import encode_record, read_records
from tallyhound.llm.warc_source import COLUMN_TYPES, WarcReader, read_warc, write_warc
from tallyhound.llm.web_archives import archive_pages, read_archived_pages
from tests.helpers import to_sorted_rows, assert_same_rows, make_df
from tests.llm.corpus import with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
    random.Random(0).randbytes(300_000),
    b"x" * 5000,
]
UNCOMPRESSED_RECORDS = [
    encode_record({"Number": number}, block, False)
    for number, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(UNCOMPRESSED_RECORDS),
    "sized members": b"".join(
        encode_record({"Number": number}, block, True)
        for number, block in enumerate(BLOCKS)
    ),
    "bare members": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
}


def read_blocks(
    data: bytes, record_numbers: str = "0123", with_blocks: bool = True
) -> list:
    records = read_records(
        io.BytesIO(data),
        len(data),
        lambda headers: headers["number"] in record_numbers,
        with_blocks,
    )
    return [block for _, block in records]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_records_are_read_or_skipped_in_every_layout(layout):
    assert read_blocks(LAYOUTS[layout]) == BLOCKS
    assert read_blocks(LAYOUTS[layout], "13") == BLOCKS[1::2]
    assert read_blocks(LAYOUTS[layout], with_blocks=False) == [None] * 4
    for with_blocks in (True, False):
        with pytest.raises(ValueError, match="ends inside"):
            read_blocks(LAYOUTS[layout][:200_000], with_blocks=with_blocks)


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the payload well past the headers, so that they remain readable.
    corrupt_record = bytearray(encode_record({"WARC-Type": "request"}, BLOCKS[2], True))
    corrupt_record[100_000:200_000] = bytes(100_000)
    (tmp_path / "crawl.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "resource"}, b"whole", True)
    )

    def read_archive(*columns: str, **options: str):
        return read_warc(spark, str(tmp_path), columns, **options)

    assert to_sorted_rows(
        read_archive("record_type", "payload", where="record_type = 'resource'")
    ) == [("resource", b"whole")]
    assert read_archive("record_type").count() == 2
    with pytest.raises(Exception, match="crawl.warc.gz is not a whole WARC file"):
        read_archive("payload").collect()


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    records_df = spark.range(0, 60, 1, 2).selectExpr(
        "element_at(array('response', 'request', 'metadata'), int(id % 3 + 1)) AS record_type",
        "concat('<urn:test:', id, '>') AS record_id",
        "'2024-01-01T00:00:00Z' AS date",
        "if(id % 4 = 0, NULL, concat('https://example.org/é', id)) AS target_uri",
        "map('WARC-IP-Address', if(id % 5 = 0, '192.0.2.1', NULL)) AS headers",
        "binary(repeat('x', id)) AS payload",
    )
    output_dir = str(tmp_path / "a crawl")
    write_warc(records_df, output_dir, compress=False, file_bytes=2000)
    assert len(list((tmp_path / "a crawl").glob("part-*.warc"))) > 4
    columns = [
        "record_type",
        "record_id",
        "target_uri",
        "payload",
        "content_length",
        "warc_ip_address",
    ]
    expected_df = records_df.selectExpr(
        *columns[:4], "length(payload)", "headers['WARC-IP-Address']"
    ).toDF(*columns)
    for condition in (
        "true",
        "record_type IN ('request', 'metadata') AND content_length > 20 AND target_uri LIKE '%é3%'",
        "NOT target_uri LIKE '%1' AND warc_ip_address IS NULL AND record_id >= '<urn:test:3'",
        "NOT target_uri <=> 'https://example.org/é1' AND (content_length < 9 OR length(payload) = 30)",
        "record_type NOT IN ('request', NULL)",
    ):
        assert_same_rows(
            read_warc(spark, output_dir, columns, where=condition),
            expected_df.filter(condition),
        )


@pytest.mark.parametrize("condition", ["true", "record_id > '0'"])
def test_filters_do_not_leak_between_queries(spark, tmp_path, condition):
    records_df = spark.range(0, 10, 1, 1).selectExpr(
        "if(id < 3, 'response', 'revisit') AS record_type",
        "string(id) AS record_id",
        "'2024' AS date",
    )
    write_warc(records_df, str(tmp_path))

    def build_queries(df):
        responses_df = df.filter("record_type = 'response'")
        revisits_df = df.filter("record_type = 'revisit'")
        return (
            responses_df,
            df,
            responses_df.union(revisits_df).union(df),
            df.join(responses_df, "record_id", "left_anti"),
        )

    warc_df = read_warc(spark, str(tmp_path), records_df.columns, where=condition)
    for actual_df, expected_df in zip(
        build_queries(warc_df), build_queries(records_df.filter(condition))
    ):
        assert_same_rows(actual_df, expected_df)


def test_partition_planning_packs_whole_files_and_skips_hidden_files(tmp_path):
    for name, size in {
        "big": 500,
        "a": 60,
        "b": 40,
        "c": 30,
        "_hidden": 10,
        ".crc": 10,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        str(tmp_path), StructType(), partition_bytes=100, min_partitions=1
    )

    def get_partition_files() -> list[list[str]]:
        return [
            [path.rpartition("/")[2] for path in partition.value]
            for partition in reader.partitions()
        ]

    assert get_partition_files() == [["big"], ["a", "b"], ["c"]]
    payload_filter = datasource.IsNotNull(("payload",))
    assert reader.pushFilters(
        [datasource.StringEndsWith(("file",), "/b"), payload_filter]
    ) == [payload_filter]
    assert get_partition_files() == [["b"]]


def expected_records(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    expected = []
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, data in payloads
                if data == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = (
            len(payload) >= 1000 and page_id is not None and page_id < canonical_id
        )
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return expected


@pytest.mark.usefixtures("either_route")
def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    htmls = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "\r\n\r\nWARC/1.1\0",
        "y" * 3_000_000,
    ]
    pages = [
        (i - 5, f"https://example.org/{i}", html)
        for i, html in enumerate(htmls + ["hot" * 400] * 30)
    ]
    pages += [
        (None, None, "hot" * 400),
        (40, "a\r\nWARC-Type: revisit", "z"),
        (41, "", "z"),
        pages[-1],
        pages[-2],
    ]
    archive_pages(
        with_clashing_columns(make_df(spark, pages, PAGE_SCHEMA).repartition(3)),
        str(tmp_path),
    )
    assert_same_rows(read_archived_pages(spark, str(tmp_path)), expected_records(pages))
    revisits_df = read_warc(spark, str(tmp_path), list(COLUMN_TYPES)).filter(
        "record_type = 'revisit'"
    )
    assert to_sorted_rows(revisits_df.select("payload").distinct()) == [(b"",)]


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "new"))
    assert read_archived_pages(spark, str(tmp_path / "new")).count() == 0
