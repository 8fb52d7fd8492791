"""Write pages to web archives, deduplicating large payloads, and read them back for auditing."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha1

from tallyhound.llm.warc_source import read_warc, write_warc
from tallyhound.operators.joins import lookup_join
from tallyhound.storage import checkpoint
from tallyhound.tables import require_columns

# The WARC 1.1 profile URI for revisit records with an identical payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    r"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def _build_record_id_sql(page_id_col: str) -> str:
    return f"concat('<urn:page:', coalesce(string({page_id_col}), 'unknown'), ':', digest, '>')"


def _build_page_id_sql(record_id_col: str) -> str:
    return f"try_cast(split_part({record_id_col}, ':', 3) AS bigint)"


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
) -> None:
    """Write a WARC record for each ``(page_id, url, html)`` row, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a response,
    and the others become revisits that refer to it and have no payload. Duplicates are found by grouping digests only.

    Null HTML is written as empty, and a null URL as ``about:blank``. A page with a null ID is always a response.
    Duplicate rows each produce a record of the same type. Other columns are ignored. A page is never split across
    records, and empty input produces an archive with no records.
    """
    require_columns(pages, ["page_id", "url", "html"], "the pages")
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    hashed = payloads.withColumn("digest", sha1("payload"))
    groups = hashed.filter(f"length(payload) >= {min_revisit_bytes}").groupBy("digest")
    canonical = groups.agg(
        F.max("page_id").alias("keeper"), F.min("page_id").alias("lowest")
    ).filter("lowest < keeper")
    joined = lookup_join(
        hashed, canonical.drop("lowest"), ["digest"], "left", spread_by=["page_id"]
    )
    records = joined.selectExpr(
        "if(page_id < keeper, 'revisit', 'response') AS record_type",
        f"{_build_record_id_sql('page_id')} AS record_id",
        f"'{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}' AS date",
        "coalesce(string(url), 'about:blank') AS target_uri",
        "concat('sha1:', digest) AS payload_digest",
        f"if(page_id < keeper, {_build_record_id_sql('keeper')}, NULL) AS refers_to",
        f"if(page_id < keeper, '{_IDENTICAL_PAYLOAD_PROFILE}', NULL) AS profile",
        "'application/http; msgtype=response' AS content_type",
        f"concat('{_HTTP_HEAD}', length(payload)) AS http_head",
        "if(page_id < keeper, NULL, payload) AS payload",
    )
    write_warc(records, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for each ``archive_pages`` record.

    Size and SHA-1 are computed from the stored bytes. A revisit takes them from the response it refers to,
    or gets nulls if that response is missing. Only the headers of revisit records are read.
    """
    payloads = read_warc(
        spark,
        path,
        ["record_type", "record_id", "payload"],
        where="record_type = 'response'",
    )
    payload_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    ]
    responses = checkpoint(
        payloads.selectExpr("record_type", "record_id", *payload_exprs)
    )
    revisit_refs = read_warc(
        spark,
        path,
        ["record_type", "record_id", "refers_to"],
        where="record_type = 'revisit'",
    )
    targets = responses.selectExpr(
        "record_id AS refers_to", "payload_bytes", "payload_digest"
    ).distinct()
    revisits = lookup_join(
        checkpoint(revisit_refs),
        targets,
        ["refers_to"],
        "left",
        spread_by=["record_id"],
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        f"{_build_page_id_sql('record_id')} AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        f"{_build_page_id_sql('refers_to')} AS refers_to",
    )
