"""Write crawled pages to WARC archives with deduplicated payloads, and read them back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    expr,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
    translate,
    when,
)

from crosstally.llm.text import utf8
from crosstally.llm.warc_source import read_warc, write_warc
from crosstally.operators.joins import lookup_join
from crosstally.scratch import release_snapshots, snapshot

# WARC 1.1 profile URI for a revisit record whose payload is identical to the original's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, following the WARC convention."""
    sha1_hex = sha1(payload)
    chunks = [
        lpad(conv(sha1_hex.substr(pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    ]
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def archive_pages(
    pages: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, dated ``captured_at``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisits that refer to it. Null ids sort last, and rows
    tied for the smallest id are all written as responses.

    A null ``html`` becomes an empty payload, payloads are never truncated, and a null id or URL is
    omitted from the record. Other columns are ignored. Empty input produces an empty directory.
    """
    pages = (
        pages.select("page_id", "url", utf8("html").alias("payload"))
        .withColumns(
            {"digest": payload_digest("payload"), "warc_date": lit(captured_at)}
        )
        .withColumn(
            "record_id", _record_id(struct("page_id", "url", "digest", "warc_date"))
        )
    )
    originals = snapshot(
        pages.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            expr("min(struct(page_id IS NULL, page_id, record_id)) AS original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    records = lookup_join(pages, originals, ["digest"]).select(
        when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        col("record_id").alias("warc_record_id"),
        "warc_date",
        col("url").alias("warc_target_uri"),
        concat(lit("sha1:"), "digest").alias("warc_payload_digest"),
        when(is_revisit, col("original.record_id")).alias("warc_refers_to"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("warc_profile"),
        "page_id",
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEADER), octet_length("payload")).alias("http_header"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path)
    release_snapshots(originals)


def index_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return one index row per record written by ``archive_pages``.

    Each row has the page id, URL, record type, payload size and digest, and the id of the page it
    revisits, if any. Size and digest are computed from the stored bytes. For a revisit they come
    from the referenced response, and are null if that response is missing from the directory.
    """

    def read_records(warc_type: str, extra_fields: str) -> DataFrame:
        schema = (
            f"warc_type string, page_id bigint, warc_target_uri string, {extra_fields}"
        )
        return read_warc(spark, path, schema, where=col("warc_type") == warc_type)

    responses = snapshot(
        read_records("response", "warc_record_id string, payload binary")
        .withColumn("payload_bytes", octet_length("payload").cast("long"))
        .withColumn("payload_digest", payload_digest("payload"))
        .drop("payload")
    )
    originals = responses.selectExpr(
        "warc_record_id AS warc_refers_to",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = read_records("revisit", "warc_refers_to string")
    return (
        lookup_join(revisits, originals.distinct(), ["warc_refers_to"])
        .unionByName(responses, allowMissingColumns=True)
        .selectExpr(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "warc_type AS record_type",
            "refers_to",
            "warc_target_uri AS url",
        )
    )


def _record_id(record_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes identical records."""
    return regexp_replace(
        md5(to_json(record_key)),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
