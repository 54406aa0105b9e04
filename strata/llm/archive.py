"""A content-addressed archive of web records.

Payload bytes are stored once under their SHA-256; the exact header block of
every WARC record is stored apart and names the payload's digest. Joining the
two restores each original record. Both parts are Parquet tables, written and
read in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CRLF = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # what makes a record a revisit


def _header(kind: Column, refers_to: Column, date: str) -> Column:
    """The header block of one record, with its closing blank line."""
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(kind == "revisit", f"WARC-Profile: {_SAME_PAYLOAD}"),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(">")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(kind == "revisit", 0).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit(_CRLF),
    ]
    return F.concat_ws(_CRLF, *lines)


def write_archive(pages: DataFrame, location: str, min_revisit_bytes: int = 1000, at: dt.datetime | None = None) -> None:
    """Archive `page_id`, `url` and `html` as one record per row in a new folder `location`.

    Among records with equal payloads of at least `min_revisit_bytes`, the one
    with the largest page id is the response and the others are revisits of it;
    every smaller payload makes a response. A null html is an empty payload.
    Rows that repeat a page id each get a record; a row without one gets a response without an id.
    Other columns are ignored, and an empty table makes an empty archive. `at` is the
    time that all records bear, now if not given.
    """
    date = (at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id", "url", "payload",
        F.sha2("payload", 256).alias("digest"),
        F.sha1("payload").alias("payload_digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )
    stored = records.select("digest", "payload").dropDuplicates(["digest"])
    stored.write.option("compression", "zstd").parquet(f"{location}/payloads")

    light = records.drop("payload")
    owners = (
        light.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    revisit = F.col("owner").isNotNull() & (F.col("owner") != F.col("page_id"))
    kind = F.when(revisit, "revisit").otherwise("response")
    headers = light.join(owners, "digest", "left").select(
        "digest", _header(kind, F.when(revisit, F.col("owner")), date).alias("header")
    )
    headers.write.option("compression", "zstd").parquet(f"{location}/headers")


def read_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Stored payloads with their length and SHA-1; fails on bytes that don't match their digest."""
    verified = F.when(F.sha2("payload", 256) == F.col("digest"), F.octet_length("payload").cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("archived payload doesn't match its digest "), F.col("digest"))).cast("bigint")
    )
    return spark.read.parquet(f"{location}/payloads").select(
        "digest", "payload", verified.alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Every archived record: header fields, header block, and the full payload that it stands for."""
    def field(pattern: str) -> Column:
        return F.regexp_extract("header", pattern, 1)

    def page(name: str) -> Column:
        return F.nullif(field(rf"\n{name}: <urn:page:(-?\d+)>"), F.lit("")).cast("bigint")

    headers = spark.read.parquet(f"{location}/headers").select(
        page("WARC-Record-ID").alias("page_id"),
        field(r"\nWARC-Type: (\w+)").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        "header", "digest",
    )
    return headers.join(read_payloads(spark, location), "digest")


def record_bytes() -> Column:
    """The original record of a row of `read_archive`: header block, payload unless a revisit, closing blank lines."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "UTF-8"), body, F.lit((_CRLF * 2).encode()))
