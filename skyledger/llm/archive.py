"""Write web pages to WARC files with deduplicated payloads, and read those archives back."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.warc_source import read_warc, register_warc
from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialise

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
UNKNOWN_URI = "about:invalid"

_BASE32_BY_CONV = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 digest of a binary column in upper-case base32, the encoding used in WARC headers."""
    chunks = (
        F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*chunks), _BASE32_BY_CONV, _BASE32)


def archive_pages(
    pages_df: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Append one WARC record per page to ``archive_dir``, with UTF-8 HTML as the payload and the id as ``Page-ID``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record, and the others become revisit records that refer to it and have no payload. Null HTML is written as an
    empty payload, and a null URL as ``about:invalid``. A page with a null id is always a response. Rows with the
    same id and HTML are all written and share a record id. Other columns are ignored, and empty input produces an
    empty directory.
    """
    register_warc(pages_df.sparkSession)
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    payloads_df = pages_df.select(
        F.col(id_col).alias("id"),
        F.coalesce(url_col, F.lit(UNKNOWN_URI)).alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    grouped_by_hash = payloads_df.filter(F.col("size") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals_df = grouped_by_hash.agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    ).filter("original < last")
    originals_df = materialise(originals_df.drop("last"), "revisited_payloads")

    is_revisit = F.coalesce(F.col("original") < F.col("id"), F.lit(False))
    records_df = join_lookup(
        payloads_df, originals_df, ["content"], "left", spread_by="id"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("id").alias("record_id"),
        F.lit(
            f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), sha1_base32(F.col("payload"))).alias("payload_digest"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.create_map(
            F.lit("Page-ID"),
            F.col("id").cast("string"),
            F.lit("WARC-Profile"),
            F.when(is_revisit, REVISIT_PROFILE),
        ).alias("headers"),
        F.concat(F.lit(HTTP_HEAD), F.col("size").cast("string")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    records_df.write.format("warc").mode("append").save(archive_dir)


def read_archive_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the records written by ``archive_pages``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Sizes and digests
    are computed from the payloads, not taken from headers. A revisit inherits both from the response it refers to,
    whose page id is ``refers_to``. All three are null if that response is not in ``archive_dir``.
    """

    def read_records(record_type: str, columns_ddl: str) -> DataFrame:
        schema = f"record_type string, page_id string, {columns_ddl}"
        return read_warc(
            spark, archive_dir, F.col("record_type") == record_type, schema
        )

    page_id = F.col("page_id").try_cast("long").alias("page_id")
    responses_df = read_records("response", "record_id string, payload binary").select(
        page_id,
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
    )
    responses_df = materialise(responses_df, "archived_responses")
    revisits_df = read_records("revisit", "refers_to string")
    revisits_df = materialise(
        revisits_df.select(
            page_id, "record_type", F.col("refers_to").alias("record_id")
        ),
        "revisits",
    )
    referenced_df = responses_df.join(
        revisits_df.select("record_id").distinct(), "record_id", "semi"
    )
    originals_df = (
        referenced_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_df = join_lookup(
        revisits_df,
        materialise(originals_df, "revisited_responses"),
        ["record_id"],
        "left",
        "page_id",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id"
    )


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload hash.

    It is deterministic, so a revisit can reference its response without joining to that record.
    """
    digest = F.md5(
        F.concat(
            F.col("content"),
            F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary"),
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
