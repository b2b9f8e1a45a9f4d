"""Write web pages to WARC archives with payload deduplication, and read them back as one row per page."""

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    create_map,
    format_string,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    substring,
    transform,
    translate,
    when,
)

from yearbook.llm.tables import stage_to_disk
from yearbook.llm.warc.source import read_warc, format_warc_date, write_warc
from yearbook.operators.skew import lookup_join

PAGE_ID_HEADER = "WARC-Page-ID"

# The WARC profile URI for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``. Null HTML is treated as empty.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest id is written as
    a ``response``. The others become ``revisit`` records, which reference it and have no payload. Null ids sort
    lowest, and rows tied for the highest id are all responses that share a record id. A null URL defaults to
    ``about:blank``. Empty input creates a directory with no archives. Extra columns are ignored.
    """
    df = pages_df.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    # WARC digests use SHA-1, which is vulnerable to collision attacks, so deduplicate on SHA-256.
    df = df.withColumn("content", sha2("payload", 256))
    groups = df.filter(octet_length("payload") >= min_revisit_bytes).groupBy("content")
    groups = groups.agg(F.max("page_id").alias("original"), count("*").alias("copies"))
    joined_df = lookup_join(
        df, stage_to_disk(groups.filter(col("copies") > 1)), "content", "left"
    )

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_head = format_string(_HTTP_HEAD, octet_length("payload")).cast("binary")
    records_df = joined_df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(format_warc_date(captured_at)).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit("sha1:"), base32_sha1("payload")).alias("payload_digest"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        when(is_revisit, _IDENTICAL_PAYLOAD).alias("profile"),
        create_map(lit(PAGE_ID_HEADER), col("page_id").cast("string")).alias("headers"),
        when(is_revisit, http_head)
        .otherwise(concat(http_head, "payload"))
        .alias("block"),
    )
    write_warc(records_df, output_dir)


def read_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read the ``page_id``, ``url``, ``record_type`` and ``payload`` of every response and revisit record.

    Each revisit gets the payload of the response it references, with that page's id in ``refers_to``. Both are null
    if the response is not in these archives. Keyword arguments define columns that are derived from ``payload`` and
    returned instead of it, which avoids shuffling the payloads.
    """
    payload_exprs = payload_exprs or {"payload": col("payload")}

    def read_by_type(record_type: str, payloads: bool) -> DataFrame:
        df = read_warc(spark, path, {"page_id": PAGE_ID_HEADER}, payloads).filter(
            col("record_type") == record_type
        )
        return df.withColumns(
            {"page_id": col("page_id").try_cast("bigint"), "url": col("target_uri")}
        )

    columns = ["page_id", "url", "record_type", *payload_exprs]
    responses_df = stage_to_disk(
        read_by_type("response", payloads=True)
        .withColumns(payload_exprs)
        .select("record_id", *columns)
    )
    originals_df = responses_df.select(
        "record_id", col("page_id").alias("refers_to"), *payload_exprs
    )
    revisits_df = read_by_type("revisit", payloads=False).select(
        *columns[:3], col("refers_to").alias("record_id")
    )
    resolved_df = lookup_join(
        revisits_df, originals_df.dropDuplicates(["record_id"]), "record_id", "left"
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        *columns, "refers_to"
    )


def base32_sha1(content: Column | str) -> Column:
    """Return the SHA-1 of a binary column in uppercase Base32, the encoding used for WARC digests."""

    def hex_to_base32(hex_digest: Column) -> Column:
        # Every 10 hex digits map to 8 base-32 digits.
        return concat(
            *(
                lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
                for pos in (1, 11, 21, 31)
            )
        )

    digits = transform(array(sha1(content)), hex_to_base32)[0]
    return translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and content hash, so a revisit can derive its response's record id."""
    digest = md5(concat_ws(" ", col(page_id_col).cast("string"), "content"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
