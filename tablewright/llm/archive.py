"""A content-addressed web archive that deduplicates payloads and reconstructs records with a join.

payloads/   digest (SHA-256), payload   bucketed by digest, so that reads never shuffle payloads
heads/      each record's raw header, its source, and its payload digest, if any
"""

from __future__ import annotations

import hashlib
import json
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    format_string,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tablewright.folders import Folder
from tablewright.llm.warc import base32_sha1
from tablewright.operators import joins
from tablewright.operators.numbering import with_unique_id
from tablewright.runtime import freeing_shuffles, stash

_LAYOUT_FILE = "layout.json"
_HEADERS_SCHEMA = "file string, record_no bigint, head binary, digest binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ContentArchive:
    """A directory of payloads and record headers. Concurrent writers are not supported.

    Payloads are written before the headers that reference them, so an interrupted job leaves no dangling
    references. Opening an archive registers its payloads as an external table in the session catalog,
    which exposes their bucketing to Spark.

    Args:
        buckets: Number of buckets for a new archive. Defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        folder = Folder(spark, path)
        if not folder.exists(_LAYOUT_FILE):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            folder.publish_text(_LAYOUT_FILE, json.dumps({"buckets": buckets}))
        buckets = json.loads(folder.read_text(_LAYOUT_FILE))["buckets"]
        self._spark, self._folder = spark, folder
        self._table = f"payloads_{hashlib.sha256(folder.path.encode()).hexdigest()[:32]}_{buckets:d}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest binary, payload binary)
            USING parquet OPTIONS (compression 'zstd')
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets:d} BUCKETS LOCATION :location""",
            args={"location": f"{folder.path}/payloads"},
        )

    def add_records(self, records_df: DataFrame) -> None:
        """Append rows from `warc.read_warc_files`. Null and empty payloads use no storage. Duplicate rows are kept."""
        self._add(
            records_df.select(
                "file",
                "record_no",
                "head",
                _hash_payload(col("payload")).alias("digest"),
            ),
            records_df.select("payload"),
        )

    def add_pages(
        self,
        pages_df: DataFrame,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
    ) -> None:
        """Append a WARC 1.1 record for each (`page_id`, `url`, `html`) row, with the UTF-8 HTML as its payload.

        Among pages that share a payload of at least `min_revisit_bytes`, the one with the highest ID is a
        `response` and the others are `revisit` records that refer to it. Null IDs rank lowest, and duplicate
        rows yield exactly one response. Null HTML is treated as empty, a null URL becomes 'about:blank', and
        control characters in URLs are percent-encoded. IDs are stored in the `Page-ID` and
        `Refers-To-Page-ID` headers, which are omitted when null. Pages are never truncated, other columns are
        ignored, and empty input adds no records.
        """
        payload = coalesce(col("html"), lit("")).cast("binary")
        metadata_df = pages_df.select(
            col("page_id").cast("bigint").alias("page_id"),
            _target_uri(col("url")).alias("uri"),
            unhex(sha2(payload, 256)).alias("digest"),
            base32_sha1(payload).alias("sha1"),
            octet_length(payload).alias("size"),
        )
        captures_df = stash(with_unique_id(metadata_df, "record_no"))
        latest_capture = F.max(struct("page_id", "uri", "record_no")).alias("original")
        duplicates_df = (
            captures_df.groupBy("digest")
            .agg(latest_capture, count("*").alias("copies"))
            .where(col("copies") > 1)
        )
        resolved_df = joins.join_salted(
            captures_df, stash(duplicates_df), ["digest"], weight="copies", how="left"
        )
        is_duplicate = coalesce(
            col("original.record_no") != col("record_no"), lit(False)
        )
        is_revisit = is_duplicate & (col("size") >= min_revisit_bytes)
        headers_df = resolved_df.select(
            lit(None).cast("string").alias("file"),
            "record_no",
            _build_page_header(is_revisit, captured_at or datetime.now(UTC)).alias(
                "head"
            ),
            when(~is_revisit & (col("size") > 0), col("digest")).alias("digest"),
        )
        self._add(headers_df, pages_df.select(payload.alias("payload")))

    def payloads(self) -> DataFrame:
        """Return each distinct `payload` with its `digest`."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def heads(self) -> DataFrame:
        """Return each record's `file`, `record_no`, `head` and payload `digest`."""
        paths = [f"{self._folder.path}/heads"] if self._folder.exists("heads") else []
        return self._spark.read.schema(_HEADERS_SCHEMA).parquet(*paths)

    def records(self) -> DataFrame:
        """Reconstruct the stored records byte for byte as `file`, `record_no`, `head` and `payload`.

        Every payload is verified against its digest. A missing or corrupt payload raises an error.
        """
        headers_df = self.heads()
        payloads_df = self.payloads()
        with_digest_df = headers_df.where(col("digest").isNotNull())
        ref_counts_df = with_digest_df.groupBy("digest").agg(count("*").alias("uses"))
        hot_keys_df = joins.broadcast_if_small(
            ref_counts_df.where(col("uses") > joins.MAX_ROWS_PER_KEY)
        )
        joined_df = with_digest_df.join(hot_keys_df, "digest", "left_anti").join(
            payloads_df.hint("merge"), "digest", "left"
        )
        if not hot_keys_df.isEmpty():
            # Salt hot keys to avoid skew: all records of a common payload would otherwise go to its bucket's task.
            hot_payloads_df = stash(hot_keys_df.join(payloads_df, "digest", "left"))
            joined_df = joined_df.unionByName(
                joins.join_salted(
                    with_digest_df, hot_payloads_df, ["digest"], weight="uses"
                ).drop("uses")
            )

        integrity_error = raise_error(
            concat(lit("missing or damaged payload "), lower(F.hex("digest")))
        )
        verified_payload = when(
            _hash_payload(col("payload")) == col("digest"), col("payload")
        ).otherwise(integrity_error)
        header_only_df = headers_df.where(col("digest").isNull()).withColumn(
            "payload", lit(b"")
        )
        return (
            joined_df.withColumn("payload", verified_payload)
            .unionByName(header_only_df)
            .drop("digest")
        )

    def _add(self, headers_df: DataFrame, payloads_df: DataFrame) -> None:
        payload = col("payload")
        hashed_df = payloads_df.where(octet_length(payload) > 0).select(
            _hash_payload(payload).alias("digest"), payload
        )
        # Detect digest collisions with a second, independent hash.
        payloads_match = F.min(xxhash64(payload)) == F.max(xxhash64(payload))
        unique_payload = when(payloads_match, first(payload)).otherwise(
            raise_error("two payloads share a digest")
        )
        new_payloads_df = (
            hashed_df.groupBy("digest")
            .agg(unique_payload.alias("payload"))
            .join(self.payloads(), "digest", "left_anti")
        )
        with freeing_shuffles(self._spark):
            new_payloads_df.write.insertInto(self._table)
            headers_df.write.mode("append").parquet(f"{self._folder.path}/heads")


def _hash_payload(payload: Column) -> Column:
    return when(octet_length(payload) > 0, unhex(sha2(payload, 256)))


def _target_uri(url: Column) -> Column:
    def percent_encode(character: Column) -> Column:
        return when(
            character <= " ", format_string("%%%02X", F.ascii(character))
        ).otherwise(character)

    encoded_url = when(
        url.rlike(r"[\x00-\x20]"),
        array_join(transform(split(url, ""), percent_encode), ""),
    ).otherwise(url)
    return coalesce(nullif(encoded_url, lit("")), lit("about:blank"))


def _build_page_header(is_revisit: Column, captured_at: datetime) -> Column:
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")

    def build_record_id(prefix: str) -> Column:
        """Build a name-based UUID for the capture whose columns start with `prefix`."""
        name_hash = md5(
            concat_ws(" ", lit(warc_date), f"{prefix}record_no", f"{prefix}uri", "sha1")
        )
        return regexp_replace(
            name_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    def format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
        lines = (
            concat(lit(f"{name}: "), lit(value).cast("string"))
            for name, value in fields.items()
        )
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))

    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id("original."),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": col("original.page_id"),
    }
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(""),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "Page-ID": col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(format_header("WARC/1.1", warc_fields), http_header).cast("binary")
