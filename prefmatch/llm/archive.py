"""A content-addressed web archive: payloads are deduplicated by SHA-256 and stored separately from record headers.

``heads`` stores each record's exact header and payload address. ``payloads`` is bucketed by address, so
reconstructing records shuffles only the headers. Both are Parquet folders inside the archive folder.
Payload hashes are verified on read, and a missing or corrupted payload fails the read.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from prefmatch.functions.times import in_utc
from prefmatch.llm import warc
from prefmatch.llm.columns import with_struct_fields
from prefmatch.operators.joins import broadcast_if_small, lookup
from prefmatch.operators.layout import get_shuffle_task_count
from prefmatch.sources.buckets import read_bucketed, write_bucketed
from prefmatch.sources.folders import materialize

_HEADERS_SCHEMA = StructType().add("head", BinaryType()).add("address", BinaryType())
_PAYLOADS_SCHEMA = (
    StructType().add("address", BinaryType()).add("payload", BinaryType())
)


@dataclass(frozen=True)
class Archive:
    """A write-once archive in a folder. Headers are written last, so an incomplete archive can't be read."""

    spark: SparkSession
    folder: str

    def write_records(self, records: DataFrame) -> None:
        """Write WARC records ``(head, payload)``. Duplicate records are kept, and a null payload is treated as empty."""
        self._write(
            records.select("head", _content_address(F.col("payload"))),
            records.select("payload"),
        )

    def write_pages(
        self, pages: DataFrame, crawled_at: datetime, min_revisit_bytes: int = 0
    ) -> None:
        """Write one record per ``(page_id, url, html)`` row, with the UTF-8 encoded HTML as its payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes a
        response and the others become revisits of it. Rows sharing that id are all responses, and null ids sort
        last. A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Other columns are
        ignored, and empty input produces an empty archive.
        """
        payload = F.col("payload")
        page_id = F.col("page_id")
        size = F.col("size")
        html = (
            F.coalesce(F.col("html").cast("string"), F.lit(""))
            .cast("binary")
            .alias("payload")
        )
        pages = pages.select(
            "page_id", F.coalesce("url", F.lit("about:blank")).alias("url"), html
        )
        payload_metadata = (
            _content_address(payload),
            F.sha1(payload).alias("sha1"),
            F.length(payload).alias("size"),
        )
        record_id = warc.record_id(
            page_id, F.col("url"), F.col("sha1"), F.lit(in_utc(crawled_at).isoformat())
        )
        captures = materialize(
            pages.select("page_id", "url", *payload_metadata).withColumn(
                "record_id", record_id
            ),
            "captures",
        )

        first_capture = F.min(
            F.struct(page_id.isNull(), "page_id", "record_id", "url")
        ).alias("original")
        originals = (
            captures.filter(size >= min_revisit_bytes)
            .groupBy("address")
            .agg(first_capture, F.count("*").alias("n"))
        )
        captures = lookup(captures, originals.filter("n > 1"), ["address"])
        is_revisit = F.isnotnull("original") & ~F.equal_null(
            page_id, "original.page_id"
        )
        header = _build_page_header(is_revisit, crawled_at).cast("binary").alias("head")
        headers = captures.select(
            header, F.when(~is_revisit, F.col("address")).alias("address")
        )
        self._write(headers, pages.select("payload"))

    def records(self) -> DataFrame:
        """Return every ``(head, payload)`` record exactly as it was written.

        An address with more than one task's share of the records is a hot key that would skew its bucket. There are
        fewer hot keys than tasks, and their records are joined separately to spread them across tasks.
        """
        address = F.col("address")
        headers = self.heads()
        payloads = self.payloads()
        with_payload = headers.filter(address.isNotNull())
        rows_per_task = max(1, headers.count() // get_shuffle_task_count(self.spark))
        hot_keys = [
            row.address
            for row in with_payload.groupBy(address)
            .count()
            .filter(F.col("count") > rows_per_task)
            .collect()
        ]
        is_hot_key = address.isin(hot_keys)
        joined = with_payload.filter(~is_hot_key).join(payloads, "address", "left")
        if hot_keys:
            hot_payloads = broadcast_if_small(payloads.filter(is_hot_key))
            joined = joined.unionByName(
                lookup(with_payload.filter(is_hot_key), hot_payloads, ["address"])
            )

        integrity_error = F.raise_error(
            F.concat(
                F.lit("The archive lacks an intact payload for address "),
                F.hex(address),
            )
        )
        verified_payload = F.when(
            _content_address(F.col("payload")) == address, F.col("payload")
        ).otherwise(integrity_error)
        without_payload = headers.filter(address.isNull()).select(
            "head", F.lit(b"").alias("payload")
        )
        return joined.select("head", verified_payload.alias("payload")).union(
            without_payload
        )

    def page_index(self) -> DataFrame:
        """Return each page's payload size, SHA-1, record type and revisited page, based on its reconstructed record.

        A revisit has no payload, so its size and digest come from the payload of the record it refers to.
        """
        header, payload = F.col("head"), F.col("payload")
        parsed = F.struct(
            warc.get_header_field(header, "Page-ID").cast("bigint").alias("page_id"),
            warc.get_header_field(header, "WARC-Type").alias("record_type"),
            F.coalesce(
                warc.get_header_field(header, "WARC-Refers-To"),
                warc.get_header_field(header, "WARC-Record-ID"),
            ).alias("response"),
            F.length(payload).cast("bigint").alias("payload_bytes"),
            F.sha1(payload).alias("sha1"),
        )
        records = materialize(
            with_struct_fields(self.records(), parsed).drop("head", "payload"),
            "records",
        )
        is_revisit = F.col("record_type") == "revisit"
        responses = records.filter(~is_revisit)
        revisit_targets = (
            responses.drop("record_type")
            .withColumnRenamed("page_id", "refers_to")
            .distinct()
        )
        revisits = lookup(
            records.filter(is_revisit).drop("payload_bytes", "sha1"),
            revisit_targets,
            ["response"],
        )
        digest = warc.sha1_to_base32(F.col("sha1")).alias("payload_digest")
        pages = responses.unionByName(revisits, allowMissingColumns=True)
        return pages.select(
            "page_id", "payload_bytes", digest, "record_type", "refers_to"
        )

    def heads(self) -> DataFrame:
        return self.spark.read.schema(_HEADERS_SCHEMA).parquet(f"{self.folder}/heads")

    def payloads(self) -> DataFrame:
        return read_bucketed(
            self.spark, f"{self.folder}/payloads", _PAYLOADS_SCHEMA, ["address"]
        )

    def _write(self, headers: DataFrame, payloads: DataFrame) -> None:
        # Each task deduplicates before the shuffle, so a heavily duplicated payload does not become a hot key.
        non_empty = payloads.filter(F.length("payload") > 0)
        deduplicated = non_empty.select(
            _content_address(F.col("payload")), "payload"
        ).dropDuplicates(["address"])
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        write_bucketed(
            deduplicated,
            f"{self.folder}/payloads",
            ["address"],
            num_buckets,
            compression="zstd",
        )
        headers.write.parquet(f"{self.folder}/heads", compression="zstd")


def _content_address(payload: Column) -> Column:
    """Return the payload's SHA-256 address, or null for an empty payload, which is not stored."""
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256))).alias("address")


def _build_page_header(is_revisit: Column, crawled_at: datetime) -> Column:
    size = F.col("size")
    original = F.when(is_revisit, F.col("original"))
    http_header = warc.build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{in_utc(crawled_at):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), warc.sha1_to_base32(F.col("sha1"))
        ),
        "WARC-Profile": F.when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    return F.concat(warc.build_header("WARC/1.1", fields), http_header)
