"""Round-trip tests for WARC files and the archive. All pages are synthetic, and any corruption is intentional."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from prefmatch.llm import warc
from prefmatch.llm.archive import Archive
from tests.builders import at, make_df
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
CRAWL_TIME = at("2024-02-01")


def make_warc_record(
    payload: bytes, http: bytes = b"HTTP/1.1 200 OK\r\nX-Odd:  \xff\r\n\r\n"
) -> tuple[bytes, bytes]:
    content_type = b"application/http" if http else b"text/plain"
    header_template = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: %b\r\ncontent-length:  %d\r\n\r\n"
    return header_template % (content_type, len(http + payload)) + http, payload


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_and_archive_round_trip_preserves_bytes(spark, tmp_path, compression):
    nested = b"".join(make_warc_record(b"inner")) + b"\r\n\r\n"
    records = [
        make_warc_record(bytes(range(256))),
        make_warc_record(nested),
        make_warc_record(b""),
        make_warc_record(b"a\r\n\r\nb", http=b""),
    ]
    records += [make_warc_record(b"popular")] * 40 + [
        make_warc_record(b"%d" % (n // 2)) for n in range(40)
    ]
    (tmp_path / "in.warc").write_bytes(
        b"".join(header + payload + b"\r\n\r\n" for header, payload in records)
    )

    archive = Archive(spark, f"{tmp_path}/it's an archive")
    archive.write_records(warc.read_warc_files(spark, f"{tmp_path}/in.warc"))
    expected_payloads = {
        (hashlib.sha256(payload).digest(), payload): 1
        for _, payload in records
        if payload
    }
    assert rows(archive.payloads()) == expected_payloads

    warc.write_warc_files(archive.records(), f"{tmp_path}/out", compression)
    assert rows(warc.read_warc_files(spark, f"{tmp_path}/out")) == Counter(records)


def test_write_pages_creates_valid_records_and_skips_revisits_for_small_payloads(
    spark, tmp_path
):
    pages = [
        (2, "http://b.example/\r\nWARC-Type: x", "<p>é</p>"),
        (1, None, "<p>é</p>"),
        (3, "u", "x"),
        (4, "u", "x"),
    ]
    archive = Archive(spark, f"{tmp_path}/archive")
    archive.write_pages(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, pages)),
        CRAWL_TIME,
        min_revisit_bytes=2,
    )
    assert sorted(archive.page_index().drop("payload_digest").collect()) == [
        (1, 9, "response", None),
        (2, 9, "revisit", 1),
        (3, 1, "response", None),
        (4, 1, "response", None),
    ]
    warc.write_warc_files(archive.records(), f"{tmp_path}/out")
    assert_same_rows(warc.read_warc_files(spark, f"{tmp_path}/out"), archive.records())


def test_rebuilding_records_does_not_shuffle_payloads(
    spark, tmp_path, capsys, without_broadcasts
):
    archive = Archive(spark, str(tmp_path))
    archive.write_pages(
        make_df(spark, PAGE_SCHEMA, [(n, "u", f"page {n}") for n in range(50)]),
        CRAWL_TIME,
    )
    archive.records().explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_read_raises_on_corrupted_payload(spark, tmp_path):
    intact = Archive(spark, f"{tmp_path}/intact")
    intact.write_pages(make_df(spark, PAGE_SCHEMA, [(1, "u", "true")]), CRAWL_TIME)
    intact.heads().write.parquet(f"{tmp_path}/altered/heads")
    corrupted_payloads = (
        intact.payloads().toArrow().set_column(1, "payload", pa.array([b"fake"]))
    )
    pq.write_to_dataset(corrupted_payloads, tmp_path / "altered/payloads")
    with pytest.raises(Exception, match="lacks an intact payload"):
        Archive(spark, f"{tmp_path}/altered").records().collect()


def test_read_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"".join(make_warc_record(b"payload"))[:-2])
    with pytest.raises(Exception, match="cut short"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write_pages(make_df(spark, PAGE_SCHEMA, []), CRAWL_TIME)
    assert archive.page_index().collect() == []
