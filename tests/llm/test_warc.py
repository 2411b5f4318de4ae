"""Tests for WARC archives: lossless round trips, seekable gzip members, revisit records and corrupt files."""

import gzip
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyweir.llm import queries, warc
from tallyweir.sources.tables import create_small_df
from tests.llm.corpus import collect_row_counts, get_test_data_dir

# Synthetic records that mimic the output of a third-party crawler.
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:b>\r\nWARC-Target-URI: http://example.org/\xe9\r\n"
    b"Content-Length: 14\r\n\r\nWARC/1.0\r\n\r\n\x00\xff\r\n\r\n",
]


def make_pages_df(spark, rows):
    pages_df = create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return pages_df.withColumns(
        {name: F.lit("mine") for name in ("payload", "archive", "record_id")}
    )


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def get_payload_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), hashlib.sha256(payload).hexdigest()


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    threshold_html = "é" * 50
    warc_like_html = "WARC/1.1\r\n\r\n" * 20
    long_html = "<p>word</p>" * 500_000
    cases = [
        (3, threshold_html, None),
        (9, threshold_html, 3),
        (None, threshold_html, 3),
        *[(20 + i, threshold_html, 3) for i in range(30)],
        (4, "x" * 99, None),
        (5, "x" * 99, None),
        (6, None, None),
        (7, "", None),
        (8, warc_like_html, None),
        (8, warc_like_html, 8),
        (-1, long_html, None),
    ]
    urls = [None, "http://example.org/a b\r\nWARC-Type: forged", "http://example.org/é"]
    output_dir = str(tmp_path / "my archives+1")
    warc.archive_pages(
        make_pages_df(
            spark,
            [
                (page_id, urls[i % 3], html)
                for i, (page_id, html, _) in enumerate(cases)
            ],
        ),
        output_dir,
    )

    records_df = warc.read_records(spark, output_dir)
    expected = [
        (
            page_id,
            *get_payload_size_and_digest(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html, original_id in cases
    ]
    assert collect_row_counts(warc.resolve_revisits(records_df), "*") == Counter(
        expected
    )
    stored_payloads = Counter(
        (row.page_id, bytes(row.payload).decode()) for row in records_df.collect()
    )
    assert stored_payloads == Counter(
        (page_id, "" if original_id else html or "")
        for page_id, html, original_id in cases
    )
    escaped_url = "http://example.org/a%20b%0D%0AWARC-Type:%20forged"
    assert set(collect_row_counts(records_df, "url")) == {
        ("about:blank",),
        (escaped_url,),
        (urls[2],),
    }


def test_monolithic_archive_is_split_into_one_indexed_gzip_member_per_record(
    spark, tmp_path
):
    rows = [
        (page_id, f"http://example.org/{page_id}", f"<p>{page_id}</p>")
        for page_id in range(40)
    ]
    warc.write_monolithic(
        make_pages_df(spark, rows), str(tmp_path / "whole"), archive_bytes=3000
    )
    members_per_archive = [
        list(iter_gzip_members(path.read_bytes()))
        for path in (tmp_path / "whole").glob("*.warc.gz")
    ]
    assert len(members_per_archive) > 3 and all(
        len(members) == 1 for members in members_per_archive
    )

    output_dir = str(tmp_path / "split")
    warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path / "whole")), output_dir
    )
    assert {
        gzip.decompress(path.read_bytes())
        for path in Path(output_dir).glob("*.warc.gz")
    } == {member for member, in members_per_archive}
    index_df = warc.read_index(spark, output_dir)
    assert index_df.count() == 40
    for entry in index_df.collect():
        (record,) = iter_gzip_members(
            Path(output_dir, entry.archive).read_bytes()[
                entry.offset : entry.offset + entry.length
            ]
        )
        assert (
            record.count(b"WARC/1.1\r\n") == 1
            and f"WARC-Target-URI: {entry.url}\r\n".encode() in record
        )
    (row,) = warc.read_records(
        spark, output_dir, index_df.where("url = 'http://example.org/17'")
    ).collect()
    assert (row.page_id, row.payload) == (17, b"<p>17</p>")


def test_external_records_are_preserved_byte_for_byte_and_corruption_is_reported(
    spark, tmp_path
):
    warc_bytes = b"".join(EXTERNAL_WARC_RECORDS)
    source_dir = tmp_path / "from others+"
    # The last three files are intentionally corrupt.
    contents = {
        "stream.warc.gz": gzip.compress(warc_bytes),
        "members.warc.gz": b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS)),
        "plain.warc": warc_bytes,
        "cut.warc.gz": gzip.compress(warc_bytes[:-9]),
        "unfinished.warc.gz": gzip.compress(EXTERNAL_WARC_RECORDS[0])
        + gzip.compress(EXTERNAL_WARC_RECORDS[1])[:30],
        "garbage.warc": b"not an archive",
    }
    source_dir.mkdir()
    for name, content in contents.items():
        (source_dir / name).write_bytes(content)
    report = warc.normalise_archives(
        warc.list_archives(spark, str(source_dir)), str(tmp_path / "out")
    ).collect()
    outcomes = {
        Path(row.source).name.split(".")[0]: (row.records, bool(row.error))
        for row in report
    }
    expected_valid = dict.fromkeys(("stream", "members", "plain"), (2, False))
    expected_truncated = dict.fromkeys(("cut", "unfinished"), (1, True))
    assert outcomes == expected_valid | expected_truncated | {"garbage": (0, True)}
    for row in report:
        assert (
            list(
                iter_gzip_members(
                    (tmp_path / "out" / Path(row.archive).name).read_bytes()
                )
            )
            == EXTERNAL_WARC_RECORDS[: row.records]
        )
    payloads = Counter(
        bytes(row.payload)
        for row in warc.read_records(spark, str(tmp_path / "out")).collect()
    )
    assert payloads == {b"hello": 5, b"WARC/1.0\r\n\r\n\x00\xff": 3}


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    warc.archive_pages(make_pages_df(spark, []), output_dir)
    assert warc.resolve_revisits(warc.read_records(spark, output_dir)).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_monolithic(make_pages_df(spark, []), output_dir)


def test_archive_pages_query_returns_metadata_for_every_page(spark):
    pages_pdf = pd.read_parquet(f"{get_test_data_dir()}/pages.parquet")
    original_id_by_html = {}
    expected = Counter()
    for page_id, html in sorted(zip(pages_pdf["page_id"], pages_pdf["html"])):
        original_id = (
            original_id_by_html.setdefault(html, page_id)
            if get_payload_size_and_digest(html)[0] >= 100
            else page_id
        )
        expected[
            page_id,
            *get_payload_size_and_digest(html),
            *(
                ("response", None)
                if original_id == page_id
                else ("revisit", original_id)
            ),
        ] += 1
    assert (
        collect_row_counts(queries.archive_pages(spark, get_test_data_dir()), "*")
        == expected
    )
