"""WARC round-trip tests. All pages are synthetic, and some archives are deliberately corrupted."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skytally.llm.warc import (
    archive_round_trip,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from skytally.statements import statement
from tests.builders import to_multiset
from tests.comparison import assert_matches_sql
from tests.llm.corpora import make_text, with_clashing_columns

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\r\n\r\n"
PAGES = [
    (7, "http://a.test/", "<p>same</p>"),
    (3, "http://b.test/\r\nWARC-Type: forged", "<p>same</p>"),
    (5, None, None),
    (4, "", ""),
    (-1, "http://c.test/", RECORD_LIKE_PAYLOAD),
    (9, "http://d.test/", make_text(1, 200_000)),
]


def table(pages: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, page)) for page in pages], SCHEMA
    )


def make_warc_record(body: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: %d" % len(body)
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, body)


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_round_trip(spark, tmp_path, pages):
    pq.write_table(table(pages), tmp_path / "pages.parquet")
    result_df = archive_round_trip(spark, str(tmp_path))
    assert_matches_sql(result_df, statement("archive_round_trip"), str(tmp_path))


def test_sample_pages_round_trip(spark, small_dir):
    result_df = archive_round_trip(spark, small_dir)
    assert_matches_sql(result_df, statement("archive_round_trip"), small_dir)


def test_payloads_round_trip_and_revisit_records_respect_min_size(spark, tmp_path):
    pages = [*PAGES, PAGES[1], (None, "http://e.test/", "<p>same</p>")]
    raw_dir = str(tmp_path / "as written")
    normalised_dir = str(tmp_path / "100% seekable")
    write_archives(
        with_clashing_columns(spark, table(pages)), raw_dir, min_revisit_bytes=1
    )
    normalise_archives(spark, raw_dir, normalised_dir)
    records_df = read_records(read_index(spark, normalised_dir), normalised_dir)
    assert to_multiset(records_df, "page_id", "record_type", "payload") == {
        (7, "revisit", b""): 1,
        (None, "revisit", b""): 1,
        (3, "response", b"<p>same</p>"): 2,
        **{
            (page_id, "response", (html or "").encode()): 1
            for page_id, _, html in PAGES[2:]
        },
    }
    with pytest.raises(FileExistsError):
        normalise_archives(spark, raw_dir, normalised_dir)


def test_normalise_writes_one_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path
):
    records = [
        make_warc_record(b"first"),
        make_warc_record(b""),
        make_warc_record(make_text(2, 3000).encode()),
    ]
    valid_archive = gzip.compress(b"".join(records))
    source_dir = tmp_path / "source"
    normalised_dir = tmp_path / "normalised"
    source_dir.mkdir()
    archives = {
        "whole": valid_archive,
        "cut": valid_archive[:-500],
        "other": gzip.compress(b"<p>"),
        "raw": b"no",
    }
    for name, content in archives.items():
        (source_dir / f"{name}.warc.gz").write_bytes(content)

    results = normalise_archives(spark, str(source_dir), str(normalised_dir)).collect()
    assert {
        row.archive.split("-")[0]: (row.n_records, bool(row.damage)) for row in results
    } == {
        "whole": (3, False),
        "cut": (2, True),
        "other": (0, True),
        "raw": (0, True),
    }
    index_df = (
        read_index(spark, str(normalised_dir))
        .filter("archive LIKE 'whole%'")
        .orderBy("offset")
    )
    gzip_members = [
        (normalised_dir / entry.archive).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        for entry in index_df.collect()
    ]
    assert list(map(gzip.decompress, gzip_members)) == records
