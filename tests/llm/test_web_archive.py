"""Test that web archives round-trip losslessly and that lookups read only the relevant index blocks."""

import gzip
import json
from pathlib import Path

import pytest

from ledgerlens.llm.capture_index import Extent, IndexReader, url_key
from ledgerlens.llm.web_archive import WebArchive
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    PAGES_SCHEMA,
    run_reference_sql_on_tables,
    make_random_text,
    with_conflicting_columns,
)
from tests.made_up import make_df

ROWS = [
    *(
        (n, f"https://www.site{n % 4}.example.org/{n}", make_random_text(n % 25, 40))
        for n in range(60)
    ),
    *(
        (100 + n, "http://busy.example.org/", make_random_text(0, 40))
        for n in range(30)
    ),
    *(
        (200 + n, f"http://edge.example.org/{n}", "é" * 49 + "x" * (1 + n % 2))
        for n in range(4)
    ),
    (300, None, None),
    (301, "", ""),
    (-302, None, make_random_text("no url", 40)),
    (
        303,
        "http://odd.example.org/a b\r\nWARC-Type: forged?小=1",
        make_random_text("no url", 40),
    ),
    (304, "not a url", "WARC/1.1\r\n\r\n\x00\r\n\r\n"),
    (305, "http://long.example.org/" + "p" * 5000, make_random_text("long", 300_000)),
    *[(306, "http://twice.example.org/", make_random_text("twice", 40))] * 2,
    (None, "http://no-id.example.org/", make_random_text("twice", 40)),
    *[(None, None, make_random_text("only no ids", 40))] * 2,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages_df = with_conflicting_columns(
        make_df(spark, ROWS, PAGES_SCHEMA), "line", "copies"
    )
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    return WebArchive(spark, str(archive_dir)).write(
        pages_df, file_bytes=4000, block_lines=4
    )


def test_round_trip_preserves_url_payload_and_record_type(spark, archive):
    pages_df = make_df(spark, ROWS, PAGES_SCHEMA)
    captures_df = archive.fetch(pages_df)
    assert_rows_equal(
        captures_df.select("page_id", "url", "payload"),
        [(*row[:2], (row[2] or "").encode()) for row in ROWS],
    )
    metadata_df = captures_df.selectExpr(
        "page_id", "length(payload)", "payload_digest", "record_type", "refers_to"
    )
    assert_rows_equal(
        metadata_df,
        run_reference_sql_on_tables("web_archive_round_trip", pages=pages_df),
    )


def test_lookup_by_non_canonical_url_and_site_prefix(spark, archive):
    urls_df = make_df(
        spark,
        [("HTTP://site1.example.org:80/5#top",), ("http://absent.example.org/",)],
        "url string",
    )
    assert_rows_equal(archive.fetch(urls_df).select("page_id"), [(5,)])
    site_captures_df = archive.scan(
        make_df(spark, [("org,example,site2)",)], "prefix string")
    )
    assert_rows_equal(
        site_captures_df.select("page_id"), [(n,) for n in range(2, 60, 4)]
    )


def test_index_is_sorted_and_unique_key_lookup_reads_one_block(spark, archive):
    shards = sorted(
        Extent(*row) for row in spark.read.parquet(f"{archive.folder}/shards").collect()
    )
    shard_paths = [Path(archive.folder, "index", shard.file) for shard in shards]
    contents = [gzip.decompress(path.read_bytes()).splitlines() for path in shard_paths]
    lines = [line for content in contents for line in content[:-1]]
    assert lines == sorted(lines)
    assert (
        len(lines)
        == len(ROWS)
        > 2 * sum(len(json.loads(content[-1])) for content in contents)
    )
    index = IndexReader(f"{archive.uri}/index", shards)
    assert len(list(index.blocks("org,example,site1)/5 "))) == 1
    assert len(list(index.blocks("org,example,busy)/ "))) >= 8


def test_writes_standard_gzipped_warc_files(archive):
    contents = [
        gzip.decompress(path.read_bytes())
        for path in Path(archive.folder, "warc").iterdir()
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    assert sum(content.count(b"\r\nWARC-Type: ") - 1 for content in contents) == len(
        ROWS
    )


def test_url_key_reverses_host():
    assert (
        url_key("https://ann@www.Shop.Example.com:8443?b=2&a=1#x")
        == "com,example,shop:8443)/?a=1&b=2"
    )


def test_empty_input_creates_empty_archive_that_rejects_overwrite(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path)).write(make_df(spark, [], PAGES_SCHEMA))
    assert_rows_equal(archive.fetch(make_df(spark, ROWS[:1], PAGES_SCHEMA)), [])
    with pytest.raises(FileExistsError):
        archive.write(make_df(spark, ROWS[:1], PAGES_SCHEMA))
