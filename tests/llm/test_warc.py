"""Round-trip tests for WARC archives, read both through the index and directly as gzip files."""

import gzip
import re
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from starmill.llm.queries import archived_pages
from starmill.llm.warc.archive import WebArchive
from starmill.llm.warc.files import SharedFiles
from starmill.llm.warc.index import IndexPart, url_key
from starmill.plain_sql import plain_sql
from tests.llm.corpora import create_corpus_df
from tests.support import LARGE_TABLE_SETTINGS, to_multiset, collect_rows, settings

CRAWL_TIME = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
HOSTS = [
    "example.com",
    "www.example.com",
    "example.com:8080",
    "example.community",
    "example.org",
]
# A third of the pages share one URL, and a third share one payload.
PAGES = [
    (
        page_id,
        (
            "http://hot.test/"
            if page_id % 3 == 0
            else f"https://{HOSTS[page_id % 5]}/{page_id}"
        ),
        "shared " * 30 if page_id % 3 == 1 else f"<p>{page_id}</p>" * 20,
    )
    for page_id in range(600)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "with space"


@pytest.fixture(scope="module")
def archive(spark, folder):
    web_archive = WebArchive(spark, str(folder))
    with settings(
        spark,
        {
            **LARGE_TABLE_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        web_archive.write(
            create_corpus_df(spark, "pages", PAGES),
            CRAWL_TIME,
            file_bytes=8000,
            block_lines=7,
        )
    return web_archive


def collect_pages(df):
    return sorted((row.page_id, row.url, row.payload.decode()) for row in df.collect())


@pytest.mark.parametrize("corpus", ["larger_dir", "odd_corpus"])
def test_round_trip_matches_reference_sql(spark, request, corpus):
    corpus = request.getfixturevalue(corpus)
    connection = duckdb.connect()
    connection.register("pages", pq.read_table(Path(corpus) / "pages.parquet"))
    assert to_multiset(archived_pages(spark, corpus).collect()) == to_multiset(
        connection.sql(plain_sql("archived_payloads")).fetchall()
    )


def test_url_key_reverses_host_labels(spark):
    expected_keys = {
        "https://User@WWW.Example.com:8080/A b?q=1#top": "com,example,www:8080)/a%20b?q=1",
        "http://example.com?q=a@b/c": "com,example)/?q=a@b/c",
        "example.com": "com,example)/",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert (
        dict(collect_rows(urls_df.select("url", url_key(urls_df.url)))) == expected_keys
    )


def test_files_are_valid_warc_and_revisits_reference_original_response(archive, folder):
    headers = []
    for path in (folder / "records").iterdir():
        with gzip.open(path) as file:
            while version_line := file.readline():
                fields = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                file.read(int(fields["Content-Length"]))
                assert (version_line, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                headers.append(fields)
        assert path.stat().st_size < 9000
    pages = {
        int(fields["Page-ID"]): fields
        for fields in headers
        if fields["WARC-Type"] != "warcinfo"
    }
    assert len({fields["WARC-Record-ID"] for fields in pages.values()}) == len(PAGES)
    revisits = {
        key: fields["WARC-Refers-To"]
        for key, fields in pages.items()
        if fields["WARC-Type"] == "revisit"
    }
    assert revisits == dict.fromkeys(range(4, 600, 3), pages[1]["WARC-Record-ID"])
    assert {fields["WARC-Date"] for fields in headers} == {"2025-03-04T05:06:07Z"}


def test_fetch_returns_each_page_once_across_index_blocks_and_parts(spark, archive):
    urls = [
        "http://hot.test/",
        "HTTP://HOT.test/#again",
        PAGES[4][1],
        PAGES[599][1],
        "http://a.aa/",
        "http://z.zz/",
    ]
    fetched_df = archive.fetch(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    assert collect_pages(fetched_df) == [page for page in PAGES if page[1] in urls]


def test_site_key_range_includes_subdomains_and_ports(spark, archive):
    fetched_df = archive.fetch_sites(
        spark.createDataFrame([("example.com",), ("www.example.com",)], "host string")
    )
    assert collect_pages(fetched_df) == [
        page for page in PAGES if re.search(r"example\.com[:/]", page[1])
    ]


def test_index_lookup_reads_at_most_two_blocks(archive, folder, monkeypatch):
    blocks_dir = folder / "index" / "blocks"
    parts = sorted(
        (gzip.decompress(path.read_bytes()).splitlines(), path.name)
        for path in blocks_dir.glob("*.cdx.gz")
    )
    lines = [line for part, _ in parts for line in part]
    assert len(parts) == 8 and len(lines) == len(PAGES) and lines == sorted(lines)
    assert max(len(part) for part, _ in parts) < 150

    with SharedFiles(f"file:{blocks_dir}") as files:
        part = IndexPart(files, parts[0][1].removesuffix(".cdx.gz"))
        read_calls = []
        original_read = files.read
        monkeypatch.setattr(
            files, "read", lambda *args: read_calls.append(args) or original_read(*args)
        )
        for key, entry in (line.split(b" ", 1) for line in parts[0][0]):
            read_calls.clear()
            assert list(part.entries(key, key)) == [entry] and len(read_calls) <= 2


def test_archive_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    pages_df = create_corpus_df(spark, "pages", PAGES[:1])
    web_archive = WebArchive(spark, str(tmp_path))
    web_archive.write(pages_df, CRAWL_TIME)
    with pytest.raises(AnalysisException, match="already exists"):
        web_archive.write(pages_df, CRAWL_TIME)

    (path,) = (tmp_path / "records").iterdir()
    # Simulate an orphan file from a failed task attempt, then corrupt the indexed file.
    path.with_name("00000-lost.warc.gz").write_bytes(path.read_bytes())
    assert collect_pages(web_archive.fetch(pages_df)) == PAGES[:1]
    path.write_bytes(path.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException, match="decompressing"):
        web_archive.fetch(pages_df).collect()
