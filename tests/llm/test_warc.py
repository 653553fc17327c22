import base64
import gzip
import hashlib
import re

import pytest

from tests.llm.support import (
    with_conflicting_columns,
    id_sort_key,
    generate_text,
    read_stored_rows,
)
from tests.support.compare import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.capture_index import target_uri, url_key
from tillroll.llm.member_files import MemberWriter
from tillroll.llm.warc import read_archive, write_archive

PAGES = [
    *(
        (i, f"http://site{i % 7}.example/{i}", f"<p>{i % 40}</p>")
        for i in range(100, 160)
    ),
    *((i, "https://www.hot.example/", f"<p>hot {i}</p>") for i in range(200, 240)),
    *(
        (i, f"http://long.example/{'x' * 300}{i}", generate_text(i, 5))
        for i in range(300, 312)
    ),
    (1, None, None),
    (2, "", ""),
    (3, "not a url\r\nWARC-Type: forged é", "é\r\n\r\nWARC/1.0\r\n\r\n"),
    (4, "http://twice.example", "the same row"),
    (4, "http://twice.example", "the same row"),
    (None, "http://no-id.example", "<p>1</p>"),
    (None, "http://no-id.example/alone", "alone"),
    (5, "http://big.example", generate_text(0, 5_000) * 200),
    (10, "http://hot.example/news/1", "a path"),
    (11, "http://hot.example/news/12", "a longer path"),
    (12, "http://blog.hot.example/news/1", "a subdomain"),
    (13, "http://hot.example:8080/news/1", "another port"),
    (14, "http://hotel.example/news/1", "another domain"),
    (15, "http://hot-dog.example/", "and another"),
]


def brute_force_records(pages, min_revisit_bytes=0):
    first_by_payload = {}
    for page_id, url, html in sorted(pages, key=lambda page: id_sort_key(page[0])):
        payload = (html or "").encode()
        first_id, first_url = first_by_payload.setdefault(payload, (page_id, url))
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if first_id == page_id or len(payload) < min_revisit_bytes:
            yield page_id, target_uri(
                url
            ), "response", *size_and_digest, None, None, payload
        else:
            yield page_id, target_uri(
                url
            ), "revisit", *size_and_digest, first_id, target_uri(first_url), None


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write_archive(make_pages_df(spark, PAGES), str(archive_dir), lines_per_block=5)
    return archive_dir


def test_round_trips_all_pages(spark, archive):
    records_df = read_archive(spark, str(archive), make_pages_df(spark, PAGES))
    assert_same_rows(records_df, brute_force_records(PAGES))


def test_reads_hot_key_across_shards_and_stores_small_payloads_in_full(
    spark, configure, tmp_path
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "9"}
    )
    pages_df = make_pages_df(spark, PAGES)
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=9, lines_per_block=3)
    assert len(list(tmp_path.glob("index/blocks/*.cdx.gz"))) == 9
    assert_same_rows(
        read_archive(spark, str(tmp_path), pages_df), brute_force_records(PAGES, 9)
    )
    assert_same_rows(
        read_archive(spark, str(tmp_path), pages_df, "domain"),
        brute_force_records(PAGES, 9),
    )


def test_lookup_returns_only_captures_matching_url_keys(spark, archive):
    urls = [
        "HTTP://hot.example:80#top",
        f"http://long.example/{'x' * 300}305",
        "a.absent",
        "z.zz",
    ]
    records_df = read_archive(
        spark, str(archive), spark.createDataFrame(zip(urls), "url string")
    )
    assert sorted(row.page_id for row in records_df.collect()) == [
        *range(200, 240),
        305,
    ]


@pytest.mark.parametrize(
    "scope, urls, expected",
    [
        ("url", ["hot.example/news/1"], [10]),
        (
            "prefix",
            ["hot.example/news/1", "hot.example/new", "hot.example/old"],
            [10, 11],
        ),
        ("prefix", [f"long.example/{'x' * 300}31"], [310, 311]),
        (
            "host",
            ["hot.example/any", "hot.example", None],
            [1, 2, 10, 11, *range(200, 240)],
        ),
        (
            "domain",
            ["hot.example:81", "blog.hot.example"],
            [10, 11, 12, 13, *range(200, 240)],
        ),
    ],
)
def test_scoped_lookup_returns_each_capture_once(spark, archive, scope, urls, expected):
    records_df = read_archive(
        spark, str(archive), spark.createDataFrame(zip(urls), "url string"), scope
    )
    assert sorted(row.page_id for row in records_df.collect()) == expected


def test_small_lookup_fetches_records_across_all_shuffle_partitions(spark, archive):
    records_df = read_archive(spark, str(archive), make_pages_df(spark, PAGES))
    assert records_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_rejects_unknown_scope(spark, archive):
    with pytest.raises(ValueError, match="scope must be"):
        read_archive(spark, str(archive), make_pages_df(spark, []), "site")


def test_files_are_valid_warc_and_revisits_reference_responses(archive):
    headers = []
    for path in archive.glob("records/*"):
        with gzip.open(path) as file:
            while line := file.readline():
                assert line == b"WARC/1.1\r\n"
                header_lines = iter(file.readline, b"\r\n")
                headers.append(
                    dict(line.decode().rstrip().split(": ", 1) for line in header_lines)
                )
                assert file.read(int(headers[-1]["Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert file.read(4) == b"\r\n\r\n"
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert len(headers) == len(PAGES)
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids
    assert all(
        re.fullmatch(r"[\d-]{10}T[\d:]{8}Z", header["WARC-Date"]) for header in headers
    )


def test_failed_and_retried_tasks_leave_one_visible_file(tmp_path):
    writers = [MemberWriter(str(tmp_path)) for _ in range(3)]
    for writer in writers:
        writer.add(b"record")
    file_names = {writer.publish(".gz") for writer in writers[1:]}
    assert (
        len(file_names) == 1
        and {path.name for path in tmp_path.glob("[!.]*")} == file_names
    )


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, []), str(archive))


def test_empty_archive_returns_no_records(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path), make_pages_df(spark, PAGES[:1])).isEmpty()


@pytest.mark.parametrize(
    "url, key",
    [
        ("http://www.Example.com/a?y=1&x=2#top", "com,example)/a?x=2&y=1"),
        ("https://me@blog.example.org:443", "org,example,blog)/"),
        ("http://example.org:8080/é", "org,example:8080)/%c3%a9"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    records = brute_force_records(
        read_stored_rows(sample_dir, "pages", ("page_id", "url", "html"))
    )
    expected = [
        (page_id, size, digest, kind, first_id)
        for page_id, _, kind, size, digest, first_id, *_ in records
    ]
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)
