"""Tests for reading WARC archives and resolving revisit records. All records and URLs are synthetic."""

import gzip
import random

from claimtide.llm import revisits, warc
from claimtide.llm.__main__ import main
from claimtide.operators.scans import HOT_KEY_THRESHOLD_CONF
from tests.llm.samples import count_shuffles_with_column, with_clashing_columns
from tests.support import collect_as_dict, session_conf

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(name, record_type, url, day, status, headers, body=b"", fields=()):
    http_message = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode("latin-1") + body
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"warc-record-id: {name}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2025-01-{day:02}T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http_message)}",
        *fields,
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + http_message


def response(name, url, day, *headers, status=200, body=None, fields=()):
    return record(
        name,
        "response",
        url,
        day,
        status,
        headers,
        name.encode() if body is None else body,
        fields,
    )


def revisit(name, url, day, *headers, fields=(NOT_MODIFIED,)):
    return record(name, "revisit", url, day, 304, headers, fields=fields)


def parse_raw_records(spark, records):
    raw_df = spark.createDataFrame(
        [(raw_record,) for raw_record in records], "record binary"
    ).coalesce(2)
    return warc.parse_records(with_clashing_columns(raw_df))


def resolved(spark, records):
    return revisits.resolve_revisits(
        with_clashing_columns(parse_raw_records(spark, records))
    )


def test_read_archives_returns_records_up_to_first_corruption(spark, tmp_path):
    bodies = [b"", b"\r\n\r\nWARC/1.1\r\n\r\n" + bytes(range(256)), b"x" * 3_000_000]
    records = [response("r", "http://a.test/", 1, body=body) for body in bodies]
    members = [raw_record + b"\r\n\r\n" for raw_record in records]
    files = {
        "plain.warc": (b"".join(members), records),
        "zipped.warc.gz": (b"".join(map(gzip.compress, members)), records),
        "cut.warc.gz": (
            b"".join(map(gzip.compress, members))[:-500],
            [*records[:2], None],
        ),
        "garbled.warc": (
            members[0] + b"not a record\r\n\r\n" + members[1],
            [records[0], None],
        ),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    archives_df = warc.read_archives(spark, str(tmp_path))
    rows = sorted(archives_df.collect(), key=lambda row: row.position)
    for name, (_, expected) in files.items():
        assert [row.record for row in rows if row.file.endswith(name)] == expected
    assert [
        row.payload
        for row in warc.parse_records(
            archives_df.filter("file LIKE '%zipped%'")
        ).collect()
    ] == bodies


def test_cli_resolves_revisit_across_archives(spark, tmp_path, target):
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "1.warc.gz").write_bytes(
        gzip.compress(response("page", "http://a.test/", 1, "ETag: 1"))
    )
    (tmp_path / "crawl" / "2.warc").write_bytes(
        revisit("again", "http://a.test/", 2, "ETag: 1")
    )
    main(["archive_revisits", "--source", f"{tmp_path}/crawl", "--output", target])
    assert collect_as_dict(spark.read.parquet(target), "record_id", "payload") == {
        "again": b"page"
    }


def test_parses_headers_and_handles_malformed_records(spark):
    raw_response = response(
        "r",
        "<http://ä.test/>",
        2,
        "A: 1:2",
        "Vary: x,",
        "\ty",
        "a:é ",
        "no colon",
        body=b"body",
    )
    raw_info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Date: never\r\nContent-Length: 4\r\n\r\nnote\r\n\r\n"
    complete, partial, info, *malformed = parse_raw_records(
        spark,
        [raw_response, raw_response[:-1], raw_info, None, b"", b"\xff junk\r\n\r\n"],
    ).collect()
    assert (complete.target_uri, complete.http_status, complete.truncated) == (
        "http://ä.test/",
        200,
        False,
    )
    assert complete.http_headers == [("A", "1:2"), ("Vary", "x, y"), ("a", "é")]
    assert (partial.truncated, partial.payload) == (True, b"bod")
    assert (info.record_type, info.captured_at, info.http_status, info.payload) == (
        "warcinfo",
        None,
        None,
        b"note",
    )
    assert all(value is None for row in malformed for value in row)


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://user@A.Test:80?b=2&utm_source=x&a=1&#top": "http://a.test/?a=1&b=2",
        "https://a.test:443/Path/?gclid=1": "https://a.test/Path/",
        "https://a.test:80/x#y?z": "https://a.test:80/x",
        "a.test/x": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert (
        dict(urls_df.select("url", revisits.canonicalize_url("url")).collect()) == cases
    )


def test_revisit_resolution_outcomes(spark):
    url = "http://a.test/"
    etag = 'ETag: "1"'
    last_modified = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"
    responses = [
        response("old", url, 2, 'ETag: "0"'),
        response("new-a", url, 4, 'ETag: "tied"'),
        *[
            response(
                "new-b",
                "HTTP://A.test:80",
                4,
                etag,
                last_modified,
                fields=["WARC-Payload-Digest: sha1:A"],
            )
        ]
        * 2,
        response("error", url, 5, 'ETag: "2"', status=500),
        response("partial", url, 5, 'ETag: "3"', fields=["WARC-Truncated: length"]),
        response("weak", "http://b.test/", 1, 'ETag: W/"1"'),
        response("nowhere", "", 1, etag),
    ]
    cases = {
        revisit("first", url, 2, 'ETag: "0"'): ("no_earlier_response", None),
        revisit("same time", url, 4, 'ETag: "0"'): ("resolved", "old"),
        revisit("strong", url + "#x", 6, 'etag: "1"', "Last-Modified: other"): (
            "resolved",
            "new-b",
        ),
        revisit("weak on strong", url, 6, 'ETag: W/"1"'): ("resolved", "new-b"),
        revisit("weak on weak", "http://b.test/", 6, 'ETag: W/"1"'): (
            "resolved",
            "weak",
        ),
        revisit("strong on weak", "http://b.test/", 6, etag): (
            "validator_mismatch",
            "weak",
        ),
        revisit("by date", url, 6, last_modified): ("resolved", "new-b"),
        revisit("outdated", url, 6, 'ETag: "0"', last_modified): (
            "validator_mismatch",
            "new-b",
        ),
        revisit("digest", url, 6, etag, fields=["WARC-Payload-Digest: sha1:B"]): (
            "validator_mismatch",
            "new-b",
        ),
        revisit("bare", url, 6): ("no_validator", "new-b"),
        revisit(
            "identical", url, 6, etag, fields=["WARC-Profile: identical-payload-digest"]
        ): ("other_profile", None),
        revisit("no url", "", 6, etag): ("unplaced", None),
        revisit("no date", url, 99, etag): ("unplaced", None),
    }
    actual = collect_as_dict(
        resolved(spark, [*cases, *responses, None]),
        "record_id",
        "outcome",
        "response_id",
        "payload",
    )
    record_ids = [row.record_id for row in parse_raw_records(spark, cases).collect()]
    assert actual == {
        record_id: (
            outcome,
            response_id,
            response_id.encode() if outcome == "resolved" else None,
        )
        for record_id, (outcome, response_id) in zip(record_ids, cases.values())
    }


def test_updates_only_allowed_headers_and_preserves_duplicate_revisits(spark):
    url, body = "http://a.test/", b"y" * 2_000_000
    raw_response = response(
        "r",
        url,
        1,
        "Content-Length: 9",
        "Vary: a",
        "Vary: b",
        "ETag: 1",
        "Expires: 0",
        body=body,
    )
    raw_revisit = revisit(
        "v",
        url,
        2,
        "Content-Length: 0",
        "Set-Cookie: a=b",
        "VARY: c",
        "ETag: 1",
        "Age: 3",
    )
    expected_headers = [
        ("Content-Length", "9"),
        ("Expires", "0"),
        ("VARY", "c"),
        ("ETag", "1"),
        ("Age", "3"),
    ]
    rows = resolved(spark, [raw_response, raw_revisit, raw_revisit]).collect()
    assert [(row.http_headers, row.payload) for row in rows] == [
        (expected_headers, body)
    ] * 2
    assert resolved(spark, []).collect() == []


def test_range_partitioning_a_hot_url_does_not_change_results(spark):
    rng = random.Random(0)
    urls = [f"http://{host}.test/" for host in "aaaabc"]
    visits = [
        (f"{n:04}", rng.choice(urls), rng.randint(1, 31), n % 25 == 0)
        for n in range(600)
    ]
    records = [
        (response if is_response else revisit)(record_id, url, day, "ETag: 1")
        for record_id, url, day, is_response in visits
    ]
    responses = [
        (url, day, record_id)
        for record_id, url, day, is_response in visits
        if is_response
    ]
    expected = {
        record_id: max(
            (
                candidate
                for candidate in responses
                if candidate[0] == url and candidate[1] < day
            ),
            default=[None],
        )[-1]
        for record_id, url, day, is_response in visits
        if not is_response
    }
    with session_conf(spark, {HOT_KEY_THRESHOLD_CONF: "200"}):
        assert (
            collect_as_dict(resolved(spark, records), "record_id", "response_id")
            == expected
        )


def test_payloads_are_shuffled_once(spark):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        resolved_df = resolved(
            spark,
            [response("r", "http://a.test/", 1), revisit("v", "http://a.test/", 2)],
        )
        assert (
            count_shuffles_with_column(resolved_df, "first")
            + count_shuffles_with_column(resolved_df, "payload")
            == 1
        )


def test_lf_terminated_headers_preserve_full_payload(spark):
    payload = b"\r\n<p>one</p>\n\n<p>\xff\xf0</p>\r\n\r\n<p>three</p>"
    raw_rows = []
    for warc_newline, http_newline in (
        (b"\r\n", b"\r\n"),
        (b"\r\n", b"\n"),
        (b"\n", b"\r\n"),
        (b"\n", b"\n"),
    ):
        http_message = http_newline.join(
            [b"HTTP/1.0 200 OK", b"Vary: a,", b" b\xf0", b"", payload]
        )
        warc_headers = [
            b"WARC/1.0",
            b"Content-Type: application/http",
            b"Content-Length: %d" % len(http_message),
        ]
        raw_rows.append((warc_newline.join([*warc_headers, b"", http_message]),))
    parsed_df = warc.parse_records(spark.createDataFrame(raw_rows, "record binary"))
    expected = (200, [("Vary", "a, b\xf0")], payload, False)
    assert (
        parsed_df.select(
            "http_status", "http_headers", "payload", "truncated"
        ).collect()
        == [expected] * 4
    )
