"""All WARC records and URLs in these tests are synthetic."""

import random
from datetime import datetime, timedelta

from coverstar.llm.revisits import resolve_revisits
from coverstar.llm.warc_records import canonicalize_url
from coverstar.operators import ordered
from tests.helpers import make_df, collect_sorted_rows, setting, collect_values
from tests.llm.corpus import with_conflicting_columns

START = datetime(2026, 3, 8)
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def record(kind, name, url, minute, status, http_headers=(), warc=(), payload=b""):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Whatever", *http_headers, "", ""]).encode()
        + payload
    )
    date = (
        (START + timedelta(minutes=minute)).isoformat() + "Z"
        if minute is not None
        else "some day"
    )
    fields = [
        f"WARC-Type: {kind}",
        f"warc-record-id: {name}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        *warc,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, url, minute, *http_headers, status=200, warc=(), payload=None):
    return record(
        "response",
        name,
        url,
        minute,
        status,
        http_headers,
        warc,
        name.encode() if payload is None else payload,
    )


def revisit(name, url, minute, *http_headers, profile="server-not-modified", warc=()):
    return record(
        "revisit",
        name,
        url,
        minute,
        304,
        http_headers,
        [f"WARC-Profile: {REVISIT_PROFILE_PREFIX}{profile}", *warc],
    )


def resolved(spark, records):
    return resolve_revisits(
        with_conflicting_columns(
            make_df(spark, zip(records), "record binary"), "url", "head", "payload"
        )
    )


def test_canonicalizes_url_variants(spark):
    expected_by_url = {
        "HTTPS://me@WWW.Example.org:443/A/b?z=1&utm_source=x&a=2#top": "example.org/A/b?a=2&z=1",
        "<http://example.org.?>": "example.org/",
        "http://example.org:8080/?gclid=1": "example.org:8080/",
        "ftp://example.org/x": "ftp://example.org/x",
        "/relative": None,
        "": None,
        None: None,
    }
    urls_df = make_df(spark, enumerate(expected_by_url), "n int, url string")
    assert collect_values(urls_df, canonicalize_url(urls_df.url), "n") == list(
        expected_by_url.values()
    )


def test_cache_validators_determine_outcome(spark):
    strong_etag = 'ETag: "v1"'
    weak_etag = 'ETag: W/"v1"'
    last_modified = "Last-Modified: Sun, 01 Feb 2026 00:00:00 GMT"
    cases = [
        ([strong_etag], [strong_etag], "resolved"),
        ([strong_etag], [weak_etag], "resolved"),
        ([weak_etag], [weak_etag], "resolved"),
        ([weak_etag], [strong_etag], "etag_mismatch"),
        ([strong_etag, last_modified], ['ETag: "v2"', last_modified], "etag_mismatch"),
        ([last_modified], [strong_etag], "etag_mismatch"),
        ([strong_etag, last_modified], [last_modified], "resolved"),
        ([strong_etag], [last_modified], "last_modified_mismatch"),
        ([strong_etag], [], "no_validator"),
        ([], [], "resolved"),
    ]
    records, expected = [], {}
    for n, (stored_headers, revisit_headers, outcome) in enumerate(cases):
        records += [
            response(f"r{n}", f"http://a.test/{n}", 0, *stored_headers),
            revisit(n, f"https://a.test/{n}#x", 1, *revisit_headers),
        ]
        expected[str(n)] = outcome
    records += [
        response(
            "digested", "http://b.test/", 0, warc=["WARC-Payload-Digest: sha1:AAAA"]
        ),
        revisit(
            "digest_mismatch",
            "http://b.test/",
            1,
            warc=["WARC-Payload-Digest: sha1:BBBB"],
        ),
        revisit(
            "resolved", "http://b.test/", 1, warc=["WARC-Payload-Digest: sha256:BBBB"]
        ),
        revisit(
            "other_profile", "http://b.test/", 1, profile="identical-payload-digest"
        ),
        revisit("no_earlier_response", "http://b.test/", 0),
        revisit("unaddressed", "http://b.test/", None),
        revisit("unaddressed", "nowhere", 1),
    ]
    rows = resolved(spark, records).collect()
    assert len(rows) == len(cases) + 6
    for row in rows:
        assert row.outcome == expected.get(row.record_id, row.record_id)
        assert (
            (row.payload is not None)
            == (row.http_headers is not None)
            == (row.outcome == "resolved")
        )


def test_updates_only_allowed_headers_and_preserves_payload_bytes(spark):
    payload = b"\xff\x00\r\n\r\nWARC/1.1" + "é".encode() * 500_000
    stored_headers = [
        "Content-Length: 9",
        "Content-Encoding: gzip",
        "Vary: a",
        "Vary: b",
        "X-Kept: é",
        "X-Hop: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c,\r\n\td",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 5",
        "Upgrade: h2",
    ]
    records = [
        response("r", "http://a.test", 0, *stored_headers, payload=payload),
        revisit("v", "http://a.test", 150, *revisit_headers),
    ]
    with setting(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        [row] = resolved(spark, records).collect()
    unchanged_headers = [
        ("content-length", "9"),
        ("content-encoding", "gzip"),
        ("x-kept", "é"),
        ("x-hop", "old"),
    ]
    assert list(map(tuple, row.http_headers)) == [
        *unchanged_headers,
        ("vary", "c, d"),
        ("age", "5"),
    ]
    assert (row.payload, row.original_date, row.warc_date) == (
        payload,
        START,
        START + timedelta(minutes=150),
    )


def test_matches_latest_prior_complete_response_across_slices_of_hot_url(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(ordered, "MIN_ROWS_PER_SLICE", 10)
    rng = random.Random(0)
    visits = [
        (f"{n:03d}", rng.choice(["hot", "hot", rng.randrange(9)]), rng.randrange(90))
        for n in range(500)
    ]
    complete = visits[:25]
    failed = visits[25:50]
    truncated = visits[50:75]
    revisits = visits[75:]
    records = [
        response(name, f"http://{host}.test", minute) for name, host, minute in complete
    ]
    records += [
        response(name, f"http://{host}.test", minute, status=503)
        for name, host, minute in failed
    ]
    records += [
        response(name, f"http://{host}.test", minute, warc=["WARC-Truncated: time"])
        for name, host, minute in truncated
    ]
    records += [
        revisit(name, f"http://www.{host}.test/", minute)
        for name, host, minute in revisits
    ]

    def find_original_id(revisit_host, revisit_minute):
        return max(
            (
                (minute, name)
                for name, host, minute in complete
                if host == revisit_host and minute < revisit_minute
            ),
            default=(0, None),
        )[1]

    result_df = resolved(spark, records).selectExpr(
        "record_id", "original_id", "string(payload)"
    )
    assert collect_sorted_rows(result_df) == [
        (name, find_original_id(host, minute), find_original_id(host, minute))
        for name, host, minute in revisits
    ]


def test_handles_malformed_and_duplicate_records(spark):
    valid_records = [
        response("r", "http://a.test", 0, payload=b""),
        revisit("v", "http://a.test", 1),
    ]
    malformed_records = [
        None,
        b"",
        b"\xff\xfe",
        b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\nx",
        valid_records[0][:60],
    ]
    result_df = resolved(
        spark, [*valid_records, *valid_records, *malformed_records]
    ).select("record_id", "outcome", "payload")
    assert collect_sorted_rows(result_df) == [("v", "resolved", b"")] * 2


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []).collect() == []
