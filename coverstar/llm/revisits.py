"""Resolve "not modified" WARC revisit records to the content of their original responses.

When a server returns 304, a crawler stores only the response headers. The content comes from the latest
earlier full response for the same URL, provided that the validators match. Its headers are updated
the way an HTTP cache would update them (RFC 9111, sections 3.2 and 4.3.4).

The as-of join forward-fills the latest response per URL, which avoids generating candidate pairs, and
the timeline of a hot URL is split into range slices. Payloads are joined once, after all validation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverstar.llm.warc_records import canonicalize_url, header, parse_records
from coverstar.operators.joins import join_dimension
from coverstar.operators.ordered import SlicedWindowFunction, RangeSlices
from coverstar.scratch import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
CONNECTION_FIELDS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_FIELDS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

# Revisits sort first on timestamp ties, so they only match strictly earlier responses.
_TIMELINE_ORDER = ["time", "is_response", "record_id", "record_key"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit in `records`, whose binary column `record` holds one WARC record per row.

    Output columns: record_id, url (canonical), warc_date, outcome, original_id, original_date, http_headers
    and payload. The original is the latest strictly earlier, untruncated response with status 200 for the
    same URL; ties are broken by the highest record id. The outcome is the first that applies:

    - other_profile: the record is not a "server not modified" revisit.
    - unaddressed: its URL or date is missing or cannot be parsed.
    - no_earlier_response: no original was found.
    - digest_mismatch: both records declare a payload digest with the same algorithm, and the digests differ.
    - etag_mismatch: its ETag does not match the original's; a strong ETag requires a strong match.
    - last_modified_mismatch: it has no ETag, and its Last-Modified differs from the original's.
    - no_validator: it has neither validator, but the original has one.
    - resolved: the only outcome that populates the merged headers and the payload, which may be empty.

    Null, empty and malformed records are ignored. Duplicate revisits produce duplicate rows, while duplicate
    responses have no effect. Other columns are ignored, and empty input produces empty output.
    """
    parsed = _extract_record_metadata(parse_records(records))
    # Materialize before filtering, otherwise each predicate would parse the headers again.
    captures = materialize(parsed.drop("payload"))
    timeline = captures.filter(
        "(is_revisit OR is_response) AND url IS NOT NULL AND time IS NOT NULL"
    )
    response = F.struct(*_TIMELINE_ORDER, "http_headers", "declared_digest")
    with_response = timeline.withColumn(
        "response", F.when(F.col("is_response"), response)
    )
    matched = RangeSlices.of(timeline, _TIMELINE_ORDER, by=["url"]).window(
        with_response, original=_latest("response")
    )

    missing_url_or_time = captures.filter("url IS NULL OR time IS NULL")
    revisits = matched.unionByName(
        missing_url_or_time, allowMissingColumns=True
    ).filter("is_revisit")
    is_resolved = F.col("outcome") == "resolved"
    outcomes = revisits.withColumn("outcome", _classify_outcome()).select(
        "record_id",
        "url",
        _micros_to_timestamp(F.col("time")).alias("warc_date"),
        "outcome",
        F.col("original.record_id").alias("original_id"),
        _micros_to_timestamp(F.col("original.time")).alias("original_date"),
        F.when(
            is_resolved,
            merge_headers(F.col("original.http_headers"), F.col("http_headers")),
        ).alias("http_headers"),
        F.when(is_resolved, F.col("original.record_key")).alias("record_key"),
    )
    outcomes = materialize(outcomes)
    payloads = parsed.select("record_key", "payload").dropDuplicates(["record_key"])
    with_payload = join_dimension(
        outcomes.filter(is_resolved), payloads, ["record_key"]
    )
    return with_payload.unionByName(
        outcomes.filter(~is_resolved), allowMissingColumns=True
    ).drop("record_key")


def merge_headers(stored: Column, updates: Column) -> Column:
    """Merge a 304's headers into the stored ones. Each updatable header replaces all those with the same name."""
    connection_options = F.split(
        F.lower(F.coalesce(header(updates, "connection"), F.lit(""))), r"\s*,\s*"
    )

    def is_updatable(field: Column) -> Column:
        name = field["name"]
        return ~name.isin(*CONNECTION_FIELDS, *PAYLOAD_FIELDS) & ~F.array_contains(
            connection_options, name
        )

    retained = F.filter(
        stored,
        lambda field: ~(
            F.array_contains(updates["name"], field["name"]) & is_updatable(field)
        ),
    )
    return F.concat(retained, F.filter(updates, is_updatable))


def _extract_record_metadata(parsed: DataFrame) -> DataFrame:
    header_names = (
        "type",
        "record-id",
        "target-uri",
        "date",
        "profile",
        "truncated",
        "payload-digest",
    )
    with_headers = parsed.withColumns(
        {name: header("warc_headers", f"warc-{name}") for name in header_names}
    )
    record_type = F.lower("type")
    is_full = F.col("http_status").eqNullSafe(200) & F.isnull("truncated")
    return with_headers.select(
        F.col("record-id").alias("record_id"),
        canonicalize_url(F.col("target-uri")).alias("url"),
        F.unix_micros(F.col("date").try_cast("timestamp")).alias("time"),
        record_type.eqNullSafe("revisit").alias("is_revisit"),
        (record_type.eqNullSafe("response") & is_full).alias("is_response"),
        F.coalesce(F.col("profile").contains(NOT_MODIFIED_PROFILE), F.lit(False)).alias(
            "is_not_modified"
        ),
        F.lower("payload-digest").alias("declared_digest"),
        "http_headers",
        # Keep the join key non-nullable, or the optimizer would add a null filter that parses each record again.
        F.concat_ws(
            ":", *(F.hex(F.xxhash64(F.lit(seed), "record")) for seed in range(2))
        ).alias("record_key"),
        "payload",
    )


def _latest(column: str) -> SlicedWindowFunction:
    """Build a window function that forward-fills `column`, whose values must sort in timeline order."""
    return SlicedWindowFunction(
        lambda window: F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        F.max(column),
        lambda last, window: F.last(last, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.coalesce,
    )


def _classify_outcome() -> Column:
    headers = F.col("http_headers")
    stored_headers = F.col("original.http_headers")
    etag = header(headers, "etag")
    stored_etag = header(stored_headers, "etag")
    modified = header(headers, "last-modified")
    stored_modified = header(stored_headers, "last-modified")
    digest = F.col("declared_digest")
    stored_digest = F.col("original.declared_digest")
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    etag_matches = etag.eqNullSafe(stored_etag) | etag.eqNullSafe(
        F.concat(F.lit("W/"), stored_etag)
    )
    return (
        F.when(~F.col("is_not_modified"), "other_profile")
        .when(F.isnull("url") | F.isnull("time"), "unaddressed")
        .when(F.isnull("original"), "no_earlier_response")
        .when(same_algorithm & (digest != stored_digest), "digest_mismatch")
        .when(
            etag.isNotNull(),
            F.when(etag_matches, "resolved").otherwise("etag_mismatch"),
        )
        .when(
            modified.isNotNull(),
            F.when(modified == stored_modified, "resolved").otherwise(
                "last_modified_mismatch"
            ),
        )
        .when(F.coalesce(stored_etag, stored_modified).isNotNull(), "no_validator")
        .otherwise("resolved")
    )


def _micros_to_timestamp(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01'"))
