"""Column expressions for parsing WARC records (ISO 28500) and the HTTP messages they contain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Query parameters that identify the traffic source rather than the requested resource.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"

_END_OF_HEAD = "\r\n\r\n"
# Captures scheme, host with port, path and query. Based on RFC 3986, appendix B.
_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary `record` column (one uncompressed record per row) and return it with four parsed columns.

    warc_headers and http_headers are arrays of (name, value), with names lowercased and duplicates
    preserved. http_status is null if the record contains no HTTP response. payload is the raw body.
    """
    warc = records.select(
        "record", _extract_header_block(F.col("record")).alias("head")
    ).withColumn("warc_headers", _parse_header_fields("head"))
    content_length = F.regexp_extract(
        "head", r"(?im)^content-length:[ \t]*(\d+)", 1
    ).try_cast("int")
    block = F.substring(
        "record", _body_position("head"), F.coalesce(content_length, F.length("record"))
    )
    http = warc.select("record", "warc_headers", block.alias("block")).withColumn(
        "head", _extract_header_block(F.col("block"))
    )
    return http.select(
        "record",
        "warc_headers",
        F.regexp_extract("head", r"^HTTP/[\d.]+ +(\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        _parse_header_fields("head").alias("http_headers"),
        F.substring("block", _body_position("head"), F.length("block")).alias(
            "payload"
        ),
    )


def header(headers: Column | str, name: str) -> Column:
    """Return the first non-empty value of the named header, or null."""
    return F.get(
        F.filter(
            headers, lambda field: (field["name"] == name) & (field["value"] != "")
        ),
        0,
    )["value"]


def canonicalize_url(url: Column) -> Column:
    """Normalise URLs that web archives treat as the same page to one form. Returns null unless the URL is absolute.

    Removes user info, default ports, `www.`, the fragment, tracking parameters, and an http or https
    scheme. Lowercases the host, replaces an empty path with `/`, and sorts the query parameters.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.btrim(url, F.lit("<> ")), _URL_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    prefix = F.when(F.lower(scheme).isin("http", "https"), "").otherwise(
        F.concat(F.lower(scheme), F.lit("://"))
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    base_url = F.concat(
        prefix,
        F.nullif(
            F.regexp_replace(F.lower(host), r"^www\.|\.?(:(80|443)?)?$", ""), F.lit("")
        ),
        F.coalesce(F.nullif(path, F.lit("")), F.lit("/")),
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(base_url, F.coalesce(F.concat(F.lit("?"), sorted_query), F.lit("")))


def _extract_header_block(message: Column) -> Column:
    """Return the bytes before the first empty line. The cast does not decode, so the body may hold arbitrary bytes."""
    return F.substring_index(message.cast("string"), _END_OF_HEAD, 1)


def _body_position(header_col: str) -> Column:
    return F.octet_length(header_col) + len(_END_OF_HEAD) + 1


def _parse_header_fields(header_col: str) -> Column:
    def parse_field(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(
            F.lower(F.trim(name)).alias("name"),
            F.btrim(value, F.lit(" \t")).alias("value"),
        )

    lines = F.split(F.regexp_replace(header_col, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_field,
    )
