"""Date and time helpers. Timestamps are timezone-naive UTC; nothing here depends on the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverstar.functions.columns import ColumnOrName, as_column, case_when

# Timestamp format used in the names of landed files and batch directories.
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

ISO_DATE = "yyyy-MM-dd"
# Accepted formats for treatment dates.
DATE_FORMATS = (ISO_DATE, "MM/dd/yyyy", "yyyyMMdd")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def utc_today() -> date:
    return utc_now().date()


def timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal that, unlike `F.lit(moment)`, is not shifted by the system or session time zone."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def format_timestamp(value: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return F.substring_index(as_column(value).cast("string"), ".", 1)


def format_compact_timestamp(value: ColumnOrName) -> Column:
    """Format a timestamp as `TIMESTAMP_FORMAT`."""
    return F.translate(format_timestamp(value), " -:", "_")


def cast_to_date(value: ColumnOrName) -> Column:
    return as_column(value).cast("date")


def truncate_to_month(value: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(cast_to_date(value), "month")


def month_index(value: ColumnOrName) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(value) * 12 + F.month(value)


def date_form(text: Column) -> Column:
    """Return the format in `DATE_FORMATS` that the text matches, without checking that the date is valid."""
    return case_when((_matches_format(text, fmt), fmt) for fmt in DATE_FORMATS)


def parse_date_strict(text: Column, formats: Iterable[str] = DATE_FORMATS) -> Column:
    """Parse a date in the years 1 to 9999 that exactly matches one of `formats`, or return null.

    Spark's built-in parsers are more lenient: they accept missing zero padding, signs, year 0 and trailing text.
    """
    return case_when(
        (_matches_format(text, fmt), _to_iso_format(text, fmt)) for fmt in formats
    ).try_cast("date")


def _matches_format(text: Column, fmt: str) -> Column:
    pattern = (
        fmt.replace("yyyy", "(?!0000)[0-9]{4}")
        .replace("MM", "[0-9]{2}")
        .replace("dd", "[0-9]{2}")
    )
    return text.rlike(rf"\A{pattern}\z")


def _to_iso_format(text: Column, fmt: str) -> Column:
    if fmt == ISO_DATE:
        return text
    return F.concat_ws(
        "-",
        *(text.substr(fmt.index(part) + 1, len(part)) for part in ISO_DATE.split("-")),
    )
