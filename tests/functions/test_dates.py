from datetime import date, datetime

from pyspark.sql import functions as F

from coverstar.functions.dates import (
    ISO_DATE,
    truncate_to_month,
    parse_date_strict,
    timestamp_literal,
    format_timestamp,
)
from tests.helpers import make_df, collect_sorted_rows, setting

PARSEABLE_DATES = {
    "2024-02-29": date(2024, 2, 29),
    "02/29/2024": date(2024, 2, 29),
    "20240229": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "15821010": date(1582, 10, 10),
    "12/31/9999": date(9999, 12, 31),
}
UNPARSEABLE_DATES = [
    "",
    "2025-02-29",
    "2025-3-7",
    "0000-01-01",
    "13/01/2025",
    "2025-01-05T00:00",
    "2025-01-05\n",
    "+2025-01-05",
]


def test_parses_only_valid_dates_in_exact_formats(spark):
    df = make_df(
        spark,
        [(text,) for text in (*PARSEABLE_DATES, *UNPARSEABLE_DATES)],
        "text string",
    )
    assert dict(
        collect_sorted_rows(df.select("text", parse_date_strict(F.col("text"))))
    ) == PARSEABLE_DATES | dict.fromkeys(UNPARSEABLE_DATES)


def test_accepted_formats_can_be_restricted(spark):
    df = make_df(spark, [("2024-02-29",), ("20240229",)], "text string")
    assert collect_sorted_rows(
        df.select(parse_date_strict(F.col("text"), [ISO_DATE]))
    ) == [(None,), (date(2024, 2, 29),)]


def test_timestamp_in_session_timezone_dst_gap_is_unchanged(spark):
    timestamp = timestamp_literal(datetime(2025, 3, 9, 2, 30, 59, 999_999))
    with setting(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = collect_sorted_rows(
            spark.range(1).select(
                format_timestamp(timestamp), truncate_to_month(timestamp)
            )
        )
    assert result == [("2025-03-09 02:30:59", date(2025, 3, 1))]
