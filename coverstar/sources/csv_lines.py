"""Schema, header validation and line parsing for the daily CSV extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from coverstar.functions.columns import case_when
from coverstar.functions.text import BYTE_ORDER_MARK, is_blank

EXTRACT_SCHEMA = StructType(
    [
        StructField("age", IntegerType()),
        StructField("sex", StringType()),
        StructField("bmi", DoubleType()),
        StructField("children", IntegerType()),
        StructField("smoker", StringType()),
        StructField("region", StringType()),
        StructField("charges", DoubleType()),
    ]
)
EXTRACT_COLUMNS = tuple(EXTRACT_SCHEMA.names)
NUMBER_COLUMNS = tuple(
    field.name for field in EXTRACT_SCHEMA if field.dataType != StringType()
)

_NUMBER_PATTERNS = {
    "int": r"\A[+-]?[0-9]+\z",
    "double": r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z",
}
# Matches seven optionally quoted, comma-terminated fields, followed by the extra fields.
_EXTRA_FIELDS_PATTERN = r'(?s)\A((?:(?:\s*+"(?:[^"]++|"")*+")?+[^,]*+,){7}).*'
# The CSV reader fails the whole job on a line with more fields than this.
_MAX_FIELDS = 20_480
_POSITIONS_PER_BYTE = 256

_CORRUPT_RECORD_COLUMN = "_misshapen"
_TEXT_SCHEMA = ", ".join(
    f"{name} string" for name in (*EXTRACT_COLUMNS, _CORRUPT_RECORD_COLUMN)
)
_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "escape": '"',
    "maxColumns": str(_MAX_FIELDS),
}


def find_header_ids(lines_df: DataFrame) -> DataFrame:
    """Return file_id and header_id, the ID of each file's first non-blank line regardless of its content."""
    return (
        lines_df.filter(~is_blank("line"))
        .groupBy("file_id")
        .agg(F.min("line_id").alias("header_id"))
    )


def parse_header_names(header_line: Column) -> Column:
    """Split a header into lowercase column names, stripping the BOM and surrounding quotes and whitespace."""
    fields = F.split(F.regexp_replace(header_line, f"^{BYTE_ORDER_MARK}", ""), ",")
    return F.transform(fields, lambda name: F.lower(F.btrim(name, F.lit(' \t"'))))


def classify_header(header_line: Column) -> Column:
    """Classify a header against the schema as ok, reordered or mismatch, or as empty if it is missing."""
    actual = parse_header_names(header_line)
    expected = F.lit(list(EXTRACT_COLUMNS))
    cases = [
        (F.isnull(header_line), "empty"),
        (actual == expected, "ok"),
        (F.sort_array(actual) == F.sort_array(expected), "reordered"),
    ]
    return case_when(cases, otherwise="mismatch")


def parse_lines(lines_df: DataFrame, places: str | None = None) -> DataFrame:
    """Replace `line` with the parsed `EXTRACT_SCHEMA` columns and `corrupt_line`, skipping blank lines.

    Fields are mapped by position; empty, missing or unparsable values become null. A line with an
    invalid number or the wrong field count keeps its parsable values, and its raw text is stored
    in `corrupt_line`. Fields are parsed as strings and then cast, because the CSV reader's own
    conversion accepts non-ASCII digits and raises an exception for each invalid number.

    `places` optionally names an array column with the field position (1 to 7) of each schema column.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    parsed_df = lines_df.filter(~is_blank("line")).withColumn(
        "_text", F.from_csv(_collapse_extra_fields(), _TEXT_SCHEMA, _CSV_OPTIONS)
    )
    if places:
        fields_sql = ", ".join(f"_text.{name}" for name in EXTRACT_COLUMNS)
        reordered_cols = (
            F.expr(f"elt({places}[{index}], {fields_sql}) AS {name}")
            for index, name in enumerate(EXTRACT_COLUMNS)
        )
        parsed_df = parsed_df.withColumn(
            "_text", F.struct(*reordered_cols, f"_text.{_CORRUPT_RECORD_COLUMN}")
        )
    typed_df = parsed_df.selectExpr("*", *map(_cast_field_sql, EXTRACT_SCHEMA))

    cast_failures = [
        f"(_text.{name} IS NOT NULL AND {name} IS NULL)" for name in NUMBER_COLUMNS
    ]
    is_corrupt = F.expr(
        " OR ".join([f"_text.{_CORRUPT_RECORD_COLUMN} IS NOT NULL", *cast_failures])
    )
    record = F.struct(
        *EXTRACT_COLUMNS, F.when(is_corrupt, F.col("line")).alias("corrupt_line")
    )
    # The generator blocks predicate pushdown, so each line is parsed once rather than once per predicate.
    return typed_df.select(*passthrough_cols, F.inline(F.array(record)))


def line_position() -> Column:
    """Return a position that increases monotonically within each scanned file, however the file is split.

    Lines are ordered by their split's byte offset, then by their row index within the task. Positions
    can overflow into the next split only if a task reads hundreds of full splits, which raises an error.
    Values depend on how files are assigned to tasks, so materialize them before reuse.
    """
    split_start, split_length, file_size = (
        F.col(f"_metadata.file_{name}")
        for name in ("block_start", "block_length", "size")
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    is_within_split = (row_index < split_length * _POSITIONS_PER_BYTE) | (
        split_start + split_length == file_size
    )
    overflow_error = F.raise_error(
        "a task reads too many splits; raise spark.sql.files.maxPartitionNum"
    )
    return row_index + F.when(
        is_within_split, split_start * _POSITIONS_PER_BYTE
    ).otherwise(overflow_error)


def _collapse_extra_fields() -> Column:
    """Return the line, collapsing its unused extra fields into one if it could exceed `_MAX_FIELDS`."""
    is_within_limit = F.octet_length("line") < _MAX_FIELDS
    return F.when(is_within_limit, F.col("line")).otherwise(
        F.regexp_replace("line", _EXTRA_FIELDS_PATTERN, "$1")
    )


def _cast_field_sql(field: StructField) -> str:
    raw_col = f"_text.{field.name}"
    data_type = field.dataType.simpleString()
    if data_type not in _NUMBER_PATTERNS:
        return raw_col
    return f"if({raw_col} RLIKE r'{_NUMBER_PATTERNS[data_type]}', try_cast({raw_col} AS {data_type}), NULL) AS {field.name}"
