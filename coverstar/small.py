"""Transfer small datasets, such as file listings, rules and coefficients, between the Python driver and Spark."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from coverstar.errors import CoverstarError

MAX_SMALL_ROWS = 100_000


def collect_small(rows: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame, raising if it exceeds `MAX_SMALL_ROWS` to avoid exhausting driver memory."""
    collected = rows.coalesce(1).take(MAX_SMALL_ROWS + 1)
    if len(collected) > MAX_SMALL_ROWS:
        raise CoverstarError(
            f"more than {MAX_SMALL_ROWS} {description}; process them in several runs"
        )
    return collected


def array_literal(values: Iterable[Any], element_type: DataType) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its length."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records without starting Python workers. Missing fields are null."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = list(records)
    df = spark.range(0, 1, 1, 1).select(F.inline(array_literal(records, row_type)))
    return df if records else df.filter(F.lit(False))
