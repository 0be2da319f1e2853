"""Helpers for building small input tables and comparing results."""

import inspect
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverstar.sources.tables import SCHEMAS, table_path
from coverstar.sql import equivalent_sql, with_shared_views

BATCH_TS = datetime(2026, 6, 24, 12)
RUN_TIME = datetime(2026, 6, 25, 6)
# Fixed values that the equivalent SQL assumes for job parameters that default to the current time.
SQL_TIMES = {"run_time": datetime(2026, 7, 1, 6), "valuation_day": date(2026, 6, 30)}


def make_raw_row(src_id: int, **overrides) -> dict:
    """Return a valid raw_rows record with the given column overrides."""
    person = {
        "age": 30,
        "sex": "female",
        "bmi": 24.0,
        "children": 1,
        "smoker": "no",
        "region": "plains",
    }
    return {
        "src_id": src_id,
        "file_id": 1,
        "batch_ts": BATCH_TS,
        **person,
        "charges": 4000.0,
    } | overrides


def collect_values(df: DataFrame, column, order_by: str | None = None) -> list:
    """Collect one column or expression, sorted by `order_by` if given and by value otherwise."""
    if order_by:
        return [value for _, value in collect_sorted_rows(df.select(order_by, column))]
    return [value for (value,) in collect_sorted_rows(df.select(column))]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's stage metrics, in bytes, on exit.

    The keys are `shuffled` (shuffle write), `written` (output) and `held` (peak execution memory,
    summed over the stages that write output).
    """
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics["shuffled"] += stage.shuffleWriteBytes()
        if stage.outputBytes():
            metrics.update(
                written=stage.outputBytes(), held=stage.peakExecutionMemory()
            )


def generate_raw_rows(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate valid synthetic rows in three batches.

    The data is skewed: one customer has 10% of the rows, and most others appear twice.
    """
    person_expr = f"if(id % 10 = 0, 0, id * 7919 % {num_rows // 2}) AS person"
    return (
        spark.range(0, num_rows, 1, 2)
        .selectExpr("id", person_expr)
        .selectExpr(
            "id * 3 - 5000 AS src_id",
            "1L AS file_id",
            f"timestamp_ntz '{BATCH_TS}' + make_dt_interval(int(id * 3 / {num_rows})) AS batch_ts",
            "int(18 + person % 47) AS age",
            "get(array('female', 'male'), int(person % 3)) AS sex",
            "round(16 + person / 1000, 3) AS bmi",
            "nullif(int(person % 5), 0) AS children",
            "if(person % 7 = 1, 'yes', 'no') AS smoker",
            "concat('region ', pmod(hash(id), 5)) AS region",
            "1000 + pmod(hash(id, 1), 4000000) / 100 AS charges",
        )
    )


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.pop(name, []), name),
            table_path(str(data_dir), name),
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_query(query: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query with the shared views available."""
    return run_sql(with_shared_views(query), data_dir).to_pandas()


def assert_matches_sql(job: Callable, spark: SparkSession, data_dir: str) -> None:
    time_kwargs = {
        name: value
        for name, value in SQL_TIMES.items()
        if name in inspect.signature(job).parameters
    }
    actual = job(spark, data_dir, **time_kwargs).toArrow()
    expected = run_sql(equivalent_sql(job), data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that rounds floats and compares them last, so floating-point noise cannot reorder rows."""
    exact_key = [
        (1, 0) if isinstance(value, float) else (0, 0) if value is None else (1, value)
        for value in row
    ]
    return exact_key, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
