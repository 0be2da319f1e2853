"""Streaming versions of the daily pipeline: file ingestion, star schema load and regional reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverstar.functions.dates import utc_now
from coverstar.functions.text import clean_text
from coverstar.operators.enrichment import CUSTOMER_KEY, enrich
from coverstar.operators.validation import is_valid
from coverstar.paths import SharedPath
from coverstar.plans.warehouse.incremental import extend_star
from coverstar.plans.warehouse.star import STAR_SCHEMAS, join_facts_to_dimensions
from coverstar.scratch import output_folder
from coverstar.sources.csv_folder import stream_data_lines
from coverstar.sources.csv_lines import parse_lines
from coverstar.sources.discovery import open_source
from coverstar.sources.processed_folder import ENRICHED_SCHEMA
from coverstar.sources.raw_folder import RawFolder
from coverstar.sources.store import Release, TableStore
from coverstar.sources.tables import read_table
from coverstar.streaming.replay import replay
from coverstar.streaming.sink import run_available_now, create_store_writer

REGION_REPORT = "region_report"

_REPORT_SCHEMA = """region_name string, policy_count bigint, dropped_count bigint, avg_charges double,
    latest_batch_ts timestamp_ntz"""


def build_file_pickup_writer(raw: RawFolder, target: SharedPath) -> DataStreamWriter:
    """Append the valid, enriched rows of each file that lands in `raw` to a Parquet folder exactly once.

    Files can come from the ingest job, or be plain `*.csv` files renamed into `raw` once fully
    written. Rows carry their micro-batch timestamp, which Spark stores in the
    checkpoint and reuses after a failure.
    """
    parsed = parse_lines(raw.stream_body().union(stream_data_lines(raw.path))).drop(
        "corrupt_line"
    )
    enriched = enrich(
        parsed.withColumn(
            "batch_ts", F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
        )
    )
    return enriched.writeStream.format("parquet").options(
        path=str(target), checkpointLocation=f"{target}/_checkpoint"
    )


def stream_file_pickup(
    spark: SparkSession, source: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrich every CSV file exactly once as it lands, unlike the daily transform, which reads only the latest.

    The query runs three times: after the older half of the files lands, after the rest, and with no new
    files. Returns the row count, total charges and maximum risk score per file and premium tier.
    """
    extracts = open_source(spark, source)
    lake = output_folder(spark, lake_dir, "lake")
    raw = RawFolder(spark, lake / "raw")
    files = extracts.files()
    for new_files in (files[: len(files) // 2], files[len(files) // 2 :], []):
        raw.land(extracts, new_files)
        run_available_now(build_file_pickup_writer(raw, lake / "enriched"))
    enriched = spark.read.schema(f"file_id bigint, {ENRICHED_SCHEMA}").parquet(
        f"{lake}/enriched"
    )
    return enriched.groupBy("file_id", "charges_bucket").agg(
        F.count("*").alias("stored_rows"),
        F.sum("charges").alias("total_charges"),
        F.max("risk_score").alias("max_risk_score"),
    )


def keep_star_loaded(raw_rows: DataFrame, warehouse: TableStore) -> DataStreamWriter:
    """Append valid rows to the fact table, inserting new customers and regions into the dimensions first."""

    def load_batch(batch: DataFrame, release: Release) -> None:
        extend_star(release, enrich(batch), utc_now())

    return create_store_writer(raw_rows, warehouse, "star", STAR_SCHEMAS, load_batch)


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load raw rows into an empty warehouse in arrival order, keeping surrogate keys stable.

    Returns one row per stored fact, with its customer and region natural keys.
    """
    raw_rows = read_table(spark, data_dir, "raw_rows").drop("file_id")
    facts = join_facts_to_dimensions(
        replay(keep_star_loaded, [raw_rows], "src_id", store_dir)
    )
    return facts.select(
        "src_id", "customer_id", "region_id", *CUSTOMER_KEY, "region_name", "charges"
    )


def keep_region_report(raw_rows: DataFrame, store: TableStore) -> DataStreamWriter:
    """Overwrite `REGION_REPORT` after each micro-batch.

    The state holds only one row per region, but Spark opens a state store per shuffle partition. Use few
    shuffle partitions when first starting this query; rows are partially aggregated before the shuffle anyway.
    """
    report = raw_rows.groupBy(clean_text("region").alias("region_name")).agg(
        F.count_if(is_valid()).alias("policy_count"),
        F.count_if(~is_valid()).alias("dropped_count"),
        F.avg(F.when(is_valid(), F.col("charges"))).alias("avg_charges"),
        F.max("batch_ts").alias("latest_batch_ts"),
    )

    def publish_report(batch: DataFrame, release: Release) -> None:
        release.replace(REGION_REPORT, batch)

    return create_store_writer(
        report, store, REGION_REPORT, {REGION_REPORT: _REPORT_SCHEMA}, publish_report
    ).outputMode("complete")


def stream_region_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update average charges by region as rows arrive, without waiting for the daily load.

    Returns one row per cleaned region, including null, with valid and dropped row counts and the latest batch timestamp.
    """
    raw_rows = read_table(spark, data_dir, "raw_rows").drop(
        "file_id", "sex", "children"
    )
    return replay(keep_region_report, [raw_rows], "src_id", store_dir).read(
        REGION_REPORT
    )
