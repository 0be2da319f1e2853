"""Input tables in a data directory, each stored as `NAME.parquet` and read with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession

from coverstar.paths import SharedPath

SCHEMAS = {
    # The landing zone's object listing and the contents of its CSV and Parquet objects.
    "landed_files": "file_id bigint, object_key string, last_modified timestamp_ntz",
    "raw_lines": "line_id bigint, file_id bigint, line string",
    "raw_rows": """src_id bigint, file_id bigint, batch_ts timestamp_ntz,
        age int, sex string, bmi double, children int, smoker string, region string, charges double""",
    # Files uploaded by branch offices, stored as raw bytes.
    "csv_uploads": "file_id bigint, object_key string, last_modified timestamp_ntz, content binary",
    # Manually maintained data quality rules for raw_rows.
    "quality_rules": """rule_id bigint, column_name string, kind string,
        min_value double, max_value double, allowed array<string>, min_share double""",
    # Existing warehouse tables populated by earlier loads. No constraints are enforced.
    "wh_customers": """customer_id bigint, age int, sex string, bmi double, smoker string, children int,
        ingestion_ts timestamp_ntz""",
    "wh_regions": "region_id bigint, region_name string",
    "wh_claims": """claim_id bigint, customer_id bigint, region_id bigint, charges double,
        job_version string, loaded_at timestamp_ntz""",
    # Feeds from the policy system, the bank, the claims department and the exchange rate service.
    "policy_records": """record_id bigint, policy_id bigint, updated_at timestamp_ntz, status string,
        start_date date, end_date date, renews_policy_id bigint,
        age int, sex string, bmi double, children int, smoker string, region string, charges double""",
    "premium_payments": """payment_id bigint, policy_id bigint, payer_id bigint, amount decimal(12,2),
        currency string, paid_at timestamp_ntz, received_at timestamp_ntz""",
    "claim_reports": """claim_no bigint, policy_id bigint, claim_date string, claim_amount decimal(12,2),
        claim_type string, reported_at timestamp_ntz, received_at timestamp_ntz, note string""",
    "claim_payouts": "payout_id bigint, claim_no bigint, amount decimal(12,2), paid_on date",
    "rate_responses": "response_id bigint, fetched_at timestamp_ntz, body string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in `data_dir`, which must be set."""
    return (SharedPath(spark, data_dir) / f"{name}.parquet").exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table stored as a single file or a directory of part files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
