"""Load exchange rates from the currency service and convert premiums to their billing currency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.columns import case_when, null_as_false
from coverstar.functions.dates import ISO_DATE, cast_to_date, parse_date_strict
from coverstar.functions.numbers import is_positive
from coverstar.functions.text import clean_code
from coverstar.operators.as_of import join_as_of
from coverstar.operators.latest import latest_per_key
from coverstar.sources.store import TableStore
from coverstar.sources.tables import read_table

HOME_CURRENCY = "USD"
RATES = "currency_rates"
REJECTED_RESPONSES = "rejected_rate_responses"

# Every JSON string, including keys, is prefixed with "_" before parsing. All rates can then be read as
# strings, which cannot fail, while only those that were JSON numbers can be cast to numbers.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_BODY_SCHEMA = "struct<_base: string, _date: string, _rates: map<string, string>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_rate_responses(responses: DataFrame) -> DataFrame:
    """Parse response bodies, adding `rate_date`, `rates` and `problem` (the rejection reason, or null if valid)."""
    # The JSON parser stops after the first value. To reject trailing content, require the body to parse
    # both as an object member and as the only element of an array.
    prefixed = F.regexp_replace("body", _JSON_STRING, '"_$1"')
    wrapped = F.concat(F.lit('{"answer":'), prefixed, F.lit(',"end":true}'))
    is_single_value = null_as_false(
        F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    )
    parsed = F.from_json(wrapped, f"answer {_BODY_SCHEMA}, end boolean", _STRICT_JSON)
    entries = F.transform(
        F.map_entries("answer._rates"),
        lambda entry: F.struct(
            _strip_underscore_prefix(entry["key"]).alias("name"),
            entry["value"].try_cast("double").alias("rate"),
        ),
    )
    parsed_responses = responses.select("*", F.inline(F.array(parsed))).withColumns(
        {
            "rate_date": parse_date_strict(
                _strip_underscore_prefix(F.col("answer._date")), [ISO_DATE]
            ),
            "rates": entries,
        }
    )
    rejection_rules = [
        (~is_single_value | F.isnull("end") | F.isnull("answer"), "not_a_json_object"),
        (F.isnull("rates"), "no_rates"),
        (
            ~_strip_underscore_prefix(F.col("answer._base")).eqNullSafe(HOME_CURRENCY),
            "other_base",
        ),
        (F.isnull("rate_date"), "bad_date"),
    ]
    return parsed_responses.select(
        *responses.columns,
        "rate_date",
        "rates",
        case_when(rejection_rules).alias("problem"),
    )


def get_latest_daily_rates(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched rate per date and currency from the output of `parse_rate_responses`."""
    entries = responses.filter(F.isnull("problem")).select(
        "rate_date", "fetched_at", "response_id", F.inline("rates")
    )
    currency = clean_code("name").alias("currency")
    quotes = entries.filter(is_positive("rate")).select(
        "rate_date", currency, "rate", "response_id", "fetched_at"
    )
    return latest_per_key(
        quotes, ["rate_date", "currency"], ["fetched_at", "response_id", "rate"]
    ).drop("fetched_at")


def load_currency_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the currency service's JSON responses into a table of daily rates, in units per dollar.

    Invalid responses are quarantined with their rejection reason. Returns one row per date and currency
    that has a rate, with its source response ID. Missing dates are not filled.
    """
    responses = parse_rate_responses(read_table(spark, data_dir, "rate_responses"))
    with TableStore.for_output(spark, warehouse_dir).release() as release:
        release.replace(
            REJECTED_RESPONSES,
            responses.filter(F.isnotnull("problem")).drop("rate_date", "rates"),
        )
        return release.replace(RATES, get_latest_daily_rates(responses))


def convert_payment_currency(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Deduplicate payments and convert each at the rate as of its date. Unmatched payments are kept with nulls."""
    payment_rows = payments.select(
        "payment_id",
        clean_code("currency").alias("currency"),
        cast_to_date("paid_at").alias("day"),
        "amount",
    )
    is_home_currency = F.col("currency") == HOME_CURRENCY
    foreign_rates = rates.filter(~is_home_currency)
    joined = join_as_of(
        payment_rows.distinct(),
        foreign_rates,
        "currency",
        "day",
        "rate_date",
        keys_like=payment_rows,
    )
    rate = F.when(is_home_currency, 1.0).otherwise(F.col("rate"))
    billed_amount = F.col("amount").cast("double") * rate
    return joined.select(
        "payment_id",
        "currency",
        "rate_date",
        rate.alias("rate"),
        billed_amount.alias("billed_amount"),
    )


def convert_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each premium to the payer's billing currency at the latest rate as of the payment date.

    Rates are forward-filled over weekends and outages. Returns one row per payment, with the rate and its date.
    """
    rates = get_latest_daily_rates(
        parse_rate_responses(read_table(spark, data_dir, "rate_responses"))
    ).drop("response_id")
    return convert_payment_currency(
        read_table(spark, data_dir, "premium_payments"), rates
    )


def _strip_underscore_prefix(text: Column) -> Column:
    return F.when(text.startswith("_"), F.substr(text, F.lit(2)))
