"""Model features derived from cleaned extract rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstar.functions.columns import null_as_false
from coverstar.functions.numbers import coalesce_zero
from coverstar.functions.rating import BMI_CATEGORIES
from coverstar.operators.batches import in_batch, get_latest_batch_ts

# Validation accepts extreme values, so features are clamped to these plausible ranges.
PLAUSIBLE_BMI = (12, 70)
PLAUSIBLE_CHILDREN = (0, 10)


def clamp(value: Column, bounds: tuple[float, float]) -> Column:
    """Clamp the value to `bounds` and cast it to double."""
    return F.least(F.greatest(value, F.lit(bounds[0])), F.lit(bounds[1])).cast("double")


def build_customer_features() -> dict[str, Column]:
    """Return non-null feature expressions by name. Each name starts with the feature's source column."""
    age = F.col("age").cast("double")
    return {
        "age": age,
        "age^2": age * age,
        "sex=male": null_as_false(F.col("sex") == "male"),
        "bmi": clamp(F.col("bmi"), PLAUSIBLE_BMI),
        "bmi=obese": null_as_false(F.col("bmi") >= BMI_CATEGORIES.cuts[-1]),
        "children": clamp(coalesce_zero("children"), PLAUSIBLE_CHILDREN),
    }


def holdout_condition(df: DataFrame) -> Column:
    """Return a condition that selects the latest batch, which is held out as the test set."""
    return in_batch(get_latest_batch_ts(df))
