"""Insurance rating bands and risk score."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverstar.functions.columns import case_when
from coverstar.functions.numbers import round_to_hundredths


@dataclass(frozen=True)
class Bands:
    """Labelled buckets for a numeric column. Lower bounds are inclusive and upper bounds are exclusive."""

    name: str
    source: str
    cuts: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.cuts) + 1 or list(self.cuts) != sorted(
            set(self.cuts)
        ):
            raise ValueError(
                f"{self.name} needs ascending cuts and one more label than cuts"
            )

    def label(self) -> Column:
        """Return each row's band label, aliased as `name`. The source column must already be validated."""
        value = F.col(self.source)
        cases = (
            (value < upper_bound, label)
            for upper_bound, label in zip(self.cuts, self.labels)
        )
        return case_when(cases, otherwise=self.labels[-1]).alias(self.name)


# Medical BMI categories, marketing age groups and annual premium tiers in dollars.
BMI_CATEGORIES = Bands(
    "bmi_category",
    "bmi",
    (18.5, 25, 30),
    ("underweight", "normal", "overweight", "obese"),
)
AGE_GROUPS = Bands(
    "age_group", "age", (25, 40, 60), ("young adult", "adult", "middle_aged", "senior")
)
CHARGE_TIERS = Bands(
    "charges_bucket",
    "charges",
    (5000, 15000, 30000),
    ("low", "medium", "high", "very_high"),
)

# Risk score points per unit of BMI, for smoking, and per year of age.
RISK_WEIGHTS = {"bmi": 0.3, "smoker": 50.0, "age": 0.2}


def smokes() -> Column:
    """Check whether the normalised `smoker` column is "yes"."""
    return F.col("smoker") == "yes"


def risk_terms() -> dict[str, Column]:
    """Return the unweighted risk score terms, with the same keys as `RISK_WEIGHTS`."""
    return {
        "bmi": F.col("bmi"),
        "smoker": F.when(smokes(), 1.0).otherwise(0.0),
        "age": F.col("age").cast("double"),
    }


def risk_score() -> Column:
    """Compute the weighted sum of the risk terms, rounded half up to two decimals."""
    first, *rest = (term * RISK_WEIGHTS[name] for name, term in risk_terms().items())
    return round_to_hundredths(sum(rest, first)).alias("risk_score")
