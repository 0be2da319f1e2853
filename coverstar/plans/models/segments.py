"""Customer segmentation with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.columns import case_when
from coverstar.functions.numbers import coalesce_zero, ratio
from coverstar.operators.enrichment import CUSTOMER_KEY, validate_and_clean
from coverstar.plans.models.moments import Moments, moments_agg, unpack_moments
from coverstar.scratch import materialize, scratch_scope
from coverstar.small import create_small_df
from coverstar.sources.store import TableStore
from coverstar.sources.tables import read_table

SEGMENT_CENTRES = "segment_centres"
FEATURES = ("age", "bmi", "children", "ln_avg_charges")
# Grid cell width in standard deviations. K-means treats the customers in a cell as one weighted point.
CELL_WIDTH = 0.25

Point = Sequence[float]


def build_customer_features(df: DataFrame) -> DataFrame:
    """Aggregate cleaned rows to one row per customer: first_src_id, avg_charges and the unscaled `FEATURES`."""
    customers_df = df.groupBy(*CUSTOMER_KEY).agg(
        F.min("src_id").alias("first_src_id"), F.avg("charges").alias("avg_charges")
    )
    values = (
        F.col("age"),
        F.col("bmi"),
        coalesce_zero("children"),
        F.ln("avg_charges"),
    )
    features = (
        value.cast("double").alias(name) for name, value in zip(FEATURES, values)
    )
    return customers_df.select("first_src_id", "avg_charges", *features)


@scratch_scope()
def find_centres(points: DataFrame, count: int, seed: int) -> list[Point]:
    """Return the centres of `count` non-empty clusters, or fewer if there are not enough distinct points.

    All points are pre-aggregated into grid cells with a weight and a mean, so the dozens of k-means
    iterations scan the cells instead of every customer.
    """
    cells_df = points.groupBy(
        *(F.rint(F.col(name) / CELL_WIDTH) for name in FEATURES)
    ).agg(F.count("*").alias("weight"), F.array(*map(F.avg, FEATURES)).alias("mean"))
    vectors_df = materialize(cells_df.select("weight", "mean")).withColumn(
        "features", array_to_vector("mean")
    )
    model = KMeans(
        k=count, seed=seed, weightCol="weight", solver="row", tol=0.01, maxIter=100
    ).fit(vectors_df)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    # K-means can return too few clusters. If so, seed another with the point farthest from its centre.
    while True:
        assigned_df = assign_segments(points, centres)
        max_distances = dict(assigned_df.groupBy("segment").max("distance").collect())
        centres = [centres[segment - 1] for segment in max_distances]
        if len(centres) == count or max(max_distances.values()) < 1e-24:
            return sorted(centres, key=lambda centre: centre[::-1])
        centres.append(
            list(
                assigned_df.orderBy(F.desc("distance"), *FEATURES)
                .select(*FEATURES)
                .first()
            )
        )


def assign_segments(points: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add the 1-based index of the nearest centre as `segment`, and the squared `distance` to it."""
    distances = {
        f"_to_{segment}": F.expr(_squared_distance(centre))
        for segment, centre in enumerate(centres, 1)
    }
    distances_df = points.withColumns(distances).withColumn(
        "distance", F.least(*distances, F.lit(None))
    )
    branches = (
        (F.col(name) == F.col("distance"), segment)
        for segment, name in enumerate(distances, 1)
    )
    return distances_df.withColumn("segment", case_when(branches)).drop(*distances)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    count: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by age, BMI, children and log charges, as an alternative to the fixed bands.

    The centres are stored with the mean and standard deviation used to standardise each feature. Returns
    one row per customer, identified by its first src_id, with its segment; segment 1 has the lowest charges.
    """
    customers_df = materialize(
        build_customer_features(
            validate_and_clean(read_table(spark, data_dir, "raw_rows"))
        )
    )
    moments = unpack_moments(customers_df.agg(moments_agg(FEATURES)).first()[0])
    scaled_df = customers_df.withColumns(
        {
            name: coalesce_zero(ratio(F.col(name) - mean, F.lit(stddev)))
            for name, mean, stddev in _scaling_params(moments)
        }
    )
    centres = find_centres(scaled_df, count, seed) if moments.count else []

    centre_rows = (
        {
            "segment": segment,
            "feature": name,
            "centre": value,
            "mean": mean,
            "deviation": stddev,
        }
        for segment, centre in enumerate(centres, 1)
        for value, (name, mean, stddev) in zip(centre, _scaling_params(moments))
    )
    schema = "segment int, feature string, centre double, mean double, deviation double"
    with TableStore.for_output(spark, store_dir).release() as release:
        release.replace(SEGMENT_CENTRES, create_small_df(spark, centre_rows, schema))
    return assign_segments(scaled_df, centres or [moments.means]).select(
        "first_src_id", "avg_charges", "segment"
    )


def _scaling_params(moments: Moments) -> list[tuple[str, float, float]]:
    return list(zip(FEATURES, moments.means.tolist(), moments.deviations.tolist()))


def _squared_distance(centre: Point) -> str:
    offsets = [f"({name} - ({value}D))" for name, value in zip(FEATURES, centre)]
    return " + ".join(f"{offset} * {offset}" for offset in offsets)
