"""K-means clustering of routes by how their prices vary with lead time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, count, exp, lit, log, when

from farelake.analysis.selection import filter_bookable
from farelake.functions.dates import lead_days
from farelake.schemas import ROUTE
from farelake.scratch import materialize, output_folder
from farelake.sources.tables import read_flights
from farelake.sources.versioned import save_table

# Inclusive bounds of each lead-time band, in days before departure.
LEAD_BANDS = {
    "lead_0_6": (0, 6),
    "lead_7_20": (7, 20),
    "lead_21_59": (21, 59),
    "lead_60_up": (60, 2**31 - 1),
}
CLUSTERS = 4
MAX_RESTARTS = 10


def lead_profiles(flights: DataFrame) -> DataFrame:
    """Return each route's ratio of per-band to overall geometric mean price, or 1 for a band with no offers."""
    log_price, lead = log("price"), lead_days()
    band_ratios = (
        coalesce(
            exp(avg(when(lead.between(*bounds), log_price)) - avg(log_price)), lit(1.0)
        ).alias(name)
        for name, bounds in LEAD_BANDS.items()
    )
    return filter_bookable(flights).filter(lead >= 0).groupBy(*ROUTE).agg(*band_ratios)


def with_cluster(profiles: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Assign each profile a `cluster_no` using k-means.

    Retries with a new seed and more init steps if a cluster is empty. Raises RuntimeError if all attempts fail.
    """
    profiles = materialize(profiles)
    clusters = min(clusters, profiles.select(*LEAD_BANDS).distinct().count())
    if clusters < 2:
        return profiles.withColumn("cluster_no", lit(0))

    features_df = profiles.withColumn("features", array_to_vector(array(*LEAD_BANDS)))
    for attempt in range(MAX_RESTARTS):
        kmeans = KMeans(
            k=clusters, seed=attempt, initSteps=2 + attempt, maxIter=300, tol=1e-6
        )
        model = kmeans.setPredictionCol("cluster_no").fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means left one of {clusters} clusters empty in each of {MAX_RESTARTS} starts."
    )


def cluster_routes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = CLUSTERS,
) -> DataFrame:
    """Cluster routes by lead-time price profile and write the centroids to `cluster_profiles`."""
    routes = with_cluster(lead_profiles(read_flights(spark, data_dir)), clusters)
    means = (avg(band).alias(band) for band in LEAD_BANDS)
    centroids = routes.groupBy("cluster_no").agg(count("*").alias("routes"), *means)
    save_table(centroids, output_folder(spark, output_dir), "cluster_profiles")
    return routes
