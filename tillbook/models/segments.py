"""Customer segmentation by banking behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import log_size
from tillbook.plans.parallel import map_concurrently
from tillbook.sources.tables import store
from tillbook.sources.workspace import materialize, output_folder
from tillbook.views.bank import Bank

NUM_CLUSTERS = 5

_MEASURES = (
    "transactions_count",
    "total_inflows",
    "total_outflows",
    "total_loan_amount",
)
_FEATURES = tuple(f"standard_{name}" for name in _MEASURES)
_CELLS_PER_STDDEV = 8
_KMEANS_RUNS = 3


def customer_behavior_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster customers with k-means on four log-scaled, standardised profile measures.

    Cluster assignments and a summary of each cluster's size and means are written under
    `<output_dir>/behavior_clusters`.
    """
    output_path = f"{output_folder(spark, output_dir)}/behavior_clusters"
    measures_df = materialize(
        Bank(spark, data_dir).profile.select("customer_id", *_MEASURES)
    )
    members_df = store(
        _assign_clusters(_standardise_features(measures_df), clusters),
        f"{output_path}/members",
    )

    means = [F.avg(name).alias(f"mean_{name}") for name in (*_MEASURES, *_FEATURES)]
    summary_df = members_df.groupBy("cluster_id").agg(
        F.count("*").alias("customers_count"), *means
    )
    store(summary_df, f"{output_path}/summary")
    return members_df.drop(*_FEATURES)


def _standardise_features(measures_df: DataFrame) -> DataFrame:
    """Add log-scaled features with mean 0 and variance 1. Constant features are set to 0."""
    log_cols = dict(zip(_FEATURES, map(log_size, _MEASURES)))
    stats = measures_df.select(
        [
            F.array(F.avg(col), F.stddev_pop(col)).alias(name)
            for name, col in log_cols.items()
        ]
    ).first()
    features = {}
    for name, col in log_cols.items():
        mean, stddev = stats[name]
        features[name] = (col - mean) / stddev if stddev else F.lit(0.0)
    return measures_df.withColumns(features)


def _assign_clusters(customers_df: DataFrame, clusters: int) -> DataFrame:
    """Add `cluster_id` using the lowest-cost model from several k-means runs.

    Customers are first binned into a fine grid, with each cell weighted by its customer count.
    Every customer contributes to the fit, but k-means only iterates over the non-empty cells.
    """
    cells = [F.floor(F.col(name) * _CELLS_PER_STDDEV) for name in _FEATURES]
    centroids = [F.avg(name).alias(name) for name in _FEATURES]
    binned_df = customers_df.groupBy(*cells).agg(
        *centroids, F.count("*").alias("weight")
    )
    points_df = _with_feature_vector(
        materialize(binned_df.select(*_FEATURES, "weight"))
    )
    if points_df.count() < 2:
        return customers_df.withColumn("cluster_id", F.lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters,
            weightCol="weight",
            predictionCol="cluster_id",
            maxIter=100,
            tol=2e-3,
            seed=seed,
        ).fit(points_df)

    models = map_concurrently(
        customers_df.sparkSession, fit_kmeans, range(_KMEANS_RUNS)
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_feature_vector(customers_df)).drop("features")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*_FEATURES)))
