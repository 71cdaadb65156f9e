"""K-means clustering of markets by product mix."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.sums import sums
from salesloom.schema import MARKET_COLUMNS
from salesloom.session import run_concurrently
from salesloom.sources.storage import checkpoint_preserving_partitions, materialize

log = logging.getLogger(__name__)

_MIXES_PER_PARTITION = 100_000
_MAX_STEPS = 100


def state_mix_clusters(
    sales: DataFrame, n_clusters: int = 4, n_init: int = 4
) -> DataFrame:
    """Cluster markets by each sub-category's share of their revenue, using k-means.

    Markets are weighted equally regardless of size. `distance` is the Euclidean distance to the
    cluster centroid. The best of `n_init` seeded runs is used, and results are deterministic.
    """
    mixes = materialize(_build_market_mix_vectors(sales), "market-mixes")
    n_markets = mixes.count()
    features = mixes.withColumn("features", array_to_vector("mix"))
    if n_markets:
        assignments = _fit_best_kmeans(mixes, n_markets, n_clusters, n_init).transform(
            features
        )
    else:
        assignments = features.withColumn("cluster_id", F.lit(0))
    centroids = assignments.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    # There is one centroid per cluster, so this broadcast cannot grow with the data.
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        *MARKET_COLUMNS,
        "total_revenue",
        "cluster_id",
        """sqrt(aggregate(zip_with(mix, centre, (own, mean) -> pow(own - mean, 2)),
                          0D, (total, part) -> total + part)) AS distance""",
    )


def _build_market_mix_vectors(sales: DataFrame) -> DataFrame:
    """Return each market's revenue shares as an array over all products sold in any market."""
    markets = (
        sales.groupBy(*MARKET_COLUMNS, "sub_category")
        .agg(*sums("revenue"))
        .groupBy(*MARKET_COLUMNS)
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.expr("map_from_entries(collect_list((sub_category, revenue))) AS sold"),
        )
    )
    products = markets.selectExpr("explode(map_keys(sold)) AS product").selectExpr(
        "sort_array(collect_set(product))"
    )
    share_sql = "double(100 * coalesce(sold[product], 0)) / double(100 * total_revenue)"
    return markets.withColumn("products", products.scalar()).selectExpr(
        *MARKET_COLUMNS,
        "total_revenue",
        f"transform(products, product -> {share_sql}) AS mix",
    )


def _fit_best_kmeans(
    mixes: DataFrame, n_markets: int, n_clusters: int, n_init: int
) -> KMeansModel:
    """Fit on distinct mixes, fixing partitioning and row order so seeded runs are reproducible."""
    mix_counts = mixes.groupBy("mix").count()
    training_data = checkpoint_preserving_partitions(
        mix_counts.repartition(n_markets // _MIXES_PER_PARTITION + 1, "mix")
        .sortWithinPartitions("mix")
        .select(array_to_vector("mix").alias("features"), "count")
    )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=n_clusters, seed=seed, maxIter=_MAX_STEPS, tol=1e-9)
        return (
            kmeans.setWeightCol("count")
            .setPredictionCol("cluster_id")
            .fit(training_data)
        )

    fit_tasks = [partial(fit, seed) for seed in range(n_init)]
    best_model = min(
        run_concurrently(mixes.sparkSession, *fit_tasks), key=_model_sort_key
    )
    if best_model.summary.numIter >= _MAX_STEPS:
        log.warning("The clusters did not converge in %d steps", _MAX_STEPS)
    return best_model


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
    return -n_nonempty, round(model.summary.trainingCost, 9)
