"""K-means clustering of stations by location."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.models.inputs import SEED, shard_count
from docktide.storage import materialize, get_checkpoint_dir

MAX_ITERATIONS = 10_000
MAX_ATTEMPTS = 5
# About 0.1 mm. At finer precision, mean positions depend on the order in which trips were summed.
POSITION_DECIMALS = 9


def cluster_stations(
    positions: DataFrame, n_clusters: int = 8, seed: int = SEED
) -> DataFrame:
    """Add ``cluster_id`` and the cluster's center to ``(station, lat, lng)``.

    K-means runs until no center moves. Clusters are numbered from south to north. There are fewer than
    ``n_clusters`` only if there are fewer distinct positions.
    """
    stations = materialize(positions.select("station", "lat", "lng"))
    position = F.array(
        F.round("lat", POSITION_DECIMALS), F.round("lng", POSITION_DECIMALS)
    )
    n_stations, n_positions = stations.agg(
        F.count("*"), F.count_distinct(position)
    ).first()
    if n_positions <= n_clusters or n_clusters == 1:
        assigned = stations.withColumn(
            "cluster", position if n_clusters > 1 else F.lit(0)
        )
    else:
        # K-means initialization depends on partitioning and row order, so make both deterministic.
        n_shards = shard_count(n_stations, min_rows=50_000)
        ordered = stations.repartition(n_shards, "station").sortWithinPartitions(
            "station"
        )
        get_checkpoint_dir(stations.sparkSession)
        assigned = _fit_kmeans(
            ordered.withColumn("features", array_to_vector(position)).checkpoint(),
            n_clusters,
            seed,
        )

    # One row per cluster, so the unpartitioned window is cheap.
    centers = assigned.groupBy("cluster").agg(
        F.avg("lat").alias("center_lat"), F.avg("lng").alias("center_lng")
    )
    numbered = centers.withColumn(
        "cluster_id",
        F.row_number().over(Window.orderBy("center_lat", "center_lng")) - 1,
    )
    joined = assigned.join(F.broadcast(numbered), "cluster")
    return joined.select(
        "station", "lat", "lng", "cluster_id", "center_lat", "center_lng"
    )


def _fit_kmeans(points: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Assign points to clusters, retrying with a new seed if k-means does not converge or leaves a cluster empty.

    Distant outliers use up initialization steps, so ``initSteps`` is set to the number of clusters.
    """
    kmeans = KMeans(
        k=n_clusters,
        predictionCol="cluster",
        initSteps=n_clusters,
        maxIter=MAX_ITERATIONS,
        tol=0.0,
    )
    for attempt in range(MAX_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(points)
        if (
            model.summary.numIter < MAX_ITERATIONS
            and sum(size > 0 for size in model.summary.clusterSizes) == n_clusters
        ):
            return model.transform(points)
    raise RuntimeError(
        f"Found no converged clustering with {n_clusters} non-empty clusters"
    )
