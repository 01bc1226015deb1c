"""K-means clustering of communes by their facility mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from careatlas.registry import Registry
from careatlas.session import checkpoint_to_shared_dir

_MAX_ITERATIONS = 100
_MAX_FIT_ATTEMPTS = 20
# Convergence threshold on centroid movement, measured in facility group shares.
_TOLERANCE = 1e-3


def build_commune_profiles(registry: Registry) -> DataFrame:
    """Return each commune's facility row count and ``profile``, the share of each facility group in rule order."""
    shares = [
        avg((col("groupe") == group).cast("double"))
        for group in registry.settings.facility_rules.groups
    ]
    profiles_df = registry.facilities.groupBy("code_insee").agg(
        count("code_insee").alias("nb_etablissements"), array(*shares).alias("profile")
    )
    return profiles_df.filter(col("nb_etablissements") > 0)


def cluster_communes(registry: Registry, max_clusters: int = 6) -> DataFrame:
    """Assign each commune a zero-based ``cluster`` using k-means on the profiles. Communes are weighted equally."""
    features = array_to_vector("profile")
    communes_df = checkpoint_to_shared_dir(build_commune_profiles(registry))
    # Most communes have one or two facilities, so there are far fewer distinct profiles than communes.
    profiles_df = checkpoint_to_shared_dir(
        communes_df.groupBy("profile").count().sortWithinPartitions("profile")
    )
    num_clusters = min(max_clusters, profiles_df.count())
    if num_clusters < 2:
        clustered_df = communes_df.withColumn("cluster", lit(0))
    else:
        model = _fit_kmeans_with_restarts(
            profiles_df.withColumn("features", features), num_clusters
        )
        clustered_df = model.transform(communes_df.withColumn("features", features))
    return clustered_df.select("code_insee", "nb_etablissements", "cluster")


def _fit_kmeans_with_restarts(profiles_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, reinitializing from distinct random profiles whenever a cluster ends up empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            weightCol="count",
            predictionCol="cluster",
            initMode="random" if attempt else "k-means||",
            seed=attempt,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(profiles_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_FIT_ATTEMPTS} starts"
    )
