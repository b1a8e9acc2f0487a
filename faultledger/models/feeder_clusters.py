"""Cluster feeders with k-means by their distribution of fault causes, such as tree-prone or storm-prone."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.operators.cleaning import faults
from faultledger.session import run_concurrently
from faultledger.sources.datasets import create_small_dataframe
from faultledger.sources.schemas import FEEDER_KEY
from faultledger.sources.scratch import materialise

MEMBERS_SCHEMA = (
    "edb string, feeder_id bigint, faults bigint, cluster_id int, distance double"
)
CLUSTERS_SCHEMA = "cluster_id int, feeders bigint, mean_profile map<string, double>"


class ClusteringResult(NamedTuple):
    """Each feeder's cluster assignment and distance to the centroid, and each cluster's size and centroid."""

    members: DataFrame
    clusters: DataFrame


def cluster_feeders(
    outages: DataFrame,
    num_clusters: int = 4,
    min_faults: int = 5,
    num_runs: int = 3,
    seed: int = 0,
) -> ClusteringResult:
    """Cluster feeders with at least ``min_faults`` faults by the proportion of their faults due to each cause.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` runs is kept.
    """
    spark = outages.sparkSession
    cause_counts = materialise(
        faults(outages, *FEEDER_KEY)
        .groupBy(*FEEDER_KEY, "cause_normalised")
        .count()
        .groupBy(*FEEDER_KEY)
        .agg(
            F.sum("count").alias("faults"),
            F.map_from_entries(
                F.collect_list(F.struct("cause_normalised", "count"))
            ).alias("by_cause"),
        )
        .filter(F.col("faults") >= min_faults)
    )
    causes = sorted(
        cause
        for (cause,) in cause_counts.select(F.explode(F.map_keys("by_cause")))
        .distinct()
        .collect()
    )
    if not causes:
        return ClusteringResult(
            create_small_dataframe(spark, [], MEMBERS_SCHEMA),
            create_small_dataframe(spark, [], CLUSTERS_SCHEMA),
        )

    counts = (
        F.coalesce(F.try_element_at("by_cause", F.lit(cause)), F.lit(0))
        for cause in causes
    )
    profile = F.array(*(count / F.col("faults") for count in counts))
    profiles = cause_counts.withColumns(
        {"profile": profile, "features": array_to_vector(profile)}
    )

    def fit_kmeans(run_index: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than clusters.
        return KMeans(
            k=num_clusters,
            seed=seed + run_index,
            solver="row",
            predictionCol="cluster_id",
        ).fit(profiles)

    best_model = min(
        run_concurrently(spark, fit_kmeans, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    assignments = best_model.transform(profiles)

    # The model's cluster centres lag its assignments by one iteration, so recompute the centroids.
    centroid = F.array(*(F.avg(F.col("profile")[i]) for i in range(len(causes))))
    centroids = materialise(
        assignments.groupBy("cluster_id").agg(
            F.count("*").alias("feeders"), centroid.alias("mean")
        )
    )
    squared_diffs = (
        (F.col("profile")[i] - F.col("mean")[i]) ** 2 for i in range(len(causes))
    )
    distance = F.sqrt(sum(squared_diffs)).alias("distance")
    return ClusteringResult(
        assignments.join(centroids, "cluster_id").select(
            *FEEDER_KEY, "faults", "cluster_id", distance
        ),
        centroids.select(
            "cluster_id",
            "feeders",
            F.map_from_arrays(F.lit(causes), "mean").alias("mean_profile"),
        ),
    )
