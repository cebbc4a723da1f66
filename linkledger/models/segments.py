"""Cluster links by visitor behaviour: paying, abandoning payment, playing or staying inactive."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.aggregates import sum_views_where
from linkledger.operators.visitors import (
    LINK_KEY,
    extract_participant_facts,
    aggregate_views_per_visitor,
    left_join_participants,
)
from linkledger.session import checkpoint

# Maps each feature (a share of a link's views) to the participant flag it is computed from.
SHARE_FEATURES = {
    "lead_share": "is_lead",
    "paid_share": "is_paid",
    "abandoned_share": "is_abandoned",
    "finished_share": "is_finished",
}


def link_behaviour_features(
    views: DataFrame, participants: DataFrame, min_views: int = 20
) -> DataFrame:
    """Compute the share features for links with at least ``min_views`` views, as smaller samples are too noisy."""
    return (
        left_join_participants(
            aggregate_views_per_visitor(views, *LINK_KEY),
            extract_participant_facts(participants),
        )
        .groupBy(*LINK_KEY)
        .agg(
            F.sum("views").alias("views"),
            *(
                (sum_views_where(F.col(flag)) / F.sum("views")).alias(feature)
                for feature, flag in SHARE_FEATURES.items()
            ),
        )
        .where(F.col("views") >= min_views)
    )


def segment_links(
    link_features: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Add each link's ``segment``, using the lowest-cost of several k-means runs over all tenants' links."""
    feature_vectors = checkpoint(link_features).withColumn(
        "features", array_to_vector(F.array(*SHARE_FEATURES))
    )
    if feature_vectors.isEmpty():
        return link_features.withColumn("segment", F.lit(0))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments, maxIter=30, tol=1e-3, solver="row", predictionCol="segment"
    )
    models = [kmeans.setSeed(seed).fit(feature_vectors) for seed in range(num_restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(feature_vectors).drop("features")


def segment_centres(segmented_links: DataFrame) -> DataFrame:
    """Return the link count and mean share features for each segment."""
    return segmented_links.groupBy("segment").agg(
        F.count("*").alias("links"),
        *(F.avg(name).alias(name) for name in SHARE_FEATURES),
    )
