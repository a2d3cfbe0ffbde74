"""Cluster respondents into segments with similar maturity across sections."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, expr, lit

from formlake.session import truncate_lineage, run_together

NUM_SEGMENTS = 4
# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
NUM_INITIALIZATIONS = 3


def maturity_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each respondent's ``ratings`` count and ``profile``, an array of mean ratings by section.

    Sections are sorted in code point order. Missing sections are imputed with the mean across the
    other respondents, so that not being asked isn't mistaken for low maturity.
    """
    respondent_means = ratings.groupBy("respondent_id", "section_key").agg(
        count("*").alias("ratings"), expr("sum(rating) / count(*) AS mean")
    )
    section_means = (
        respondent_means.groupBy("section_key")
        .agg(avg("mean").alias("mean"))
        .agg(expr("sort_array(collect_list(struct(section_key, mean)))"))
    )
    return (
        respondent_means.groupBy("respondent_id")
        .agg(
            F.sum("ratings").alias("ratings"),
            expr("map_from_entries(collect_list(struct(section_key, mean))) AS own"),
        )
        .withColumn("typical", section_means.scalar())
        .selectExpr(
            "respondent_id",
            "ratings",
            "transform(typical, each -> coalesce(own[each.section_key], each.mean)) AS profile",
        )
    )


def with_segments(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster the profiles with k-means and add ``segment``, numbered in ascending order of maturity."""
    features = truncate_lineage(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    if features.isEmpty():
        return features.selectExpr(*profiles.columns, "0 AS segment")
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
        for seed in range(NUM_INITIALIZATIONS)
    )
    models = run_together(
        features.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_means = [centroid.mean() for centroid in best_model.clusterCenters()]
    sorted_cluster_ids = sorted(
        range(len(centroid_means)), key=centroid_means.__getitem__
    )
    segment = (array_position(lit(sorted_cluster_ids), col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(features).select(
        *profiles.columns, segment.alias("segment")
    )
