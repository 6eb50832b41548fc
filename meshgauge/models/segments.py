"""Behavioural segmentation of homes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import profile, radios
from meshgauge.functions.values import flag, length_or_zero, named, record
from meshgauge.session import materialize


def home_segments(staged: DataFrame, n_segments: int = 6, seed: int = 7) -> DataFrame:
    """Cluster homes by activity, size, failures and channel churn using k-means.

    Activity and size are log-transformed so that an outlier, such as a home stuck in a loop,
    does not dominate a feature. All four features are standardized.
    """
    run_metrics = staged.dropna(subset="locationid").select(
        "locationid",
        *named(
            nodes=length_or_zero("topology.id"),
            failed=flag(~F.col("status").eqNullSafe(profile.SUCCEEDED)),
            changed=flag(radios.has_retuned_pair()),
        ),
    )
    homes = materialize(
        run_metrics.groupBy("locationid").agg(
            *named(
                row_count=F.count("*"),
                avg_nodes=F.avg("nodes"),
                failure_share=F.avg("failed"),
                change_share=F.avg("changed"),
            )
        )
    )
    features = [
        F.log("row_count"),
        F.log1p("avg_nodes"),
        F.col("failure_share"),
        F.col("change_share"),
    ]
    feature_stats = homes.agg(
        *(
            record(mean=F.avg(x), spread=F.stddev_pop(x), varies=F.min(x) < F.max(x))
            for x in features
        )
    ).first()
    scaled_features = [
        (feature - stats.mean) / stats.spread
        for feature, stats in zip(features, feature_stats)
        if stats.varies
    ]
    if not scaled_features:
        return homes.withColumn("segment", F.lit(0))

    features_df = homes.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
