"""Cluster accounts into trading styles by trade frequency, trade size, instrument count and buy/sell mix."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from lotwise.models.training import bounded, build_feature_vector
from lotwise.operators.fills import is_sell, priced_fills, submission_day, traded_value
from lotwise.storage.scratch import checkpoint
from lotwise.storage.tables import replace_table

# The first four features span orders of magnitude, so they are log-transformed.
PROFILE_FEATURES = ("fills", "mean_value", "instruments", "fills_per_day", "sell_share")
_MAX_LOG_VALUE = 710


def build_trading_profiles(orders: DataFrame) -> DataFrame:
    """Compute the profile features of each account with at least one priced fill."""
    return (
        priced_fills(orders)
        .groupBy("account_id")
        .agg(
            count("*").alias("fills"),
            avg(traded_value()).alias("mean_value"),
            count_distinct("instrument").alias("instruments"),
            (count("*") / count_distinct(submission_day())).alias("fills_per_day"),
            (count_if(is_sell()) / count("*")).alias("sell_share"),
        )
    )


def segment_investors(
    orders: DataFrame, output_folder: str, num_segments: int = 5
) -> DataFrame:
    """Return the trading profiles with a `segment` assigned by k-means on the standardised features.

    Writes `segment_scaling` (each feature's mean and standard deviation) and `segment_centres` (in standardised units).
    """
    profiles = checkpoint(
        build_trading_profiles(orders).sortWithinPartitions("account_id")
    )
    scaling_stats = replace_table(
        _compute_scaling_stats(profiles), f"{output_folder}/segment_scaling"
    )
    scaled_features = {
        row.trait: (
            (_transform_feature(row.trait) - row.mean) / row.deviation
            if row.deviation
            else lit(0.0)
        )
        for row in scaling_stats.collect()
    }
    features_df = profiles.select("*", build_feature_vector(scaled_features))
    if profiles.isEmpty():
        assignments = features_df.withColumn("segment", lit(0))
    else:
        kmeans = KMeans(
            k=num_segments,
            seed=0,
            initSteps=3,
            maxIter=50,
            tol=0.02,
            predictionCol="segment",
        )
        assignments = kmeans.fit(features_df).transform(features_df)
    centroids = assignments.groupBy("segment").agg(
        count("*").alias("accounts"),
        *(avg(value).alias(feature) for feature, value in scaled_features.items()),
    )
    replace_table(centroids, f"{output_folder}/segment_centres")
    return assignments.select("account_id", *PROFILE_FEATURES, "segment")


def _transform_feature(feature: str) -> Column:
    return (
        col(feature)
        if feature == "sell_share"
        else bounded(log(feature), _MAX_LOG_VALUE)
    )


def _compute_scaling_stats(profiles: DataFrame) -> DataFrame:
    def build_stats_struct(feature: str) -> Column:
        value = _transform_feature(feature)
        stddev = when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
        return struct(
            lit(feature).alias("trait"),
            avg(value).alias("mean"),
            stddev.alias("deviation"),
        )

    return profiles.agg(
        array(*map(build_stats_struct, PROFILE_FEATURES)).alias("traits")
    ).select(inline("traits"))
