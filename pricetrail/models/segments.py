"""Market segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.districts import with_price_per_m2
from pricetrail.operators.history import get_current_offers
from pricetrail.sources.workspace import checkpoint

FEATURES = {
    "log_surface": "ln(surface)",
    "log_price_per_m2": "ln(price_per_m2)",
    "num_rooms": "double(num_rooms)",
    "year_built": "double(year_built)",
}


def assign_segments(
    history: DataFrame, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Assign a `segment` to each current offer, dropping offers missing any of `FEATURES`.

    Features are standardised to mean 0 and variance 1 so that they are weighted equally.
    """
    current_offers = get_current_offers(
        history, ("price", "surface", "num_rooms", "year_built")
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    offers = checkpoint(
        with_price_per_m2(current_offers)
        .selectExpr("link_key", "id", *feature_exprs)
        .dropna()
    )
    stat_exprs = (f"array(avg({name}), stddev_pop({name}))" for name in FEATURES)
    feature_stats = offers.selectExpr(*stat_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        return offers.withColumn("segment", F.lit(0))
    scaled_cols = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    features_df = offers.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    estimator = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return estimator.fit(features_df).transform(features_df).drop("features")


def describe_segments(segmented_offers: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, in unscaled feature units."""
    means = (F.avg(name).alias(name) for name in FEATURES)
    return segmented_offers.groupBy("segment").agg(
        F.expr("count(*) AS offer_count"), *means
    )
