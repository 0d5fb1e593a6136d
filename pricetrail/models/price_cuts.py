"""Predict from an offer's first observation whether its price will be cut within `CUT_DAYS`."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.functions.numbers import price_per_m2
from pricetrail.models.features import (
    FLAT_COLUMNS,
    FLAT_FEATURES,
    traits,
    with_probability,
)
from pricetrail.operators.history import DATED_AND_PRICED, with_link_key
from pricetrail.operators.keyed import aggregate_per_key, join_per_key
from pricetrail.sources.workspace import checkpoint, materialize

CUT_DAYS = 30
SCORING_START = datetime(2021, 5, 1)

_FEATURES = {
    **{
        name: FLAT_FEATURES[name]
        for name in ("rooms", "building", "state", "ownership")
    },
    "recent": "year_built >= year(first_upload) - 3",
    "market": "market",
    "above_district": "nvl2(x - level, floor(least(greatest(x - level, -0.3), 0.3) / 0.15), NULL)",
}


def label_first_observations(history: DataFrame) -> DataFrame:
    """Label each link's first priced row with `was_cut`, null until its 30-day window closes."""
    priced_offers = with_link_key(history.filter(DATED_AND_PRICED))
    fields_sql = ", ".join(("market", "district", *FLAT_COLUMNS))
    earliest_sql = (
        f"min(struct(upload_date AS first_upload, price, id, {fields_sql})) AS earliest"
    )
    first_observations = checkpoint(
        aggregate_per_key(priced_offers, ["link_key"], earliest_sql)
        .select("link_key", "earliest.*")
        .selectExpr("*", f"first_upload + INTERVAL {CUT_DAYS} DAYS AS deadline")
    )
    first_prices = first_observations.selectExpr(
        "link_key", "first_upload", "deadline", "price AS first_price"
    )
    cut_links = (
        priced_offers.groupBy("link_key", "upload_date")
        .agg(F.expr("min(price) AS price"))
        .join(first_prices, "link_key")
        .filter(
            "price < first_price AND upload_date > first_upload AND upload_date <= deadline"
        )
        .selectExpr("link_key", "true AS cut")
        .distinct()
    )
    is_window_closed = (
        F.col("deadline") <= history.selectExpr("max(upload_date)").scalar()
    )
    return first_observations.join(cut_links, "link_key", "left").withColumn(
        "was_cut", F.when(is_window_closed, F.isnotnull("cut"))
    )


def predict_cuts(
    history: DataFrame, scoring_start: datetime = SCORING_START
) -> DataFrame:
    """Predict `cut_probability` for each link first seen on or after `scoring_start`.

    The model is trained only on links whose 30-day window had closed by then, so its predictions
    can be evaluated against `was_cut`.
    """
    links = checkpoint(
        label_first_observations(history).withColumn("x", F.ln(price_per_m2()))
    )
    first_upload = F.col("first_upload")
    is_train = first_upload < timestamp_ntz_literal(
        scoring_start - timedelta(days=CUT_DAYS)
    )
    district_means = (
        links.filter(is_train).groupBy("district").agg(F.expr("avg(x) AS level"))
    )
    joined_df = join_per_key(links, materialize(district_means), ["district"], "left")
    features_df = joined_df.withColumn("traits", traits(_FEATURES))
    return with_probability(
        features_df.filter(is_train & F.isnotnull("was_cut")).withColumnRenamed(
            "was_cut", "label"
        ),
        features_df.filter(first_upload >= timestamp_ntz_literal(scoring_start)),
        "cut_probability",
        penalty=0.05,
    ).select("link_key", "first_upload", "was_cut", "cut_probability")
