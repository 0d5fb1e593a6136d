"""Fair asking price model: log price per m² as the sum of location and feature effects.

Location effects are joined from lookup tables, so every district and borough gets its own
regardless of cardinality. Non-location features are fitted with ridge regression.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.models.features import (
    FLAT_FEATURES,
    fit_and_save_pipeline,
    new_model_version_dir,
    traits,
    unstaged_offers,
)
from pricetrail.operators.districts import with_price_per_m2
from pricetrail.operators.keyed import join_per_key
from pricetrail.sources.workspace import materialize

# Default price per square metre when there are no priced offers to train on.
FALLBACK_PRICE_PER_M2 = 10_000

# `age` controls for market drift, so that offers can be valued at current prices.
_FEATURES = {**FLAT_FEATURES, "market": "market", "age": "days_ago DIV 91"}
_LOCATION_KEYS = {"district": ("district",), "borough": ("district", "borough")}

# Clip labels to within a factor of two of the district median, so that outliers (such as a
# price off by a factor of ten) don't distort the fit.
_LABEL_BOUND = math.log(2)


class PriceModel(NamedTuple):
    """The fitted regression pipeline, global baseline and per-location offsets from it."""

    traits: PipelineModel
    overall: float
    levels: dict[str, DataFrame]


def train(history: DataFrame, staged: DataFrame, model_dir: str) -> str | None:
    """Train a model on current priced offers, excluding staged links.

    Save it in a new subdirectory of `model_dir` and return that path, or return None if there
    is no training data.
    """
    offers = unstaged_offers(history, staged, "price", "market", "district", "borough")
    latest_date = history.selectExpr("date(max(upload_date))").scalar()
    training_df = materialize(
        with_price_per_m2(offers)
        .withColumn("days_ago", F.datediff(latest_date, F.to_date("upload_date")))
        .withColumn("traits", traits(_FEATURES))
        .selectExpr(
            "district",
            "nullif(borough, '') AS borough",
            "traits",
            "ln(price_per_m2) AS x",
        )
    )
    global_median = training_df.selectExpr("percentile_approx(x, 0.5)").first()[0]
    if global_median is None:
        return None

    version_dir = new_model_version_dir(model_dir)
    labelled = materialize(_label_district_residuals(training_df, global_median))
    estimator = LinearRegression(regParam=0.005, solver="l-bfgs", maxIter=15, tol=1e-4)
    predictions = fit_and_save_pipeline(
        labelled, estimator, f"{version_dir}/traits"
    ).transform(labelled)
    residuals = materialize(
        predictions.selectExpr(
            "district",
            "borough",
            f"usual + label - prediction - {global_median}D AS rest",
        )
    )
    for name, keys in _LOCATION_KEYS.items():
        _smoothed_location_effects(residuals, keys).write.parquet(
            f"{version_dir}/{name}"
        )
        effects = history.sparkSession.read.parquet(f"{version_dir}/{name}")
        residuals = join_per_key(residuals, effects, keys, "left").selectExpr(
            "district", "borough", "rest - nvl(level, 0) AS rest"
        )
    history.sparkSession.sql(f"SELECT {global_median}D AS level").write.parquet(
        f"{version_dir}/overall"
    )
    return version_dir


def load(spark: SparkSession, version_dir: str) -> PriceModel:
    """Load the model that `train` saved in `version_dir`."""
    return PriceModel(
        PipelineModel.load(f"{version_dir}/traits"),
        spark.read.parquet(f"{version_dir}/overall").first().level,
        {name: spark.read.parquet(f"{version_dir}/{name}") for name in _LOCATION_KEYS},
    )


def predict(model: PriceModel | None, offers: DataFrame) -> DataFrame:
    """Return `predicted_price` for offers with a positive surface.

    Unseen locations get a zero location effect.
    """
    valid_offers = offers.filter("surface > 0").selectExpr("*", "0 AS days_ago")
    if model is None:
        fallback_expr = f"double(surface) * {FALLBACK_PRICE_PER_M2} AS predicted_price"
        return valid_offers.selectExpr("id", "price", fallback_expr)
    predictions = model.traits.transform(
        valid_offers.withColumn("traits", traits(_FEATURES))
    )
    for name, keys in _LOCATION_KEYS.items():
        effects = model.levels[name].withColumnRenamed("level", f"{name}_level")
        predictions = join_per_key(predictions, effects, keys, "left")
    baseline_expr = f"{model.overall}D + nvl(district_level, 0) + nvl(borough_level, 0)"
    return predictions.selectExpr(
        "id",
        "price",
        f"double(surface) * exp({baseline_expr} + prediction) AS predicted_price",
    )


def _label_district_residuals(
    training_df: DataFrame, global_median: float
) -> DataFrame:
    """Add the district median as `usual` and the clipped residual from it as `label`.

    Null districts and those with fewer than three rows fall back to the global median.
    """
    medians = training_df.groupBy("district").agg(
        F.expr("if(count(*) > 2, percentile_approx(x, 0.5), NULL) AS median")
    )
    return (
        join_per_key(training_df, medians, ["district"], "left")
        .selectExpr("*", f"nvl(median, {global_median}D) AS usual")
        .selectExpr(
            "*", f"least(greatest(x - usual, -{_LABEL_BOUND}), {_LABEL_BOUND}) AS label"
        )
    )


def _smoothed_location_effects(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each location's mean residual, with empirical Bayes shrinkage towards 0."""
    location_stats = materialize(
        residuals.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            *map(
                F.expr,
                ("avg(rest) AS mean", "var_samp(rest) AS noise", "count(*) AS offers"),
            )
        )
    )
    within_var_expr = "nvl(avg(noise), 0)"
    between_var_expr = (
        f"greatest(avg(mean * mean) - {within_var_expr} * avg(1 / offers), 1e-9)"
    )
    within_var, between_var = location_stats.selectExpr(
        within_var_expr, between_var_expr
    ).first()
    return location_stats.selectExpr(
        *keys, f"mean * offers / (offers + {within_var / between_var}D) AS level"
    )
