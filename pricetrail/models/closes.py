"""Predict the next return from trailing averages, with one least-squares model for all tickers."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.quote_archive import get_daily_closes
from pricetrail.operators.quote_averages import DAILY_KEYS
from pricetrail.operators.trailing import add_trailing_sums
from pricetrail.settings import HORIZONS
from pricetrail.sources.workspace import checkpoint

TEST_START_DATE = date(2021, 1, 1)
FEATURES = tuple(f"above_{months}m" for months in HORIZONS)


def build_close_features(quotes: DataFrame) -> DataFrame:
    """Return each positive daily close, its log ratios to its trailing means and the next close."""
    closes = (
        get_daily_closes(quotes).filter("close_price > 0").selectExpr("*", "1 AS days")
    )
    window_sql = "OVER (PARTITION BY ticker ORDER BY trade_date)"
    log_ratio_exprs = (
        f"ln(double(close_price) / try_divide(double(close_price_{n}m), days_{n}m)) AS {name}"
        for n, name in zip(HORIZONS, FEATURES)
    )
    return (
        add_trailing_sums(closes, *DAILY_KEYS, ("close_price", "days"), HORIZONS)
        .selectExpr(
            *DAILY_KEYS,
            "close_price",
            f"lead(close_price) {window_sql} AS next_close",
            f"lead(trade_date) {window_sql} AS next_date",
            *log_ratio_exprs,
        )
        .dropna(subset=FEATURES)
    )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> dict[str, float | None]:
    """Return the OLS `intercept` and each feature's slope, or all None if the fit isn't unique.

    A single aggregation computes the means and covariances. Only those are collected to solve the
    normal equations on the driver.
    """
    columns = (*feature_cols, target_col)
    covariances_sql = ", ".join(
        f"covar_pop({a}, {b})" for a in feature_cols for b in columns
    )
    means_sql = ", ".join(f"avg({column})" for column in columns)
    summary = df.selectExpr(
        "count(*)", f"array({means_sql})", f"array({covariances_sql})"
    )
    count, means, covariances = summary.first()
    terms = ("intercept", *feature_cols)
    if count <= len(feature_cols):
        return dict.fromkeys(terms)
    augmented_matrix = np.reshape(covariances, (len(feature_cols), len(columns)))
    eigenvalues = np.linalg.eigvalsh(augmented_matrix[:, :-1])
    if eigenvalues[0] <= max(eigenvalues[-1] * 1e-12, 1e-24):
        return dict.fromkeys(terms)
    slopes = np.linalg.solve(augmented_matrix[:, :-1], augmented_matrix[:, -1])
    return dict(zip(terms, map(float, (means[-1] - slopes @ means[:-1], *slopes))))


def forecast_closes(
    quotes: DataFrame, test_start: date = TEST_START_DATE
) -> tuple[DataFrame, DataFrame]:
    """Return predictions from `test_start` onward, and the coefficients fitted on earlier data."""
    features_df = checkpoint(build_close_features(quotes))
    examples = features_df.filter(F.col("next_date") < test_start).selectExpr(
        "*", "ln(double(next_close) / double(close_price)) AS next_return"
    )
    coefficients = fit_least_squares(examples, FEATURES, "next_return")
    coef_cols = {
        term: F.lit(value).cast("double") for term, value in coefficients.items()
    }
    predicted_return = sum(
        (F.col(name) * coef_cols[name] for name in FEATURES), coef_cols["intercept"]
    )
    forecast_df = features_df.filter(F.col("trade_date") >= test_start).select(
        *DAILY_KEYS,
        "close_price",
        "next_close",
        (F.col("close_price") * F.exp(predicted_return)).alias("predicted_close"),
    )
    coefficients_df = (
        quotes.sparkSession.range(0, 1, 1, 1).withColumns(coef_cols).drop("id")
    )
    return forecast_df, coefficients_df
