"""Compute a monthly price index from repeated price observations of the same offers.

Implements the repeat-sales regression of Bailey, Muth and Nourse (1963). Spark aggregates the
price pairs by district and month pair, and these aggregates are sufficient to build the normal
equations.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.history import DATED_AND_PRICED, with_link_key
from pricetrail.operators.keyed import max_row_per_key


def fit_price_index(history: DataFrame) -> DataFrame:
    """Fit each district's monthly `price_index`, with base 100 in the earliest month of any pair.

    Months not connected to the base month by a chain of price pairs are omitted.
    """
    offers = with_link_key(
        history.where(f"{DATED_AND_PRICED} AND district IS NOT NULL")
    ).selectExpr("*", "trunc(date(upload_date), 'month') AS month")
    offer_window = "OVER (PARTITION BY link_key, district ORDER BY month)"
    return (
        max_row_per_key(
            offers, ("link_key", "district", "month"), ("upload_date", "id"), ["price"]
        )
        .selectExpr(
            "district",
            f"lag(month) {offer_window} AS earlier",
            "month AS later",
            f"ln(double(price) / double(lag(price) {offer_window})) AS growth",
        )
        .where("earlier IS NOT NULL")
        .groupBy("district", "earlier", "later")
        .agg(F.expr("count(*) AS pairs"), F.expr("sum(growth) AS growth"))
        .groupBy("district")
        .applyInPandas(
            _solve_district_index,
            "district string, month date, price_index double, pair_count bigint",
        )
    )


def _solve_district_index(sums: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations for one district, given at most one row per month pair."""
    months, month_idx = np.unique(
        np.concatenate([sums.earlier, sums.later]), return_inverse=True
    )
    earlier, later = np.split(month_idx, 2)
    n_months = len(months)

    pair_counts = np.zeros((n_months, n_months), dtype=np.int64)
    pair_counts[earlier, later] = pair_counts[later, earlier] = sums.pairs
    growth = np.bincount(later, sums.growth, n_months) - np.bincount(
        earlier, sums.growth, n_months
    )

    connected = np.arange(n_months) == 0
    while (
        reachable := connected | pair_counts[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = reachable

    free_idx = np.flatnonzero(connected)[1:]
    laplacian = np.diag(pair_counts.sum(axis=1)) - pair_counts
    log_levels = np.zeros(n_months)
    log_levels[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], growth[free_idx]
    )
    result = {
        "district": sums.district.iloc[0],
        "month": months,
        "price_index": 100 * np.exp(log_levels),
        "pair_count": pair_counts.sum(axis=1),
    }
    return pd.DataFrame(result)[connected]
