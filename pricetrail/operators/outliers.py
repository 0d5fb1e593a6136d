"""Detect mistyped prices with iterative sigma clipping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.districts import with_price_per_m2
from pricetrail.operators.keyed import join_per_key
from pricetrail.sources.workspace import materialize

_EMPTY_BANDS = "CAST(array() AS array<struct<centre:double,reach:double>>)"
_IS_OUTSIDE_BAND = "band -> abs(x - band.centre) > band.reach"


def find_outliers(history: DataFrame, num_stddevs: float = 3.5) -> DataFrame:
    """Find outliers by sigma clipping each district's log price per square metre to convergence.

    Each iteration removes the rows more than `num_stddevs` standard deviations from the mean of
    the remaining rows. Rows are never rewritten: the only state is a short list of clipping bands
    per district, and each iteration is one aggregation over the districts yet to converge.
    """
    log_prices = materialize(
        with_price_per_m2(history.filter("district IS NOT NULL")).selectExpr(
            "id", "district", "price_per_m2", "ln(price_per_m2) AS x"
        )
    )
    inliers = log_prices.selectExpr("*", f"{_EMPTY_BANDS} AS bands")
    converged_bands = []
    while True:
        district_bands = materialize(_update_bands(inliers, num_stddevs))
        converged_bands.append(district_bands.filter("NOT is_trimmed"))
        active_districts = district_bands.filter("is_trimmed")
        if active_districts.isEmpty():
            break
        prices_with_bands = join_per_key(log_prices, active_districts, ["district"])
        inliers = prices_with_bands.filter(f"NOT exists(bands, {_IS_OUTSIDE_BAND})")

    return (
        join_per_key(log_prices, reduce(DataFrame.union, converged_bands), ["district"])
        .selectExpr(
            "*",
            f"int(array_position(transform(bands, {_IS_OUTSIDE_BAND}), true)) AS pass",
        )
        .filter("pass > 0")
        .selectExpr(
            "id",
            "district",
            "price_per_m2",
            "pass AS removed_in",
            "if(x > bands[pass - 1].centre, 'high', 'low') AS side",
        )
    )


def _update_bands(inliers: DataFrame, num_stddevs: float) -> DataFrame:
    """Return each district's bands, appending a new band if it excludes any current inlier."""
    has_outliers = "low < high AND greatest(centre - low, high - centre) > reach"
    return (
        inliers.groupBy("district", "bands")
        .agg(
            F.expr("avg(x) AS centre"),
            F.expr(f"{num_stddevs}D * stddev_pop(x) AS reach"),
            F.expr("min(x) AS low"),
            F.expr("max(x) AS high"),
        )
        .selectExpr(
            "district",
            f"{has_outliers} AS is_trimmed",
            "if(is_trimmed, array_append(bands, struct(centre, reach)), bands) AS bands",
        )
    )
