"""Price statistics by district.

Districts can be heavily skewed, so a district's offers are never shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.numbers import price_per_m2
from pricetrail.operators.history import get_current_offers, with_link_key
from pricetrail.operators.keyed import max_row_per_key
from pricetrail.operators.medians import exact_median
from pricetrail.operators.trailing import add_trailing_sums
from pricetrail.settings import HORIZONS
from pricetrail.sources.workspace import checkpoint

# Report placeholders for a rolled-up dimension and a null value.
ALL, NONE = "(all)", "(none)"


def with_price_per_m2(offers: DataFrame) -> DataFrame:
    """Filter to offers with a positive price and surface, and add `price_per_m2`."""
    return offers.filter("price > 0 AND surface > 0").withColumn(
        "price_per_m2", price_per_m2()
    )


def price_rollup(history: DataFrame) -> DataFrame:
    """Aggregate current asking prices by district, rooms and market, with subtotals and a total."""
    keys = ("district", "rooms", "market")
    current_offers = get_current_offers(
        history, ("district", "num_rooms", "market", "price", "surface")
    )
    offers = checkpoint(
        with_price_per_m2(current_offers)
        .selectExpr(
            "district", "string(num_rooms) AS rooms", "market", "price", "price_per_m2"
        )
        .fillna(NONE)
    )
    rollup_rows = offers.selectExpr(
        f"""stack(4, district, rooms, market,
                     district, rooms, '{ALL}',
                     district, '{ALL}', '{ALL}',
                     '{ALL}', '{ALL}', '{ALL}') AS ({", ".join(keys)})""",
        "price",
        "price_per_m2",
    )
    price_stats = rollup_rows.groupBy(*keys).agg(
        F.expr("count(*) AS offer_count"),
        F.expr("min(price) AS min_price"),
        F.expr("max(price) AS max_price"),
        F.expr("double(sum(price)) / count(*) AS avg_price"),
    )
    medians = exact_median(rollup_rows, keys, "price_per_m2")
    return price_stats.join(
        medians.selectExpr(*keys, "median AS median_price_per_m2"), list(keys)
    )


def month_end_prices(history: DataFrame, valid_days: int = 90) -> DataFrame:
    """Return the active offer count and median price per m² by district and month end.

    History doesn't record withdrawals, so a row counts as active until the link's next row, for
    at most `valid_days`.
    """
    dated_offers = history.filter("upload_date IS NOT NULL").selectExpr(
        "*", "last_day(date(upload_date)) AS first_end"
    )
    latest_per_month = max_row_per_key(
        with_link_key(dated_offers),
        keys=("link_key", "first_end"),
        order=("upload_date", "id"),
        keep=("district", "price", "surface"),
    ).selectExpr(
        "*",
        "lead(first_end) OVER (PARTITION BY link_key ORDER BY first_end) AS next_end",
    )
    active_offers = checkpoint(
        with_price_per_m2(latest_per_month.filter("district IS NOT NULL"))
        .selectExpr("*", f"explode(sequence(0, {valid_days // 28})) AS months_later")
        .withColumn(
            "month_end", F.expr("last_day(add_months(first_end, months_later))")
        )
        .filter(f"datediff(month_end, date(upload_date)) <= {valid_days}")
        .filter("next_end IS NULL OR month_end < next_end")
        .filter(
            F.col("month_end") <= dated_offers.selectExpr("max(first_end)").scalar()
        )
        .select("month_end", "district", "price_per_m2")
    )
    window = "OVER (PARTITION BY district ORDER BY month_end)"
    is_consecutive_month = (
        f"lag(month_end) {window} = last_day(add_months(month_end, -1))"
    )
    return exact_median(
        active_offers, ("month_end", "district"), "price_per_m2"
    ).selectExpr(
        "month_end",
        "district",
        "row_count AS offer_count",
        "median AS median_price_per_m2",
        f"if({is_consecutive_month}, lag(median) {window}, NULL) AS previous_median",
    )


def trailing_prices(
    history: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return daily and trailing N-month mean prices per m² by district and upload day."""
    daily_totals = (
        with_price_per_m2(history.dropna(subset=["district", "upload_date"]))
        .groupBy("district", F.expr("date(upload_date) AS upload_day"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("CAST(sum(price_per_m2) AS decimal(38,16)) AS total"),
        )
    )
    sums = add_trailing_sums(
        daily_totals, "district", "upload_day", ("total", "row_count"), horizons
    )
    return sums.selectExpr(
        "district",
        "upload_day",
        "row_count",
        "double(total) / row_count AS avg_day",
        *(
            f"try_divide(double(total_{n}m), row_count_{n}m) AS avg_{n}m"
            for n in horizons
        ),
    )
