"""Anomaly scoring of offers against historical data.

Each signal is scaled so that a typical offer scores 0 and a clear anomaly scores a few points.
The total score is their sum, so it can always be explained by listing the triggered signals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.numbers import price_per_m2
from pricetrail.models.market_type import NEW_BUILD, SECOND_HAND
from pricetrail.operators.history import with_link_key
from pricetrail.operators.keyed import aggregate_per_key, join_per_key
from pricetrail.operators.numbering import running_totals
from pricetrail.sources.workspace import checkpoint

# "3-pok." gives the room count; "M4" includes the kitchen, so subtract one.
_TITLE_ROOMS = r"""coalesce(
    try_cast(regexp_substr(offer_title, r'(?i)\b\d\d?(?=[- ]?pok)') AS int),
    try_cast(regexp_substr(offer_title, r'(?<=\bM)\d\b') AS int) - 1)"""

SIGNALS = {
    "price_level": "abs(log_price - usual_price.centre) / usual_price.spread - 3",
    "surface_for_rooms": "abs(log_surface - usual_surface.centre) / usual_surface.spread - 3",
    "floor_above_roof": "if(floor_num > num_building_floors, 3, 0)",
    "age_against_market": f"""if(
        market = '{NEW_BUILD}' AND year_built < year(upload_date) - 10
        OR market = '{SECOND_HAND}' AND year_built > year(upload_date) + 1, 2, 0)""",
    "title_against_rooms": f"2 * abs({_TITLE_ROOMS} - num_rooms)",
    "price_jump": "4 * abs(ln(price) - ln(stored.price)) - 1",
    "flat_swapped": "10 * abs(log_surface - ln(stored.surface)) - 0.5",
    "restless_link": "ln(versions / 20)",
}

# Above this threshold a signal grows logarithmically, so that it can't dominate the score.
_DAMPING_THRESHOLD = 10
_MIN_GROUP_SIZE = 10


def _add_log_features(offers: DataFrame) -> DataFrame:
    return offers.withColumns(
        {"log_price": F.ln(price_per_m2()), "log_surface": F.ln("surface")}
    )


def _compute_robust_stats(
    offers: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute each key's median and IQR-based standard deviation, which are robust to outliers."""
    spread_sql = "greatest((quartiles[2] - quartiles[0]) / 1.349, 0.05)"
    return (
        offers.groupBy(key)
        .agg(
            F.expr(
                f"percentile_approx({value_col}, array(0.25, 0.5, 0.75)) AS quartiles"
            ),
            F.expr(f"count({value_col}) AS known"),
        )
        .filter(f"known >= {_MIN_GROUP_SIZE}")
        .selectExpr(
            key,
            f"struct(quartiles[1] AS centre, {spread_sql} AS spread) AS {output_col}",
        )
    )


def _join_history_stats(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Join staged rows to their link's latest `stored` row, `versions` and market baselines."""
    link_stats = checkpoint(
        aggregate_per_key(
            with_link_key(history),
            ["link_key"],
            "max(struct(upload_date, id, price, surface, district, num_rooms)) AS stored",
            "count(*) AS versions",
        )
    )
    latest_offers = _add_log_features(link_stats.select("stored.*"))
    stats_by_join_key = {
        "link_key": link_stats,
        "district": _compute_robust_stats(
            latest_offers, "district", "log_price", "usual_price"
        ),
        "num_rooms": _compute_robust_stats(
            latest_offers, "num_rooms", "log_surface", "usual_surface"
        ),
    }
    enriched_df = _add_log_features(with_link_key(staged))
    for join_key, stats_df in stats_by_join_key.items():
        enriched_df = join_per_key(enriched_df, stats_df, [join_key], "left")
    return enriched_df


def _damped_score_sql(score_sql: str) -> str:
    return f"least({score_sql}, {_DAMPING_THRESHOLD}) + log1p(greatest({score_sql} - {_DAMPING_THRESHOLD}, 0))"


def score_anomalies(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Return each staged row's `anomaly_score`, descending rank (`place`) and `reasons`.

    `reasons` lists the triggered signals, highest-scoring first.
    """
    signals_sql = ", ".join(
        f"struct({_damped_score_sql(f'nvl(double({score_sql}), 0)')} AS points, '{name}' AS name)"
        for name, score_sql in SIGNALS.items()
    )
    triggered_sql = (
        f"sort_array(filter(array({signals_sql}), signal -> signal.points > 0), false)"
    )
    scored_df = checkpoint(
        _join_history_stats(staged, history)
        .withColumn("found", F.expr(triggered_sql))
        .selectExpr(
            "id",
            "link_adress",
            "round(aggregate(found.points, 0D, (total, more) -> total + more), 3) AS anomaly_score",
            "array_join(found.name, ',') AS reasons",
        )
    )
    score_counts = (
        scored_df.groupBy("anomaly_score")
        .count()
        .selectExpr("*", "-anomaly_score AS from_top")
    )
    cumulative_counts = running_totals(score_counts, [], ["from_top"], ["count"])
    return join_per_key(scored_df, cumulative_counts, ["anomaly_score"]).selectExpr(
        "count_so_far - count + 1 AS place",
        "id",
        "link_adress",
        "anomaly_score",
        "reasons",
    )
