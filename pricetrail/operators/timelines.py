"""Skew-resistant row numbering, lag and lead over per-key timelines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_timeline_columns(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    skip_repeats: bool = False,
) -> DataFrame:
    """Add a 1-based `position`, `previous_value` and `next_time` per key, ordered by time.

    Timestamps must be unique per key. Rows with a null key or timestamp are dropped. With
    `skip_repeats`, rows with the same value as the previous row are also dropped.

    Only the first row of each hour enters the per-key window, carrying that hour's aggregates, so
    partition size is bounded by the number of hours. Only the remaining rows need to be joined back.
    """
    skip_condition = f"{value_col} <=> previous_value" if skip_repeats else "false"
    bucketed = _add_hour_bucket(df, time_col).filter(
        f"{key_col} IS NOT NULL AND _hour IS NOT NULL"
    )
    ranked = _rank_within_hour(bucketed, key_col, time_col, value_col, skip_condition)

    key_window = f"OVER (PARTITION BY {key_col} ORDER BY _hour)"
    first_rows = (
        ranked.filter("_place = 1")
        .withColumn(
            "previous_value",
            F.expr(f"lag(if(_size = 1, {value_col}, _last_value)) {key_window}"),
        )
        .withColumn("_is_skipped", F.expr(skip_condition))
        .filter("_size > 1 OR NOT _is_skipped")
        .selectExpr(
            "* EXCEPT (_place)",
            f"sum(_size - int(_is_skipped)) {key_window} - _size AS _offset",
            f"lead(if(_is_skipped, next_time, {time_col})) {key_window} AS _time_after",
        )
    )
    hour_offsets = first_rows.filter("_size > 1").select(
        key_col, "_hour", "_offset", "_time_after"
    )
    # These rows are already sorted for a merge join. A broadcast would join each key in one task.
    remaining_rows = ranked.filter("_place > 1").join(
        hour_offsets.hint("merge"), [key_col, "_hour"]
    )

    lag_lead_exprs = ("previous_value", "nvl(next_time, _time_after) AS next_time")
    return (
        first_rows.filter("NOT _is_skipped")
        .selectExpr(*df.columns, "_offset + 1 AS position", *lag_lead_exprs)
        .union(
            remaining_rows.selectExpr(*df.columns, "_offset + _place", *lag_lead_exprs)
        )
    )


def _add_hour_bucket(df: DataFrame, time_col: str) -> DataFrame:
    """Add `_hour` and `_is_busy`: true if the hour has multiple timestamps across keys, else null."""
    bucketed = df.selectExpr(
        "*", f"unix_date(date({time_col})) * 24 + hour({time_col}) AS _hour"
    )
    hours = bucketed.groupBy("_hour").agg(
        F.expr(f"min({time_col}) < max({time_col}) AS _is_busy")
    )
    # Safe to broadcast: at most one row per hour, regardless of row count or key cardinality.
    return bucketed.join(F.broadcast(hours.filter("_is_busy")), "_hour", "left")


def _rank_within_hour(
    df: DataFrame, key_col: str, time_col: str, value_col: str, skip_condition: str
) -> DataFrame:
    """Add the row number (`_place`) and row count (`_size`) within each (key, hour) group.

    Rows flagged `_is_busy` also get `previous_value`, `next_time` and `_last_value` within the
    group. All other groups have a single row and need no shuffle. The first row of a group is
    never skipped here, because its previous value is in an earlier hour.
    """
    singletons = df.filter("_is_busy IS NULL").selectExpr(
        "*", "1 AS _place", "1L AS _size"
    )
    hour_window = f"PARTITION BY {key_col}, _hour ORDER BY {time_col}"
    unbounded_window = (
        f"{hour_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    ranked = (
        df.filter("_is_busy")
        .selectExpr(
            "*",
            f"row_number() OVER ({hour_window}) = 1 AS _is_first",
            f"lag({value_col}) OVER ({hour_window}) AS previous_value",
        )
        .filter(f"_is_first OR NOT ({skip_condition})")
        .selectExpr(
            "* EXCEPT (_is_first)",
            f"row_number() OVER ({hour_window}) AS _place",
            f"lead({time_col}) OVER ({hour_window}) AS next_time",
            f"count(*) OVER ({unbounded_window}) AS _size",
            f"last({value_col}) OVER ({unbounded_window}) AS _last_value",
        )
    )
    return ranked.unionByName(singletons, allowMissingColumns=True)
