"""Trailing calendar-month sums over daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def add_trailing_sums(
    daily_df: DataFrame,
    key_col: str,
    date_col: str,
    columns: Sequence[str],
    lookback_months: Sequence[int],
) -> DataFrame:
    """Add `COLUMN_Nm`: the per-key sum over the previous N months, excluding the current date.

    Dates are clamped to month end, so one month before 31 March is the last day of February.
    `daily_df` must have one row per key and date, which bounds each window partition by the
    number of days. The summed columns must be integers or decimals.

    Spark recomputes a sliding frame for every row. Each sum is instead computed as the exact
    difference of two running totals, so a series takes one pass regardless of the lookback.
    """
    window_spec = f"PARTITION BY {key_col} ORDER BY {date_col}"
    running_exprs = [
        f"sum({column}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        f" AS _{column}_before"
        for column in columns
    ]
    trailing_exprs = []
    for months in lookback_months:
        # Frame bounds are inclusive, so the start date is subtracted and must be added back.
        start_bound = f"INTERVAL {months} MONTH PRECEDING"
        prefix_window = (
            f"OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {start_bound})"
        )
        boundary_col = f"_edge_{months}"
        running_exprs.append(
            f"last(struct({date_col}, {', '.join(columns)})) {prefix_window} AS {boundary_col}"
        )
        for column in columns:
            running_exprs.append(
                f"sum({column}) {prefix_window} AS _{column}_through_{months}"
            )
            start_value = f"if({boundary_col}.{date_col} = add_months({date_col}, -{months}), {boundary_col}.{column}, NULL)"
            trailing_exprs.append(
                f"nvl(_{column}_before, 0) - nvl(_{column}_through_{months}, 0)"
                f" + nvl({start_value}, 0) AS {column}_{months}m"
            )
    return daily_df.selectExpr("*", *running_exprs).selectExpr(
        *daily_df.columns, *trailing_exprs
    )
