"""Profile the columns of each run and measure distribution drift from the previous run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.keyed import join_per_key
from pricetrail.operators.numbering import running_totals
from pricetrail.schemas import OFFER_RUN_SCHEMA
from pricetrail.sources.workspace import materialize

PROFILED_COLUMNS = [
    name for name in OFFER_RUN_SCHEMA if name not in ("link_adress", "upload_date")
]

_PROFILE_KEYS = ("upload_date", "column_name")
# Use a separate value column per data type to avoid losing numeric precision.
_VALUE_COLUMN_BY_TYPE = {"bigint": "whole", "double": "real", "string": "text"}


def profile_runs(offers: DataFrame) -> DataFrame:
    """Compute row, missing and distinct counts and the distribution `shift` per run and column.

    Nulls, NaNs, empty strings and zero prices count as missing. The shift compares non-missing
    values with the previous run's, using the Kolmogorov-Smirnov distance for numbers and the
    total variation distance for strings. It is null if all values are missing in either run.
    """
    structs_sql = ", ".join(map(_field_struct_sql, PROFILED_COLUMNS))
    value_counts = materialize(
        offers.selectExpr("upload_date", f"inline(array({structs_sql}))")
        .groupBy(*_PROFILE_KEYS, *_VALUE_COLUMN_BY_TYPE.values())
        .count()
        .withColumn(
            "is_present",
            F.expr("coalesce(string(whole), string(real), text) IS NOT NULL"),
        )
    )
    run_window = "OVER (PARTITION BY column_name ORDER BY upload_date)"
    column_stats = materialize(
        value_counts.groupBy(*_PROFILE_KEYS).agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(is_present, count, 0)) AS present"),
            F.expr("count_if(is_present) AS distinct_count"),
            F.expr(
                f"lag(sum(if(is_present, count, 0))) {run_window} AS present_before"
            ),
            F.expr(f"lead(upload_date) {run_window} AS next_run"),
        )
    )
    return join_per_key(
        column_stats,
        _compute_distribution_shifts(value_counts, column_stats),
        _PROFILE_KEYS,
        "left",
    ).selectExpr(
        *_PROFILE_KEYS,
        "row_count",
        "row_count - present AS missing_count",
        "distinct_count",
        "shift",
    )


def _field_struct_sql(name: str) -> str:
    missing_literal = {"double": "double('NaN')", "string": "''"}.get(
        OFFER_RUN_SCHEMA[name], "NULL"
    )
    value_sql = (
        f"nullif({'nullif(price, 0)' if name == 'price' else name}, {missing_literal})"
    )
    typed_fields = (
        f"CAST({value_sql if data_type == OFFER_RUN_SCHEMA[name] else 'NULL'} AS {data_type}) AS {column}"
        for data_type, column in _VALUE_COLUMN_BY_TYPE.items()
    )
    return f"struct('{name}' AS column_name, {', '.join(typed_fields)})"


def _compute_distribution_shifts(
    value_counts: DataFrame, column_stats: DataFrame
) -> DataFrame:
    """Compute each column's `shift`, using each run's value counts as the next run's baseline."""
    stack_sql = "stack(2, upload_date, count, 0L, next_run, 0L, count) AS (upload_date, now, before)"
    paired_counts = materialize(
        join_per_key(value_counts.filter("is_present"), column_stats, _PROFILE_KEYS)
        .selectExpr("column_name", *_VALUE_COLUMN_BY_TYPE.values(), stack_sql)
        .filter("upload_date IS NOT NULL")
        .groupBy(*_PROFILE_KEYS, *_VALUE_COLUMN_BY_TYPE.values())
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    cumulative_counts = running_totals(
        paired_counts,
        _PROFILE_KEYS,
        list(_VALUE_COLUMN_BY_TYPE.values()),
        ["now", "before"],
    )
    current_share = "try_divide(nvl2(text, now, now_so_far), present)"
    previous_share = "try_divide(nvl2(text, before, before_so_far), present_before)"
    return (
        join_per_key(cumulative_counts, column_stats, _PROFILE_KEYS)
        .selectExpr(
            *_PROFILE_KEYS, "text", f"abs({current_share} - {previous_share}) AS gap"
        )
        .groupBy(*_PROFILE_KEYS)
        .agg(F.expr("if(count(text) > 0, sum(gap) / 2, max(gap)) AS shift"))
    )
