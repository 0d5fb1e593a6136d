"""Evaluate how well trailing averages predict the next close."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.models import closes
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import write_table
from pricetrail.sources.workspace import new_scratch_path


def close_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return predicted and actual next closes per ticker from 2021 on, and save the coefficients."""
    forecast_df, coefficients_df = closes.forecast_closes(
        read_input(spark, data_dir, "daily_quotes")
    )
    write_table(
        coefficients_df, output_dir or new_scratch_path(spark, "forecast-coefficients")
    )
    return forecast_df
