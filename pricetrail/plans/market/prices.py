"""District price statistics and benchmarking of individual offers against them."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import districts, valuation
from pricetrail.operators.outliers import find_outliers
from pricetrail.operators.price_index import fit_price_index
from pricetrail.sources.inputs import read_input


def district_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current asking prices by district, room count and market, with subtotals."""
    return districts.price_rollup(read_input(spark, data_dir, "offer_history"))


def district_month_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price per m² by district as of each month end."""
    return districts.month_end_prices(read_input(spark, data_dir, "offer_history"))


def district_trailing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's mean price per m² over the trailing 1, 3, 6 and 12 months."""
    return districts.trailing_prices(read_input(spark, data_dir, "offer_history"))


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly asking-price index per district from price changes of the same offers."""
    return fit_price_index(read_input(spark, data_dir, "offer_history"))


def price_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely mistyped prices by trimming each district's outliers until convergence."""
    return find_outliers(read_input(spark, data_dir, "offer_history"))


def underpriced_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers in the latest run whose price per m² is well below similar stored offers."""
    return valuation.find_underpriced(
        read_input(spark, data_dir, "offer_staging"),
        read_input(spark, data_dir, "offer_history"),
    )


def offer_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar stored offers for each offer in the latest run."""
    return valuation.find_comparables(
        read_input(spark, data_dir, "offer_staging"),
        read_input(spark, data_dir, "offer_history"),
    )
