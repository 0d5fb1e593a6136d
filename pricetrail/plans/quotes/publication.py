"""Publish successive versions of the stock report to a fixed path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.plans.quotes.averages import stock_report_from_archive
from pricetrail.plans.quotes.report import build_report_from_pages
from pricetrail.settings import HORIZONS, QuoteSite
from pricetrail.sources.exports import export_by_ticker, read_export
from pricetrail.sources.workspace import materialize, new_scratch_path, run_concurrently

REPORT_COLUMNS = (
    "ticker",
    "trade_date",
    "close_price",
    *(f"avg_{n}m" for n in HORIZONS),
)


def publish_report_version(report_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish the report to `output_dir/current`, read it back and return a materialized copy."""
    return materialize(
        read_export(export_by_ticker(report_df.select(*REPORT_COLUMNS), output_dir))
    )


def compare_report_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each version's rows and the added, dropped and revised days, per ticker."""
    combined_df = old_df.selectExpr("*", "1 AS old", "0 AS new").union(
        new_df.selectExpr("*", "0", "1")
    )
    count_exprs = F.sum("old").alias("old"), F.sum("new").alias("new")
    return (
        combined_df.groupBy(*REPORT_COLUMNS)
        .agg(*count_exprs)
        .groupBy("ticker", "trade_date")
        .agg(*count_exprs, F.expr("any(old = 0 OR new = 0) AS differs"))
        .groupBy("ticker")
        .agg(
            F.expr("sum(old) AS old_rows"),
            F.expr("sum(new) AS new_rows"),
            F.expr("count_if(old = 0) AS added_days"),
            F.expr("count_if(new = 0) AS dropped_days"),
            F.expr("count_if(old > 0 AND new > 0 AND differs) AS revised_days"),
            F.expr("max(trade_date) FILTER (WHERE new > 0) AS last_date"),
        )
    )


def stock_report_publication(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archive-based report, then the page-based one, and return changes per ticker."""
    output_dir = output_dir or new_scratch_path(spark, "published-report")
    old_df, (report_df, _) = run_concurrently(
        spark,
        lambda: publish_report_version(
            stock_report_from_archive(spark, data_dir), output_dir
        ),
        lambda: build_report_from_pages(
            spark, data_dir, QuoteSite(), values=["close_price"]
        ),
    )
    return compare_report_versions(
        old_df, publish_report_version(report_df, output_dir)
    )
