"""The stock report job and diagnostic queries over the stored quote pages."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import quote_averages, quote_pages
from pricetrail.schemas import QUOTE_VALUE_SCHEMA, QUOTE_SCHEMA
from pricetrail.settings import QuoteSite
from pricetrail.sources.exports import export_by_ticker, read_export
from pricetrail.sources.inputs import read_for_parsing, read_input
from pricetrail.sources.publications import PublishedDataset
from pricetrail.sources.tables import Table, write_table
from pricetrail.sources.workspace import (
    cached,
    materialize,
    new_scratch_path,
    run_concurrently,
)


class QuoteOutputs(NamedTuple):
    """Output tables of a quote page job."""

    quotes: Table | PublishedDataset
    rejected_rows: Table
    invalid_requests: Table | None = None


def load_requested_rows(
    spark: SparkSession, data_dir: str, start_dates_df: DataFrame, site: QuoteSite
) -> DataFrame:
    """Load typed table rows from the pages required for the requested tickers."""
    pages_df = read_for_parsing(spark, data_dir, "quote_pages")
    required_df = quote_pages.plan_quote_pages(start_dates_df, site)
    return quote_pages.lookup_pages(
        required_df, pages_df, lambda df: quote_pages.parse_typed_rows(df, site)
    )


def build_report_from_pages(
    spark: SparkSession,
    data_dir: str,
    site: QuoteSite,
    full_warmup: bool = False,
    values: Collection[str] = tuple(QUOTE_VALUE_SCHEMA),
) -> tuple[DataFrame, DataFrame]:
    """Return the stock report and the rejected quote table rows.

    `values` lists the quote value columns to include and must contain `close_price`.
    """
    unused_cols = [name for name in QUOTE_VALUE_SCHEMA if name not in values]
    start_dates_df = quote_averages.get_report_start_dates(
        read_input(spark, data_dir, "report_requests")
    )
    parsed_df = materialize(
        load_requested_rows(spark, data_dir, start_dates_df, site).drop(*unused_cols)
    )
    quotes_df, rejected_df = quote_pages.split_quote_rows(parsed_df)
    selected_df = quotes_df.selectExpr(
        *(name for name in QUOTE_SCHEMA if name not in unused_cols)
    )
    return (
        quote_averages.build_report(
            selected_df, start_dates_df, full_warmup=full_warmup
        ),
        rejected_df,
    )


def run_stock_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    site: QuoteSite = QuoteSite(),
    strict: bool = False,
    full_warmup: bool = False,
    file_format: str = "parquet",
) -> QuoteOutputs:
    """Publish each requested ticker's quotes and trailing averages to `report/current`.

    Also write the `rejected_rows` and `invalid_requests` tables under `output_dir`.
    With `strict`, an invalid request raises ValueError before anything is written.
    """
    invalid_df = quote_averages.invalid_requests(
        read_input(spark, data_dir, "report_requests")
    )
    if strict and (sample_rows := invalid_df.head(5)):
        examples = ", ".join(f"{row.ticker}: {row.start_date!r}" for row in sample_rows)
        raise ValueError(f"start dates must be year-month-day, unlike {examples}")

    report_df, rejected_df = build_report_from_pages(spark, data_dir, site, full_warmup)
    tables = run_concurrently(
        spark,
        lambda: export_by_ticker(report_df, f"{output_dir}/report", file_format),
        lambda: write_table(rejected_df, f"{output_dir}/rejected_rows"),
        lambda: write_table(invalid_df, f"{output_dir}/invalid_requests"),
    )
    return QuoteOutputs(*tables)


def run_quote_ingest(
    spark: SparkSession, data_dir: str, output_dir: str, site: QuoteSite = QuoteSite()
) -> QuoteOutputs:
    """Parse all stored ticker pages and write the typed `quotes` and the `rejected_rows`."""
    pages_df = read_for_parsing(spark, data_dir, "quote_pages").select("url", "html")
    output_cols = ("ticker", "page_no", "pos", "trade_date", *QUOTE_VALUE_SCHEMA)
    with cached(
        quote_pages.parse_typed_rows(
            quote_pages.identify_ticker_pages(pages_df, site), site
        )
    ) as parsed_df:
        quotes_df, rejected_df = quote_pages.split_quote_rows(parsed_df)
        tables = run_concurrently(
            spark,
            lambda: write_table(
                quotes_df.selectExpr(*output_cols), f"{output_dir}/quotes"
            ),
            lambda: write_table(rejected_df, f"{output_dir}/rejected_rows"),
        )
    return QuoteOutputs(*tables)


def stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report of quotes and average closes per requested ticker from stored pages."""
    return read_export(
        run_stock_report(
            spark, data_dir, new_scratch_path(spark, "stock-report")
        ).quotes
    )


def quote_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored quote pages into one typed table, without deduplicating quotes."""
    return run_quote_ingest(
        spark, data_dir, new_scratch_path(spark, "quote-ingest")
    ).quotes.read()


def quote_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which pages required for the requested tickers are stored and usable."""
    return quote_pages.check_page_coverage(
        read_input(spark, data_dir, "report_requests"),
        read_input(spark, data_dir, "quote_pages"),
    )


def quote_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row of the stored quote tables with its validation result."""
    pages_df = read_for_parsing(spark, data_dir, "quote_pages").select("url", "html")
    return quote_pages.extract_table_rows(pages_df).selectExpr(
        "url",
        "pos",
        "size(cells) AS cell_count",
        "array_join(cells, '|') AS cell_text",
        "verdict",
    )
