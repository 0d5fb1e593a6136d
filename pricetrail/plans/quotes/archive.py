"""Quote archive maintenance: the current-quote table, exports and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import quote_archive, quote_pages
from pricetrail.schemas import QUOTE_SCHEMA
from pricetrail.settings import QuoteSite
from pricetrail.sources.exports import export_by_ticker, read_in_file_order
from pricetrail.sources.inputs import read_for_parsing, read_input
from pricetrail.sources.slices import TRADE_MONTH, PartitionedTable
from pricetrail.sources.workspace import materialize, new_scratch_path


def current_quote_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the current-quote table: one row per ticker and day, partitioned by month."""
    schema = {**QUOTE_SCHEMA, "loaded_at": "timestamp_ntz", "source": "string"}
    return PartitionedTable(spark, path, schema, TRADE_MONTH)


def build_current_quotes(table: PartitionedTable, archive_df: DataFrame) -> None:
    """Populate a new current-quote table from the archive."""
    current_df = quote_archive.current_quotes(
        archive_df.selectExpr("*", "'archive' AS source")
    )
    table.write_once(current_df, "archive")


def merge_quote_pages(
    table: PartitionedTable, pages_df: DataFrame, site: QuoteSite = QuoteSite()
) -> None:
    """Upsert quotes from the pages, inserting new days and replacing superseded ones.

    Only partitions for the months in the pages are read and written. The merge is
    idempotent.
    """
    fetched_df = materialize(
        quote_pages.extract_quotes(pages_df, site).selectExpr(
            *QUOTE_SCHEMA, "fetched_at AS loaded_at", "'page' AS source"
        )
    )
    combined_df = table.read(table.slices_of(fetched_df)).unionByName(fetched_df)
    table.write_once(
        quote_archive.current_quotes(combined_df), f"pages-{len(table.labels())}"
    )


def quote_archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched quotes over archived ones and return the current row per ticker and day."""
    table = current_quote_table(
        spark, output_dir or new_scratch_path(spark, "current-quotes")
    )
    if not table.labels():
        build_current_quotes(table, read_input(spark, data_dir, "daily_quotes"))
    merge_quote_pages(table, read_for_parsing(spark, data_dir, "quote_pages"))
    return table.read()


def quote_export_by_ticker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as one date-ordered CSV dataset per ticker and read it back."""
    quotes_df = read_input(spark, data_dir, "daily_quotes").drop("loaded_at")
    export = export_by_ticker(
        quotes_df, output_dir or new_scratch_path(spark, "quote-export"), "csv"
    )
    return read_in_file_order(export)


def quote_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with conflicting closes across loads, which distort the averages."""
    return quote_archive.find_restatements(read_input(spark, data_dir, "daily_quotes"))


def quote_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days per ticker, e.g. from missing pages or trading halts."""
    return quote_archive.find_calendar_gaps(read_input(spark, data_dir, "daily_quotes"))


def quote_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, incomplete and invalid quotes per ticker."""
    return quote_archive.audit_quote_quality(
        read_input(spark, data_dir, "daily_quotes")
    )


def quote_asof_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close as of each valuation date, along with its staleness."""
    return quote_archive.get_asof_closes(
        read_input(spark, data_dir, "daily_quotes"),
        read_input(spark, data_dir, "valuation_dates"),
    )


def quote_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily quotes into monthly OHLCV bars with turnover."""
    return quote_archive.aggregate_monthly_bars(
        read_input(spark, data_dir, "daily_quotes")
    )


def quote_page_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's new, matching and conflicting days before its pages are merged."""
    fetched_df = quote_pages.extract_quotes(
        read_for_parsing(spark, data_dir, "quote_pages")
    )
    return quote_archive.reconcile(
        read_input(spark, data_dir, "daily_quotes"), fetched_df
    )


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily closes for detected stock splits, which would distort a year of averages."""
    return quote_archive.adjust_for_splits(read_input(spark, data_dir, "daily_quotes"))
