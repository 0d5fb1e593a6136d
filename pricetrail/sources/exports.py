"""Parquet and CSV exports, partitioned by ticker and sorted by date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.keyed import join_per_key
from pricetrail.sources.publications import PublishedDataset
from pricetrail.sources.workspace import cached, checkpoint, materialize


def get_ticker_export(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    file_format: str = "parquet",
) -> PublishedDataset:
    """Return the export at `path`, with one `current/ticker=NAME` directory per ticker."""
    options = {"header": "true"} if file_format == "csv" else {}
    return PublishedDataset(spark, path, schema, ["ticker"], file_format, options)


def sort_quotes(df: DataFrame) -> DataFrame:
    """Sort rows by ticker and date into evenly sized range partitions.

    Range partitioning spreads a skewed ticker over several partitions, and the source partition
    ID does the same for a skewed date. The count is pinned to `spark.sql.shuffle.partitions`:
    AQE would otherwise coalesce small partitions, ignoring how many files each one writes.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        num_partitions, "ticker", "trade_date", "_origin"
    ).drop("_origin")
    return partitioned_df.sortWithinPartitions("ticker", "trade_date")


def export_by_ticker(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> PublishedDataset:
    """Overwrite the export. Each ticker's rows are sorted by date when read in file name order."""
    export = get_ticker_export(df.sparkSession, path, dict(df.dtypes), file_format)
    # Cache the input, since sampling the range boundaries scans it once before the write.
    with cached(df):
        export.publish(sort_quotes(df))
    return export


def read_export(export: PublishedDataset, *extra_exprs: str) -> DataFrame:
    """Read the exported rows, adding a column for each SQL expression in `extra_exprs`."""
    # Partition paths can't distinguish an empty ticker from a null one, and tickers are never null.
    return export.read().selectExpr("*", *extra_exprs).fillna("", "ticker")


def read_in_file_order(export: PublishedDataset) -> DataFrame:
    """Read the export with a leading `row_no`, the zero-based position in the ticker's files."""
    split_keys = ("_file", "_offset")
    indexed_df = checkpoint(
        read_export(
            export,
            "_metadata.file_name AS _file",
            "_metadata.file_block_start AS _offset",
            "monotonically_increasing_id() AS _serial",
        )
    )
    preceding_count_sql = "sum(size) OVER (PARTITION BY ticker ORDER BY length(_file), _file, _offset) - size"
    offsets_df = materialize(
        indexed_df.groupBy("ticker", *split_keys)
        .agg(F.expr("count(*) AS size"), F.expr("min(_serial) AS start"))
        .selectExpr("ticker", *split_keys, f"{preceding_count_sql} - start AS _shift")
    )
    return join_per_key(indexed_df, offsets_df, ("ticker", *split_keys)).selectExpr(
        "_serial + _shift AS row_no", *export.columns
    )
