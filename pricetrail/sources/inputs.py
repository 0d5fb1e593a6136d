"""Readers for input tables, each a `NAME.parquet` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.schemas import INPUT_SCHEMAS, to_ddl

PARSING_TASKS_KEY = "spark.pricetrail.parsingTasks"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file stream source rejects a single-file path, but accepts a glob that matches one.
    return spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, optionally repartitioning it for expensive text parsing."""
    return _repartition_for_parsing(read_input(spark, data_dir, name))


def stream_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table, optionally repartitioning it for expensive text parsing."""
    return _repartition_for_parsing(stream_input(spark, data_dir, name))


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition to the task count configured under `PARSING_TASKS_KEY`, if set.

    By default, parsing runs in the scan tasks. The shuffle helps when the input is a few small files.
    """
    num_tasks = df.sparkSession.conf.get(PARSING_TASKS_KEY, None)
    return df.repartition(int(num_tasks)) if num_tasks else df
