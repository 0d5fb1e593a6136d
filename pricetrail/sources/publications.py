"""Datasets published at a stable path for external consumers."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pricetrail.schemas import to_ddl
from pricetrail.session import overridden
from pricetrail.sources import files

_OWNERSHIP_MARKER = "_PUBLISHED"

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4

# Options for many small Parquet files. On a mounted disk, Hadoop writes a checksum file per data
# file and may spawn a process to do so, so verify Parquet's page checksums instead. Vectored I/O
# is disabled because a single read is faster than parallel range reads for small files.
_SMALL_PARQUET_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.write-checksum.enabled": "true",
    "parquet.page.verify-checksum.enabled": "true",
    "parquet.hadoop.vectored.io.enabled": "false",
}


@dataclass(frozen=True)
class PublishedDataset:
    """A dataset that exposes only its latest version at `PATH/current`.

    Each version is staged under `PATH/_editions` and renamed into place once complete, so a
    failed write leaves the previous version readable. Replaced versions are archived under
    `_editions`, which Spark skips when it reads `PATH`. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The directory containing the latest version."""
        return f"{self.path}/current"

    def read(self) -> DataFrame:
        """Read all data files in `folder`, as an external consumer would."""
        spark = self.spark
        reader = spark.read.schema(to_ddl(self.columns)).options(**self._file_options())
        # Cap listing parallelism: one task per directory costs far more than the listing itself.
        num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        num_tasks = min(num_tasks, int(spark.conf.get(_LISTING_TASKS)))
        with overridden(spark, {_LISTING_TASKS: str(num_tasks)}):
            return reader.load(self.folder, self.file_format).selectExpr(*self.columns)

    def publish(self, df: DataFrame) -> None:
        """Publish `df` as a new version, replacing the current one."""
        spark = self.spark
        has_previous = files.exists(self.spark, self.folder)
        if has_previous and not files.exists(
            spark, f"{self.folder}/{_OWNERSHIP_MARKER}"
        ):
            raise FileExistsError(
                f"{self.folder} is not an edition published by this library"
            )

        prefix = f"{self.path}/_editions/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"{prefix}-draft"
        archive_dir = f"{prefix}-replaced"
        partition_cols = list(self.partition_by) or None
        df.write.save(
            staging_dir,
            self.file_format,
            partitionBy=partition_cols,
            **self._file_options(),
        )
        files.write_new_file(spark, f"{staging_dir}/{_OWNERSHIP_MARKER}", b"")

        if has_previous:
            files.rename(spark, self.folder, archive_dir)
        try:
            files.rename(spark, staging_dir, self.folder)
        except Exception:
            if has_previous:
                files.rename(spark, archive_dir, self.folder)
            raise

    def _file_options(self) -> Mapping[str, str]:
        if self.partition_by and self.file_format == "parquet":
            return {**_SMALL_PARQUET_FILES, **self.options}
        return self.options
