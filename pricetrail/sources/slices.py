"""Partitioned tables where each load reads and writes only the affected partitions."""

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.schemas import to_ddl
from pricetrail.sources import files
from pricetrail.sources.tables import Table, create_empty_df

TRADE_MONTH = "year(trade_date) * 100 + month(trade_date)"


def ticker_bucket_sql(num_buckets: int) -> str:
    """Return the SQL for a ticker's hash bucket. A table's bucket count must never change."""
    return f"pmod(xxhash64(ticker), {num_buckets})"


class PartitionedTable:
    """A `Table` whose writes are partitioned by `slice`, an integer SQL expression.

    Writing a partition overwrites it, or appends to it if `appending` is set. Partitions are
    listed on the driver, so their number must be bounded by the calendar or a bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_sql: str,
        appending: bool = False,
    ) -> None:
        self.slice = F.expr(partition_sql).cast("long").alias("slice")
        self._spark = spark
        self._columns = columns
        self._appending = appending
        self._table = Table(
            spark, path, {**columns, "slice": "bigint"}, partition_by=["slice"]
        )

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        return self._table.labels()

    def slices_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of `df`."""
        return {row.slice for row in df.select(self.slice).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without opening any others."""
        versions = self._versions()
        selected = (
            versions
            if partitions is None
            else sorted(versions.keys() & set(map(str, partitions)))
        )
        active_range = slice(None) if self._appending else slice(-1, None)
        paths = [
            path for partition in selected for path in versions[partition][active_range]
        ]
        if not paths:
            return create_empty_df(self._spark, self._columns)
        return self._spark.read.schema(to_ddl(self._columns)).parquet(*paths)

    def write_once(self, df: DataFrame, label: str) -> None:
        """Write the partitions in `df`, unless a write with this label is already committed."""
        self._table.append_once(self._sliced(df), label)

    def pack(self) -> None:
        """Compact to one directory per partition, preserving labels so replays stay idempotent."""
        self._table.pack_as(self._sliced(self.read()))

    def expired_folders(self) -> list[str]:
        """List obsolete directories: compacted or abandoned writes, and overwritten partitions."""
        versions = {} if self._appending else self._versions()
        overwritten_paths = [path for paths in versions.values() for path in paths[:-1]]
        return sorted(self._table.expired_folders() + overwritten_paths)

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df.select("*", self.slice).hint("rebalance", "slice")

    def _versions(self) -> dict[str, list[str]]:
        """Map each partition to its directories in committed writes, oldest first."""
        partitions_by_write = defaultdict(list)
        for path in files.glob(self._spark, f"{self._table.path}/[0-9]*/slice=*"):
            write_dir, _, partition = path.rpartition("/slice=")
            partitions_by_write[write_dir].append(partition)
        versions = defaultdict(list)
        for write_dir in self._table.folders():
            for partition in partitions_by_write[write_dir]:
                versions[partition].append(f"{write_dir}/slice={partition}")
        return versions
