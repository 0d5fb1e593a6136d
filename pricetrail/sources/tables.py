"""Output tables with atomic writes, so an interrupted job cannot corrupt them."""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.schemas import to_ddl
from pricetrail.sources import files

_COMPACTED_LABELS_FILE = "_LABELS"


class TableWrite(NamedTuple):
    """A single write to a table, stored in a subdirectory named NUMBER-MODE-LABEL."""

    number: int
    mode: str
    label: str
    folder: str


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    select_list = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {select_list} LIMIT 0")


@dataclass
class Table:
    """A table that stores each write in its own numbered subdirectory.

    A write is committed once Spark creates its `_SUCCESS` marker. The table consists of the last
    committed `replace` or `pack` plus any later appends. Partial writes therefore have no effect,
    a job can read the table it is writing to, and no file is renamed or deleted.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str] | None = None
    required: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    read_only: bool = False
    after_write: Callable[[], None] | None = None

    def exists(self) -> bool:
        return bool(self._finished())

    def labels(self) -> list[str]:
        """Return the labels of the active writes, oldest first."""
        return [label for write in self._current() for label in self._labels_in(write)]

    def folders(self) -> list[str]:
        """Return the active data directories, for use by external readers."""
        return [write.folder for write in self._current()]

    def pattern(self) -> str:
        """Return a glob pattern that matches exactly the table's `folders`."""
        active_writes = self._current()
        numbers = ",".join(f"{write.number:06d}" for write in active_writes)
        return f"{active_writes[0].folder.rpartition('/')[0]}/{{{numbers}}}-*"

    def expired_folders(self) -> list[str]:
        """List obsolete directories left by overwritten, compacted or abandoned writes."""
        active_writes = self._current()
        latest = active_writes[-1].number if active_writes else 0
        return [
            w.folder
            for w in self._started()
            if w.number < latest and w not in active_writes
        ]

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the rows written under the given labels."""
        active_writes = self._current()
        if labels is not None and active_writes and active_writes[0].mode == "pack":
            return (
                self._labelled(active_writes)
                .filter(F.col("_label").isin(*labels))
                .drop("_label")
            )
        paths = [w.folder for w in active_writes if labels is None or w.label in labels]
        if not paths and not self.columns:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if not paths:
            return create_empty_df(self.spark, self.columns)
        schema = to_ddl(self.columns) if self.columns else None
        df = self.spark.read.load(paths, self.file_format, schema, **self.options)
        return (
            df.selectExpr(*self.columns) if self.columns and self.partition_by else df
        )

    def replace(self, df: DataFrame, label: str = "rows") -> None:
        """Overwrite the table's contents with `df`."""
        self._write(df, "replace", label)

    def replace_once(self, df: DataFrame, label: str) -> None:
        """Overwrite the table, unless a write with this label has ever been committed."""
        if all(label not in self._labels_in(write) for write in self._finished()):
            self._write(df, "replace", label)

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append `df`, unless the table already contains a write with this label."""
        if label not in self.labels():
            self._write(df, "append", label)

    def pack(self) -> None:
        """Compact an unpartitioned table into fewer files, preserving all rows and labels."""
        if active_writes := self._current():
            self.pack_as(self._labelled(active_writes).hint("rebalance"))

    def pack_as(self, df: DataFrame) -> None:
        """Write `df` as a compacted snapshot of the active writes, preserving their labels."""
        self._write(df, "pack", "rows")

    def _labelled(self, writes: Sequence[TableWrite]) -> DataFrame:
        """Read rows with their `_label`: stored if compacted, otherwise parsed from the path."""
        self.columns = self.columns or dict(self.read().dtypes)
        schema = to_ddl({**self.columns, "_label": "string"})
        paths = [write.folder for write in writes]
        label_sql = (
            r"regexp_extract(_metadata.file_path, r'/\d+-\w+-([^/]*)/[^/]*$', 1)"
        )
        df = self.spark.read.load(paths, self.file_format, schema, **self.options)
        return df.withColumn(
            "_label", F.expr(f"nvl(_label, url_decode(url_decode({label_sql})))")
        )

    def _labels_in(self, write: TableWrite) -> list[str]:
        if write.mode != "pack":
            return [write.label]
        return json.loads(
            files.read_file(self.spark, f"{write.folder}/{_COMPACTED_LABELS_FILE}")
        )

    def _write(self, df: DataFrame, mode: str, label: str) -> None:
        if self.read_only:
            raise PermissionError(f"{self.path} is open for reading only")
        self.columns = self.columns or dict(df.dtypes)
        next_number = max((write.number for write in self._started()), default=0) + 1
        write_dir = f"{self.path}/{next_number:06d}-{mode}-{quote(label, safe='')}"
        if mode == "pack":
            labels_json = json.dumps(self.labels()).encode()
            files.write_new_file(
                self.spark, f"{write_dir}/{_COMPACTED_LABELS_FILE}", labels_json
            )
            writer = df.write.mode("append")
        else:
            writer = self._checked(df).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            write_dir,
            self.file_format,
            partitionBy=list(self.partition_by) or None,
            **self.options,
        )
        if self.after_write:
            self.after_write()

    def _checked(self, df: DataFrame) -> DataFrame:
        if dict(df.dtypes) != dict(self.columns):
            raise ValueError(
                f"{self.path} holds {to_ddl(self.columns)}, not {to_ddl(dict(df.dtypes))}"
            )
        null_checks = {
            name: F.expr(f"coalesce({name}, raise_error('{name} must not be null'))")
            for name in self.required
        }
        aligned_df = (
            df if df.columns == list(self.columns) else df.selectExpr(*self.columns)
        )
        return aligned_df.withColumns(null_checks) if null_checks else aligned_df

    def _current(self) -> list[TableWrite]:
        committed = self._finished()
        base_number = max(
            (write.number for write in committed if write.mode != "append"), default=0
        )
        return [write for write in committed if write.number >= base_number]

    def _started(self) -> list[TableWrite]:
        return self._list("")

    def _finished(self) -> list[TableWrite]:
        return self._list("/_SUCCESS")

    def _list(self, marker: str) -> list[TableWrite]:
        writes = []
        pattern = f"{self.path}/[0-9]*-{{append,replace,pack}}-*{marker}"
        for path in files.glob(self.spark, pattern):
            write_dir = path.removesuffix(marker)
            number, mode, label = write_dir.rpartition("/")[2].split("-", 2)
            writes.append(TableWrite(int(number), mode, unquote(label), write_dir))
        return sorted(writes)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> Table:
    """Overwrite the Parquet table at `path` with `df` and return the table."""
    table = Table(df.sparkSession, path, partition_by=partition_by)
    table.replace(df)
    return table
