"""Tests for output tables, exports and the shared working directory."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from pricetrail.plans.history.versions import run_history_compaction
from pricetrail.plans.quotes.archive import quote_export_by_ticker
from pricetrail.schemas import QUOTE_VALUE_SCHEMA
from pricetrail.session import overridden
from pricetrail.sources.exports import export_by_ticker
from pricetrail.sources.inputs import read_input
from pricetrail.sources.publications import PublishedDataset
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import materialize, get_shared_dir
from tests.brute_force.values import group_by
from tests.support import assert_same_rows, collect_dicts, stored, to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), {"id": "bigint"}, required=["id"])


def test_labelled_writes_are_idempotent(spark, table):
    assert not table.exists() and table.read().count() == 0
    for label in ("a/b: c", "a/b: c", "d"):
        table.append_once(spark.range(2), label)
    assert (table.labels(), table.read().count()) == (["a/b: c", "d"], 4)
    for label, row_count in (("e", 1), ("f", 3), ("e", 1)):
        table.replace_once(spark.range(row_count), label)
    assert (table.labels(), table.read().count()) == (["f"], 3)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError), match="id must not be null"):
        table.replace(spark.range(100).selectExpr("nullif(id, 50) AS id"), "retried")
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]
    table.replace_once(table.read().selectExpr("id + 1 AS id"), "retried")
    assert to_sorted_tuples(table.read()) == [(1,), (2,)]
    assert len(table.expired_folders()) == 2


def test_compacting_nonexistent_table_is_noop(table):
    table.pack()
    assert not table.exists()


def test_write_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="holds"):
        table.replace(spark.range(1).selectExpr("string(id) AS id"))


def test_export_round_trips_all_rows_in_date_order(spark, data_dir):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        rows = collect_dicts(quote_export_by_ticker(spark, data_dir))
    for series in group_by(rows, lambda row: row["ticker"]).values():
        row_numbers, dates = zip(
            *sorted((row.pop("row_no"), row["trade_date"]) for row in series)
        )
        assert row_numbers == tuple(range(len(series)))
        assert dates == tuple(sorted(dates))
    quotes = stored(data_dir, "daily_quotes")
    assert_same_rows(
        rows, [{column: row[column] for column in rows[0]} for row in quotes]
    )


def test_export_overwrites_previous_export(spark, odd_dir, tmp_path):
    quotes_df = read_input(spark, odd_dir, "daily_quotes").drop("loaded_at")
    export_by_ticker(quotes_df, str(tmp_path), "csv")
    export = export_by_ticker(quotes_df.filter("ticker = 'HOT'"), str(tmp_path), "csv")
    assert to_sorted_tuples(export.read().select("ticker").distinct()) == [("HOT",)]

    all_files_df = spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True)
    assert all_files_df.count() == quotes_df.filter("ticker = 'HOT'").count()

    files = sorted(Path(tmp_path, "current").rglob("*.csv"))
    contents = [file.read_text().splitlines() for file in files]
    assert len(files) > 1
    assert {lines[0] for lines in contents} == {
        ",".join(["trade_date", *QUOTE_VALUE_SCHEMA])
    }
    dates = [line[:10] for lines in contents for line in lines[1:]]
    assert dates == sorted(dates)


def test_compaction_is_idempotent_and_writes_one_file_per_small_partition(
    spark, odd_dir, tmp_path
):
    run_history_compaction(spark, odd_dir, str(tmp_path))
    run_history_compaction(spark, odd_dir, str(tmp_path))
    compacted_df = spark.read.parquet(str(tmp_path))
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("upload_month").distinct().count()
    )
    assert compacted_df.selectExpr("sum(copies)").first()[0] == len(
        stored(odd_dir, "offer_history")
    )


def test_failed_publish_preserves_previous_version_and_unmanaged_files(spark, tmp_path):
    (tmp_path / "theirs" / "current").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        PublishedDataset(spark, f"{tmp_path}/theirs", {"id": "bigint"}).publish(
            spark.range(1)
        )

    dataset = PublishedDataset(spark, str(tmp_path), {"id": "bigint"})
    dataset.publish(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError), match="DIVIDE_BY_ZERO"):
        dataset.publish(spark.range(100).selectExpr("100 div (id - 50) AS id"))
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/current")) == [(0,), (1,)]
    assert (tmp_path / "theirs" / "current").is_dir()


def test_export_writes_one_file_per_ticker_and_limits_file_listing_tasks(
    spark, tmp_path
):
    sc = spark.sparkContext
    ticker_count = 8 * sc.defaultParallelism + 40
    quotes_df = spark.range(ticker_count).selectExpr(
        "string(id) AS ticker", "DATE '2021-03-01' trade_date"
    )
    export = export_by_ticker(quotes_df, str(tmp_path))

    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        published_df = export.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert to_sorted_tuples(published_df) == to_sorted_tuples(quotes_df)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    [job_id] = tracker.getJobIdsForGroup("listing")
    [stage_id] = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks < ticker_count / 2
    assert len(list(tmp_path.glob("current/ticker=*/*"))) == ticker_count


def test_corrupt_parquet_page_fails_checksum_verification(spark, tmp_path):
    quotes_df = spark.sql("SELECT 'ABC' AS ticker, DATE '2021-03-01' AS trade_date")
    export = export_by_ticker(quotes_df, str(tmp_path))
    [file] = tmp_path.glob("current/ticker=ABC/*.parquet")
    column_chunk = pq.read_metadata(file).row_group(0).column(0)
    content = bytearray(file.read_bytes())
    # Simulate corruption by flipping one bit of the stored date.
    content[column_chunk.data_page_offset + column_chunk.total_compressed_size - 4] ^= 1
    file.write_bytes(content)
    with pytest.raises((PySparkException, Py4JJavaError), match="(?i)checksum"):
        export.read().collect()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
