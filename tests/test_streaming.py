"""Test that streaming results match batch results regardless of input batching or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from pricetrail.catalog import get_sql_path
from pricetrail.sources.inputs import stream_input
from pricetrail.sources.tables import Table
from pricetrail.streaming.offers import keep_price_alerts
from tests.support import (
    assert_same_rows,
    append_input_file,
    run_duckdb_query,
    collect_dicts,
    stored,
    to_sorted_tuples,
)
from tests.test_queries import BRUTE_FORCE_IMPLEMENTATIONS, QUERIES

STREAMED_TABLES = {
    "stream_district_activity": ["offer_history"],
    "stream_fetch_health": ["quote_pages", "listing_pages", "offer_pages"],
    "stream_link_fetch_match": ["listing_pages", "offer_pages"],
    "stream_offer_history": ["offer_batches"],
    "stream_offer_pages": ["offer_pages"],
    "stream_price_drop_alerts": ["offer_batches"],
    "stream_quote_pages": ["quote_pages"],
    "stream_trailing_averages": ["daily_quotes"],
}


def split_into_two_batches(table_name: str, rows: list[dict]) -> list[list[dict]]:
    """Split offer_batches chronologically, keeping runs intact; split other tables randomly."""
    if table_name == "offer_batches":
        cutoff = sorted({row["upload_date"] for row in rows})[2]
        return [
            [row for row in rows if (row["upload_date"] >= cutoff) == i] for i in (0, 1)
        ]
    Random(0).shuffle(rows)
    return [rows[::2], rows[1::2]]


def compute_expected_rows(query_name: str, data_dir: str) -> list[dict]:
    if query_name in BRUTE_FORCE_IMPLEMENTATIONS:
        return list(BRUTE_FORCE_IMPLEMENTATIONS[query_name](data_dir))
    return run_duckdb_query(
        get_sql_path(QUERIES[query_name]).read_text("utf-8"), data_dir
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_recovers_from_mid_batch_failure(
    spark, odd_dir, tmp_path: Path, monkeypatch, name
):
    def run_stream():
        return QUERIES[name](spark, str(tmp_path), f"{tmp_path}/out")

    def append_batch(batch_index):
        for table in STREAMED_TABLES[name]:
            append_input_file(
                tmp_path,
                table,
                split_into_two_batches(table, stored(odd_dir, table))[batch_index],
            )

    original_write = Table._write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError("stopped after the first write of the batch")

    append_input_file(tmp_path, "known_boroughs", stored(odd_dir, "known_boroughs"))
    append_batch(0)
    run_stream()
    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        run_stream()
    assert_same_rows(
        collect_dicts(run_stream().drop("id")), compute_expected_rows(name, odd_dir)
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    alerts_table = Table(spark, f"{tmp_path}/out/alerts")

    def append_offer(day, price):
        offer = {
            "link_adress": "flat",
            "price": price,
            "upload_date": datetime(2021, 9, day),
        }
        append_input_file(tmp_path, "offer_batches", [offer])

    def wait_for_batches(count):
        deadline = time.monotonic() + 300
        while len(alerts_table.labels()) < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    append_offer(1, 100.0)
    offer_stream = stream_input(spark, str(tmp_path), "offer_batches")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            keep_price_alerts, offer_stream, f"{tmp_path}/out", every="1 second"
        )
        try:
            wait_for_batches(1)
            append_offer(2, 97.0)
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert to_sorted_tuples(future.result().read(), "price", "previous_price") == [
        (97, 100)
    ]
