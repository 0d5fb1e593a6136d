"""Tests that incremental loads rewrite only the affected partitions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from pricetrail.plans.quotes import archive, averages
from pricetrail.schemas import INPUT_SCHEMAS
from pricetrail.settings import QuoteSite
from pricetrail.sources.slices import PartitionedTable
from pricetrail.streaming.monitoring import stream_link_fetch_match
from pricetrail.streaming.quotes import stream_quote_pages, stream_trailing_averages
from tests.support import append_input_file, create_dataframe, to_sorted_tuples

NOON = datetime(2021, 9, 22, 12)


def quote(ticker: str, trade_date: date, close_price: int) -> dict:
    return {
        "ticker": ticker,
        "trade_date": trade_date,
        "close_price": Decimal(close_price),
        "loaded_at": NOON,
    }


def make_quote_page(path: str, *days: date) -> tuple:
    rows = "".join(
        f"<tr><td>{day:%d.%m.%Y}</td>{'<td>7</td>' * 6}</tr>" for day in days
    )
    return (
        QuoteSite.base_url + path,
        QuoteSite.table_marker + rows,
        200,
        NOON + timedelta(days=1),
    )


DAYS = [date(year, month, 15) for year in range(2015, 2021) for month in (3, 9)]
ARCHIVED_QUOTES = [
    quote(ticker, day, n) for ticker in "ABCDEF" for n, day in enumerate(DAYS)
]
LATE_QUOTES = [quote("A", date(2017, 6, 1), 100)]


def count_replaced_files(before_df, after_df) -> int:
    return len(set(before_df.inputFiles()) - set(after_df.inputFiles()))


def test_quote_page_merge_rewrites_only_affected_month(spark, tmp_path):
    table = archive.current_quote_table(spark, str(tmp_path))
    archive.build_current_quotes(
        table, create_dataframe(spark, INPUT_SCHEMAS["daily_quotes"], ARCHIVED_QUOTES)
    )
    before_df = table.read()
    page = make_quote_page("A", DAYS[2])
    archive.merge_quote_pages(
        table, create_dataframe(spark, INPUT_SCHEMAS["quote_pages"], [page])
    )
    assert count_replaced_files(
        before_df, table.read()
    ) == 1 and table.read().count() == len(ARCHIVED_QUOTES)
    assert to_sorted_tuples(table.read().filter("source = 'page'"), "trade_date") == [
        (DAYS[2],)
    ]


def test_late_quote_rewrites_two_years_of_averages_in_its_bucket(spark, tmp_path):
    table, rebuilt_table = (
        averages.average_table(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    batches = [
        create_dataframe(spark, INPUT_SCHEMAS["daily_quotes"], rows)
        for rows in (ARCHIVED_QUOTES, LATE_QUOTES)
    ]
    averages.refresh_average_table(table, batches[0], "first")
    before_df = table.read()
    averages.refresh_average_table(table, batches[1], "late")
    averages.refresh_average_table(rebuilt_table, batches[0].union(batches[1]), "all")
    assert count_replaced_files(before_df, table.read()) == 2
    results = (
        averages.read_averages(result_table).drop("change")
        for result_table in (table, rebuilt_table)
    )
    assert to_sorted_tuples(next(results)) == to_sorted_tuples(next(results))


def test_streamed_quote_rewrites_only_affected_bucket(spark, tmp_path):
    results = []
    for rows in (ARCHIVED_QUOTES, LATE_QUOTES):
        append_input_file(tmp_path, "daily_quotes", rows)
        results.append(
            stream_trailing_averages(spark, str(tmp_path), f"{tmp_path}/out")
        )
    assert count_replaced_files(*results) == 1 < len(results[0].inputFiles())


def test_historical_page_merge_reads_only_affected_month(spark, tmp_path, monkeypatch):
    append_input_file(tmp_path, "quote_pages", [make_quote_page("A", *DAYS)])
    stream_quote_pages(spark, str(tmp_path), f"{tmp_path}/out")
    original_read = PartitionedTable.read
    file_counts = []

    def read_spy(*args):
        file_counts.append(len(original_read(*args).inputFiles()))
        return original_read(*args)

    monkeypatch.setattr(PartitionedTable, "read", read_spy)
    append_input_file(tmp_path, "quote_pages", [make_quote_page("A,2", DAYS[0])])
    assert stream_quote_pages(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        DAYS
    )
    assert file_counts == [1, len(DAYS)]


def test_fetch_rewrites_only_links_in_match_window(spark, tmp_path):
    timestamps = [NOON + timedelta(hours=5 * n) for n in range(4)]
    card_template = '<div class="offer-item-details"><a href="flat-{}"></a></div>'
    listings = [
        (f"list-{n}", card_template.format(n), 200, timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    append_input_file(tmp_path, "listing_pages", listings)
    results = []
    for fetches in ([], [("flat-1", "<p>", 200, timestamps[1] + timedelta(hours=2))]):
        append_input_file(tmp_path, "offer_pages", fetches)
        results.append(stream_link_fetch_match(spark, str(tmp_path), f"{tmp_path}/out"))
    assert count_replaced_files(*results) == 1
    assert [row[-1] for row in to_sorted_tuples(results[1])] == [None, 7200, None, None]


@pytest.mark.parametrize(
    ("appending", "ids", "replaced"), [(True, [0, 1, 2], 0), (False, [1, 2], 1)]
)
def test_compaction_preserves_rows_and_labels(
    spark, tmp_path, appending, ids, replaced
):
    table = PartitionedTable(
        spark, str(tmp_path), {"id": "bigint"}, "id % 2", appending
    )
    table.write_once(spark.range(2), "first")
    table.write_once(spark.range(2, 3), "second")
    assert len(table.expired_folders()) == replaced

    table.pack()
    table.write_once(spark.range(2), "first")
    assert table.labels() == ["first", "second"] and len(table.expired_folders()) == 2
    assert to_sorted_tuples(table.read()) == [(row_id,) for row_id in ids]
    assert len(table.read().inputFiles()) == 2

    table.write_once(spark.range(3, 4), "third")
    assert to_sorted_tuples(table.read([1])) == ([(1,), (3,)] if appending else [(3,)])
