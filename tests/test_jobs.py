"""Tests for scraping job settings, side outputs and reruns."""

from datetime import datetime

import pytest

from pricetrail.cli import main
from pricetrail.plans.offers.extracts import run_extract_cleaning
from pricetrail.plans.offers.pages import run_page_check
from pricetrail.plans.offers.snapshot import SnapshotSettings, run_offer_snapshot
from pricetrail.plans.quotes import archive, averages
from pricetrail.plans.quotes.report import run_stock_report
from pricetrail.settings import ListingLayout, OfferLayout, QuoteSite
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import Table
from tests.support import append_input_file, stored, to_sorted_tuples

NOON = datetime(2021, 9, 22, 12)


@pytest.fixture
def quote_dir(spark, tmp_path):
    def make_page(url, *days):
        rows = "".join(f"<tr><td>{day}</td>{'<td>1 000</td>' * 6}</tr>" for day in days)
        return (
            url,
            f'<table class="qTableFull">{rows}<tr><td>banner</td></tr>',
            200,
            NOON,
        )

    pages = [
        make_page("q/A", "2.3.2021", "31.2.2021"),
        make_page("q/A,3", "1.3.2021"),
        make_page("q/A,4", "1.2.2021"),
    ]
    append_input_file(tmp_path, "quote_pages", pages)
    append_input_file(tmp_path, "report_requests", [("A", "2021-1-1"), ("B", "soon")])
    return str(tmp_path)


def test_stock_report_skips_missing_page_and_overwrites_on_rerun(
    spark, quote_dir, tmp_path
):
    run_stock_report(spark, quote_dir, f"{tmp_path}/out", QuoteSite("q/"))
    outputs = run_stock_report(
        spark, quote_dir, f"{tmp_path}/out", QuoteSite("q/", max_pages=3)
    )
    assert to_sorted_tuples(outputs.quotes.read(), "ticker", "avg_1m") == [
        ("A", None),
        ("A", 1000.0),
    ]
    assert to_sorted_tuples(outputs.invalid_requests.read()) == [("B", "soon")]
    reasons = to_sorted_tuples(outputs.rejected_rows.read(), "reason")
    assert reasons == [("bad_date",), ("wrong_width",), ("wrong_width",)]


def test_strict_report_fails_before_writing(spark, quote_dir, tmp_path):
    with pytest.raises(ValueError, match="B: 'soon'"):
        run_stock_report(spark, quote_dir, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


def test_cli_commands(spark, quote_dir, tmp_path, capsys):
    path_args = ["--data", quote_dir, "--output", f"{tmp_path}/out"]
    main(["stock-report", *path_args, "--base-url", "q/", "--format", "csv"])
    assert spark.read.csv(capsys.readouterr().out.strip(), header=True).count() == 3
    main(["query", "quote_page_coverage", *path_args])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 28
    main(["list"])
    assert "offer_snapshot: " in capsys.readouterr().out


def test_merge_quote_pages_is_idempotent(spark, odd_dir, tmp_path):
    table = archive.current_quote_table(spark, str(tmp_path))
    pages_df = read_input(spark, odd_dir, "quote_pages")
    archive.merge_quote_pages(table, pages_df)
    rows_before_rerun = to_sorted_tuples(table.read())
    archive.merge_quote_pages(table, pages_df)
    assert rows_before_rerun and to_sorted_tuples(table.read()) == rows_before_rerun


def test_refresh_average_table_is_idempotent(spark, odd_dir, tmp_path):
    table = averages.average_table(spark, str(tmp_path))
    quotes_df = read_input(spark, odd_dir, "daily_quotes")
    averages.refresh_average_table(table, quotes_df, "all")
    averages.refresh_average_table(
        table, quotes_df.filter("ticker = '007' AND volume = 0"), "more"
    )
    rows_before_rerun = to_sorted_tuples(averages.read_averages(table))
    averages.refresh_average_table(table, quotes_df, "all")
    assert to_sorted_tuples(averages.read_averages(table)) == rows_before_rerun
    assert {row[0] for row in rows_before_rerun if row[-1] != "kept"} == {"007"}


def test_selectors_labels_and_parsing_rules_are_configurable(spark, tmp_path):
    breadcrumbs = "".join(
        f"<li><span>{breadcrumb}</span></li>"
        for breadcrumb in [*"abcde", "ul. Kulmowa", "M3"]
    )
    html = f"<ol>{breadcrumbs}</ol><dl><li>Fee: 1 200</li></dl><h1><b>1 250 000 zł</b></h1>"
    append_input_file(tmp_path, "offer_pages", [("flat", html, 200, NOON)])
    append_input_file(
        tmp_path,
        "listing_pages",
        [("s", "<p><a href=ad></p><hr><p><a href=flat>", 200, NOON)],
    )
    append_input_file(tmp_path, "saved_searches", [("s",)])
    append_input_file(tmp_path, "known_boroughs", [])
    settings = SnapshotSettings(
        ListingLayout(results_marker="<hr>", card="p"),
        OfferLayout("dl", "h1", "b", "ol", labels={"rent": "Fee"}),
        compat=True,
    )
    snapshot = run_offer_snapshot(
        spark, str(tmp_path), f"{tmp_path}/out", NOON, settings
    )
    actual = to_sorted_tuples(
        snapshot.offers.read(), "pos", "rent", "price", "street", "upload_date"
    )
    assert actual == [(0, 1, 250000, "Kmowa", NOON)]


def test_rejected_pages_and_extracts_are_quarantined(spark, odd_dir, tmp_path):
    accepted_df = (
        run_page_check(spark, odd_dir, str(tmp_path)).read().filter("verdict = 'ok'")
    )
    rejected_df = Table(spark, f"{tmp_path}/rejected_pages").read()
    assert accepted_df.count() + rejected_df.count() == len(
        stored(odd_dir, "offer_pages")
    )

    accepted_df = run_extract_cleaning(spark, odd_dir, str(tmp_path)).read()
    rejected_df = (
        Table(spark, f"{tmp_path}/rejected_extracts").read().filter("reason <> 'ok'")
    )
    assert accepted_df.count() + rejected_df.count() == len(
        stored(odd_dir, "offer_extracts")
    )
