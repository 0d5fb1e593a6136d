"""Parse stored quote pages into typed daily quotes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import parse_quote_date
from pricetrail.functions.numbers import parse_grouped_number
from pricetrail.functions.text import from_marker
from pricetrail.operators.keyed import flag_bloom_matches
from pricetrail.schemas import QUOTE_VALUE_SCHEMA
from pricetrail.settings import QuoteSite
from pricetrail.sources.pages import extract_table_cells

_EXPECTED_CELL_COUNT = 1 + len(QUOTE_VALUE_SCHEMA)
_TICKER_AND_PAGE = r"^[^,/?]+(?:,(?:[2-9]|[1-9]\d+))?\z"


def plan_quote_pages(requests: DataFrame, site: QuoteSite = QuoteSite()) -> DataFrame:
    """Generate (ticker, page_no, url) for every page needed for each distinct requested ticker."""
    return (
        requests.select("ticker")
        .distinct()
        .selectExpr("ticker", f"explode(sequence(1, {site.max_pages}, 1)) AS page_no")
        .withColumn(
            "url",
            F.concat(
                F.lit(site.base_url),
                "ticker",
                F.expr("if(page_no = 1, '', ',' || page_no)"),
            ),
        )
    )


def lookup_pages(
    requested_urls: DataFrame, pages: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join each requested `url` to the rows that `parse` extracts from its stored (url, html).

    Pages are Bloom-filtered and parsed in the scan stage, before the join, to avoid shuffling
    HTML. Missing pages and failed fetches produce no rows. Error pages are parsed like any other.
    """
    fetched = pages.filter("html IS NOT NULL").select("url", "html")
    candidates = (
        flag_bloom_matches(fetched, requested_urls, ["url"])
        .filter("may_be_wanted")
        .drop("may_be_wanted")
    )
    return requested_urls.join(parse(candidates), "url")


def check_page_coverage(
    requests: DataFrame, pages: DataFrame, site: QuoteSite = QuoteSite()
) -> DataFrame:
    """Return every planned page with its `state`: missing, failed, no_table or ok."""
    state = (
        F.when(F.isnull("html"), "failed")
        .when(F.col("html").contains(site.table_marker), "ok")
        .otherwise("no_table")
    )
    page_states = pages.select("url", state.alias("state"), "http_status")
    return (
        plan_quote_pages(requests, site)
        .join(page_states, "url", "left")
        .selectExpr(
            "ticker", "page_no", "url", "nvl(state, 'missing') AS state", "http_status"
        )
    )


def identify_ticker_pages(pages: DataFrame, site: QuoteSite = QuoteSite()) -> DataFrame:
    """Filter to ticker pages and parse `ticker` and `page_no` from their URLs."""
    return (
        pages.filter(F.col("url").startswith(site.base_url))
        .selectExpr("*", f"substr(url, {len(site.base_url) + 1}) AS _path")
        .filter(F.col("_path").rlike(_TICKER_AND_PAGE))
        .selectExpr(
            "* EXCEPT (_path)",
            "split_part(_path, ',', 1) AS ticker",
            "try_cast(split_part(_path || ',1', ',', 2) AS int) AS page_no",
        )
    )


def filter_quote_pages(pages: DataFrame, site: QuoteSite = QuoteSite()) -> DataFrame:
    """Filter to pages containing a quote table and trim their `html` to start at the table."""
    return pages.filter(F.col("html").contains(site.table_marker)).withColumn(
        "html", from_marker("html", site.table_marker)
    )


def extract_table_rows(pages: DataFrame, site: QuoteSite = QuoteSite()) -> DataFrame:
    """Explode each page's quote table into one row per `tr`.

    Adds `pos`, the raw `cells`, `trade_date` and a validation status (`verdict`): no_cells,
    wrong_width, bad_date or ok. Columns other than `html` pass through.
    """
    validation_sql = f"""
        CASE WHEN size(cells) = 0 THEN 'no_cells'
             WHEN size(cells) <> {_EXPECTED_CELL_COUNT} THEN 'wrong_width'
             WHEN trade_date IS NULL THEN 'bad_date'
             ELSE 'ok' END AS verdict"""
    return (
        filter_quote_pages(pages, site)
        .select("*", F.posexplode(extract_table_cells("html")).alias("pos", "cells"))
        .withColumn("trade_date", parse_quote_date(F.get("cells", 0)))
        .selectExpr("* EXCEPT (html)", validation_sql)
    )


def parse_typed_rows(pages: DataFrame, site: QuoteSite = QuoteSite()) -> DataFrame:
    """Run `extract_table_rows` and parse the numbers in valid rows. Malformed ones become null."""
    valid_cells = F.expr("if(verdict = 'ok', cells, NULL)")
    numeric_cols = {
        name: parse_grouped_number(F.get(valid_cells, cell_idx), data_type)
        for cell_idx, (name, data_type) in enumerate(
            QUOTE_VALUE_SCHEMA.items(), start=1
        )
    }
    return extract_table_rows(pages, site).withColumns(
        {**numeric_cols, "cells": F.expr("if(verdict = 'ok', NULL, cells)")}
    )


def split_quote_rows(typed_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed rows into valid quotes and rejected rows with a `reason`.

    Rows are rejected for a wrong cell count or an invalid date. Header rows are dropped.
    """
    rejected = typed_rows.filter("verdict IN ('wrong_width', 'bad_date')")
    return (
        typed_rows.filter("verdict = 'ok'").drop("cells", "verdict"),
        rejected.selectExpr("url", "pos", "cells", "verdict AS reason"),
    )


def extract_quotes(pages: DataFrame, site: QuoteSite = QuoteSite()) -> DataFrame:
    """Extract the quotes from all ticker pages into one DataFrame, keeping duplicates."""
    quotes, _ = split_quote_rows(
        parse_typed_rows(identify_ticker_pages(pages, site), site)
    )
    return quotes
