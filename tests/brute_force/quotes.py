import math
import re
from datetime import date, timedelta

import numpy as np
from dateutil.relativedelta import relativedelta

from pricetrail.catalog import get_sql_path
from pricetrail.plans.quotes import averages
from tests.brute_force.markup import find, parse, text
from tests.brute_force.values import (
    bigint,
    decimal,
    parse_dotted_date,
    group_by,
    iso_date,
    nulls_first_key,
)
from tests.support import run_duckdb_query, stored

BASE_URL = "https://kursy.example/historia/"
TABLE_MARKER = '<table class="qTableFull">'
NUMERIC_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "turnover",
)


def _table(html):
    _, marker, rest = (html or "").partition(TABLE_MARKER)
    rows = find(parse(marker + rest)[0], "tr") if marker else []
    return [[text(cell) for cell in find(row, "td")] for row in rows]


def _parse_number(name, cell):
    digits = cell.replace(" ", "")
    if name == "volume":
        return bigint(digits) if re.fullmatch("[-+]?[0-9]+", digits) else None
    precision_and_scale = (20, 2) if name == "turnover" else (18, 4)
    return (
        decimal(digits, *precision_and_scale)
        if re.fullmatch(r"[-+]?[0-9]+(\.[0-9]+)?", digits)
        else None
    )


def _parse_quotes(ticker, html):
    return {
        pos: {"ticker": ticker, "trade_date": parse_dotted_date(cells[0])}
        | {
            name: _parse_number(name, cell)
            for name, cell in zip(NUMERIC_COLUMNS, cells[1:])
        }
        for pos, cells in enumerate(_table(html))
        if len(cells) == 7 and parse_dotted_date(cells[0])
    }


def _iter_all_quotes(data_dir):
    for page in stored(data_dir, "quote_pages"):
        match = re.fullmatch(
            re.escape(BASE_URL) + "([^,/?]+)(?:,([1-9][0-9]*))?", page["url"]
        )
        if match and match[2] != "1":
            for pos, quote in _parse_quotes(match[1], page["html"]).items():
                yield page, int(match[2] or 1), pos, quote


def _closes_before(series, day, months):
    window_start = day - relativedelta(months=months)
    return [
        close
        for trade_date, close in series
        if window_start <= trade_date < day and close is not None
    ]


def quote_table_rows(data_dir):
    for page in stored(data_dir, "quote_pages"):
        for pos, cells in enumerate(_table(page["html"])):
            status = "wrong_width" if cells else "no_cells"
            if len(cells) == 7:
                status = "ok" if parse_dotted_date(cells[0]) else "bad_date"
            row_summary = {
                "cell_count": len(cells),
                "cell_text": "|".join(cells),
                "verdict": status,
            }
            yield {"url": page["url"], "pos": pos, **row_summary}


def quote_page_ingest(data_dir):
    for _, page_no, pos, quote in _iter_all_quotes(data_dir):
        yield {"page_no": page_no, "pos": pos, **quote}


def stream_quote_pages(data_dir):
    return map(dict, {tuple(quote.items()) for *_, quote in _iter_all_quotes(data_dir)})


def quote_archive_upsert(data_dir):
    rows = [
        {**quote, "source": "archive"} for quote in stored(data_dir, "daily_quotes")
    ]
    for page, _, _, quote in _iter_all_quotes(data_dir):
        rows.append({**quote, "loaded_at": page["fetched_at"], "source": "page"})

    def precedence_key(row):
        tie_breakers = nulls_first_key(
            row["close_price"], *(row[name] for name in NUMERIC_COLUMNS)
        )
        return (
            row["close_price"] is not None,
            row["loaded_at"],
            row["source"] == "page",
            tie_breakers,
        )

    rows_by_key = group_by(rows, lambda row: (row["ticker"], row["trade_date"]))
    return [max(versions, key=precedence_key) for versions in rows_by_key.values()]


def stock_report(data_dir):
    html_by_url = {
        page["url"]: page["html"] for page in stored(data_dir, "quote_pages")
    }
    valid_requests = [
        row
        for row in stored(data_dir, "report_requests")
        if iso_date(row["start_date"])
    ]
    for ticker, requests in group_by(valid_requests, lambda row: row["ticker"]).items():
        start_date = min(iso_date(row["start_date"]) for row in requests)
        urls = [
            BASE_URL + ticker + suffix
            for suffix in ["", *(f",{n}" for n in range(2, 15))]
        ]
        quotes = [
            quote
            for url in urls
            for quote in _parse_quotes(ticker, html_by_url.get(url)).values()
        ]
        series = [(quote["trade_date"], quote["close_price"]) for quote in quotes]
        series = [
            (day, close)
            for day, close in series
            if start_date - day <= timedelta(days=365)
        ]
        for quote in quotes:
            for months in (1, 3, 6, 12):
                closes = _closes_before(series, quote["trade_date"], months)
                mean = (
                    round(float(sum(closes)) / len(closes) * 1000) / 1000
                    if closes
                    else None
                )
                quote[f"avg_{months}m"] = mean
        yield from (quote for quote in quotes if quote["trade_date"] >= start_date)


def stock_report_publication(data_dir):
    old_report = run_duckdb_query(
        get_sql_path(averages.stock_report_from_archive).read_text("utf-8"), data_dir
    )
    new_report = stock_report(data_dir)
    versions = [
        group_by(rows, lambda row: row["ticker"]) for rows in (old_report, new_report)
    ]
    compared_columns = ("close_price", "avg_1m", "avg_3m", "avg_6m", "avg_12m")

    def group_values_by_date(rows):
        by_day = group_by(rows, lambda row: row["trade_date"]).items()
        return {
            day: {tuple(row[name] for name in compared_columns) for row in day_rows}
            for day, day_rows in by_day
        }

    for ticker in {*versions[0], *versions[1]}:
        old, new = (group_values_by_date(version[ticker]) for version in versions)
        yield {
            "ticker": ticker,
            "old_rows": len(versions[0][ticker]),
            "new_rows": len(versions[1][ticker]),
            "added_days": len(new.keys() - old.keys()),
            "dropped_days": len(old.keys() - new.keys()),
            "revised_days": sum(
                old[day] != new[day] for day in old.keys() & new.keys()
            ),
            "last_date": max(new, default=None),
        }


def _daily_closes(data_dir):
    quotes = [
        row
        for row in stored(data_dir, "daily_quotes")
        if row["close_price"] is not None
    ]
    quotes.sort(key=lambda row: (row["loaded_at"], row["close_price"]))
    return {
        ticker: {row["trade_date"]: row["close_price"] for row in rows}
        for ticker, rows in group_by(quotes, lambda row: row["ticker"]).items()
    }


def quote_page_reconciliation(data_dir):
    archive = _daily_closes(data_dir)
    fetched_quotes = [
        quote
        for *_, quote in _iter_all_quotes(data_dir)
        if quote["close_price"] is not None
    ]
    for ticker, rows in group_by(fetched_quotes, lambda row: row["ticker"]).items():
        archived_closes = archive.get(ticker, {})
        fetched_closes = {(row["trade_date"], row["close_price"]) for row in rows}
        fetched_days = {day for day, _ in fetched_closes}
        mismatched_days = {
            day
            for day, close in fetched_closes
            if archived_closes.get(day, close) != close
        }
        yield {
            "ticker": ticker,
            "new_days": len(fetched_days - set(archived_closes)),
            "confirmed_days": len(
                fetched_days & set(archived_closes) - mismatched_days
            ),
            "contradicted_days": len(mismatched_days),
            "first_contradiction": min(mismatched_days, default=None),
        }


def close_forecast(data_dir):
    features, targets, test_rows = [], [], []
    for ticker, closes_by_date in _daily_closes(data_dir).items():
        series = sorted(
            (day, close) for day, close in closes_by_date.items() if close > 0
        )
        for (day, close), (next_day, next_close) in zip(
            series, [*series[1:], (date.max, None)]
        ):
            windows = [_closes_before(series, day, months) for months in (1, 3, 6, 12)]
            if not all(windows):
                continue
            x = [
                1,
                *(math.log(close * len(window) / sum(window)) for window in windows),
            ]
            if next_day.year < 2021:
                features.append(x)
                targets.append(math.log(next_close / close))
            if day.year >= 2021:
                test_rows.append((ticker, day, close, next_close, x))
    coefficients, _, rank, _ = np.linalg.lstsq(np.reshape(features, (-1, 5)), targets)
    for ticker, day, close, next_close, x in test_rows:
        predicted = float(close) * math.exp(coefficients @ x) if rank == 5 else None
        quote = {"ticker": ticker, "trade_date": day, "close_price": close}
        yield {**quote, "next_close": next_close, "predicted_close": predicted}
