"""Reference price history loads. Rows omit new ids because their order is unspecified."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate

from tests.brute_force import offers
from tests.brute_force.values import decimal, group_by, iso_date, link_key
from tests.support import stored


def _text_converter(max_length):
    return lambda value: value if len(value) <= max_length else None


def _integer_converter(bits):
    return lambda value: (
        value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None
    )


CONVERSIONS = {
    "surface": lambda value: decimal(value, 5, 2),
    "rent": lambda value: decimal(value, 6, 2),
    "price": lambda value: decimal(value, 10, 2),
    **dict.fromkeys(
        ("num_rooms", "floor_num", "num_building_floors"), _integer_converter(8)
    ),
    "year_built": _integer_converter(16),
    **dict.fromkeys(
        ("market", "building_material", "heating", "windows"), _text_converter(20)
    ),
    **dict.fromkeys(("finishing_state", "district", "borough"), _text_converter(30)),
    "buiding_type": _text_converter(40),
    "ownership": _text_converter(50),
    "street": _text_converter(60),
    "offer_title": _text_converter(100),
    "link_adress": _text_converter(200),
    "available_from": iso_date,
    "upload_date": lambda value: value,
}


def _cast_row(row):
    return {
        name: None if row[name] is None else convert(row[name])
        for name, convert in CONVERSIONS.items()
    }


def _failed_columns(row):
    null_columns = (name for name, value in _cast_row(row).items() if value is None)
    return sorted(
        name for name in null_columns if row[name] is not None or name == "link_adress"
    )


def _cast_valid_rows(rows):
    return [_cast_row(row) for row in rows if not _failed_columns(row)]


def get_appended_rows(staged_rows, history):
    """Return the distinct rows that one load appends: new links and price changes."""
    history_by_link = group_by(history, link_key)
    latest_prices = {}
    for key, rows in history_by_link.items():
        rows_by_date = group_by(
            [row for row in rows if row["upload_date"]], lambda row: row["upload_date"]
        )
        latest_prices[key] = {
            row["price"] for row in rows_by_date[max(rows_by_date, default=None)]
        } - {None}

    def is_new_or_changed(row):
        previous_prices = latest_prices.get(link_key(row))
        return previous_prices is None or (
            row["price"] is not None and previous_prices - {row["price"]}
        )

    distinct_rows = {
        tuple(row[name] for name in CONVERSIONS)
        for row in staged_rows
        if is_new_or_changed(row)
    }
    return [dict(zip(CONVERSIONS, values)) for values in distinct_rows]


def replay_runs(rows, history):
    """Return the rows appended by loading each run in chronological order."""
    appended_rows = []
    for _, run_rows in sorted(group_by(rows, lambda row: row["upload_date"]).items()):
        appended_rows += get_appended_rows(run_rows, history + appended_rows)
    return appended_rows


def offer_batch_validation(data_dir):
    for row in stored(data_dir, "offer_batches"):
        validation = {
            "accepted": not _failed_columns(row),
            "failed_columns": ",".join(_failed_columns(row)),
        }
        yield {
            "link_adress": row["link_adress"],
            "upload_date": row["upload_date"],
            **validation,
        }


def offer_staging_reload(data_dir):
    runs = group_by(stored(data_dir, "offer_batches"), lambda row: row["upload_date"])
    return _cast_valid_rows(runs[max(runs, default=None)])


def offer_history_merge(data_dir):
    return get_appended_rows(
        stored(data_dir, "offer_staging"), stored(data_dir, "offer_history")
    )


def offer_scrape_to_history(data_dir):
    return get_appended_rows(
        _cast_valid_rows(offers.offer_snapshot(data_dir)),
        stored(data_dir, "offer_history"),
    )


def offer_backlog_replay(data_dir):
    return replay_runs(
        _cast_valid_rows(stored(data_dir, "offer_batches")),
        stored(data_dir, "offer_history"),
    )


def stream_offer_history(data_dir):
    return replay_runs(_cast_valid_rows(stored(data_dir, "offer_batches")), [])


def offer_load_rescue(data_dir):
    for row in stored(data_dir, "offer_batches"):
        yield {"folder_name": f"apartments_scrape_{row['upload_date']:%Y%m%d}", **row}


def offer_database_load(data_dir):
    merged_history = stored(data_dir, "offer_history") + offer_history_merge(data_dir)
    for key, rows in group_by(merged_history, link_key).items():
        yield {
            "link_key": key,
            "row_count": len(rows),
            "appended_count": sum("id" not in row for row in rows),
            "latest_upload": max(
                filter(None, (row["upload_date"] for row in rows)), default=None
            ),
            "price_sum": _price_sum(rows),
        }


def _repair_row(row):
    repaired_row = dict(row)
    for name in set(_failed_columns(row)) - {"link_adress"}:
        value = (
            row[name]
            if isinstance(row[name], str) and name != "available_from"
            else None
        )
        while value and CONVERSIONS[name](value) is None:
            value = value[:-1]
        repaired_row[name] = value
    return repaired_row


def offer_run_redelivery(data_dir):
    runs = group_by(stored(data_dir, "offer_batches"), lambda row: row["upload_date"])
    latest_run = runs[max(runs, default=None)]
    history = stored(data_dir, "offer_history")
    partial_run = [row for row in latest_run if row["market"] == "wtórny"]
    repaired_rows = [_repair_row(row) for row in latest_run if _failed_columns(row)]
    for delivery_no, batch in enumerate(
        (partial_run, latest_run, repaired_rows), start=1
    ):
        appended_rows = get_appended_rows(_cast_valid_rows(batch), history)
        history += appended_rows
        yield from ({"delivery": delivery_no, **row} for row in appended_rows)


def _price_sum(rows):
    prices = [row["price"] for row in rows if row["price"] is not None]
    return sum(prices) if prices else None


def offer_database_recovery(data_dir):
    appended_by_run = group_by(
        offer_backlog_replay(data_dir), lambda row: row["upload_date"]
    )
    runs = group_by(stored(data_dir, "offer_batches"), lambda row: row["upload_date"])
    for upload_date, run_rows in runs.items():
        yield {
            "upload_date": upload_date,
            "folder_name": f"apartments_scrape_{upload_date:%Y%m%d}",
            "rescued_count": len(run_rows),
            "staged_count": len(_cast_valid_rows(run_rows)),
            "quarantined_count": sum(bool(_failed_columns(row)) for row in run_rows),
            "appended_count": len(appended_by_run[upload_date]),
            "appended_links": len(set(map(link_key, appended_by_run[upload_date]))),
            "price_sum": _price_sum(appended_by_run[upload_date]),
        }


def offer_sql_access(data_dir):
    history = stored(data_dir, "offer_history")
    staging = stored(data_dir, "offer_staging")
    merged = history + offer_history_merge(data_dir)
    snapshots = {
        "before": (history, staging),
        "loaded": (merged, staging),
        "reopened": (merged, []),
    }
    for phase, tables in snapshots.items():
        for name, table in zip(("offers", "offers_tmp"), tables):
            for district, rows in group_by(table, lambda row: row["district"]).items():
                dates = filter(None, (row["upload_date"] for row in rows))
                yield {
                    "moment": phase,
                    "table_name": name,
                    "district": "(none)" if district is None else district,
                    "row_count": len(rows),
                    "link_count": len(set(map(link_key, rows))),
                    "price_sum": _price_sum(rows),
                    "latest_upload": max(dates, default=None),
                }


def _distribution_shift(after: Counter, before: Counter):
    if not after or not before:
        return None
    after_total = after.total()
    before_total = before.total()
    values = sorted(after | before)
    frequency_diffs = [
        Fraction(after[value], after_total) - Fraction(before[value], before_total)
        for value in values
    ]
    is_categorical = isinstance(values[0], str)
    return float(
        sum(map(abs, frequency_diffs)) / 2
        if is_categorical
        else max(map(abs, accumulate(frequency_diffs)))
    )


def offer_run_profile(data_dir):
    runs = group_by(stored(data_dir, "offer_batches"), lambda row: row["upload_date"])
    for name in set(CONVERSIONS) - {"link_adress", "upload_date"}:
        previous_counts = Counter()
        for upload_date, rows in sorted(runs.items()):
            values = (row[name] for row in rows if row[name] == row[name])
            missing_values = (None, "", 0) if name == "price" else (None, "")
            current_counts = Counter(
                value for value in values if value not in missing_values
            )
            yield {
                "upload_date": upload_date,
                "column_name": name,
                "row_count": len(rows),
                "missing_count": len(rows) - current_counts.total(),
                "distinct_count": len(current_counts),
                "shift": _distribution_shift(current_counts, previous_counts),
            }
            previous_counts = current_counts
