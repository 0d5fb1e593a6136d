import math
from itertools import count, pairwise
from statistics import fmean, pstdev

import numpy as np

from tests.brute_force.values import get_latest_rows, group_by, link_key, all_positive
from tests.support import stored


def find_connected_components(groups) -> dict:
    """Map each node to its connected component, treating nodes in the same group as connected."""
    components = {}
    for group in groups:
        merged = set(group).union(*(components.get(node, ()) for node in group))
        components.update(dict.fromkeys(merged, merged))
    return components


def same_flat_clusters(data_dir):
    match_key_pairs = []
    for key, row in get_latest_rows(stored(data_dir, "offer_history")).items():
        match_key_pairs.append((key.partition("#")[0], key))
        for match_columns in (
            "district street surface num_rooms floor_num",
            "district offer_title year_built floor_num num_building_floors",
        ):
            values = [row[name] for name in match_columns.split()]
            if None not in values and "" not in values:
                match_key_pairs.append(
                    ((match_columns, *(str(value).lower() for value in values)), key)
                )
    groups = group_by(match_key_pairs, lambda pair: pair[0]).values()
    for key, cluster in find_connected_components(
        [key for _, key in group] for group in groups
    ).items():
        yield {
            "link_key": key,
            "cluster_key": min(cluster),
            "cluster_size": len(cluster),
        }


def price_outlier_trimming(data_dir):
    valid_rows = [
        row
        for row in stored(data_dir, "offer_history")
        if all_positive(row, "price", "surface")
    ]
    rows_by_district = group_by(valid_rows, lambda row: row["district"])
    rows_by_district.pop(None, None)
    for district, rows in rows_by_district.items():
        unit_prices = {
            row["id"]: float(row["price"]) / float(row["surface"]) for row in rows
        }
        for iteration in count(1):
            log_prices = {
                row_id: math.log(price) for row_id, price in unit_prices.items()
            }
            mean, stddev = fmean(log_prices.values()), pstdev(log_prices.values())
            outlier_ids = [
                row_id
                for row_id, x in log_prices.items()
                if abs(x - mean) > 3.5 * stddev > 0
            ]
            if not outlier_ids:
                break
            for row_id in outlier_ids:
                outlier_fields = {
                    "removed_in": iteration,
                    "side": "high" if log_prices[row_id] > mean else "low",
                }
                yield {
                    "id": row_id,
                    "district": district,
                    "price_per_m2": unit_prices.pop(row_id),
                    **outlier_fields,
                }


def repeat_price_index(data_dir):
    rows = [
        row for row in stored(data_dir, "offer_history") if all_positive(row, "price")
    ]
    rows = [row for row in rows if row["upload_date"] and row["district"] is not None]
    rows.sort(key=lambda row: (row["upload_date"], row["id"]))
    for district, offers in group_by(rows, lambda row: row["district"]).items():
        month_pairs, log_returns = [], []
        for versions in group_by(offers, link_key).values():
            monthly_prices = {
                row["upload_date"].date().replace(day=1): row["price"]
                for row in versions
            }
            month_pairs += pairwise(monthly_prices)
            log_returns += [
                math.log(later / earlier)
                for earlier, later in pairwise(monthly_prices.values())
            ]
        if not month_pairs:
            continue
        months = sorted(find_connected_components(month_pairs)[min(month_pairs)[0]])
        design_matrix = [
            [(month == end) - (month == start) for month in months[1:]]
            for start, end in month_pairs
        ]
        log_levels = [0, *np.linalg.lstsq(design_matrix, log_returns)[0]]
        for month, log_level in zip(months, log_levels):
            yield {
                "district": district,
                "month": month,
                "price_index": 100 * math.exp(log_level),
                "pair_count": sum(month in pair for pair in month_pairs),
            }
