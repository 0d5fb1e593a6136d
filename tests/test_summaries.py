"""Test that approximate queries stay within their documented error bounds."""

from collections import Counter
from datetime import date
from itertools import product

from pricetrail.operators.sketches import find_frequent_links, link_filter, screen_links
from pricetrail.plans.market import summaries
from pricetrail.sources.tables import write_table
from tests.brute_force.values import group_by, link_key, all_positive
from tests.support import collect_dicts, stored, to_sorted_tuples


def test_approx_distinct_links_within_error_bound(spark, data_dir):
    keyed_links = []
    for row in stored(data_dir, "offer_history"):
        if row["upload_date"]:
            district = "(none)" if row["district"] is None else row["district"]
            group_keys = product(
                [district, "(all)"], [f"{row['upload_date']:%Y-%m}", "(all)"]
            )
            keyed_links += [(key, link_key(row)) for key in group_keys]
    groups = group_by(keyed_links, lambda pair: pair[0])
    estimates = to_sorted_tuples(summaries.approx_distinct_links(spark, data_dir))
    assert len(estimates) == len(groups)
    for district, month, row_count, estimate in estimates:
        links = groups[district, month]
        assert row_count == len(links)
        assert abs(estimate - len(set(links))) <= max(0.05 * len(set(links)), 2)


def test_approx_price_quantiles_within_rank_error_bound(spark, data_dir):
    def get_group_key(row):
        upload_ts = row["upload_date"]
        return row["district"], date(
            upload_ts.year, upload_ts.month - (upload_ts.month - 1) % 3, 1
        )

    rows = [
        row
        for row in stored(data_dir, "offer_history")
        if all_positive(row, "price", "surface")
    ]
    rows = [row for row in rows if row["upload_date"] and row["district"] is not None]
    groups = group_by(rows, get_group_key)
    quantiles = to_sorted_tuples(summaries.approx_price_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(groups)
    for district, quarter, percentile, row_count, estimate in quantiles:
        values = [
            float(row["price"]) / float(row["surface"])
            for row in groups[district, quarter]
        ]
        assert row_count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 1) / 100 * row_count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 1) / 100 * row_count - 1
        )


def test_finds_frequent_links_in_long_tail_distribution(spark):
    link_expr = """CASE WHEN id % 3 = 0 THEN 'hot'
                   WHEN id % 1500 IN (1, 2, 4) THEN 'just enough'
                   WHEN id % 1500 = 5 THEN 'too few'
                   ELSE string(id) END AS link_adress"""
    actual = to_sorted_tuples(
        find_frequent_links(spark.range(0, 90_000, 1, 7).selectExpr(link_expr))
    )
    assert actual == [("hot", 30_000, 90_000), ("just enough", 180, 90_000)]


def test_approx_busiest_links_matches_exact_counts(spark, data_dir):
    counts = Counter(map(link_key, stored(data_dir, "offer_history")))
    expected = [
        (key, n, counts.total())
        for key, n in counts.items()
        if n * 500 >= counts.total()
    ]
    assert to_sorted_tuples(summaries.approx_busiest_links(spark, data_dir)) == sorted(
        expected
    )


def test_known_link_screen_has_no_false_negatives(spark, data_dir):
    known_keys = set(map(link_key, stored(data_dir, "offer_history")))
    staged_counts = Counter(map(link_key, stored(data_dir, "offer_staging")))
    screened_rows = collect_dicts(summaries.known_link_screen(spark, data_dir))
    assert {row["link_key"]: row["row_count"] for row in screened_rows} == staged_counts
    maybe_known_keys = {row["link_key"] for row in screened_rows if row["maybe_known"]}
    assert maybe_known_keys >= known_keys & set(staged_counts)
    assert (
        len(maybe_known_keys - known_keys)
        <= 0.02 * len(set(staged_counts) - known_keys) + 5
    )


def test_link_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def generate_links(start):
        return spark.range(start, start + 200_000).selectExpr(
            "'link-' || id AS link_adress"
        )

    filter_table = write_table(link_filter(generate_links(0)), str(tmp_path))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) <= 3 * 200_000
    )
    assert (
        screen_links(generate_links(200_000), filter_table.read())
        .filter("maybe_known")
        .count()
        <= 1000
    )
