"""Edge-case tests for the shared operators against plain Python reference results."""

import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from pricetrail.catalog import get_sql_path
from pricetrail.operators.components import connected_components
from pricetrail.operators.history import latest_offers, build_price_intervals
from pricetrail.operators.keyed import (
    join_per_key,
    bitmap_semi_join,
    flag_bloom_matches,
)
from pricetrail.operators.medians import exact_median
from pricetrail.operators.pagination import follow_pagination
from pricetrail.operators.quote_archive import adjust_for_splits
from pricetrail.operators.quote_averages import build_report, trailing_averages
from pricetrail.operators.search_counts import match_searches
from pricetrail.operators.searches import OfferSearch, search_offers
from pricetrail.operators.timelines import add_timeline_columns
from pricetrail.plans.history.versions import offer_price_intervals
from pricetrail.plans.quotes.archive import split_adjusted_closes
from pricetrail.schemas import INPUT_SCHEMAS, OFFER_VALUE_SCHEMA
from tests.brute_force.market import find_connected_components
from tests.brute_force.values import group_by
from tests.support import (
    assert_same_rows,
    append_input_file,
    run_duckdb_query,
    create_dataframe,
    collect_dicts,
    stored,
    to_sorted_tuples,
)

CLOSE_PRICE_COLUMNS = {
    "ticker": "string",
    "trade_date": "date",
    "close_price": "decimal(18,4)",
}


def offer(link, price, day, **overrides):
    upload_date = day and datetime(2021, 1, day)
    values = {"link_adress": link, "price": price if price is None else Decimal(price)}
    return {
        **dict.fromkeys(OFFER_VALUE_SCHEMA),
        **values,
        "upload_date": upload_date,
        **overrides,
    }


def test_trailing_average_excludes_current_day_and_clamps_to_month_end(spark):
    days = [(2, 27), (2, 28), (3, 1), (3, 28), (3, 30), (3, 31), (3, 31), (4, 1)]
    quotes_df = create_dataframe(
        spark,
        CLOSE_PRICE_COLUMNS,
        [("A", date(2021, *day), 2**n) for n, day in enumerate(days)],
    )
    averages = [
        mean
        for _, mean in to_sorted_tuples(
            trailing_averages(quotes_df), "close_price", "avg_1m"
        )
    ]
    assert averages == [None, 1.0, 1.5, 3.0, 4.667, 7.5, 7.5, 24.8]


@pytest.mark.parametrize(("full_warmup", "mean"), [(False, 20.0), (True, 15.0)])
def test_365_day_warmup_is_one_day_short_in_leap_year(spark, full_warmup, mean):
    days = [date(2020, 1, 15), date(2020, 1, 16), date(2021, 1, 15)]
    quotes_df = create_dataframe(
        spark, CLOSE_PRICE_COLUMNS, zip("AAA", days, (10, 20, 30))
    )
    start_dates_df = create_dataframe(
        spark, {"ticker": "string", "start_date": "date"}, [("A", days[-1])]
    )
    assert to_sorted_tuples(
        build_report(quotes_df, start_dates_df, full_warmup=full_warmup), "avg_12m"
    ) == [(mean,)]


def test_split_adjustment_applies_to_splits_but_not_outliers(spark):
    cases = {
        "split twice": ([100, 102, 20, 21, 21, 42, 44], [40, 40.8, 40, 42, 42, 42, 44]),
        "mistyped": ([10, 10, 10, 100, 10, 10], [10, 10, 10, 100, 10, 10]),
        "crash": ([10, 10, 6, 6], [10, 10, 6, 6]),
        "with gaps": ([8, 8, None, 0, 4, 4], [4, 4, 4, 4]),
    }
    rows = [
        (ticker, date(2021, 1, day), close)
        for ticker, (closes, _) in cases.items()
        for day, close in enumerate(closes, start=1)
    ]
    quotes_df = create_dataframe(spark, CLOSE_PRICE_COLUMNS, rows * 2).selectExpr(
        "*", "trade_date AS loaded_at"
    )
    adjusted_rows = to_sorted_tuples(adjust_for_splits(quotes_df))
    for ticker, (_, expected) in cases.items():
        assert [row[-1] for row in adjusted_rows if row[0] == ticker] == pytest.approx(
            expected
        )


def test_price_intervals_span_hour_boundaries(spark, tmp_path):
    rng = Random(0)
    start_time = datetime(2021, 3, 27, 20)
    rows = [
        offer(rng.choice("aaab"), rng.choice([1, 1, 1, 2, None]), None)
        | {"upload_date": start_time + timedelta(minutes=rng.randrange(900))}
        for _ in range(300)
    ]
    append_input_file(tmp_path, "offer_history", rows)
    expected = run_duckdb_query(
        get_sql_path(offer_price_intervals).read_text("utf-8"), str(tmp_path)
    )
    assert len(expected) > 50
    assert_same_rows(
        collect_dicts(offer_price_intervals(spark, str(tmp_path))), expected
    )


def test_price_intervals_span_single_run_and_multi_run_hours(spark, tmp_path):
    rng = Random(1)
    run_timestamps = [
        datetime(2021, 10, 30) + timedelta(hours=hour, minutes=minute)
        for hour in range(60)
        for minute in rng.sample(range(60), rng.choice([0, 1, 1, 2, 5]))
    ]
    rows = [
        offer(rng.choice("aaabbcde"), rng.choice([1, 2, 2, 2, 3]), None)
        | {"upload_date": rng.choice(run_timestamps)}
        for _ in range(600)
    ]
    append_input_file(tmp_path, "offer_history", rows)
    expected = run_duckdb_query(
        get_sql_path(offer_price_intervals).read_text("utf-8"), str(tmp_path)
    )
    assert_same_rows(
        collect_dicts(offer_price_intervals(spark, str(tmp_path))), expected
    )


def test_price_intervals_exclude_rows_without_link_date_or_positive_price(spark):
    invalid_rows = [
        (None, 5, 1),
        ("a", 9, None),
        ("a", None, 2),
        ("a", 0, 2),
        ("a", -1, 3),
    ]
    valid_rows = [("a", 4, 1), ("A ", 8, 1), ("a", 4, 3), ("a", 2, 4), ("", 7, 1)]
    rows = [offer(*row, id=1) for row in (invalid_rows + valid_rows) * 2]
    history_df = create_dataframe(spark, INPUT_SCHEMAS["offer_history"], rows)
    jan_1 = datetime(2021, 1, 1)
    jan_4 = datetime(2021, 1, 4)
    assert to_sorted_tuples(build_price_intervals(history_df)) == [
        ("", 1, 7, jan_1, None, None, None),
        ("a", 1, 4, jan_1, jan_4, None, None),
        ("a", 2, 2, jan_4, None, 4, -0.5),
    ]
    assert to_sorted_tuples(build_price_intervals(history_df.limit(0))) == []


def test_timeline_keeps_repeated_and_null_values_by_default(spark):
    timestamps = [
        datetime(2021, 1, 1) + timedelta(minutes=n) for n in (0, 10, 20, 60, 120, 130)
    ]
    values = [1, 1, None, 2, 2, 3]
    schema = {"key": "string", "time": "timestamp_ntz", "value": "int"}
    df = create_dataframe(
        spark, schema, [*zip("a" * 6, timestamps, values), ("a", None, 4)]
    )
    expected = zip(
        "a" * 6,
        timestamps,
        values,
        range(1, 7),
        [None, *values],
        [*timestamps[1:], None],
    )
    assert to_sorted_tuples(add_timeline_columns(df, *schema)) == list(expected)


def test_adjusted_closes_cover_every_day_with_positive_close(spark, sample_dir):
    quotes = [
        row
        for row in stored(sample_dir, "daily_quotes")
        if row["close_price"] is not None
    ]
    quotes.sort(key=lambda row: (row["loaded_at"], row["close_price"]))
    closes = {(row["ticker"], row["trade_date"]): row["close_price"] for row in quotes}
    adjusted_closes = {
        row[:2]: row[-1]
        for row in to_sorted_tuples(split_adjusted_closes(spark, sample_dir))
    }
    assert set(adjusted_closes) == {key for key, close in closes.items() if close > 0}
    for latest_key in dict(sorted(adjusted_closes)).items():
        assert adjusted_closes[latest_key] == pytest.approx(float(closes[latest_key]))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = flag_bloom_matches(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
    )
    match_counts = (
        flagged_df.filter("may_be_wanted")
        .selectExpr("count_if(id % 10 = 0)", "count(*)")
        .first()
    )
    assert match_counts[0] == 10_000 and match_counts[1] < 10_010


def test_exact_median(spark):
    rng = Random(0)
    groups = {
        "one": [3.0],
        "far apart": [1.0, 1e9],
        "equal": [7.0] * 100,
        "one bin": [1000 + rng.random() / 100 for _ in range(200)],
        "both signs": [rng.gauss(0, 5) for _ in range(501)] + [0.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_dataframe(spark, {"key": "string", "x": "double"}, rows), ["key"], "x"
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert to_sorted_tuples(medians_df) == sorted(expected)


def test_pagination_traverses_random_graph_with_long_unnumbered_chain(spark):
    rng = Random(0)
    targets = [None, *(f"random-{n}" for n in range(70))]
    edges = {f"random-{n}": rng.choice(targets) for n in range(60)}
    edges |= {
        f"chain-{n * 37 % 101}": f"chain-{(n + 1) * 37 % 101}" for n in range(101)
    }
    edges |= {f"long?page={n}": f"long?page={n + 1}" for n in range(1, 9000)}
    edges["long?page=9000"] = "long?page=4000"
    seeds = [f"random-{n}" for n in range(0, 70, 3)] + [
        "chain-5",
        "long?page=1",
        "long?page=8000",
    ]
    expected = []
    for seed in seeds:
        visited, url = {}, seed
        while url in edges and url not in visited:
            visited[url], url = len(visited) + 1, edges[url]
        expected += [(seed, page_number, url) for url, page_number in visited.items()]
    pages_df = follow_pagination(
        create_dataframe(spark, {"url": "string"}, zip(seeds * 2)),
        create_dataframe(spark, {"url": "string", "next_url": "string"}, edges.items()),
    )
    assert to_sorted_tuples(pages_df) == sorted(expected)


def test_pagination_stops_at_max_pages(spark):
    edges_df = create_dataframe(
        spark, {"url": "string", "next_url": "string"}, zip("abc", "bca")
    )
    pages_df = follow_pagination(
        create_dataframe(spark, {"url": "string"}, [("c",)]), edges_df, max_pages=2
    )
    assert to_sorted_tuples(pages_df) == [("c", 1, "c"), ("c", 2, "a")]


def test_pagination_ignores_null_urls_and_deduplicates_pages(spark):
    links = [("a", "b"), ("b", "c"), ("c", None), ("d", ""), (None, "a")]
    edges_df = create_dataframe(spark, {"url": "string", "next_url": "string"}, links)
    seeds_df = create_dataframe(
        spark, {"url": "string"}, zip(["a", "a", "d", "", None])
    )
    expected = [("a", 1, "a"), ("a", 2, "b"), ("a", 3, "c"), ("d", 1, "d")]
    assert to_sorted_tuples(follow_pagination(seeds_df, edges_df)) == expected
    deduplicated_df = follow_pagination(seeds_df, edges_df.union(edges_df))
    assert to_sorted_tuples(deduplicated_df, "search_url", "url") == [
        (seed, url) for seed, _, url in expected
    ]
    assert (
        to_sorted_tuples(follow_pagination(seeds_df, edges_df.filter("url = 'd'")))
        == expected[-1:]
    )
    assert to_sorted_tuples(follow_pagination(seeds_df, edges_df.limit(0))) == []


def test_connected_components_with_chain_large_group_and_isolated_nodes(spark):
    groups = [[n, n + 1] for n in range(60)] + [
        list(range(100, 2000)),
        [1999, 2500],
        [3000, 3001],
    ]
    memberships = [
        (node, group_id)
        for group_id, group in enumerate([*groups, [4000]])
        for node in group
    ]
    components_df = connected_components(
        create_dataframe(spark, {"node": "bigint", "group": "int"}, memberships)
    )
    components = group_by(to_sorted_tuples(components_df), lambda row: row[1]).values()
    expected = {
        frozenset(nodes) for nodes in find_connected_components(groups).values()
    }
    assert {frozenset(node for node, _ in rows) for rows in components} == expected


def test_join_per_key_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        join_per_key(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(
    "ids",
    [
        [0, 63, 64, 65, 127, 128],
        [-1, -64, -65, 2**63 - 1, 2**32, -(2**63)],
        [1, None, None, 1, 2, 3],
        [None, 0, 1, 2, 3, 4],
        [7, 7, 7, 7, 7, 7],
    ],
)
def test_latest_offers_is_independent_of_id_values(spark, ids):
    early = datetime(2021, 1, 1)
    late = datetime(2021, 1, 2)
    uploads = [
        ("a", early),
        ("A ", late),
        ("a", late),
        ("a", None),
        ("b", None),
        ("a#1", early),
    ]
    rows = [(index, ids[index], *row) for index, row in enumerate(uploads)]
    schema = {
        "n": "int",
        "id": "bigint",
        "link_adress": "string",
        "upload_date": "timestamp_ntz",
    }
    assert to_sorted_tuples(latest_offers(create_dataframe(spark, schema, rows))) == [
        rows[1],
        rows[2],
        rows[5],
    ]


@pytest.mark.parametrize("max_words", [1, 100])
def test_bitmap_semi_join_filters_by_key_regardless_of_size_limit(spark, max_words):
    df = spark.range(500).selectExpr("id", "id % 7 AS key")
    for num_keys in (0, 2):
        matched_df = bitmap_semi_join(
            df, spark.range(num_keys).toDF("key"), ["key"], max_words
        )
        assert to_sorted_tuples(matched_df) == [
            (n, n % 7) for n in range(500) if n % 7 < num_keys
        ]


def test_every_search_criterion_is_optional(spark):
    rows = [
        offer("a", 500, 1, surface=Decimal(50), num_rooms=2),
        offer("b", 0, 1, district="X"),
    ]
    offers_df = create_dataframe(spark, OFFER_VALUE_SCHEMA, rows)
    expected = {
        OfferSearch(): "ab",
        OfferSearch(max_price=500): "a",
        OfferSearch(max_price_per_m2=Decimal("9.99")): "",
        OfferSearch(max_price_per_m2=10, min_surface=50, rooms=(2, 3)): "a",
        OfferSearch(districts=("X",)): "b",
    }
    for search, links in expected.items():
        assert to_sorted_tuples(
            search_offers(offers_df, search), "link_adress"
        ) == list(zip(links))


def test_upper_price_bound_is_inclusive(spark):
    bounds = range(1, 1200)
    urls = [f"?search[filter_float_price:to]={bound}" for bound in bounds]
    searches_df = create_dataframe(spark, {"url": "string"}, zip(urls))
    offers_df = create_dataframe(
        spark,
        OFFER_VALUE_SCHEMA,
        [offer(f"link-{n}", n, 1) for n in range(10, 1200, 10)],
    )
    matches_df = match_searches(
        searches_df,
        offers_df,
        create_dataframe(spark, INPUT_SCHEMAS["known_boroughs"], []),
    )
    assert to_sorted_tuples(matches_df, "match_count") == [
        (bound // 10,) for bound in bounds
    ]
