"""Tests for physical plan properties that affect job scalability."""

import re
from collections import Counter

import pytest

from pricetrail.operators import pagination
from pricetrail.operators.history import build_price_intervals
from pricetrail.operators.quote_averages import get_report_start_dates
from pricetrail.plans.offers import snapshot
from pricetrail.plans.quotes.report import build_report_from_pages, load_requested_rows
from pricetrail.schemas import QUOTE_VALUE_SCHEMA
from pricetrail.session import overridden
from pricetrail.settings import QuoteSite
from pricetrail.sources.inputs import PARSING_TASKS_KEY, read_for_parsing, read_input
from pricetrail.sources.tables import write_table
from pricetrail.sources.workspace import materialize
from tests.support import create_dataframe
from tests.test_queries import QUERIES

PAGE_QUERIES = [
    "listing_next_links",
    "listing_offer_links",
    "offer_page_attributes",
    "offer_page_texts",
    "promoted_offer_exposure",
    "quote_table_rows",
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["monthly_top_movers", "offer_comparables", "top_price_cuts"]
)
def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, name):
    plan_lines = get_executed_plan(QUERIES[name](spark, sample_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


def test_stock_report_does_not_shuffle_html(spark, sample_dir, capsys):
    start_dates_df = get_report_start_dates(
        read_input(spark, sample_dir, "report_requests")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        load_requested_rows(spark, sample_dir, start_dates_df, QuoteSite()).explain(
            "formatted"
        )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert any("close_price" in columns for columns in shuffle_inputs)
    assert not any("html" in columns for columns in shuffle_inputs)


def test_close_price_report_prunes_other_value_columns_and_uses_sort_merge_join(
    spark, sample_dir
):
    report_df, rejected_df = build_report_from_pages(
        spark, sample_dir, QuoteSite(), values=["close_price"]
    )
    parsed_df = spark.read.parquet(*rejected_df.inputFiles())
    assert set(parsed_df.columns) & set(QUOTE_VALUE_SCHEMA) == {"close_price"}
    assert re.findall(
        r"(\w+Join) \[_digest#\w+, ticker#\w+, trade_date", get_executed_plan(report_df)
    ) == ["SortMergeJoin"]


def test_latest_offers_does_not_shuffle_full_rows(spark, sample_dir, capsys):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        QUERIES["latest_offers"](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert "offer_title" in plan
    assert not any("offer_title" in columns for columns in shuffle_inputs)


def test_price_intervals_for_daily_runs_shuffle_by_link_key_twice(spark):
    history_df = spark.range(0, 600, 1, 4).selectExpr(
        "string(id % 50) AS link_adress",
        "CAST(id + 1 AS decimal(10,2)) AS price",
        "timestampadd(DAY, id DIV 50, TIMESTAMP_NTZ '2021-01-01') AS upload_date",
    )
    intervals_df = build_price_intervals(history_df)
    assert len(intervals_df.collect()) == 600
    final_plan = get_executed_plan(intervals_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Exchange hashpartitioning(link_key") == 2


def test_skewed_key_timeline_is_split_across_partitions(spark):
    history_df = spark.range(0, 12_000, 1, 4).selectExpr(
        "if(id % 100 > 0, 'hot', string(id)) AS link_adress",
        "CAST(id + 1 AS decimal(10,2)) AS price",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2021-01-01') AS upload_date",
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            build_price_intervals(history_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert len(rows) == 12_000
    assert max(Counter(row.task for row in rows).values()) < 3000


def test_pagination_computes_start_pages_and_jumps_once(spark, monkeypatch):
    intermediate_dfs = []
    monkeypatch.setattr(
        pagination,
        "materialize",
        lambda df: intermediate_dfs.append(df) or materialize(df),
    )
    edges_df = create_dataframe(
        spark, {"url": "string", "next_url": "string"}, zip("abc", "bcd")
    )
    pages_df = pagination.follow_pagination(
        create_dataframe(spark, {"url": "string"}, [("a",)]), edges_df
    )
    plans = "".join(get_executed_plan(df) for df in [*intermediate_dfs, pages_df])
    assert plans.count("LeftSemi") == 1
    assert len(re.findall(r"FileScan parquet \[[^]]*exit_url", plans)) == 1


def test_second_snapshot_write_reuses_cached_join(spark, odd_dir, monkeypatch):
    was_cached = []

    def write_spy(df, path):
        cached_relation = (
            df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
        )
        was_cached.append(cached_relation.cacheBuilder().isCachedColumnBuffersLoaded())
        return write_table(df, path)

    monkeypatch.setattr(snapshot, "write_table", write_spy)
    snapshot.offer_snapshot(spark, odd_dir)
    assert was_cached == [False, True]


def test_pages_are_repartitioned_only_when_configured(spark, sample_dir):
    session = spark.newSession()
    assert "Exchange" not in get_executed_plan(
        read_for_parsing(session, sample_dir, "quote_pages")
    )
    session.conf.set(PARSING_TASKS_KEY, "5")
    assert (
        read_for_parsing(session, sample_dir, "quote_pages").rdd.getNumPartitions() == 5
    )
