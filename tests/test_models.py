"""Tests for the models. Predictions are evaluated on held-out data."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pricetrail.models.anomalies import score_anomalies
from pricetrail.models.closes import fit_least_squares
from pricetrail.models.market_type import infer_market
from pricetrail.models.price_cuts import predict_cuts
from pricetrail.models.prices import FALLBACK_PRICE_PER_M2
from pricetrail.plans.market import predictions
from pricetrail.schemas import OFFER_SCHEMA
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import Table
from tests.brute_force.values import get_latest_rows, group_by, link_key, all_positive
from tests.support import (
    append_input_file,
    create_dataframe,
    collect_dicts,
    stored,
    to_sorted_tuples,
)


def compute_pairwise_auc(
    rows: list[dict], score_col: str, label_col: str, pos_label, neg_label
) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    pos_scores, neg_scores = (
        [row[score_col] for row in rows if row[label_col] == label]
        for label in (pos_label, neg_label)
    )
    return (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2


def test_price_model_outperforms_district_median_baseline(spark, sample_dir):
    staged_by_id = {row["id"]: row for row in stored(sample_dir, "offer_staging")}
    latest_by_link = get_latest_rows(stored(sample_dir, "offer_history"))
    unstaged_rows = (
        latest_by_link[key]
        for key in set(latest_by_link) - set(map(link_key, staged_by_id.values()))
    )
    training_rows = [
        row for row in unstaged_rows if all_positive(row, "price", "surface")
    ]
    rows_by_district = {
        **group_by(training_rows, lambda row: row["district"]),
        None: training_rows,
    }

    errors, baseline_errors = [], []
    for row in collect_dicts(predictions.offer_price_model(spark, sample_dir)):
        if all_positive(row, "price"):
            offer = staged_by_id[row["id"]]
            median_price_per_m2 = median(
                peer["price"] / peer["surface"]
                for peer in rows_by_district[offer["district"]]
            )
            errors.append(abs(row["predicted_price"] / float(row["price"]) - 1))
            baseline_errors.append(
                abs(float(median_price_per_m2 * offer["surface"] / row["price"]) - 1)
            )
    assert median(errors) <= 0.8 * median(baseline_errors)


def test_price_model_scores_every_offer_with_positive_surface(spark, odd_dir):
    predicted_rows = to_sorted_tuples(
        predictions.offer_price_model(spark, odd_dir), "id", "predicted_price"
    )
    expected_ids = [
        row["id"]
        for row in stored(odd_dir, "offer_staging")
        if all_positive(row, "surface")
    ]
    assert [offer_id for offer_id, _ in predicted_rows] == sorted(expected_ids)
    assert all(0 < price < math.inf for _, price in predicted_rows)


def test_price_model_outperforms_baseline_with_high_cardinality_districts(
    spark, tmp_path
):
    rng = Random(0)
    district_prices_per_m2 = [rng.lognormvariate(9, 0.3) for _ in range(20_000)]

    def make_offer(offer_id):
        district = offer_id % len(district_prices_per_m2)
        finishing_state = rng.randrange(3)
        price = (
            50
            * district_prices_per_m2[district]
            * 1.15**finishing_state
            * rng.lognormvariate(0, 0.05)
        )
        features = {
            "district": str(district),
            "finishing_state": str(finishing_state),
            "surface": Decimal(50),
        }
        return {
            "id": offer_id,
            "link_adress": str(offer_id),
            "price": Decimal(round(price)),
            **features,
        }

    history_rows = list(map(make_offer, range(80_000)))
    staged_rows = list(map(make_offer, range(95_000, 96_000)))
    append_input_file(tmp_path, "offer_history", history_rows)
    append_input_file(tmp_path, "offer_staging", staged_rows)
    predicted_rows = collect_dicts(predictions.offer_price_model(spark, str(tmp_path)))
    errors = [
        abs(row["predicted_price"] / float(row["price"]) - 1) for row in predicted_rows
    ]
    rows_by_district = group_by(history_rows, lambda row: row["district"])
    median_prices = [
        median(peer["price"] for peer in rows_by_district[row["district"]])
        for row in staged_rows
    ]
    baseline_errors = [
        abs(float(median_price / row["price"]) - 1)
        for median_price, row in zip(median_prices, staged_rows)
    ]
    assert median(errors) <= 0.9 * median(baseline_errors)


def test_price_model_handles_empty_training_set_and_existing_model_dir(spark, tmp_path):
    staged_offer = {
        "id": 1,
        "link_adress": "a",
        "surface": Decimal(2),
        "price": Decimal(6),
    }
    append_input_file(tmp_path, "offer_staging", [staged_offer])
    training_offer = staged_offer | {"link_adress": "b"}
    for history_rows, expected_price in (
        ([], 2 * FALLBACK_PRICE_PER_M2),
        ([training_offer], 6),
        ([], 6),
    ):
        append_input_file(tmp_path, "offer_history", history_rows)
        predictions_df = predictions.offer_price_model(
            spark, str(tmp_path), f"{tmp_path}/model"
        )
        assert predictions_df.first().predicted_price == pytest.approx(expected_price)


def test_market_model_distinguishes_primary_from_secondary_market(spark, sample_dir):
    rows = collect_dicts(predictions.market_type_model(spark, sample_dir))
    assert (
        compute_pairwise_auc(rows, "new_probability", "market", "pierwotny", "wtórny")
        >= 0.95
    )
    for row in rows:
        predicted_market = "pierwotny" if row["new_probability"] >= 0.5 else "wtórny"
        assert row["filled_market"] == (row["market"] or predicted_market)


def test_market_model_handles_empty_training_set_and_unserializable_session(
    spark, odd_dir
):
    # A session that has been used for an observation can no longer be serialized.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    staged_df = read_input(spark, odd_dir, "offer_staging")
    history_df = read_input(spark, odd_dir, "offer_history")
    scored_df = infer_market(staged_df, history_df).filter(
        "new_probability BETWEEN 0 AND 1"
    )
    assert scored_df.count() == staged_df.count()
    assert set(
        to_sorted_tuples(
            infer_market(staged_df, history_df.limit(0)), "new_probability"
        )
    ) == {(0.5,)}


def test_price_cut_labels_match_reference(spark, odd_dir):
    history_rows = stored(odd_dir, "offer_history")
    history_end = max(row["upload_date"] for row in history_rows if row["upload_date"])
    valid_rows = [
        row for row in history_rows if row["upload_date"] and all_positive(row, "price")
    ]
    expected = []
    for key, rows in group_by(valid_rows, link_key).items():
        prices = [(row["upload_date"], row["price"]) for row in rows]
        first_upload, initial_price = min(prices)
        window_end = first_upload + timedelta(days=30)
        was_cut = any(
            first_upload < upload_date <= window_end and price < initial_price
            for upload_date, price in prices
        )
        if first_upload >= datetime(2021, 5, 1):
            expected.append(
                (key, first_upload, was_cut if window_end <= history_end else None)
            )
    actual_df = predictions.price_cut_model(spark, odd_dir)
    assert to_sorted_tuples(actual_df, "link_key", "first_upload", "was_cut") == sorted(
        expected
    )


def test_price_cut_model_outperforms_chance_without_data_leakage(spark, sample_dir):
    history_df = read_input(spark, sample_dir, "offer_history")
    rows = collect_dicts(predict_cuts(history_df))
    assert compute_pairwise_auc(rows, "cut_probability", "was_cut", True, False) >= 0.58

    full_history_scores = {row["link_key"]: row["cut_probability"] for row in rows}
    predictions_at_cutoff = collect_dicts(
        predict_cuts(history_df.filter("upload_date < '2021-05-10'"))
    )
    assert predictions_at_cutoff
    for row in predictions_at_cutoff:
        assert row["cut_probability"] == pytest.approx(
            full_history_scores[row["link_key"]], abs=1e-9
        )


def test_price_cut_predictions_are_empty_when_history_ends_before_scoring_period(
    spark, sample_dir
):
    history_df = read_input(spark, sample_dir, "offer_history")
    assert predict_cuts(history_df.filter("upload_date < '2021-04-15'")).isEmpty()


def test_segments_have_low_within_cluster_variance(spark, sample_dir, tmp_path):
    offers_by_id = {row["id"]: row for row in stored(sample_dir, "offer_history")}
    assignments = collect_dicts(
        predictions.offer_segments(spark, sample_dir, str(tmp_path))
    )
    segments = np.array([row["segment"] for row in assignments])
    price, surface, rooms, year = (
        np.array([offers_by_id[row["id"]][column] for row in assignments], dtype=float)
        for column in ("price", "surface", "num_rooms", "year_built")
    )
    features = np.column_stack([np.log(surface), np.log(price / surface), rooms, year])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert squared_distances[np.arange(len(features)), segments].mean() <= 1.5
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    segment_sizes = to_sorted_tuples(
        Table(spark, str(tmp_path)).read(), "segment", "offer_count"
    )
    assert segment_sizes == list(enumerate(np.bincount(segments)))


def test_least_squares_returns_null_coefficients_for_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "sin(id) AS a", "cos(id) AS b", "3 * a AS c", "1 + 2 * a - b AS y"
    )
    assert fit_least_squares(df, ["a", "b"], "y") == pytest.approx(
        {"intercept": 1, "a": 2, "b": -1}
    )
    assert set(fit_least_squares(df, ["a", "c"], "y").values()) == {None}


def test_injected_anomalies_rank_above_normal_offers(spark):
    def make_offer(offer_id, **overrides):
        size_fields = {
            "surface": Decimal(48 + offer_id % 5),
            "num_rooms": 2,
            "offer_title": "Ładne M3",
        }
        building_fields = {
            "district": "Wola",
            "floor_num": 1,
            "num_building_floors": 4,
            "year_built": 1990,
        }
        sale_fields = {
            "price": Decimal(400_000 + offer_id % 7 * 9000),
            "upload_date": datetime(2021, 5, 1),
        }
        return {
            "id": offer_id,
            "link_adress": f"link-{offer_id}",
            **size_fields,
            **building_fields,
            **sale_fields,
            **overrides,
        }

    anomalies = {
        "price_level": make_offer(1001, price=Decimal(40_000)),
        "surface_for_rooms": make_offer(
            1002, surface=Decimal(150), price=Decimal(1_250_000)
        ),
        "floor_above_roof": make_offer(1003, floor_num=9),
        "age_against_market": make_offer(1004, market="pierwotny"),
        "title_against_rooms": make_offer(1005, offer_title="Mieszkanie 4-pok."),
        "price_jump": make_offer(1006, link_adress="was-dearer"),
        "flat_swapped": make_offer(1007, link_adress="was-larger"),
        "restless_link": make_offer(1010, link_adress="bait"),
    }
    normal_offers = [make_offer(offer_id) for offer_id in range(50)]
    history_rows = normal_offers + [
        make_offer(offer_id, link_adress="bait") for offer_id in range(100, 501)
    ]
    history_rows += [make_offer(60, link_adress="was-dearer", price=Decimal(900_000))]
    history_rows += [make_offer(61, link_adress="was-larger", surface=Decimal(80))]
    staged_rows = [
        *normal_offers,
        *anomalies.values(),
        {"id": 2000, "link_adress": "all nulls"},
    ]
    ranked_rows = collect_dicts(
        score_anomalies(
            create_dataframe(spark, OFFER_SCHEMA, staged_rows),
            create_dataframe(spark, OFFER_SCHEMA, history_rows),
        )
    )
    assert len(ranked_rows) == len(staged_rows)
    top_ids_by_reason = {
        row["reasons"]: row["id"]
        for row in ranked_rows
        if row["place"] <= len(anomalies)
    }
    assert top_ids_by_reason == {reason: row["id"] for reason, row in anomalies.items()}


def test_extreme_anomalies_rank_by_severity(spark):
    offers = [
        {
            "id": rooms,
            "link_adress": str(rooms),
            "num_rooms": rooms,
            "offer_title": "1-pok.",
        }
        for rooms in (1, 1, 20, 60, 120)
    ]
    ranked_df = score_anomalies(
        create_dataframe(spark, OFFER_SCHEMA, offers),
        create_dataframe(spark, OFFER_SCHEMA, []),
    )
    assert to_sorted_tuples(ranked_df, "place", "id") == [
        (1, 120),
        (2, 60),
        (3, 20),
        (4, 1),
        (4, 1),
    ]
