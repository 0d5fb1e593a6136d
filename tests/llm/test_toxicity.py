"""Tests for toxicity detection on held-out texts. All insults and obfuscations are synthetic."""

import zlib
from random import Random

import pytest

from pricetrail.llm.deobfuscation import deobfuscate_text
from pricetrail.llm.queries import toxicity_scores
from pricetrail.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_prose,
    with_clashing_columns,
)
from tests.support import create_dataframe, collect_dicts, stored, to_sorted_tuples

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ("idiot", "stupid", "loser", "fool")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!d!0t!!": "idiot!!",
    "$tup1d": "stupid",
    "STUUUUPID": "stupid",
    "i d i o t": "idiot",
    "l.o.s.e.r": "loser",
    "l 0 s 3 r": "loser",
    "fooooool": "fool",
    "f00l": "fool",
    "id*ot": "idiot",
    "stu\u200bpid": "stupid",
    "s t u p i d f o o l": "stupid fool",
}


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = Random(0), []
    for doc_id in range(900):
        insults = rng.sample(INSULTS, rng.randint(1, 2)) if doc_id % 5 == 0 else []
        rows.append(
            (doc_id, " ".join([random_prose(rng, rng.randint(3, 200)), *insults]))
        )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(900)]
    labels += [(None, 1), (900, 0), (901, None), (905, 0), (905, 0), (12345, 1)]
    labels_df = with_clashing_columns(create_dataframe(spark, LABEL_SCHEMA, labels))
    return train_toxicity(
        documents(spark, rows + edge_case_rows()), labels_df, max_examples=800
    )


def test_deobfuscates_words_and_preserves_other_text(spark, model):
    plain_texts = ["Kalo mi, 2021-05-01: 3 + 4!", "renta-lovo\n\n su.", "", "#1 ***"]
    cases = {
        f"Ka {obfuscated} lo.": f"Ka {expected} lo."
        for obfuscated, expected in OBFUSCATIONS.items()
    }
    cases |= {**dict(zip(plain_texts, plain_texts)), None: ""}
    deobfuscated_col = deobfuscate_text(spark, "text", model.ngram_counts)
    assert (
        dict(
            to_sorted_tuples(
                documents(spark, enumerate(cases)).select("text", deobfuscated_col)
            )
        )
        == cases
    )


def test_detects_obfuscated_insults_unseen_in_training(spark, model):
    rng = Random(1)
    toxic_texts = [
        f"{random_prose(rng, 60)} {obfuscated} {random_prose(rng, 20)}"
        for obfuscated in OBFUSCATIONS
    ]
    toxic_texts.append(f"{random_prose(rng, 100_000)} 1d10t")
    non_toxic_rows = [
        (n, random_prose(rng, rng.randint(1, 300))) for n in range(200)
    ] + edge_case_rows()
    docs_df = documents(spark, [*enumerate(toxic_texts), *non_toxic_rows])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(non_toxic_rows)


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_model = train_toxicity(
        documents(spark, []), create_dataframe(spark, LABEL_SCHEMA, [])
    )
    score_col = toxicity_score(spark, "text", empty_model)
    scores = to_sorted_tuples(
        documents(spark, [*edge_case_rows(), (1, "1d10t")]).select(score_col)
    )
    assert len(scores) == len(edge_case_rows()) + 1 and all(
        0 <= score < 0.5 for (score,) in scores
    )
    assert drop_toxic(documents(spark, []), empty_model).isEmpty()


def test_held_out_precision_and_recall_on_corpus(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in stored(data_dir, "labels")}
    outcomes = []
    for row in collect_dicts(toxicity_scores(spark, data_dir)):
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        if row["held_out"] and row["doc_id"] in labels:
            outcomes.append((labels[row["doc_id"]], row["predicted"]))
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )
