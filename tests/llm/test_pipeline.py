"""End-to-end pipeline tests on a small corpus. All insults and PII are synthetic."""

import math
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricetrail.llm.queries import BYTE_TOKENIZER
from pricetrail.sources.workspace import materialize
from tests.llm.support import (
    documents,
    sort_rows,
    reference_token_ids,
    load_reference_tokenizer,
    edge_case_rows,
    random_prose,
)
from tests.support import create_arrow_table, to_sorted_tuples

EMAIL_ADDRESS = "jo.doe@mail.example.com"


def write_tables(data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": create_arrow_table({"doc_id": "bigint", "text": "string"}, rows),
        "labels": create_arrow_table({"doc_id": "bigint", "toxic": "int"}, labels),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def corpus() -> list[tuple]:
    rng = Random(0)
    rows = [
        (n, random_prose(rng, 80) + (" stupid idiot" if n % 4 == 0 else ""))
        for n in range(400)
    ]
    duplicates = [
        (500, rows[1][1]),
        (501, rows[1][1] + " more"),
        (502, rows[4][1].rsplit(" ", 2)[0]),
    ]
    return [
        *rows,
        *duplicates,
        (503, f"{random_prose(rng, 30)} {EMAIL_ADDRESS}"),
        *edge_case_rows(),
    ]


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    data_dir = write_tables(
        tmp_path, corpus, [(n, int(n % 4 == 0)) for n in range(400)]
    )
    results = [documents(spark, corpus)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[1:4])
    non_toxic, deduplicated, pseudonymized = (
        to_sorted_tuples(df, "doc_id", "text") for df in results[1:4]
    )

    assert non_toxic == sort_rows(
        row for row in corpus if "idiot" not in (row[1] or "")
    )
    # Document 502 is retained: its only near-duplicate is toxic and was already filtered out.
    assert deduplicated == sort_rows(
        {row for row in non_toxic if row[0] not in (500, 501)}
    )
    assert [
        old[0]
        for old, new in zip(deduplicated, pseudonymized, strict=True)
        if old != new
    ] == [503]
    assert not any(EMAIL_ADDRESS in (text or "") for _, text in pseudonymized)

    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    token_counts = [
        len(reference_token_ids(tokenizer, text)) + 1 for _, text in pseudonymized
    ]
    totals = results[4].selectExpr("count(*)", "sum(length)").first()
    assert totals == (
        sum(math.ceil(count / 1024) for count in token_counts),
        sum(token_counts),
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    corpus_pipeline.main(
        ["--data", write_tables(tmp_path, [], []), "--output", f"{tmp_path}/out"]
    )
    sequences_df = spark.read.parquet(f"{tmp_path}/out/current")
    assert sequences_df.isEmpty() and sequences_df.columns == [
        "sequence_id",
        "ids",
        "doc_ids",
        "offsets",
    ]
