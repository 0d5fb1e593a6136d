"""Tests that pseudonyms preserve format and linkability. All PII and keys are synthetic."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from pricetrail.llm.feistel import permute
from pricetrail.llm.pseudonyms import pseudonymize, pseudonymize_documents
from pricetrail.llm.queries import pseudonymized_texts
from tests.llm.support import documents, sort_rows, edge_case_rows
from tests.support import collect_dicts, stored, to_sorted_tuples

KEY = "a key for tests"
PII_SAMPLES = {
    "ann.lee42@mail.example.com": "email",
    "ANN.LEE42@MAIL.EXAMPLE.COM": "email",
    "élé.яна@example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip_address",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+48 600 100 200": "phone",
}


def replaced(spark, texts: list[str], key: str = KEY) -> list[tuple[str, list[str]]]:
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", pseudonymize("text", key)
    )
    return [tuple(result.values()) for _, result in to_sorted_tuples(result_df)]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    results = replaced(spark, list(PII_SAMPLES))
    assert [kinds for _, kinds in results] == [[kind] for kind in PII_SAMPLES.values()]
    return {value: text for value, (text, _) in zip(PII_SAMPLES, results)}


def test_changes_every_value_and_preserves_format(pseudonyms):
    def get_char_classes(text):
        return [(c.isdigit(), c.isupper(), c.islower(), c.isalnum() or c) for c in text]

    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        assert PII_SAMPLES[value] == "ip_address" or get_char_classes(
            pseudonym
        ) == get_char_classes(value)


def test_pseudonyms_are_valid_for_their_pii_type(spark, pseudonyms):
    IPv4Address(pseudonyms["192.0.2.17"])
    assert passes_luhn(pseudonyms["3782 822463 10005"])
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    second_pass = replaced(spark, list(pseudonyms.values()))
    assert [kinds for _, kinds in second_pass] == [
        [kind] for kind in PII_SAMPLES.values()
    ]


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    mapping = pseudonyms
    assert (
        mapping["ann.lee42@mail.example.com"].upper()
        == mapping["ANN.LEE42@MAIL.EXAMPLE.COM"]
    )
    assert mapping["4111111111111111"] == extract_digits(mapping["4111-1111-1111-1111"])
    assert extract_digits(mapping["+1 (202) 555-0143"]) == "1" + extract_digits(
        mapping["202.555.0143"]
    )
    expected_date = date.fromisoformat(mapping["1984-02-29"])
    assert datetime.strptime(mapping["29.02.1984"], "%d.%m.%Y").date() == expected_date
    assert datetime.strptime(mapping["02/29/1984"], "%m/%d/%Y").date() == expected_date


def test_pseudonyms_are_consistent_across_documents_and_differ_by_key(
    spark, pseudonyms
):
    def build_texts(values):
        joined = [
            f"See {separator.join(values)}."
            for separator in (" ", ", and ", "\n", "!! ", "%%% ")
        ]
        return [*joined, "word " * 100_000 + joined[0]]

    assert [
        text for text, _ in replaced(spark, build_texts(PII_SAMPLES))
    ] == build_texts(pseudonyms.values())
    other_key_pseudonyms = [
        text for text, _ in replaced(spark, list(PII_SAMPLES), "another key")
    ]
    assert not set(other_key_pseudonyms) & set(pseudonyms.values())


def test_detects_pii_adjacent_to_words_and_numbers(spark):
    templates = {
        "PL61 1090 1014 0000 0712 1981 2874": "{} BANK",
        "BE68 5390 0754 7034": "{} 2021",
        "BE68539007547034": "{} 50 EUR",
        "MU17 BOMM 0101 1010 3030 0200 000M UR": "to {} NOW",
        "4111 1111 1111 1111": "since 2021 {}",
    }
    standalone = replaced(spark, list(templates))
    in_context = replaced(
        spark, [template.format(value) for value, template in templates.items()]
    )
    for (value, template), (pseudonym, kinds), result in zip(
        templates.items(), standalone, in_context
    ):
        assert pseudonym != value and result == (template.format(pseudonym), kinds)


def test_date_pseudonyms_are_consistent_across_numeric_and_named_months(spark):
    def format_variants(day: date) -> str:
        named_formats = (
            f"{day.day} {directive} %Y; {directive} {day.day}, %Y"
            for directive in ("%B", "%b")
        )
        return day.strftime("; ".join(["%Y-%m-%d", "%Y/%m/%d", *named_formats]))

    # Skip May because its abbreviated and full names are identical.
    days = [
        date(1950 + month, month, 2 * month) for month in range(1, 13) if month != 5
    ]
    for day, (text, kinds) in zip(
        days, replaced(spark, list(map(format_variants, days))), strict=True
    ):
        pseudonym = date.fromisoformat(text[:10])
        assert (
            pseudonym != day
            and text == format_variants(pseudonym)
            and kinds == ["date"] * 6
        )


def test_values_failing_validation_are_unchanged(spark):
    texts = [
        *(
            "4111111111111112",
            "666-12-3456",
            "123-00-4567",
            "300.1.1.1",
            "1.2.3.4.5",
            "2021-02-30",
        ),
        *(
            "1850-01-01",
            "GB83 WEST 1234 5698 7654 32",
            "a@b",
            "version 2.0",
            "x4111111111111111",
        ),
        *(
            "0.4111111111111111",
            "30 February 1984",
            "March 1984",
            "3 Marches 1984",
            "0 May 2001",
        ),
    ]
    assert replaced(spark, texts) == [(text, []) for text in texts]


def test_feistel_network_is_a_permutation(spark):
    domain_df = spark.range(7 * 10 * 26).selectExpr(
        "array(id % 7, id div 7 % 10, id div 70) AS old"
    )
    permuted_col = permute(F.col("old"), F.lit([7, 10, 26]), KEY, F.lit("tweak"))
    inputs, outputs = zip(*to_sorted_tuples(domain_df.select("old", permuted_col)))
    assert (
        sorted(outputs) == list(inputs) and sum(map(list.__eq__, inputs, outputs)) < 10
    )


def test_preserves_all_columns_for_edge_case_rows(spark, pseudonyms):
    docs_df = documents(spark, [*edge_case_rows(), (1, "192.0.2.17")]).withColumn(
        "n_chars", F.lit(-1)
    )
    result_df = pseudonymize_documents(docs_df, KEY)
    pseudonym = pseudonyms["192.0.2.17"]
    expected = [(*row, -1, "extra") for row in edge_case_rows()] + [
        (1, pseudonym, len(pseudonym), "extra")
    ]
    assert result_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(
        result_df, "doc_id", "text", "n_chars", "result"
    ) == sort_rows(expected)
    assert pseudonymize_documents(docs_df.limit(0), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize("text", "")


def test_replaces_only_pii_in_sample_without_python_udfs(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]*\w|\b\d{16}\b|\b\d+(?:\.\d+){3}\b|\+1 \(\d+\) \d+-\d+"
    )
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}
    result_df = pseudonymized_texts(spark, sample_dir)
    for row in collect_dicts(result_df):
        original = texts[row["doc_id"]]
        pii_values = [
            match
            for match in pii_pattern.findall(original)
            if not match.isdigit() or passes_luhn(match)
        ]
        assert len(row["kinds"]) == len(pii_values)
        assert not any(value in row["text"] for value in pii_values)
        assert pii_pattern.split(row["text"]) == pii_pattern.split(original)
    assert not re.search(
        "Python|UDF", result_df._jdf.queryExecution().executedPlan().toString()
    )
