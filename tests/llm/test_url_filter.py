"""Tests for URL rules (against a Python reference) and GBT held-out accuracy on synthetic URLs."""

import re
from random import Random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from pricetrail.llm.lexical import entropy
from pricetrail.llm.queries import URL_RULES, url_verdicts
from pricetrail.llm.trees import fit_boosted_trees
from pricetrail.llm.url_filter import classify_urls, train_url_filter
from tests.llm.support import sort_rows, random_prose, with_clashing_columns
from tests.support import create_dataframe, collect_dicts, stored, to_sorted_tuples

PAGE_SCHEMA = {"page_id": "bigint", "url": "string"}
LABELLED_URL_COLUMNS = {"url": "string", "blocked": "boolean"}


def match_longest_rule(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_sample_verdicts_match_reference_without_python_udfs(spark, sample_dir):
    urls = {row["page_id"]: row["url"] for row in stored(sample_dir, "pages")}
    verdicts_df = url_verdicts(spark, sample_dir)
    for row in collect_dicts(verdicts_df):
        host, path, rule, rule_verdict = match_longest_rule(urls.pop(row["page_id"]))
        model_verdict = "block" if row["block_chance"] >= 0.5 else "allow"
        assert tuple(row.values())[1:5] == (
            host,
            path,
            rule,
            rule_verdict or model_verdict,
        )
    assert not urls
    assert not re.search(
        "Python|UDF", verdicts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_classifies_edge_case_urls_without_training_labels(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://example.com",
            "http://example.com?/en/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/x#y",
            "http://a.www.example.com/en/",
            "x://example.com/en/",
        ),
        *(
            "http://badexample.com/en/",
            "http://example.com/EN/",
            "http://example.com:80/en/",
        ),
        *(
            "http://net/es/",
            "http://É.net/fr/\n?a://b",
            "http://a.net/fr/" + "x" * 200_000,
        ),
    ]
    rows = [*enumerate(urls), (None, urls[6]), (6, urls[6])]
    model = train_url_filter(
        create_dataframe(spark, LABELLED_URL_COLUMNS, [("http://a.org/", None)])
    )
    pages_df = with_clashing_columns(create_dataframe(spark, PAGE_SCHEMA, rows))
    expected = [
        (
            page_id,
            *match_longest_rule(url)[:3],
            match_longest_rule(url)[3] or "allow",
            0.0,
        )
        for page_id, url in rows
    ]
    assert to_sorted_tuples(classify_urls(pages_df, URL_RULES, model)) == sort_rows(
        expected
    )
    assert classify_urls(pages_df.limit(0), (), model).isEmpty()


def test_gbt_detects_spam_in_held_out_urls(spark):
    rng = Random(0)

    def generate_url(is_spam: bool) -> str:
        spam_signal = rng.randrange(4) if is_spam else None
        host = random_prose(rng, 1) + (
            f"-{rng.randrange(10**6)}" if spam_signal == 0 else ""
        )
        tld = rng.choice(["top", "win"] if spam_signal == 1 else ["org", "com", "pl"])
        path = random_prose(rng, 7 if spam_signal == 2 else rng.randint(1, 3)).replace(
            " ", "/"
        )
        query = "a=1&" * (6 if spam_signal == 3 else rng.randrange(3))
        return f"https://{host}.{tld}/{path}?{query}"

    training_rows = [(generate_url(i % 3 == 0), i % 3 == 0) for i in range(1500)]
    model = train_url_filter(
        create_dataframe(spark, LABELLED_URL_COLUMNS, training_rows),
        max_examples=900,
        trees=6,
    )
    held_out_df = create_dataframe(
        spark,
        PAGE_SCHEMA,
        [(page_id, generate_url(page_id % 2 == 1)) for page_id in range(400)],
    )
    verdicts = to_sorted_tuples(
        classify_urls(held_out_df, (), model), "page_id", "verdict"
    )
    assert (
        sum((verdict == "block") == page_id % 2 for page_id, verdict in verdicts)
        >= 0.97 * 400
    )


def test_generated_sql_matches_gbt_probabilities(spark):
    training_df = spark.range(0, 300, 1, 1).selectExpr(
        "sin(id) AS a",
        "-1e-5 * (id % 7) AS b",
        "double(a > 0 != (id % 7 > 3)) AS label",
    )
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        training_df
    )
    model = GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.3, seed=0).fit(features_df)
    probability_col = F.expr(
        fit_boosted_trees(training_df, ["a", "b"], trees=3, depth=3)
    )
    max_error = F.max(F.abs(probability_col - vector_to_array("probability")[1]))
    assert model.transform(features_df).agg(max_error).first()[0] < 1e-12


def test_entropy(spark):
    texts_df = create_dataframe(
        spark, {"text": "string"}, zip(["", "aaaa", "abab", "é🙂\nx"])
    )
    actual = to_sorted_tuples(texts_df.select(entropy(F.col("text"))))
    assert [bits for (bits,) in actual] == pytest.approx([0, 0, 1, 2])
