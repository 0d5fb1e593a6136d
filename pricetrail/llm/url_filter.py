"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

Classification uses only built-in expressions and one join to a table keyed by host suffix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.lexical import entropy, count_matches, matches_per_character
from pricetrail.llm.sampling import bounded_sample
from pricetrail.llm.trees import fit_boosted_trees
from pricetrail.operators.keyed import join_per_key
from pricetrail.sources.workspace import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class Rule(NamedTuple):
    """Allows or blocks a host and its subdomains, for paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Statistics for each host suffix, and a SQL expression for the block probability."""

    suffixes: DataFrame
    block_chance: str


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (url, blocked) for URLs that match a rule, to train a model generalizing the rules."""
    verdicts = _parse_urls(pages).select(
        "url", _match_longest_rule(rules)["verdict"].alias("verdict")
    )
    return verdicts.filter("verdict IS NOT NULL").selectExpr(
        "url", "verdict = 'block' AS blocked"
    )


def train_url_filter(
    labelled_urls: DataFrame,
    max_examples: int = 20_000,
    trees: int = 20,
    depth: int = 4,
) -> UrlModel:
    """Train a URL classifier on rows of (url, blocked).

    Suffix statistics cover all rows, and the trees are fitted on at most `max_examples`. Rows
    with a null label are skipped. A model trained on no rows blocks nothing.
    """
    parsed_urls = _parse_urls(
        labelled_urls, F.col("blocked").cast("boolean").alias("label")
    ).dropna()
    suffix_stats = materialize(
        parsed_urls.groupBy("suffix").agg(
            F.expr("count(*) AS suffix_urls"),
            F.expr("count_if(label) AS suffix_blocks"),
        )
    )
    examples = _add_features(bounded_sample(parsed_urls, max_examples), suffix_stats)
    feature_cols = list(_feature_columns())
    train_df = materialize(
        examples.orderBy("url", "label").select("label", *feature_cols).coalesce(1)
    )
    return UrlModel(
        suffix_stats, fit_boosted_trees(train_df, feature_cols, trees, depth)
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, block_chance) for each row of (page_id, url).

    The longest matching rule takes precedence, with ties broken by input order. If none matches,
    `rule` is null and the model decides. A null URL, or one without `://`, has an empty host and
    path. Duplicate rows and null ids are processed normally; other columns are ignored.
    """
    scored_df = _add_features(_parse_urls(pages, "page_id"), model.suffixes).select(
        "page_id",
        "host",
        "path",
        _match_longest_rule(rules).alias("fitting"),
        F.expr(model.block_chance).alias("block_chance"),
    )
    model_verdict = F.when(F.col("block_chance") >= threshold, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fitting.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "fitting.rule", verdict, "block_chance"
    )


def _parse_urls(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_urls = df.select(
        *passthrough_cols,
        url.alias("url"),
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    return parsed_urls.withColumn(
        "suffix", F.substring_index(F.substring_index("host", ".", -1), ":", 1)
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching `rule` and its `verdict`, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    branches = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = dotted_host.endswith(f".{host}") & F.col("path").startswith(path)
        fields = F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        branches.append(F.when(is_match, F.struct(*fields)))
    return F.coalesce(
        *branches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _add_features(parsed_urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    joined_df = join_per_key(parsed_urls, suffix_stats, ["suffix"], "left")
    return joined_df.fillna(0, ["suffix_urls", "suffix_blocks"]).withColumns(
        _feature_columns()
    )


def _feature_columns() -> dict[str, Column]:
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": matches_per_character(url, "[0-9]"),
        "host_digit_ratio": matches_per_character(host, "[0-9]"),
        "host_hyphens": count_matches(host, "-"),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameter_count": count_matches(query, "[^&;]+"),
        "query_length": F.length(query),
        "extension_length": F.length(F.regexp_extract(path, r"\.(\w+)$", 1)),
        "suffix_length": F.length("suffix"),
        "suffix_popularity": F.log1p("suffix_urls"),
        "suffix_block_rate": F.expr("(suffix_blocks + 1) / (suffix_urls + 2)"),
    }
