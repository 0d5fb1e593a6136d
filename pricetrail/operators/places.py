"""Impute and standardize the locations of stored offers using other offers on the same street."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import strip_text, unicode_pattern
from pricetrail.operators.history import with_link_key
from pricetrail.operators.keyed import aggregate_per_key, join_per_key
from pricetrail.sources.workspace import checkpoint

# Common abbreviations in Polish street names.
ABBREVIATIONS = {
    "al.": "aleja",
    "gen.": "generała",
    "kard.": "kardynała",
    "ks.": "księdza",
    "marsz.": "marszałka",
    "os.": "osiedle",
    "pl.": "plac",
    "prof.": "profesora",
    "św.": "świętego",
}

_STREET_PREFIX = unicode_pattern(r"^ul(?:ic[ay])?[.\s]+")
_HOUSE_NUMBER = unicode_pattern(
    r"(?<=[\w.])[,\s]+(?:nr\.?\s*)?\d+[a-z]?(?:\s*(?:[-/]|m\.?)\s*\d+[a-z]?)*\z"
)


def fill_boroughs(history: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Impute each missing borough with the most common one among distinct links on its street.

    Only boroughs known to belong to the district are counted.
    """
    street_keys = ("district", "street_key")
    offers = history.selectExpr("*", "nullif(lower(street), '') AS street_key")
    borough_counts = (
        with_link_key(offers.filter("street_key IS NOT NULL"))
        .join(boroughs, ["district", "borough"], "left_semi")
        .groupBy(*street_keys, "borough")
        .agg(F.expr("count(DISTINCT link_key) AS votes"))
    )
    top_boroughs = aggregate_per_key(
        borough_counts,
        street_keys,
        "min(struct(-votes, borough)).borough AS borough",
        "max(votes) AS votes",
        "sum(votes) AS total_votes",
    )
    missing_borough = offers.filter("borough IS NULL OR borough = ''").select(
        "id", *street_keys
    )
    return join_per_key(missing_borough, top_boroughs, street_keys, "left").selectExpr(
        "id", "borough", "nvl(votes, 0) AS votes", "nvl(total_votes, 0) AS total_votes"
    )


def _clean_street_name(street_col: str) -> Column:
    """Strip the `ul.` prefix, house number and extra whitespace from a street name."""
    normalized = F.regexp_replace(strip_text(street_col), unicode_pattern(r"\s+"), " ")
    return F.regexp_replace(
        F.regexp_replace(normalized, _STREET_PREFIX, ""), _HOUSE_NUMBER, ""
    )


def _to_nominative(name: Column) -> Column:
    """Convert adjectives to the nominative case, e.g. Prostej to Prosta, Długiej to Długa."""
    return F.regexp_replace(
        name, unicode_pattern(r"(?<=\w\w)(?:(?<=[kg])iej|ej|ą)(?!\w)"), "a"
    )


def _street_key(name_col: str) -> Column:
    """Build a matching key for a street name by normalizing case, inflection and abbreviations."""
    expansions = F.create_map(
        *(F.lit(part) for entry in ABBREVIATIONS.items() for part in entry)
    )
    words = F.array_remove(F.split(F.lower(name_col), r" |(?<=\.)"), "")
    expanded = F.transform(
        words, lambda word: F.coalesce(F.try_element_at(expansions, word), word)
    )
    return _to_nominative(F.array_join(expanded, " "))


def canonicalize_streets(history: DataFrame) -> DataFrame:
    """Map each district's street spellings to a canonical `street_name`.

    Spellings match if they differ only in case, inflection, house number, `ul.` or a common
    abbreviation. Any other abbreviated first word is resolved if exactly one street in the
    district matches. The canonical name prefers unabbreviated spellings, then mixed case, then
    the most frequent.
    """
    spellings = checkpoint(
        history.filter("district IS NOT NULL AND trim(street) <> ''")
        .groupBy("district", "street")
        .agg(F.expr("count(*) AS row_count"))
        .withColumn("name", _clean_street_name("street"))
        .withColumn("key", _street_key("name"))
    )
    abbreviated_keys = (
        spellings.filter(r"key RLIKE r'^[^ .]+ '")
        .selectExpr("*", "instr(key, ' ') AS gap")
        .selectExpr("*", "explode(sequence(1, gap - 1)) AS cut")
        .filter("cut < gap - 1")
        .groupBy(
            "district", F.expr("left(key, cut) || '.' || substr(key, gap) AS short_key")
        )
        .agg(F.expr("if(min(key) = max(key), min(key), NULL) AS only_fit"))
        .withColumnRenamed("short_key", "key")
    )
    street_keys = ("district", "key")
    resolved = join_per_key(
        spellings, abbreviated_keys, street_keys, "left"
    ).withColumn("key", F.coalesce("only_fit", "key"))
    sort_keys_sql = "contains(name, '.'), name IN (upper(name), lower(name)), -uses"
    canonical_names = aggregate_per_key(
        resolved.groupBy(*street_keys, "name").agg(F.expr("sum(row_count) AS uses")),
        street_keys,
        f"min(struct({sort_keys_sql}, name)).name AS best",
        "sum(uses) AS street_rows",
    )
    cased_name = F.expr("if(best IN (upper(best), lower(best)), initcap(best), best)")
    # Multi-word names can be legitimately genitive, so only single words are made nominative.
    name = F.when(F.col("best").contains(" "), cased_name).otherwise(
        _to_nominative(cased_name)
    )
    return join_per_key(resolved, canonical_names, street_keys).select(
        "district", "street", name.alias("street_name"), "row_count", "street_rows"
    )
