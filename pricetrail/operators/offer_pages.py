"""Parse stored offer pages into extracts of raw, untrimmed text in page order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.location import MIN_BREADCRUMBS
from pricetrail.settings import DROPPED_LABELS, OVERRIDDEN_LABELS, OfferLayout
from pricetrail.sources.pages import extract_offer_content

# Overview items have the format "label: value". Anything after a second colon is discarded.
_ATTRS = """
    transform(
        filter(_content.items, item -> contains(item, ':')),
        item -> struct(
            split_part(item, ':', 1) AS attr_label, split_part(item, ':', 2) AS attr_value))"""


def extract_offers(pages: DataFrame, layout: OfferLayout = OfferLayout()) -> DataFrame:
    """Replace each page's `html` with parsed `attrs`, `price_labels`, `crumbs` and `paragraphs`.

    `fetched` is false for a page without HTML. An array is null if its section is missing.
    """
    return pages.withColumn(
        "_content", extract_offer_content("html", layout)
    ).selectExpr(
        "* EXCEPT (html, _content)",
        "_content IS NOT NULL AS fetched",
        f"{_ATTRS} AS attrs",
        "_content.price_labels",
        "_content.crumbs",
        "_content.paragraphs",
    )


def verdict(extracts: DataFrame) -> Column:
    """Return a column with 'ok' for valid extracts, or the first rejection reason otherwise."""
    fetched_expr = "fetched" if "fetched" in extracts.columns else "true"
    return F.expr(f"""CASE WHEN NOT {fetched_expr} THEN 'failed'
                 WHEN attrs IS NULL THEN 'no_overview'
                 WHEN size(attrs) = 0 THEN 'no_attributes'
                 WHEN crumbs IS NULL THEN 'no_breadcrumbs'
                 WHEN size(crumbs) < {MIN_BREADCRUMBS} THEN 'short_breadcrumbs'
                 ELSE 'ok' END""")


def split_rejects(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split extracts into valid rows and rejected rows with a `reason`."""
    validated = extracts.withColumn("reason", verdict(extracts))
    return validated.filter("reason = 'ok'").drop("reason"), validated.filter(
        "reason <> 'ok'"
    )


def validate_pages(extracts: DataFrame) -> DataFrame:
    """Return each page's validation result, breadcrumb count and flags for optional sections."""
    return extracts.withColumn("verdict", verdict(extracts)).selectExpr(
        "url",
        "verdict",
        "array_size(crumbs) AS crumb_count",
        "price_labels IS NOT NULL AS has_price_header",
        "paragraphs IS NOT NULL AS has_description",
    )


def explode_offer_attributes(extracts: DataFrame) -> DataFrame:
    """Return (url, attr_label, attr_value) rows, keeping the last value of a duplicate label."""
    return extracts.selectExpr("url", "reverse(attrs) AS backwards").selectExpr(
        "url",
        """inline(filter(backwards,
            (attr, i) -> array_position(backwards.attr_label, attr.attr_label) = i + 1))""",
    )


def explode_offer_texts(extracts: DataFrame) -> DataFrame:
    """Return (url, kind, pos, text) for every price label, breadcrumb and paragraph."""
    return extracts.selectExpr(
        "url",
        """stack(3, 'price_label', price_labels, 'crumb', crumbs, 'paragraph', paragraphs)
           AS (kind, texts)""",
    ).selectExpr("url", "kind", "posexplode(texts) AS (pos, text)")


def summarize_label_drift(
    extracts: DataFrame, layout: OfferLayout = OfferLayout()
) -> DataFrame:
    """Return each attribute label's mapping status, frequency, and first and last seen times."""
    label = F.col("attr_label")
    status = (
        F.when(label.isin(*layout.labels.values()), "mapped")
        .when(label.isin(*OVERRIDDEN_LABELS), "overridden")
        .when(label.isin(*DROPPED_LABELS), "dropped")
        .otherwise("unknown")
    )
    return (
        extracts.selectExpr("run_ts", "array_compact(attrs.attr_label) AS labels")
        .selectExpr("*", "explode(array_distinct(labels)) AS attr_label")
        .selectExpr(
            "*", "size(labels) - size(array_remove(labels, attr_label)) AS times"
        )
        .groupBy("attr_label")
        .agg(
            F.expr("count(*) AS extract_count"),
            F.expr("count_if(times > 1) AS repeat_count"),
            F.expr("min(run_ts) AS first_seen"),
            F.expr("max(run_ts) AS last_seen"),
        )
        .withColumns(
            {"status": status, "extracts": extracts.selectExpr("count(*)").scalar()}
        )
        .selectExpr(
            "attr_label",
            "status",
            "extract_count",
            "repeat_count",
            "extract_count / extracts AS share",
            "first_seen",
            "last_seen",
        )
    )
