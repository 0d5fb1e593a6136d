"""Table schemas, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

PAGE_SCHEMA = {
    "url": "string",
    "html": "string",
    "http_status": "int",
    "fetched_at": "timestamp_ntz",
}

# The six numeric quote columns, in the order of the HTML table cells after the date.
QUOTE_VALUE_SCHEMA = {
    "open_price": "decimal(18,4)",
    "high_price": "decimal(18,4)",
    "low_price": "decimal(18,4)",
    "close_price": "decimal(18,4)",
    "volume": "bigint",
    "turnover": "decimal(20,2)",
}
QUOTE_SCHEMA = {"ticker": "string", "trade_date": "date", **QUOTE_VALUE_SCHEMA}

# Offer table schemas. Existing consumers rely on the spellings buiding_type and link_adress.
OFFER_VALUE_SCHEMA = {
    "surface": "decimal(5,2)",
    "num_rooms": "tinyint",
    "market": "string",
    "buiding_type": "string",
    "year_built": "smallint",
    "floor_num": "tinyint",
    "num_building_floors": "tinyint",
    "building_material": "string",
    "heating": "string",
    "rent": "decimal(6,2)",
    "windows": "string",
    "finishing_state": "string",
    "ownership": "string",
    "available_from": "date",
    "link_adress": "string",
    "district": "string",
    "borough": "string",
    "street": "string",
    "offer_title": "string",
    "price": "decimal(10,2)",
    "upload_date": "timestamp_ntz",
}
OFFER_SCHEMA = {"id": "bigint", **OFFER_VALUE_SCHEMA}
OFFER_REQUIRED_COLUMNS = ("id", "link_adress")

# Maximum length, in characters, of each text column in the offer tables.
OFFER_TEXT_LIMITS = {
    "market": 20,
    "buiding_type": 40,
    "building_material": 20,
    "heating": 20,
    "windows": 20,
    "finishing_state": 30,
    "ownership": 50,
    "link_adress": 200,
    "district": 30,
    "borough": 30,
    "street": 60,
    "offer_title": 100,
}

HISTORY_TABLE = "offers"
STAGING_TABLE = "offers_tmp"
FIRST_HISTORY_ID = 1009

# Schemas for cleaned offers not yet validated against the types and limits above, and for
# batches of them pending load.
CLEANED_OFFER_SCHEMA = {
    **OFFER_VALUE_SCHEMA,
    **dict.fromkeys(("surface", "rent", "price"), "decimal(18,2)"),
    **dict.fromkeys(
        ("num_rooms", "year_built", "floor_num", "num_building_floors"), "bigint"
    ),
    "available_from": "string",
}
OFFER_RUN_SCHEMA = {
    **CLEANED_OFFER_SCHEMA,
    **dict.fromkeys(("surface", "rent", "price"), "double"),
}

EXTRACT_SCHEMA = {
    "fetch_id": "bigint",
    "url": "string",
    "run_ts": "timestamp_ntz",
    "attrs": "array<struct<attr_label:string,attr_value:string>>",
    "price_labels": "array<string>",
    "crumbs": "array<string>",
    "paragraphs": "array<string>",
}

INPUT_SCHEMAS = {
    "quote_pages": PAGE_SCHEMA,
    "listing_pages": PAGE_SCHEMA,
    "offer_pages": PAGE_SCHEMA,
    "report_requests": {"ticker": "string", "start_date": "string"},
    "daily_quotes": {**QUOTE_SCHEMA, "loaded_at": "timestamp_ntz"},
    "valuation_dates": {"ticker": "string", "as_of_date": "date"},
    "saved_searches": {"url": "string"},
    "known_boroughs": dict.fromkeys(
        ("borough", "district", "district_code", "city"), "string"
    ),
    "offer_extracts": EXTRACT_SCHEMA,
    "offer_history": OFFER_SCHEMA,
    "offer_staging": OFFER_SCHEMA,
    "offer_batches": OFFER_RUN_SCHEMA,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def cast_exprs(schema: Mapping[str, str]) -> list[str]:
    """Return SQL expressions that cast each column to its declared type."""
    return [
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    ]
