"""Queries that apply the corpus operators to the full tables in a data directory.

The directory contains `documents` (doc_id, text, ...), `labels` (doc_id, toxic), `pages` (page_id,
url) and `embeddings` (vec_id, embedding), each stored as NAME.parquet.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.batches import TOKEN_ID_DTYPE, limit_arrow_batch_size
from pricetrail.llm.bpe import build_lexicon, round_trip
from pricetrail.llm.near_duplicates import near_duplicates
from pricetrail.llm.neighbours import nearest_neighbours
from pricetrail.llm.packing import split_documents, pack_pieces
from pricetrail.llm.pseudonyms import pseudonymize
from pricetrail.llm.tokenizer import resolve_tokenizer_path
from pricetrail.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity
from pricetrail.llm.url_filter import (
    Rule,
    classify_urls,
    label_by_rules,
    train_url_filter,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

KEY_ENV_VAR = "PRICETRAIL_PSEUDONYM_KEY"
_DEMO_KEY = "public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, capping the session's Arrow batches for long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key() -> str:
    """Return the key from the environment, falling back to an insecure, publicly known demo key."""
    if key := os.environ.get(KEY_ENV_VAR):
        return key
    logging.getLogger(__name__).warning(
        "%s is unset: anyone can undo the pseudonyms", KEY_ENV_VAR
    )
    return _DEMO_KEY


def is_held_out() -> Column:
    """Flag the 20% of documents held out for evaluating the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def document_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit in one sequence, with token ids and their CRC-32."""
    pieces = split_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to trees trained on the rule-matched URLs."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, train_url_filter(label_by_rules(pages, URL_RULES))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed 1,024-token sequences, without token ids."""
    pieces = document_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    result = round_trip(spark, "text", tokenizer, build_lexicon(docs, tokenizer))
    return docs.select("doc_id", result.alias("trip")).selectExpr(
        "doc_id",
        f"length(trip.ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the PII types that were replaced."""
    result = pseudonymize("text", get_pseudonym_key()).alias("result")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", result).select("doc_id", "result.*")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1 and flag those held out of training."""
    score = toxicity_score(spark, "text", corpus_toxicity_model(spark, data_dir))
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))
