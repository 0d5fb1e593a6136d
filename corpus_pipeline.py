"""Pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Each stage's
output is materialized as Parquet in the session's shared directory and read back by the next
stage, so losing an executor never forces a completed stage to be recomputed.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetrail.llm import queries
from pricetrail.llm.near_duplicates import drop_near_duplicates
from pricetrail.llm.packing import assemble_sequences, pack_pieces
from pricetrail.llm.pseudonyms import pseudonymize_documents
from pricetrail.llm.toxicity import drop_toxic
from pricetrail.session import build_session
from pricetrail.sources.publications import PublishedDataset
from pricetrail.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled data in `sf_dir`.

    Null text is scored as an empty string. Duplicate rows and all columns are preserved.
    """
    return drop_toxic(docs, queries.corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the full row with the smallest doc_id in each near-duplicate cluster.

    Null and empty texts never match other documents. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal data in each row's text. Null and empty texts are unchanged."""
    return pseudonymize_documents(docs, queries.get_pseudonym_key())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign their pieces to sequences. Null text is treated as empty."""
    return pack_pieces(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces an empty result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and publish its sequences, one row each, in OUTPUT/current."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels"
    )
    parser.add_argument("--output", required=True, help="folder for the sequences")
    args = parser.parse_args(argv)
    sequences = assemble_sequences(run(build_session(), args.data))
    PublishedDataset(
        sequences.sparkSession, args.output, dict(sequences.dtypes)
    ).publish(sequences)


if __name__ == "__main__":
    main()
