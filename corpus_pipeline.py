"""Five-stage pipeline that turns raw documents into packed training sequences.

Run it as ``spark-submit corpus_pipeline.py DATA OUTPUT``, where the directory ``DATA`` contains
``documents.parquet``. Each stage's output is written to the shared checkpoint directory and read
back by the next stage, so losing an executor never recomputes an earlier stage.

All stages accept null or duplicate IDs, nulls in other columns and empty tables. Long texts are
not split, and need up to 30 times their size in worker memory. All stages but the last preserve
their input columns, regardless of name, and update ``n_chars`` when they modify a text. The last
stage returns the token sequences to train on.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from snapgraph.llm import jaccard, line_chunks, pii, quality, queries
from snapgraph.llm.support.cluster import checkpoint_and_cleanup
from snapgraph.llm.tokens import packing
from snapgraph.session import build_session
from snapgraph.sources.scratch import release
from snapgraph.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones.

    Duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping each only in the document with the smallest ID.

    Documents left too short for the quality rules are dropped, so near-duplicates leave no
    fragments. Null and empty texts pass through; rows with the same ID and text are treated alike.
    """
    return line_chunks.remove_repeated_lines(docs, min_words=quality.MIN_WORDS)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (80% Jaccard similarity of 5-word shingles) and keep the smallest ID.

    Duplicate rows are reduced to one. Texts without words match nothing and pass through unchanged.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped; null and empty texts pass through."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into sequences (``sequence_id``, ``ids``, ``doc_ids``, etc.).

    Each text ends with the end-of-document token; a null or empty text yields only that token. See
    :func:`snapgraph.llm.tokens.packing.assemble_sequences` for the output schema.
    """
    return packing.pack_sequences(
        queries.training_pieces(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the training sequences")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
