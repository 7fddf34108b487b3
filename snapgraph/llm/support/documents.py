"""Column expressions for document DataFrames."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

ROW_KEY_TYPE = "struct<unnamed: boolean not null, doc_id: bigint not null, text_hash: bigint not null>"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a long."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def split_words(text_col: Column) -> Column:
    """Split text on whitespace into an array of words."""
    return F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Return a non-null key for sorting documents and joining results back to them.

    The key depends only on row content, so it is stable across recomputation. Rows with the same
    ID and text have the same key.
    """
    return F.struct(
        doc_id().isNull().alias("unnamed"),
        F.coalesce(doc_id(), F.lit(0)).alias("doc_id"),
        F.xxhash64(text()).alias("text_hash"),
    ).alias("row")


def sort_by_row_key(table: pa.Table) -> pa.Table:
    """Sort rows by :func:`row_key` so that their order does not depend on the input order."""
    return table.take(
        np.lexsort([field.to_numpy() for field in table["row"].flatten()])
    )


def doc_id_from_key(key_col: str) -> Column:
    """Extract the original, nullable ``doc_id`` from a row key column."""
    return F.when(~F.col(key_col)["unnamed"], F.col(key_col)["doc_id"])


def wrap(docs: DataFrame) -> DataFrame:
    """Return ``row`` and ``text``, nesting the input columns in ``doc`` to avoid name collisions."""
    return docs.select(row_key(), text(), F.struct("*").alias("doc"))


def unwrap(wrapped_df: DataFrame, new_text: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap`, replacing the text with any non-null ``new_text``."""
    doc = F.col("doc")
    doc_schema = wrapped_df.schema["doc"].dataType
    updated_doc = doc.withField("text", F.coalesce(new_text, doc["text"]))
    if "n_chars" in doc_schema.names:
        new_length = F.length(new_text).cast(doc_schema["n_chars"].dataType)
        updated_doc = updated_doc.withField(
            "n_chars", F.coalesce(new_length, doc["n_chars"])
        )
    return wrapped_df.select(updated_doc.alias("doc")).select("doc.*")
