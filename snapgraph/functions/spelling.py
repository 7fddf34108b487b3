"""Normalize names for matching, ignoring case, accents, whitespace and punctuation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _decompose_and_lowercase(text: Column) -> Column:
    """Apply Unicode NFD normalization and lowercase. Spark lacks NFD, so it runs in a pandas UDF."""

    # Nested so that it is pickled by value and workers do not need this library installed.
    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    return F.lower(decompose(text))


def _keep_alphanumeric(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", "")


def match_key(name: Column) -> Column:
    """Normalize a name to lowercase letters and digits without accents."""
    return _keep_alphanumeric(_decompose_and_lowercase(name))


def match_keys(names: Column) -> Column:
    """Return the distinct, non-empty :func:`match_key` values for an array of names."""
    joined_names = F.array_join(
        F.transform(names, lambda n: F.translate(n, "\n", " ")), "\n"
    )
    keys = F.transform(
        F.split(_decompose_and_lowercase(joined_names), "\n"), _keep_alphanumeric
    )
    return F.array_remove(F.array_distinct(keys), "")
