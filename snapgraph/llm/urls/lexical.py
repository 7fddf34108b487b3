"""Parse URLs and extract lexical features from them."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.operators.frames import with_pushdown_barrier

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def with_url_parts(df: DataFrame) -> DataFrame:
    """Add the ``host``, ``path`` and ``query`` of ``url``; all are empty if it has no ``://``."""
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parts = F.struct(
        lower_ascii(host).alias("host"), path.alias("path"), query.alias("query")
    )
    parsed_df = df.withColumn("parts", with_pushdown_barrier(parts))
    return parsed_df.withColumn("url", url).select(*df.columns, "parts.*")


def features() -> dict[str, Column]:
    """Return non-null numeric feature columns for the output of :func:`with_url_parts`."""
    feature_columns = {
        "length": F.length("url"),
        "host_length": F.length("host"),
        "host_depth": _count_matches("host", r"[^.]+"),
        "path_depth": _count_matches("path", r"[^/]+"),
        "digit_ratio": _match_ratio("url", r"[0-9]"),
        "host_digit_ratio": _match_ratio("host", r"[0-9]"),
        "host_hyphens": _count_matches("host", "-"),
        "entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "n_parameters": _count_matches("query", r"[^&;]+"),
        "n_escapes": _count_matches("url", r"%[0-9A-Fa-f]{2}"),
    }
    return {name: column.cast("double") for name, column in feature_columns.items()}


def suffixes() -> dict[str, Column]:
    """Return hashes of the host's last one, two and three labels, and of the path's file extension."""
    suffix_columns = {
        "top_level": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "subdomain": F.substring_index("host", ".", -3),
        "extension": lower_ascii(F.regexp_extract("path", r"\.[^./]*+\z", 0)),
    }
    return {
        name: F.xxhash64(F.lit(name), suffix) for name, suffix in suffix_columns.items()
    }


def _count_matches(column: str, pattern: str) -> Column:
    return F.regexp_count(column, F.lit(pattern))


def _match_ratio(column: str, pattern: str) -> Column:
    return _count_matches(column, pattern) / F.greatest(F.length(column), F.lit(1))


def _entropy(column: str) -> Column:
    """Compute Shannon entropy in bits per character, rounded to be independent of character order."""
    length = F.greatest(F.length(column), F.lit(1))
    distinct_chars = F.array_distinct(F.regexp_extract_all(column, F.lit(r"(?s)."), 0))
    frequencies = F.transform(
        distinct_chars, lambda char: 1 - F.length(F.replace(column, char)) / length
    )
    return F.round(
        F.aggregate(frequencies, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)), 9
    )
