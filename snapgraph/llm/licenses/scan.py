"""Detect licenses by joining the digests of canonicalized texts to a license catalog.

Canonicalization ignores what the SPDX matching guidelines treat as immaterial: case, whitespace,
punctuation and comment markers, copyright statements, a title, the holder's name in a disclaimer,
and equivalent spellings. Everything else must match exactly, so a license with one word changed is
not mistaken for the original.

Each document is looked up as a whole, by paragraph and by line. Passages between the start and end
phrases of a known text are looked up too, which detects license headers in source files. Only the
matches and one key per document are shuffled.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.functions.binding import let
from snapgraph.llm.licenses import known
from snapgraph.llm.support import documents
from snapgraph.operators.bloom import might_contain
from snapgraph.sources.scratch import materialize

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "whilst": "while",
    "wilful": "willful",
    "©": "(c)",
}

_COPYRIGHT_PATTERN = (
    r"(?dm)^[^\p{L}\p{N}(\n]*+"
    r"(?:copyright[ \t:]*+(?:\(c\)|[0-9]{4}|[<\[{])|\(c\)[ \t]*+(?:copyright|[0-9]{4}))"
    rf"(?:(?!\b(?:{'|'.join(known.OPENING_PHRASES)})\b).)*+"
)
# Optional heading before a short license or a notice, matched after separators are removed.
_HEADING_PATTERN = (
    "^(?:(?:(?:the)?(?:mit|isc|zlib|bsd(?:[023]|zero)clause|bsd)license(?:mit)?)?"
    "(?:allrightsreserved)?(?=permission|redistribution|thissoftwareisprovidedasis)"
    "|allrightsreserved(?=.))"
)
# Phrases that surround the copyright holder's name in the short licenses.
_HOLDER_DELIMITERS = (
    ("neither the name of", "nor the names of its contributors"),
    ("software is provided by", "as is and any express"),
    ("in no event shall", "be liable for any"),
)
# A holder's name can be any length. These words signal license terms, which must not be stripped
# as part of the name.
_LICENSE_TERM_KEYWORDS = (
    "except|must|neither|no|nor|not|only|prohibited|provided|shall|this|unless"
)

# Catalogs with at most this many rows (about 100 bytes each) are broadcast.
_MAX_BROADCAST_ROWS = 200_000


def catalog_of(texts: DataFrame) -> DataFrame:
    """Build a catalog from rows of ``license``, ``category`` and ``text``, skipping empty texts."""
    canonical = texts.withColumn(
        "text", _concat_lines(_canonicalize_lines(documents.text()))
    )
    return canonical.filter("text <> ''").select(
        "license", "category", F.sha2("text", 256).alias("digest")
    )


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return the catalog of the licenses in :mod:`known`. Extend it with ``unionByName``."""

    def create_df(pairs, column: str) -> DataFrame:
        rows = [
            {"license": name, "category": known.LICENSES[name][0], column: value}
            for name, value in pairs
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    text_catalog = catalog_of(create_df(known.iter_known_texts(), "text"))
    digests = [*known.DIGESTS.items(), *known.DIGESTS_WITHOUT_APPENDIX.items()]
    digests += known.LEGAL_CODE_DIGESTS
    return text_catalog.unionByName(create_df(digests, "digest"))


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Detect the licenses in each row of ``docs``.

    Returns ``doc_id``, ``licenses``, ``category``, ``is_license`` and ``digest``. ``licenses`` is
    sorted and deduplicated, and ``category`` is their most restrictive category. ``is_license`` is
    true if the whole document matches a known text. ``digest`` is the document's canonical digest,
    which can be used to group texts that are missing from the catalog.

    A document with no match, such as a null or empty one, has no licenses and a null category.
    Duplicate rows get the same result, and a digest that maps to several licenses reports them
    all. "All rights reserved" is reported only if no other license matches, since it also precedes
    many open licenses. Only the ID and text columns are read, and runtime is linear in text length.
    """
    catalog = default_catalog(docs.sparkSession) if catalog is None else catalog
    catalog = materialize(catalog.select("digest", "license", "category").distinct())
    segments = docs.select(documents.row_key(), documents.text()).select(
        "row",
        F.posexplode_outer(let(_canonicalize_lines("text"), _compute_digests)).alias(
            "unit", "digest"
        ),
    )
    is_full_text = F.col("unit") == 0
    is_matched = F.col("license").isNotNull()
    if catalog.count() <= _MAX_BROADCAST_ROWS:
        catalog = F.broadcast(catalog)
    else:
        segments = segments.filter(is_full_text | might_contain(catalog, ["digest"]))

    is_grant = F.col("license") != known.ALL_RIGHTS_RESERVED
    category_rank = F.array_position(F.lit(list(known.CATEGORIES)), F.col("category"))
    matches = F.sort_array(F.collect_set("license"))
    licenses = F.when(
        F.bool_or(is_grant), F.array_remove(matches, known.ALL_RIGHTS_RESERVED)
    ).otherwise(matches)
    return (
        segments.join(catalog, "digest", "left")
        .filter(is_full_text | is_matched)
        .groupBy("row")
        .agg(
            licenses.alias("licenses"),
            F.max(F.struct(is_grant, category_rank, "category"))["category"].alias(
                "category"
            ),
            F.bool_or(is_full_text & is_matched).alias("is_license"),
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.count_if(is_full_text).alias("whole_matches"),
            F.collect_set(F.when(is_full_text, F.struct("license", "category"))).alias(
                "entries"
            ),
        )
        .withColumn(
            "copy", F.expr("explode(sequence(1, whole_matches div size(entries)))")
        )
        .select(
            documents.doc_id_from_key("row").alias("doc_id"),
            "licenses",
            "category",
            "is_license",
            "digest",
        )
    )


def _canonicalize_lines(text: Column | str) -> Column:
    """Normalize to lowercase alphanumeric lines, removing copyright statements and holder names."""
    text = F.lower(text)
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(spelling))
    text = let(
        F.regexp_replace(text, _COPYRIGHT_PATTERN, ""), _remove_copyright_holders
    )
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _remove_copyright_holders(text: Column) -> Column:
    word = r"[\p{L}\p{N}]++"
    separator = r"[^\p{L}\p{N}]++"
    stripped = text
    for prefix, suffix in _HOLDER_DELIMITERS:
        pattern = rf"({prefix} )(?:(?!(?:{suffix}|{_LICENSE_TERM_KEYWORDS}) ){word} )*+(?={suffix})"
        stripped = F.regexp_replace(stripped, pattern.replace(" ", separator), "$1")
    return F.when(text.contains("liable"), stripped).otherwise(text)


def _concat_lines(lines: Column) -> Column:
    """Concatenate canonical lines so line wrapping is ignored, and strip any heading."""
    return F.regexp_replace(F.replace(lines, F.lit("\n")), _HEADING_PATTERN, "")


def _extract_license_passages(text: Column) -> Column:
    """Extract each passage from a known start phrase to its end phrase, with neither in between."""

    def extract_between(start: str, end: str) -> Column:
        chunks = F.filter(
            F.split(text, start), lambda chunk, i: (i > 0) & chunk.contains(end)
        )
        bodies = F.transform(chunks, lambda chunk: F.substring_index(chunk, end, 1))
        passages = F.transform(
            bodies, lambda body: F.concat(F.lit(start), body, F.lit(end))
        )
        return F.when(text.contains(start), passages).otherwise(F.array())

    boundaries = (
        [re.sub("[^a-z0-9]", "", phrase.lower()) for phrase in pair]
        for pair in known.BOUNDARY_PHRASES
    )
    return F.concat(*(extract_between(*boundary) for boundary in boundaries))


def _compute_digests(lines: Column) -> Column:
    """Return the digest of the full text, then those of its paragraphs, lines and passages."""
    passages = let(F.replace(lines, F.lit("\n")), _extract_license_passages)
    segments = F.concat(
        F.array(lines), F.split(lines, "\n\n+"), F.split(lines, "\n"), passages
    )
    return F.transform(
        F.array_distinct(segments), lambda segment: F.sha2(_concat_lines(segment), 256)
    )
