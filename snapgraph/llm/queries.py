"""Queries that run each operator over a full table in a data folder, with production parameters.

The folder contains ``documents`` (``doc_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
When an operator returns full texts or token lists, its query returns their digests so that results
can be compared across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.llm import (
    alignment,
    jaccard,
    language_model,
    licenses,
    line_chunks,
    pii,
    quality,
    search,
    substrings,
)
from snapgraph.llm.support import documents
from snapgraph.llm.tokens import bpe, packing
from snapgraph.llm.tokens.vocabulary import tokenizer_path
from snapgraph.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th vector by integer inner product, excluding itself."""
    vectors = search.quantize(read_table(spark, folder, "embeddings"), scale=256)
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, folder, "documents")
    return jaccard.near_duplicate_groups(docs, shingle_words=3, threshold=0.9)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the quality rules on every document and report which ones it fails."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on a 90% split and score all documents. Documents with a null ID are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True)
    )
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the regex matches alone."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        kind_matches = F.filter(pattern_matches, lambda span: span["kind"] == kind)
        return F.size(kind_matches).cast("bigint").alias(f"n_{kind}")

    pattern_matches = F.filter("spans", lambda span: span["by_pattern"])
    return pii.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_matches, pii.PATTERN_KINDS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Assign document pieces to 4,096-token training sequences and checksum each piece's token IDs."""
    pieces = training_pieces(read_table(spark, folder, "documents"))
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of up to 4,096 token IDs."""
    pieces = training_pieces(read_table(spark, folder, "documents"))
    return packing.pack_sequences(pieces, SEQUENCE_TOKENS)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and split the token IDs into pieces that each fit in a training sequence."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER)
    return packing.tokenize_into_pieces(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 35-word passage that occurs more than once and hash the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents"), window=35
    )
    remaining_text = F.array_join(documents.split_words(F.col("text")), " ")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS ahead
    FROM places
), starts AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY ahead) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash both results."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode(docs, tokenizer_path(BYTE_TOKENIZER), decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def declared_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses each document declares and how restrictive they are."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that already appear in an earlier document."""
    return line_chunks.dedup_lines(read_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report link frequency statistics."""
    docs = read_table(spark, folder, "documents")
    aligned = alignment.align(
        docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(SENTENCEPIECE_TOKENIZER)
    )
    stats = aligned.selectExpr(
        "doc_id",
        "bigint(size(a_ids)) AS n_a",
        "bigint(size(b_ids)) AS n_b",
        "n_groups",
        "bigint(size(link_a)) AS n_links",
        "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
        "pairs",
        "pair_links",
    )
    return alignment.with_support(stats).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
