"""Small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Every operator must handle these: nulls, blank text, unusual whitespace, duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "\n\nÉté à  Köln 😀 \x1c\x00 <b>#1</b> \x85end\r\n"),
    (9006, "twice the same row"),
    (9006, "twice the same row"),
    (9007, "one ID"),
    (9007, "two texts"),
    (None, "without an ID"),
    (None, None),
    (-5, "x" * 5000),
]

# Two words crafted to collide under the fast hash.
COLLIDING_WORDS = ("aaaaaaaa7977zz99", "luqcvs2dqy04odwm")


def make_docs(spark, rows, partitions=3):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random alphabetic words, about 20% of which are stop words."""
    digits_to_letters = str.maketrans("0123456789", "aeioubkmrs")
    return [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else f"w{rng.randrange(vocabulary):04}".translate(digits_to_letters)
        )
        for _ in range(n_words)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy with random words replaced, inserted or deleted."""
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return edited


def sort_rows(rows):
    """Sort tuples in a deterministic, null-safe order so that results can be compared."""
    return sorted(rows, key=repr)


def collected(df, *columns):
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row.values()) for row in selected_df.toArrow().to_pylist())


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return sort_rows(connection.execute(statement).fetchall())
