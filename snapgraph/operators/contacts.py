"""Short labels for staff contacts, and the "find my partnerships" search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.functions.text import trim
from snapgraph.operators.ranking import collect_in_chunks, concat_chunks
from snapgraph.operators.skew import with_group_aggregates
from snapgraph.sources.scratch import materialize

_NGRAM_LENGTH = 3
_PROFILE_LISTS = {"ids": "id", "science_fields": "text", "divisions": "text"}


def staff_labels(registry: DataFrame) -> DataFrame:
    """Shorten each contact to ``Last, F.`` and count the contacts that share its label."""
    full_name = F.col("full_name")
    comma_pos = F.instr(full_name, ",")
    last_name = trim(F.substring_index(full_name, ",", 1))
    first_name = trim(F.substr(full_name, comma_pos + 1))
    label = F.when(
        (comma_pos > 0) & (last_name != "") & (first_name != ""),
        F.concat(last_name, F.lit(", "), F.substring(first_name, 1, 1), F.lit(".")),
    ).otherwise(full_name)
    contacts = (
        registry.filter(F.col("contact") != "")
        .groupBy("contact")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("full_name", trim(F.substring_index("contact", "@", 1)))
        .withColumn("label", label)
    )
    return with_group_aggregates(
        contacts, ["label"], {"n_sharing": (F.sum, F.lit(1))}, spread_by=["contact"]
    ).select("contact", "full_name", "label", "n_rows", "n_sharing")


def search(registry: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the IDs, fields and divisions of the contacts that match each search.

    Search text is trimmed and matched as a case-insensitive literal substring, with no wildcards.
    """
    contacts = registry.select("contact").filter(F.col("contact") != "").distinct()
    matches = materialize(_match_contacts(contacts, searches))
    matched_rows = materialize(registry.join(matches, "contact", "left_semi"))
    list_aggregates = (
        concat_chunks(only=F.col("list") == name)[item_field].alias(name)
        for name, item_field in _PROFILE_LISTS.items()
    )
    profiles = profile_chunks(matched_rows).groupBy("contact").agg(*list_aggregates)
    row_counts = matched_rows.groupBy("contact").agg(F.count("*").alias("n_rows"))
    results = matches.join(row_counts, "contact").join(profiles, "contact", "left")
    list_cols = (F.coalesce(name, F.array()).alias(name) for name in _PROFILE_LISTS)
    return results.select("search_id", "contact", "n_rows", *list_cols)


def profile_chunks(registry: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Collect each contact's distinct IDs, fields and divisions into sorted chunks.

    Each row holds up to ``chunk_size`` ``items`` of the list named in ``list``, and each item has
    an ``id`` or a ``text``. Chunking supports contacts with too many partnerships for one row.
    """

    def make_entry(
        list_name: str, record_id: Column | None = None, text: Column | None = None
    ) -> Column:
        item = F.struct(F.lit(record_id).alias("id"), F.lit(text).alias("text"))
        return F.struct(F.lit(list_name).alias("list"), item.alias("item"))

    entries = F.concat(
        F.array(
            make_entry("ids", F.col("id")),
            make_entry("divisions", text=F.col("division")),
        ),
        F.transform(
            "science_fields", lambda field: make_entry("science_fields", text=field)
        ),
    )
    exploded = registry.select("contact", F.inline(entries))
    distinct_items = exploded.filter(
        "item.id IS NOT NULL OR item.text IS NOT NULL"
    ).distinct()
    return collect_in_chunks(distinct_items, ["contact", "list"], "item", chunk_size)


def _match_contacts(contacts: DataFrame, searches: DataFrame) -> DataFrame:
    """Find candidates by joining on each search's leading n-gram, then verify the full match."""
    queries = (
        searches.select("search_id", F.lower(trim("search_text")).alias("wanted"))
        .filter(F.col("wanted") != "")
        .withColumn("gram", F.substring("wanted", 1, _NGRAM_LENGTH))
    )
    return (
        contacts.withColumn("text", F.lower("contact"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("text"))))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(_NGRAM_LENGTH))))
        .withColumn("gram", F.substring("text", F.col("start"), F.col("length")))
        .join(queries, "gram")
        # Keep only the first occurrence of the search text to avoid duplicate matches.
        .filter("instr(text, wanted) = start AND char_length(gram) = length")
        .select("search_id", "contact")
    )
