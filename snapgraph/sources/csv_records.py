"""Read CSV records with multiple tasks per file, even when quoted cells contain line breaks.

A task that starts in the middle of a file cannot know whether it starts inside quotes, so it
numbers its records speculatively for both initial states. A prefix scan over one row per split
then resolves the actual state. The files are read once, and only multiline records are shuffled.

In well-formed text the quote state is the parity of the quote count. A quote in unquoted text, as
in ``12" pipe``, is treated as a literal character, as it is by other CSV readers.
"""

import re
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapgraph.operators.frames import observe_metrics
from snapgraph.operators.ranking import with_row_numbers
from snapgraph.sources import files
from snapgraph.sources.scratch import materialize

_TO_CLOSING_QUOTE = r'(?:[^"]++|"")*+"'
_CELL = rf'(?:"{_TO_CLOSING_QUOTE}|(?!"))[^,]*+'

# Patterns for lines that end outside quotes, keyed by the quote state at the start of the line.
_COMPLETE_RECORD_PATTERNS = {
    "outside": rf"\A{_CELL}(?:,{_CELL})*+\z",
    "inside": rf"\A{_TO_CLOSING_QUOTE}[^,]*+(?:,{_CELL})*+\z",
}
_SCAN_SCHEMA = ", ".join(
    f"continues_{state} boolean, n_begun_{state} bigint"
    for state in _COMPLETE_RECORD_PATTERNS
)

_CR_LINE_ENDING_PATTERN = re.compile(rb'(?:[^"\r\n]++|"[^"]*+")*+\r[^\n]')
_HEAD_BYTES = 1 << 16


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per CSV record, with ``file``, ``part_no``, ``record_no`` and ``text``.

    Part files are numbered in name order and records in file order, both from 0. Blank lines are
    skipped. Raises ``ValueError`` if a file ends inside a quoted cell.
    """
    lines = materialize(_scan_lines(spark, path))
    resolved_lines = lines.join(
        _compute_split_states(lines), ["file", "split"]
    ).withColumn(
        "continues", _select_by_quote_state("continues", F.col("starts_inside"))
    )
    numbered_lines = resolved_lines.filter(
        F.col("continues") | ~F.col("is_blank")
    ).withColumns(
        {
            "record_no": F.col("n_earlier")
            + _select_by_quote_state("n_begun", F.col("starts_inside"))
            - 1,
            "is_whole": ~F.col("continues") & ~F.col("open_outside"),
        }
    )
    record_key = ["file", "part_no", "record_no"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_no", "text")))[
        "text"
    ]
    record_text = F.array_join(sorted_lines, "").alias("text")
    records = (
        numbered_lines.filter("NOT is_whole").groupBy(*record_key).agg(record_text)
    )
    records = records.union(
        numbered_lines.filter("is_whole").select(*record_key, "text")
    )
    return records.withColumn("text", F.rtrim(F.col("text"), F.lit("\r\n")))


def _select_by_quote_state(prefix: str, inside_quotes: Column) -> Column:
    return F.when(inside_quotes, F.col(f"{prefix}_inside")).otherwise(
        F.col(f"{prefix}_outside")
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return CR if the first record of the first file ends in a bare CR, otherwise LF."""
    first_file = unquote(min(spark.read.text(path).inputFiles()))
    return (
        "\r"
        if _CR_LINE_ENDING_PATTERN.match(files.head(spark, first_file, _HEAD_BYTES))
        else "\n"
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the physical lines, with these columns per quote state (``outside``, ``inside``):

    - ``open``: whether the line ends inside quotes, if the line starts in that state.
    - ``continues``: whether the line starts inside quotes, if its split starts in that state.
    - ``n_begun``: the running count of records started in its split, if the split starts in that
      state.
    """

    # Nested so that it is pickled by value. It receives only a split hash and three flags per
    # line; the text stays in the JVM.
    @F.arrow_udf(_SCAN_SCHEMA)
    def scan_quote_states(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        last_split = None
        carry = {False: (False, 0), True: (True, 0)}
        for batch in batches:
            split, is_blank, open_outside, open_inside = (
                c.to_numpy(False) for c in batch
            )
            is_first = np.append(split[0] != last_split, split[1:] != split[:-1])
            last_split, output_columns = split[-1], {}
            for state, starts_inside in (("outside", False), ("inside", True)):
                was_open, n_started = carry[starts_inside]
                # A line's end state is the last known end state, XORed with the toggles since.
                is_open = np.where(
                    np.where(is_first, starts_inside, was_open),
                    open_inside,
                    open_outside,
                )
                is_known = is_first | (open_outside == open_inside)
                anchor_idx = np.maximum.accumulate(is_known * np.arange(len(split)))
                toggle_parity = np.logical_xor.accumulate(open_outside & ~open_inside)
                is_open = (
                    is_open[anchor_idx] ^ toggle_parity[anchor_idx] ^ toggle_parity
                )

                is_continuation = np.where(
                    is_first, starts_inside, np.append(was_open, is_open[:-1])
                )
                starts_record = ~is_continuation & ~is_blank
                n_started = n_started + np.cumsum(starts_record)
                n_started -= np.maximum.accumulate(
                    is_first * (n_started - starts_record)
                )
                carry[starts_inside] = is_open[-1], n_started[-1]
                output_columns |= {
                    f"continues_{state}": is_continuation,
                    f"n_begun_{state}": n_started,
                }
            yield pa.record_batch(output_columns).to_struct_array()

    line = F.col("value")
    line_sep = _detect_line_separator(spark, path)

    def ends_inside_quotes(state: str) -> Column:
        return F.when(
            line.contains('"'), ~line.rlike(_COMPLETE_RECORD_PATTERNS[state])
        ).otherwise(state == "inside")

    lines = spark.read.text(path, lineSep=line_sep).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.concat(line, F.lit(line_sep)).alias("text"),
        (~line.rlike(r"[^ \t\r]")).alias("is_blank"),
        *(
            ends_inside_quotes(state).alias(f"open_{state}")
            for state in _COMPLETE_RECORD_PATTERNS
        ),
    )
    udf_inputs = (
        F.xxhash64("file", "split"),
        "is_blank",
        "open_outside",
        "open_inside",
    )
    scanned = lines.withColumn(
        "scanned", scan_quote_states.asNondeterministic()(*udf_inputs)
    )
    return scanned.select(*lines.columns, "scanned.*")


def _compute_split_states(lines: DataFrame) -> DataFrame:
    """Return each split's initial quote state (``starts_inside``) and record offset in its file."""
    aggregations = []
    for state in _COMPLETE_RECORD_PATTERNS:
        is_open = _select_by_quote_state("open", F.col(f"continues_{state}"))
        aggregations.append(F.max_by(is_open, "line_no").alias(f"open_{state}"))
        aggregations.append(F.max(f"n_begun_{state}").alias(f"n_begun_{state}"))

    # Same prefix scan as for lines: count the toggles since the last split with a known end state.
    file_window = Window.partitionBy("file").orderBy("split")
    toggle_parity = (
        F.count_if(F.col("open_outside") & ~F.col("open_inside")).over(file_window) % 2
        == 1
    )
    known_state = F.expr("if(open_outside = open_inside, open_outside <> flips, NULL)")
    anchor_state = F.coalesce(
        F.last(known_state, ignorenulls=True).over(file_window), F.lit(False)
    )
    splits = (
        lines.groupBy("file", "split")
        .agg(*aggregations)
        .withColumn("flips", toggle_parity)
        .withColumn("is_open", anchor_state != F.col("flips"))
        .withColumn("starts_inside", F.lag("is_open", default=False).over(file_window))
        .withColumn(
            "n_begun", _select_by_quote_state("n_begun", F.col("starts_inside"))
        )
        .withColumn("n_earlier", F.sum("n_begun").over(file_window) - F.col("n_begun"))
        .withColumn(
            "is_cut_off", F.col("is_open") & F.lead("split").over(file_window).isNull()
        )
    )
    splits, observation = observe_metrics(
        splits, cut_off=F.min(F.when(F.col("is_cut_off"), F.col("file")))
    )
    splits = materialize(splits.select("file", "split", "starts_inside", "n_earlier"))
    if observation.get["cut_off"]:
        raise ValueError(f"'{observation.get['cut_off']}' ends within a quoted cell")
    parts = with_row_numbers(
        splits.select("file").distinct(), "part_no", ["file"], start=0
    )
    return splits.join(parts, "file")
