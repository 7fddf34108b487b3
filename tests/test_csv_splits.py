"""Reading a CSV file must return the same rows in the same order regardless of split boundaries."""

import csv
import gzip
import io
import random

import pytest

from snapgraph import read_export
from tests.helpers import collect_tuples

# Cell content that can be mistaken for a record or record boundary when a split starts mid-file.
CELL_FRAGMENTS = [
    "a",
    "é🙂",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    '\n1,"b",c\n',
    " ",
    '",',
    "\\",
    "x" * 90,
]


@pytest.fixture
def split_at(configure):
    def set_split_size(n_bytes):
        configure(
            {
                "spark.sql.files.maxPartitionBytes": str(n_bytes),
                "spark.sql.files.openCostInBytes": "0",
                "spark.sql.files.maxPartitionNum": "12",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            }
        )

    return set_split_size


def to_csv_bytes(rows, line_end="\n"):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode()


def add_row_numbers(rows):
    return [
        (row_no, *(cell or None for cell in row)) for row_no, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(
    ("n_bytes", "line_end"), [(37, "\n"), (211, "\r\n"), (500, "\r"), (1 << 20, "\n")]
)
def test_rows_are_independent_of_split_boundaries(
    spark, tmp_path, split_at, n_bytes, line_end
):
    rng = random.Random(n_bytes)
    rows = [
        [
            str(i),
            *(
                "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(5)))
                for _ in range(2)
            ),
        ]
        for i in range(200)
    ]
    (tmp_path / "export.csv").write_bytes(
        to_csv_bytes([["ID", "A", "B"], *rows], line_end)
    )
    split_at(n_bytes)
    assert collect_tuples(
        read_export(spark, tmp_path / "export.csv")
    ) == add_row_numbers(rows)


def test_single_file_is_read_by_multiple_tasks(spark, tmp_path, split_at, task_metrics):
    rows = [[str(i), f'line one\nline "{i}"'] for i in range(5000)]
    csv_bytes = to_csv_bytes([["ID", "Notes"], *rows])
    (tmp_path / "export.csv").write_bytes(csv_bytes)
    split_at(len(csv_bytes) // 10)
    with task_metrics() as tasks:
        export_df = read_export(spark, tmp_path / "export.csv")
    assert max(task["Input Metrics"]["Records Read"] for task in tasks) < len(rows) / 2
    assert collect_tuples(export_df) == add_row_numbers(rows)


def test_multiline_cell_can_span_splits_containing_no_quotes(spark, tmp_path, split_at):
    rows = [["1", "7,looks like a record\n\n" * 100], ["2", "plain"]]
    (tmp_path / "export.csv").write_bytes(to_csv_bytes([["ID", "Notes"], *rows]))
    split_at(64)
    assert collect_tuples(
        read_export(spark, tmp_path / "export.csv")
    ) == add_row_numbers(rows)


def test_quote_inside_unquoted_cell_is_literal(spark, tmp_path, split_at):
    text = "ID,Notes\n" + "".join(f'{n},12" pipe\n{n},"a\nb"\n' for n in range(40))
    (tmp_path / "export.csv").write_text(text)
    split_at(50)
    expected = add_row_numbers(list(csv.reader(io.StringIO(text)))[1:])
    assert collect_tuples(read_export(spark, tmp_path / "export.csv")) == expected


def test_reads_split_compressed_and_blank_part_files(spark, tmp_path, split_at):
    folder = tmp_path / "two words.csv"
    folder.mkdir()
    parts = [[[f"{part}{n}", "x\ny"] for n in range(30)] for part in "abc"]
    (folder / "1.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([["ID", "Notes"], *parts[0]]))
    )
    (folder / "2.csv").write_bytes(to_csv_bytes([["ID", "Notes"], *parts[1]]))
    (folder / "3.csv").write_bytes(b"\n")
    (folder / "4.csv").write_bytes(to_csv_bytes([["ID", "Notes"], *parts[2]], "\r\n"))
    split_at(100)
    actual = collect_tuples(read_export(spark, folder))
    assert [list(row[1:]) for row in actual] == [row for part in parts for row in part]


def test_rejects_file_with_unterminated_quote(spark, tmp_path):
    (tmp_path / "export.csv").write_text('ID,Notes\n1,"cut\n2,off\n')
    with pytest.raises(ValueError, match="export.csv' ends within a quoted cell"):
        read_export(spark, tmp_path / "export.csv")
