"""Tests for the parallel CSV reader against Python's csv module and Spark's whole-file reader."""

import csv
import io
from random import Random

import pytest
from pyspark.errors import PySparkException

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.comparison import assert_rows_equal
from tillcast.functions.csv_text import MISSING_MARKERS
from tillcast.jobs.csv_ingest import load_csv
from tillcast.sources import csv_files, csv_records
from tillcast.sources.catalog import Catalog, MissingInputError
from tillcast.sources.csv_records import UnclosedQuoteError, read_records

COLUMNS = ["id", "text", "note"]
# Synthetic text fragments, including some that look like a record or the header.
TEXT_FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    "\n",
    "\n\n",
    '""',
    '\n7,"x",y\n',
    "\nid,text,note\n",
    "\uffff\x00",
]


@pytest.fixture
def block_counts(monkeypatch):
    """Return a list that records how many blocks each input was split into."""
    counts, original_blocks = [], csv_records._blocks

    def spy_blocks(lines):
        counts.append(original_blocks(lines).count())
        return original_blocks(lines)

    monkeypatch.setattr(csv_records, "_blocks", spy_blocks)
    return counts


def make_partition_conf(count):
    return {
        "spark.sql.files.minPartitionNum": str(count),
        "spark.sql.files.openCostInBytes": "0",
    }


def to_csv_bytes(rows, line_end="\n", quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(rows)
    return buffer.getvalue().encode()


def generate_edge_case_rows(seed, count=60):
    rng = Random(seed)
    texts = (
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6)))
        for _ in range(2 * count)
    )
    return [(str(n), next(texts), next(texts)) for n in range(count)]


@pytest.mark.parametrize(
    ("parts", "line_end", "quoting"),
    [
        (101, "\n", csv.QUOTE_MINIMAL),
        (23, "\r\n", csv.QUOTE_ALL),
        (1, "\n", csv.QUOTE_ALL),
    ],
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, configure, parts, line_end, quoting
):
    multi_block_row = ("long", "line\n" * 200 + "x" * 700, "")
    files = {
        "a": [*generate_edge_case_rows(1, 30), multi_block_row],
        "b": generate_edge_case_rows(2, 10) * 2,
        "c": [],
    }
    for name, rows in files.items():
        (tmp_path / f"{name}.csv").write_bytes(
            to_csv_bytes([COLUMNS, *rows], line_end, quoting)
        )
    configure(make_partition_conf(parts))
    assert_rows_equal(
        read_records(spark, tmp_path, COLUMNS), [*files["a"], *files["b"]]
    )


def test_reads_malformed_file_split_at_every_byte(spark, tmp_path, configure):
    content = '\ufeff\nid,"te\nxt",note\n1,32" waist,"a\n"\n\n2\n3,"""\n""",5\' 9",x\n,,\n4,,"end"'
    (tmp_path / "t.csv").write_bytes(content.encode())
    configure(make_partition_conf(len(content.encode())))
    expected = [
        ("1", '32" waist', "a\n"),
        ("2", None, None),
        ("3", '"\n"', "5' 9\""),
        ("", "", ""),
        ("4", "", "end"),
    ]
    assert_rows_equal(read_records(spark, tmp_path / "t.csv", COLUMNS), expected)


def test_parallel_load_of_single_file_matches_single_task_read(
    spark, retail_dir, tmp_path, block_counts
):
    reviews = Catalog(spark, retail_dir).raw("product_reviews")
    csv_files.write_csv(reviews.coalesce(1), tmp_path / "in")
    loaded_df = load_csv(
        spark, tmp_path / "in", reviews.schema.toDDL(), tmp_path / "out", readers=20
    )
    single_task_df = csv_files.read_table(spark, tmp_path / "in", reviews.schema)
    assert len(block_counts) == 1 and block_counts[0] >= 20
    assert loaded_df.dtypes == reviews.dtypes and loaded_df.count() == reviews.count()
    assert_rows_equal(loaded_df, single_task_df.collect())


def test_only_large_multiline_files_use_block_reader(
    spark, tmp_path, configure, block_counts
):
    single_line_rows = [(n, f"text, {n}", 'say "hi"') for n in range(300)]
    for name, rows in (
        ("plain", single_line_rows),
        ("broken", generate_edge_case_rows(3)),
    ):
        (tmp_path / name / "year=2022").mkdir(parents=True)
        (tmp_path / name / "year=2022" / "t.csv").write_bytes(
            to_csv_bytes([COLUMNS, *rows])
        )
    expected = [
        (*(None if text in MISSING_MARKERS else text for text in row), "2022")
        for row in generate_edge_case_rows(3)
    ]
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    assert csv_files.read_table(spark, tmp_path / "plain").rdd.getNumPartitions() > 5
    assert block_counts == []
    assert_rows_equal(csv_files.read_text_columns(spark, tmp_path / "broken"), expected)
    assert block_counts[0] > 3


@pytest.mark.parametrize(
    ("content", "error"),
    [
        ('id,text\n1,a\n2,"cut\noff', UnclosedQuoteError),
        ("id,text\nmany,a\n", PySparkException),
        ("id,body\n1,a\n", MissingInputError),
    ],
)
def test_invalid_file_fails_load_and_preserves_existing_table(
    spark, tmp_path, content, error
):
    def load(text):
        (tmp_path / "t.csv").write_text(text)
        return load_csv(
            spark, tmp_path / "t.csv", "id int, text string", tmp_path / "out"
        )

    load("text,id\nfirst,1\n")
    with pytest.raises(error):
        load(content)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [(1, "first")])
