"""Tests for file sources and sinks. All names and malformed lines are synthetic."""

import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabstack.sources.csv_lines import CsvLayout, read_lines
from tabstack.sources.sinks import write_csv, write_table
from tabstack.sources.tables import read_csv
from tabstack.workspace import SHARED_FOLDER_SETTING, shared_folder, stage_to_parquet
from tests.support import column


def make_lines_df(spark, lines):
    return spark.createDataFrame(pa.table({"line_text": lines}))


def test_csv_quoting_round_trips_arbitrary_text(spark):
    rng, alphabet = random.Random(0), '"",, \t\r\\#\0\uffff\ufeffaé😀'

    def quote_field(text):
        needs_quotes = '"' in text or "," in text or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def random_text():
        return "".join(rng.choices(alphabet, k=rng.randint(0, 5)))

    records = [[random_text() for _ in range(3)] for _ in range(5000)]
    lines_df = make_lines_df(
        spark, [",".join(map(quote_field, record)) + "\r" for record in records]
    )
    parsed_df = CsvLayout(
        StructType.fromDDL("a string, b string, c string"), "HEADER"
    ).load(lines_df)
    assert [list(row[1:]) for row in parsed_df.collect()] == [
        [t or None for t in r] for r in records
    ]


@pytest.mark.parametrize(("number_type", "bits"), [("int", 32), ("bigint", 64)])
def test_rejects_out_of_range_integers(spark, number_type, bits):
    limit = 2 ** (bits - 1)
    offsets = [0, *[sign * 10**power for power in range(21) for sign in (1, -1)]]
    numbers = [base + offset for base in (0, limit, -limit) for offset in offsets]
    lines_df = make_lines_df(
        spark, [f"{number:0{width}d}" for width in (1, 30) for number in numbers]
    )
    layout = CsvLayout(StructType.fromDDL(f"n {number_type}"), "HEADER")
    in_range = [number for number in numbers if -limit <= number < limit] * 2
    assert column(layout.load(lines_df), "n") == in_range
    assert column(layout.reject(lines_df), "reason") == ["bad_number"] * (
        lines_df.count() - len(in_range)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 500)
    files = {
        "a.csv": [f"{i},{'x' * (i % 40)}\r" * bool(i % 9) for i in range(300)],
        "b.csv": ["z"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    rows = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.line_id for row in rows] == list(range(1, 302))
    assert [(row.file_name[-5:], row.line_no, row.line_text) for row in rows] == [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]


def test_read_csv_unescapes_quotes_and_infers_schema(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_bytes(b'Id,Name,Age\r\n1,"Vorn, Mr. Abe ""Ace"" ",34.5\r\n2,,\r\n')
    df = read_csv(spark, str(path))
    assert df.dtypes == [("Id", "int"), ("Name", "string"), ("Age", "double")]
    assert df.collect() == [(1, 'Vorn, Mr. Abe "Ace" ', 34.5), (2, None, None)]
    assert write_csv(df, str(tmp_path / "copy")).collect() == df.collect()


def test_overwrite_backs_up_previous_output_and_keeps_data_on_failure(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(5), path)
    assert write_table(spark.read.parquet(path).where("id < 2"), path).count() == 2
    with pytest.raises(Exception, match="broken"):
        write_table(spark.range(1).where(F.raise_error("broken").isNull()), path)
    assert spark.read.parquet(path).count() == 2
    [backup_path] = tmp_path.glob("_replaced/*/table")
    assert spark.read.parquet(str(backup_path)).count() == 5


def test_intermediate_tables_are_staged_in_shared_folder(spark):
    folder = shared_folder(spark)
    assert folder == spark.conf.get(SHARED_FOLDER_SETTING, folder)
    assert all(
        folder.removeprefix("file:") in path
        for path in stage_to_parquet(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_config(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
