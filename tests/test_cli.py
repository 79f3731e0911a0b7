"""Test the command-line interface on synthetic input files."""

import pytest

from fieldgauge import cli
from tests.warehouses import write_files


@pytest.fixture
def fieldgauge(spark, capsys):
    def run(*argv) -> str:
        cli.run(spark, cli.parse([str(argument) for argument in argv]))
        return capsys.readouterr().out

    return run


@pytest.fixture
def files(tmp_path):
    return write_files(
        tmp_path / "in", {"a (1).csv": "Name,age,salary\nAnn,30,5\nBo,x,7\n"}
    )


def test_show_prints_full_report(fieldgauge, files, tmp_path):
    fieldgauge("report", files, tmp_path / "out")
    assert fieldgauge("show", tmp_path / "out").splitlines() == [
        "Name aggregation: Concatenated: Ann, Bo | Unique Count: 2 | Total Count: 2",
        "Age aggregation: Sum: 30.00 | Avg: 30.00 | Min: 30.00 | Max: 30.00 | Count: 1",
        "Salary aggregation: Sum: 12.00 | Avg: 6.00 | Min: 5.00 | Max: 7.00 | Count: 2",
    ]


def test_summary_accepts_column_selection(fieldgauge, files, tmp_path):
    column_args = [
        "--fields",
        "who",
        "years",
        "net pay",
        "--text",
        "--numeric",
        "net pay",
    ]
    assert "Sum: 12.00" in fieldgauge(
        "summary", files, tmp_path / "out", *column_args, "--strict"
    )


def test_report_resolves_columns_by_header(fieldgauge, tmp_path):
    files = write_files(tmp_path / "in", {"a.csv": "id,Name,Net Pay\n7,Ann,30\n"})
    fieldgauge("report", files, tmp_path / "out", "--by-header", "--numeric", "net pay")
    assert "Net pay aggregation: Sum: 30.00" in fieldgauge("show", tmp_path / "out")


def test_directories_saves_report_for_consolidated_files(fieldgauge, files, tmp_path):
    fieldgauge("consolidate", files, tmp_path / "uniform")
    fieldgauge("directories", tmp_path / "uniform", "--save", tmp_path / "out")
    assert "Name aggregation: Concatenated: Ann, Bo |" in fieldgauge(
        "show", tmp_path / "out"
    )


def test_strict_summary_exits_on_malformed_value(fieldgauge, files, tmp_path):
    with pytest.raises(SystemExit, match="1 in age"):
        fieldgauge("summary", files, tmp_path / "out", "--strict")


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["directories"], "Concatenated: Ann, Bo"),
        (["directories", "--strict"], "failed"),
        (["discover"], "salary"),
        (["headers"], "[name, age, salary]"),
        (["table", "--format", "csv"], "12.0"),
        (["catalog", "--format", "csv"], "salary"),
    ],
)
def test_commands_print_results(fieldgauge, files, command, expected):
    assert expected in fieldgauge(*command, files)


@pytest.mark.parametrize(("command", "expected"), [("load", "5.0"), ("watch", "12.0")])
def test_stateful_commands_are_idempotent(
    fieldgauge, files, tmp_path, command, expected
):
    first_output = fieldgauge(command, files, tmp_path / "state")
    assert expected in first_output
    assert fieldgauge(command, files, tmp_path / "state") == first_output


def test_backfill_saves_profiles(spark, fieldgauge, tables, tmp_path):
    input_path = f"{tables['sf0.001']}/person_rows.parquet"
    fieldgauge("backfill", input_path, tmp_path / "state", "--save", tmp_path / "days")
    profiles_df = spark.read.parquet(f"{tmp_path}/days")
    assert (
        profiles_df.groupBy().sum("row_count").first()[0]
        == spark.read.parquet(input_path).count()
    )


def test_runs_builtin_query_by_name(fieldgauge, tables):
    assert "salary" in fieldgauge("query", "columns.numeric_max", tables["awkward"])
