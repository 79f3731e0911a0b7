"""Profile CSV folders and tables from the command line."""

import argparse
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.jobs.backfill import DailyBackfill
from fieldgauge.jobs.consolidation import ProfileChangedError, consolidate_folder
from fieldgauge.jobs.csv_load import CsvLoad
from fieldgauge.jobs.summary import (
    BadNumbersError,
    read_text,
    write_report,
    write_summary,
)
from fieldgauge.operators import csv_profiles
from fieldgauge.operators.catalog import profile_catalog
from fieldgauge.operators.csv_layouts import audit_headers, discover_columns
from fieldgauge.operators.profile import profile_table
from fieldgauge.operators.spec import PERSON_PROFILE, ProfileSpec
from fieldgauge.plans.workspace import scratch_scope
from fieldgauge.session import create_session
from fieldgauge.sources.csv_folder import CsvFolder, read_csv, watch_csv
from fieldgauge.sources.tables import PERSON_FIELDS
from fieldgauge.streaming.profiles import ProfileStream

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame | None]

_ARGUMENTS = {
    "input": {"help": "the folder or file to read"},
    "inputs": {"nargs": "+", "help": "the tables to read"},
    "name": {"help": "a module and query, such as rollups.profile_cube"},
    "output": {"help": "a folder to create"},
    "state": {"help": "the folder that holds this job's tables from run to run"},
    "--fields": {
        "nargs": "+",
        "default": PERSON_FIELDS,
        "help": "the CSV columns, in order",
    },
    "--text": {
        "nargs": "*",
        "default": PERSON_PROFILE.text,
        "help": "columns to profile as text",
    },
    "--numeric": {
        "nargs": "*",
        "default": PERSON_PROFILE.numeric,
        "help": "columns of numbers",
    },
    "--by": {"nargs": "*", "default": (), "help": "columns to group by"},
    "--format": {
        "default": "parquet",
        "help": "csv, or any other format that Spark reads",
    },
    "--strict": {
        "action": "store_true",
        "help": "treat a missing or malformed number as failure",
    },
    "--by-header": {
        "action": "store_true",
        "help": "find the columns by name in each header",
    },
    "--target-mb": {
        "type": float,
        "default": 256,
        "help": "roughly how large a file may grow",
    },
    "--timestamp": {"default": "received_at", "help": "the column that dates a row"},
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--save": {
        "help": "write the resulting table to this new folder instead of showing its top"
    },
}
_COLUMN_OPTIONS = ("--text", "--numeric")


def _spec(args: Args) -> ProfileSpec:
    return ProfileSpec(args.text, args.numeric)


def _folder(spark: SparkSession, args: Args) -> CsvFolder:
    return CsvFolder(spark, args.input, args.fields)


def _build_csv_source(spark: SparkSession, args: Args) -> CsvFolder:
    fields = [*args.text, *args.numeric] if args.by_header else args.fields
    return CsvFolder(spark, args.input, fields)


def _read_input_table(spark: SparkSession, path: str, args: Args) -> DataFrame:
    return (
        read_csv(spark, path)
        if args.format == "csv"
        else spark.read.load(path, args.format)
    )


def summary(spark: SparkSession, args: Args) -> DataFrame:
    """Summarise a folder of CSV files."""
    folder = _build_csv_source(spark, args)
    return write_summary(folder, args.output, _spec(args), args.strict, args.by_header)


def report(spark: SparkSession, args: Args) -> DataFrame:
    """Write a labelled report for a folder of CSV files."""
    return write_report(
        _build_csv_source(spark, args), args.output, _spec(args), args.by_header
    )


def show(spark: SparkSession, args: Args) -> None:
    """Print a saved summary, report or set of directory reports in full."""
    sys.stdout.writelines(read_text(spark, args.input))


def directories(spark: SparkSession, args: Args) -> DataFrame:
    """Summarise each directory of CSV files; with --save, write chunked reports of any length."""
    folder, spec = _folder(spark, args), _spec(args)
    if args.strict:
        return csv_profiles.strict_directory_summaries(folder, spec)
    summarise = (
        csv_profiles.directory_reports
        if args.save
        else csv_profiles.directory_summaries
    )
    return summarise(folder, spec)


def discover(spark: SparkSession, args: Args) -> DataFrame:
    """Discover columns from a folder's CSV headers and profile them."""
    return discover_columns(CsvFolder(spark, args.input))


def consolidate(spark: SparkSession, args: Args) -> DataFrame:
    """Compact each top-level directory's CSV files into a few large files with the same header."""
    target_bytes = max(1, round(args.target_mb * 2**20))
    return consolidate_folder(
        _folder(spark, args), args.output, target_bytes, _spec(args)
    )


def headers(spark: SparkSession, args: Args) -> DataFrame:
    """Check the header and per-record field counts of every CSV file."""
    return audit_headers(_folder(spark, args))


def load(spark: SparkSession, args: Args) -> DataFrame:
    """Load new CSV files into a typed table, quarantining malformed records."""
    job = CsvLoad(spark, args.state, args.numeric)
    job.run(_folder(spark, args))
    return job.audit()


def watch(spark: SparkSession, args: Args) -> DataFrame:
    """Incrementally update a folder's stored profile with new CSV files."""
    job = ProfileStream(
        watch_csv(spark, args.input, args.fields), args.state, _spec(args)
    )
    if args.every:
        job.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
    return job.profiles()


def table(spark: SparkSession, args: Args) -> DataFrame:
    """Profile selected columns of any table."""
    return profile_table(
        _read_input_table(spark, args.input, args), args.text, args.numeric, args.by
    )


def catalog(spark: SparkSession, args: Args) -> DataFrame:
    """Profile every column of several tables."""
    return profile_catalog(
        {path: _read_input_table(spark, path, args) for path in args.inputs}
    )


def backfill(spark: SparkSession, args: Args) -> DataFrame:
    """Backfill a table's daily profiles, resuming where the previous run stopped."""
    job = DailyBackfill(
        _read_input_table(spark, args.input, args),
        args.state,
        _spec(args),
        args.timestamp,
    )
    job.run()
    return job.profiles()


def query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a built-in query against a delivery warehouse folder."""
    return pkgutil.resolve_name(f"fieldgauge.queries.{args.name}")(spark, args.input)


_COMMANDS: dict[Command, tuple[str, ...]] = {
    summary: (
        "input",
        "output",
        "--fields",
        *_COLUMN_OPTIONS,
        "--by-header",
        "--strict",
    ),
    report: ("input", "output", "--fields", *_COLUMN_OPTIONS, "--by-header"),
    show: ("input",),
    directories: ("input", "--fields", *_COLUMN_OPTIONS, "--strict", "--save"),
    discover: ("input", "--save"),
    consolidate: (
        "input",
        "output",
        "--fields",
        *_COLUMN_OPTIONS,
        "--target-mb",
        "--save",
    ),
    headers: ("input", "--fields", "--save"),
    load: ("input", "state", "--fields", "--numeric", "--save"),
    watch: ("input", "state", "--fields", *_COLUMN_OPTIONS, "--every"),
    table: ("input", "--format", *_COLUMN_OPTIONS, "--by", "--save"),
    catalog: ("inputs", "--format", "--save"),
    backfill: ("input", "state", "--format", *_COLUMN_OPTIONS, "--timestamp", "--save"),
    query: ("name", "input", "--save"),
}


def parse(argv: Sequence[str] | None) -> Args:
    """Parse the command line into the selected ``command`` and its arguments."""
    parser = argparse.ArgumentParser(prog="fieldgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command, save=None)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Args) -> None:
    """Run a parsed command, save or show its result, and clean up its intermediate files."""
    with scratch_scope(spark):
        try:
            result = args.command(spark, args)
        except (BadNumbersError, ProfileChangedError) as error:
            raise SystemExit(f"fieldgauge: {error}") from error
        if args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show(100, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``fieldgauge`` CLI."""
    args = parse(argv)
    with create_session(f"fieldgauge {args.command.__name__}") as spark:
        run(spark, args)
