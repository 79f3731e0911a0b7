"""Summarise a set of CSV files and write the full summary.

The output directory must not already exist. Its ``part=lines`` partition is a Parquet table of
``position``, ``field_name``, ``piece_no`` and ``text``; concatenate ``text`` in ``piece_no`` order
to rebuild a line. Its ``part=states`` partition holds the partial profiles that were merged.
"""

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from fieldgauge.functions.identifiers import quoted
from fieldgauge.functions.text import SEPARATOR
from fieldgauge.operators.csv_layouts import bind_by_header, is_missing_from_header
from fieldgauge.operators.profile import figures, finish_tally
from fieldgauge.operators.report import (
    build_line_templates,
    build_line_chunks,
    with_numeric_summaries,
)
from fieldgauge.operators.spec import PERSON_PROFILE, ProfileSpec
from fieldgauge.operators.states import build_scan_states, states_to_partial_aggregates
from fieldgauge.plans.joins import union_all
from fieldgauge.plans.workspace import materialize
from fieldgauge.session import default_settings, get_small_file_settings
from fieldgauge.sources.csv_input import CsvInput
from fieldgauge.sources.filesystem import Folder

_LINES_PARTITION = "part=lines"


class BadNumbersError(ValueError):
    """A strict run met missing or malformed numbers."""


def write_summary(
    source: CsvInput,
    output_path: str,
    spec: ProfileSpec = PERSON_PROFILE,
    strict: bool = False,
    by_header: bool = False,
) -> DataFrame:
    """Write each column's summary and return one row of metrics, without the concatenated text.

    The row has ``record_count``, ``<text>_unique``, ``<text>_chars`` and ``<numeric>_agg``.
    Fields are mapped by position, or by each file's header if ``by_header`` is set. In that case
    ``<column>_unbound`` counts the records whose header lacks the column.

    Strict mode validates numbers first and raises ``BadNumbersError`` instead of skipping any.
    """
    records = _read_records(source, by_header)
    if strict:
        _validate_numeric_columns(records, spec)
    profile = _write_profile(records, output_path, spec, by_header, labelled=False)
    columns = [
        f"{column}_{metric}" for column in spec.text for metric in ("unique", "chars")
    ]
    columns += [f"{column}_agg" for column in spec.numeric]
    columns += _missing_field_flags(spec) if by_header else []
    return profile.select(col("row_count").alias("record_count"), *map(quoted, columns))


def summary_by_field(
    summary: DataFrame, spec: ProfileSpec = PERSON_PROFILE
) -> DataFrame:
    """Unpivot a summary built with ``by_header`` into one row per ``field_name``.

    Each row has ``summary`` (with '...' in place of the concatenated text), ``summary_chars``
    (the full length), ``record_count`` and ``unbound_records``.
    """
    profile = summary.withColumn("row_count", col("record_count"))
    missing_counts = array(*map(quoted, _missing_field_flags(spec)))
    return _abbreviated_lines(profile, spec, labelled=False).select(
        "field_name",
        col("line").alias("summary"),
        col("line_chars").alias("summary_chars"),
        "record_count",
        element_at(missing_counts, col("position")).alias("unbound_records"),
    )


def write_report(
    source: CsvInput,
    output_path: str,
    spec: ProfileSpec = PERSON_PROFILE,
    by_header: bool = False,
) -> DataFrame:
    """Write one labelled line per column and return the lines with '...' for the concatenated text.

    Each row has ``position``, the abbreviated ``line`` and its full length, ``line_chars``.
    Fields are mapped by position, or by each file's header if ``by_header`` is set.
    """
    profile = _write_profile(
        _read_records(source, by_header), output_path, spec, by_header, labelled=True
    )
    return _abbreviated_lines(profile, spec, labelled=True).select(
        "position", "line", "line_chars"
    )


def read_chunks(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the text chunks of a saved summary, report or set of per-directory summaries."""
    if not Folder(spark, output_path).has(_LINES_PARTITION):
        return spark.read.parquet(output_path)
    schema = "position int, field_name string, piece_no bigint, text string"
    return spark.read.schema(schema).parquet(f"{output_path}/{_LINES_PARTITION}")


def read_text(spark: SparkSession, output_path: str) -> Iterator[str]:
    """Stream the text from ``read_chunks`` in order, adding line endings for printing.

    Each directory's lines are preceded by a line containing its path.
    """
    chunks = read_chunks(spark, output_path)
    heading = concat("dir_path", lit("\n")) if "dir_path" in chunks.columns else lit("")
    sorted_chunks = chunks.withColumn("heading", heading).orderBy(
        "heading", "position", "piece_no"
    )
    for title, section in groupby(
        sorted_chunks.toLocalIterator(), key=lambda chunk: chunk.heading
    ):
        yield title
        for _, line_chunks in groupby(section, key=lambda chunk: chunk.position):
            yield from (chunk.text for chunk in line_chunks)
            yield "\n"


def _read_records(source: CsvInput, by_header: bool) -> DataFrame:
    if by_header:
        return bind_by_header(source.lines(with_header=True), source.fields)
    return source.records()


def _missing_field_flags(spec: ProfileSpec) -> dict[str, Column]:
    return {
        f"{column}_unbound": is_missing_from_header(column)
        for column in (*spec.text, *spec.numeric)
    }


def _validate_numeric_columns(records: DataFrame, spec: ProfileSpec) -> None:
    counts = figures(records, ProfileSpec(numeric=spec.numeric), []).fillna(0).first()
    invalid_counts = {
        column: counts["row_count"] - counts[f"{column}_count"]
        for column in spec.numeric
    }
    if errors := [
        f"{count} in {column}" for column, count in invalid_counts.items() if count
    ]:
        raise BadNumbersError(f"missing or malformed numbers: {', '.join(errors)}")


def _write_profile(
    records: DataFrame,
    output_path: str,
    spec: ProfileSpec,
    by_header: bool,
    labelled: bool,
) -> DataFrame:
    """Write all lines and return the one-row profile, with ``_chars`` and ``_unbound`` counts.

    Each task aggregates its own records and writes their concatenated text directly to the output,
    so only distinct values and metrics are shuffled. Separators and line prefixes and suffixes
    are appended last.
    """
    missing_flags = _missing_field_flags(spec) if by_header else {}
    states, counters = _write_texts(records, output_path, spec, missing_flags)
    partial_aggs = union_all(
        [
            states_to_partial_aggregates(states, spec, []),
            states.select(*map(quoted, counters)),
        ]
    )
    merged = finish_tally(partial_aggs, spec.carrying(*counters))
    length_columns = (f"{column}_chars" for column in spec.text)
    merged = merged.withColumns(
        {
            name: greatest(col(quoted(name)) - len(SEPARATOR), lit(0))
            for name in length_columns
        }
    )
    profile = materialize(with_numeric_summaries(merged, spec))

    states_after_first = states.filter(
        col("piece_no") > states.select(F.min("piece_no")).scalar()
    )
    separators = states_after_first.select(
        explode(lit(list(range(1, len(spec.text) + 1))).cast("array<int>")).alias(
            "position"
        ),
        (col("piece_no") - 1).alias("piece_no"),
        lit(SEPARATOR).alias("text"),
    ).withColumn("field_name", _field_name(spec))
    template_chunks = build_line_chunks(
        build_line_templates(profile, spec, labelled), {}
    )
    union_all([template_chunks, separators]).write.mode("append").parquet(
        f"{output_path}/{_LINES_PARTITION}"
    )
    return profile


def _write_texts(
    records: DataFrame,
    output_path: str,
    spec: ProfileSpec,
    missing_flags: dict[str, Column],
) -> tuple[DataFrame, list[str]]:
    """Write text chunks and states in one pass, and return the states and counter column names."""
    spark = records.sparkSession
    states = build_scan_states(
        records.withColumns(missing_flags), spec, list(missing_flags)
    )
    # Give text chunks even numbers, reserving the preceding odd number for a separator.
    states = states.withColumn("piece_no", 2 * monotonically_increasing_id() + 2)

    texts = {column: col(quoted(f"{column}_state"))["joined"] for column in spec.text}
    counters = {
        f"{c}_chars": length(text) + len(SEPARATOR) for c, text in texts.items()
    }
    counters |= {
        name: when(col(quoted(name)), col("row_count")) for name in missing_flags
    }
    state = struct(
        "row_count",
        *(
            col(quoted(f"{c}_state")).dropFields("joined").alias(f"{c}_state")
            for c in spec.text
        ),
        *(quoted(f"{column}_state") for column in spec.numeric),
        *(counter.alias(name) for name, counter in counters.items()),
    )
    position = col("position")
    exploded_texts = posexplode(array(lit(None).cast("string"), *texts.values()))
    output_df = states.select(
        "piece_no", state.alias("state"), exploded_texts.alias("position", "text")
    )
    output_df = output_df.withColumns(
        {
            "field_name": _field_name(spec),
            "state": when(position == 0, col("state")),
            "part": when(position == 0, "states").otherwise("lines"),
        }
    )
    # Concurrent writers for the two output partitions let Spark skip sorting the rows by part.
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    with default_settings(spark, get_small_file_settings(spark) | writer_settings):
        output_df.write.partitionBy("part").parquet(output_path)

    saved_states = (
        spark.read.schema(output_df.schema)
        .parquet(output_path)
        .filter("part = 'states'")
    )
    return saved_states.select("piece_no", "state.*"), list(counters)


def _field_name(spec: ProfileSpec) -> Column:
    return get(
        lit([*spec.text, *spec.numeric]).cast("array<string>"), col("position") - 1
    )


def _abbreviated_lines(
    profile: DataFrame, spec: ProfileSpec, labelled: bool
) -> DataFrame:
    text_lengths = array(*(quoted(f"{column}_chars") for column in spec.text), lit(0))
    omitted_chars = coalesce(get(text_lengths, col("position") - 1), lit(0))
    return build_line_templates(profile, spec, labelled).select(
        "*",
        expr("concat_ws('...', opening, closing) AS line"),
        (expr("bigint(length(concat_ws('', opening, closing)))") + omitted_chars).alias(
            "line_chars"
        ),
    )
