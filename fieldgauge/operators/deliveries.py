"""Validation of deliveries against their change log and against configured limits.

The log has ``entry_id``, ``file_path``, ``change_kind``, ``batch_id``, ``declared_rows`` and
``changed_at``. Entries may be duplicated or arrive out of order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, shiftright, struct

from fieldgauge.functions.aggregates import record_count
from fieldgauge.functions.identifiers import quoted
from fieldgauge.operators.profile import assemble_profiles, figures
from fieldgauge.operators.spec import STATISTICS, ProfileSpec
from fieldgauge.plans.joins import LookupTable

ENTRY_ORDER = ("changed_at", "entry_id")


def get_latest_entries(
    change_log: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the latest entry for each key by ``changed_at``, breaking ties by ``entry_id``."""
    latest = F.max(struct(*ENTRY_ORDER, *columns)).alias("latest")
    return change_log.groupBy(key).agg(latest).select(key, "latest.*")


def get_latest_file_entries(change_log: DataFrame) -> DataFrame:
    """Return the latest put or delete for each ``file_path``, which gives its current state."""
    changes = change_log.filter("change_kind IN ('put', 'delete')")
    return get_latest_entries(changes, "file_path", ["change_kind", "batch_id"])


def get_put_batch_ids(entries: DataFrame) -> DataFrame:
    """Return the distinct non-null ``batch_id`` values of the put entries."""
    puts = entries.filter("change_kind = 'put' AND batch_id IS NOT NULL")
    return puts.select("batch_id").distinct()


def reconcile_counts(df: DataFrame, change_log: DataFrame) -> DataFrame:
    """Compare each batch's distinct ``line_no`` count with the count declared by its latest put.

    Line numbers are dense, so they are counted with bitmaps, 64 lines per shuffled row.
    """
    bitmaps = df.groupBy("batch_id", shiftright("line_no", 6)).agg(
        record_count().alias("rows"),
        expr("bit_or(shiftleft(1L, int(line_no & 63))) AS lines"),
    )
    batch_counts = bitmaps.groupBy("batch_id").agg(
        expr("sum(rows) AS record_count"),
        expr("sum(bit_count(lines)) AS distinct_lines"),
    )
    puts = change_log.filter("change_kind = 'put' AND batch_id IS NOT NULL")
    status_sql = """CASE WHEN declared_rows IS NULL THEN 'undeclared'
        WHEN distinct_lines < declared_rows THEN 'short'
        WHEN distinct_lines = declared_rows THEN 'complete' ELSE 'over' END AS status"""
    return (
        batch_counts.join(
            get_latest_entries(puts, "batch_id", ["declared_rows"]), "batch_id", "full"
        )
        .fillna(0, ["record_count", "distinct_lines"])
        .selectExpr(
            "batch_id",
            "declared_rows",
            "record_count",
            "distinct_lines",
            "record_count - distinct_lines AS repeated_rows",
            status_sql,
        )
    )


def check_limits(
    df: DataFrame,
    limits: DataFrame,
    groups: DataFrame,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return the ``observed`` metric and ``status`` for each limit and each group it applies to.

    A limit has ``limit_id``, the key, ``field_name``, ``statistic`` and inclusive ``lower_limit``
    and ``upper_limit``. A null key applies to all ``groups``; a null or NaN bound is unbounded.
    """
    spec = ProfileSpec(numeric=columns)
    partial_profiles = [
        figures(df, spec, [key]),
        limits.select(key),
        groups.selectExpr(key, "1 AS listed"),
    ]
    profiles = assemble_profiles(
        partial_profiles, spec.carrying("listed"), [key]
    ).filter(f"{key} IS NOT NULL")
    metric_structs = (
        struct(
            lit(column).alias("field_name"),
            expr(f"'{statistic}' AS statistic"),
            expr(f"double({quoted(f'{column}_{statistic}')}) AS observed"),
        )
        for column in columns
        for statistic in STATISTICS
    )
    # Each group matches limits on its own key. Those listed in `groups` also match null-key limits.
    join_key_sql = (
        f"explode(if(listed > 0, array({key}, NULL), array({key}))) AS addressee"
    )
    observations = profiles.select(
        key, "listed", inline(array(*metric_structs))
    ).selectExpr("*", join_key_sql)
    limits_lookup = LookupTable(
        limits.withColumnRenamed(key, "addressee"),
        ["addressee", "field_name", "statistic"],
    )
    status_sql = """CASE WHEN observed IS NULL THEN 'no_data'
        WHEN isnan(observed) OR observed < nanvl(lower_limit, NULL)
            OR observed > nanvl(upper_limit, NULL) THEN 'fail'
        ELSE 'pass' END AS status"""
    return limits_lookup.join(observations).selectExpr(
        "limit_id", key, "observed", status_sql
    )
