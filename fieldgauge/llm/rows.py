"""Helpers for normalizing operator input and passing unused columns through to the output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, to_json

from fieldgauge.functions.identifiers import quoted

_PASSTHROUGH_PREFIX = "_aside_"


def prefix_passthrough_columns(docs: DataFrame, **derived: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and the derived columns; prefix the rest to avoid collisions."""
    passthrough_names = (
        name for name in docs.columns if name.lower() not in ("doc_id", "text")
    )
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *(column.alias(name) for name, column in derived.items()),
        *(
            col(quoted(name)).alias(_PASSTHROUGH_PREFIX + name)
            for name in passthrough_names
        ),
    )


def select_with_passthrough(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, followed by the passthrough columns under their original names.

    A passthrough column is dropped if its name collides with one of ``columns``.
    """
    renames = {
        name: name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    }
    restored = (
        col(quoted(prefixed)).alias(name)
        for prefixed, name in renames.items()
        if name.lower() not in columns
    )
    return df.select(*columns, *restored)


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Make ``id_col`` a unique, non-null key, for operators whose output references rows by id.

    Rows with a null id are dropped. Among rows that share an id, the one with the greatest
    ``content_col`` is kept. If the ids are already unique, only the id column is shuffled.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").count() == 0:
        return df
    row = struct(*map(quoted, df.columns))
    max_row = max_by(row, struct(content_col, to_json(row)))
    return df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")
