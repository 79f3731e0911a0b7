"""Deduplication of repeated runs of lines using winnowing fingerprints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    forall,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldgauge.llm.expressions import (
    WORD_PATTERN,
    let,
    lines,
    index_range,
    remove_lines,
)
from fieldgauge.llm.rows import (
    deduplicate_by_id,
    select_with_passthrough,
    prefix_passthrough_columns,
)
from fieldgauge.llm.salting import SaltedGroupTable, member_count
from fieldgauge.llm.staging import stage, stage_with_cleanup

_PADDING = " \t\x0b\x0c\r"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2
) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that duplicates an earlier run.

    A run is earlier if it has a smaller ``doc_id`` or starts earlier in the same document.
    Duplicates are detected on the original input. Lines are trimmed and compared by 64-bit hash;
    blank lines are ignored for matching and never removed.

    Each window of ``min_lines`` lines is fingerprinted by the minimum hash of its n-grams of
    ``gram_lines`` lines, so identical windows always share a fingerprint. Each fingerprint is
    joined to its first occurrence, and the match is extended in both directions up to the window
    size. Matches of adjacent fingerprints overlap, so they cover the whole run at any text length.

    Returns each document with cleaned ``text``, ``n_lines`` (non-blank lines), ``n_removed_lines``
    and ``removed_lines`` (zero-based line numbers, counting blank lines). Null and empty texts are
    unchanged. Rows with a null id are dropped, and duplicate ids resolve to the greatest row.
    Other columns are passed through unless their name collides with an output column.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    docs = deduplicate_by_id(prefix_passthrough_columns(docs), "doc_id", "text")
    removals = stage_with_cleanup(
        docs.sparkSession,
        "repeated-runs",
        lambda: _find_repeated_lines(docs, min_lines, gram_lines),
    )
    text = col("text")
    removed_lines = col("removed_lines")
    non_blank_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))
    cleaned = docs.join(removals, "doc_id", "left").withColumns(
        {
            "text": remove_lines(text, removed_lines),
            "n_lines": coalesce(array_size(non_blank_lines), lit(0)).cast("long"),
            "n_removed_lines": coalesce(array_size(removed_lines), lit(0)).cast("long"),
            "removed_lines": coalesce(removed_lines, array()),
        }
    )
    count_columns = ("n_lines", "n_removed_lines")
    return select_with_passthrough(
        cleaned, "doc_id", "text", *count_columns, "removed_lines"
    )


def _find_repeated_lines(docs: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    context_size = min_lines - gram_lines
    winnowed = let(
        _hash_lines(col("text")),
        lambda hashes: _winnow(hashes, gram_lines, context_size),
    )
    fingerprints = stage(docs.select("doc_id", inline(winnowed)), "fingerprints")

    def get_match_length(positions: range) -> Column:
        comparisons = (col("around")[i] == col("first.around")[i] for i in positions)
        match_flags = array(
            *(coalesce(equal, lit(False)) for equal in comparisons), lit(False)
        )
        return array_position(match_flags, False) - 1

    matches = _find_later_occurrences(
        fingerprints, "fingerprint", "around"
    ).withColumns(
        {
            "up": get_match_length(range(context_size - 1, -1, -1)),
            "down": get_match_length(range(min_lines, min_lines + context_size)),
        }
    )
    shift = col("shift")
    windows = stage(
        matches.withColumn("shift", explode(sequence(lit(0), lit(context_size))))
        .select(
            "doc_id",
            (col("at") - context_size + shift).alias("at"),
            xxhash64(F.slice("around", shift + 1, min_lines)).alias("window"),
            F.slice("numbers", shift + 1, min_lines).alias("numbers"),
            shift.between(context_size - col("up"), col("down")).alias("matched"),
        )
        .filter(forall("numbers", lambda line_number: line_number.isNotNull())),
        "windows",
    )
    # A run may first appear at a later occurrence of its fingerprint, with different context lines
    # from the first. None of its copies matched above, so compare unmatched windows to each other.
    remaining_duplicates = _find_later_occurrences(
        windows.filter("NOT matched"), "window"
    )
    return (
        windows.filter("matched")
        .unionByName(remaining_duplicates.drop("first"))
        .select("doc_id", explode("numbers").alias("number"))
        .groupBy("doc_id")
        .agg(sort_array(collect_set("number")).alias("removed_lines"))
    )


def _find_later_occurrences(
    occurrences: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Return all but the first occurrence of each key, with the first attached as ``first``."""
    first = F.min(struct("doc_id", "at", *extra_columns)).alias("first")
    first_by_key = (
        occurrences.groupBy(key).agg(first, member_count()).filter("members > 1")
    )
    joined = SaltedGroupTable(first_by_key, [key], "first-places").join(
        occurrences, spread_by="doc_id"
    )
    return joined.filter("doc_id != first.doc_id OR at != first.at")


def _hash_lines(text: Column) -> Column:
    def hash_line(line: Column, line_number: Column) -> Column:
        key = xxhash64(btrim(line, lit(_PADDING)))
        return when(
            line.rlike(WORD_PATTERN),
            struct(key.alias("key"), line_number.alias("number")),
        )

    return array_compact(transform(lines(coalesce(text, lit(""))), hash_line))


def _winnow(hashed_lines: Column, gram_lines: int, context_size: int) -> Column:
    """Select each window's minimum-hash n-gram once, with its context's hashes and line numbers."""

    def hash_ngram(start: Column) -> Column:
        key = xxhash64(*(hashed_lines[start + i]["key"] for i in range(gram_lines)))
        return struct(key.alias("fingerprint"), start.alias("at"))

    def get_window_minima(ngrams: Column) -> Column:
        starts = index_range(size(ngrams) - context_size)
        return transform(
            starts,
            lambda start: array_min(F.slice(ngrams, start + 1, context_size + 1)),
        )

    def deduplicate_adjacent(minima: Column) -> Column:
        return F.filter(
            minima, lambda ngram, i: ~ngram["at"].eqNullSafe(get(minima, i - 1)["at"])
        )

    def add_context(ngram: Column) -> Column:
        context = array(
            *(
                get(hashed_lines, ngram["at"] + i)
                for i in range(-context_size, gram_lines + context_size)
            )
        )
        return ngram.withField("around", context["key"]).withField(
            "numbers", context["number"]
        )

    ngrams = transform(index_range(size(hashed_lines) - gram_lines + 1), hash_ngram)
    return transform(
        let(let(ngrams, get_window_minima), deduplicate_adjacent), add_context
    )
