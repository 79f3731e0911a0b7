"""Quality rules: remove per-host boilerplate lines and flag low-quality documents.

Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fieldgauge.functions.identifiers import quoted
from fieldgauge.llm.expressions import (
    WORD_PATTERN,
    let,
    lines,
    index_range,
    normalize_whitespace,
    remove_lines,
)
from fieldgauge.llm.expressions import words as words_of
from fieldgauge.llm.rows import select_with_passthrough, prefix_passthrough_columns
from fieldgauge.llm.salting import SaltedGroupTable, member_count
from fieldgauge.llm.staging import stage, stage_with_cleanup

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_ROW_KEYS = ["row_key", "text_key"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than ``max_line_share`` of a host's documents.
    That document count threshold is clamped between ``min_line_documents`` and
    ``max_line_documents``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_line_documents: int = 5
    max_line_share: float = 0.005
    max_line_documents: int = 1000
    min_remaining_percent: int = 40


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row of ``doc_id`` and ``text``, and remove its host's boilerplate lines.

    Lines are compared after lowercasing and normalizing whitespace and numbers. Exact duplicate
    texts count as one document, so duplicating a page does not make it boilerplate.

    Returns every row, with ``text`` cleaned and these columns computed from the original text:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line of the text;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: too few words, or too many repeated words;
    - ``n_removed_lines``, ``n_removed_words``, and ``depleted`` if too few words remain;
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Null or empty text is left unchanged, has zero words and fails. Rows with a null host are
    grouped as one host. Null and duplicate ids get no special handling. Other columns pass through
    unless their name collides with an output column. A text of n words takes O(n log n) time.
    """
    text_key = xxhash64(col("text").cast("string"))
    host_key = xxhash64(quoted(host))
    keyed_df = prefix_passthrough_columns(
        docs, host_key=host_key, text_key=text_key, row_key=xxhash64("doc_id", host_key)
    )
    boilerplate_df = stage_with_cleanup(
        docs.sparkSession,
        "boilerplate",
        lambda: _find_boilerplate_lines(keyed_df, rules),
    )

    metrics_df = keyed_df.select("*", *_quality_metrics(coalesce("text", lit(""))))
    n_words = col("n_words")
    n_removed_words = coalesce("n_removed_words", lit(0))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    result_df = metrics_df.join(boilerplate_df, _ROW_KEYS, "left").withColumns(
        {
            "text": remove_lines(col("text"), col("line_numbers")),
            "n_removed_lines": coalesce(array_size("line_numbers"), lit(0)).cast(
                "long"
            ),
            "n_removed_words": n_removed_words,
            "base_failed": (n_words < rules.min_words) | too_repetitive,
            "depleted": 100 * (n_words - n_removed_words)
            < rules.min_remaining_percent * n_words,
        }
    )
    result_df = result_df.withColumn("kept", ~col("base_failed") & ~col("depleted"))
    result_columns = (
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
    )
    return select_with_passthrough(
        result_df, "doc_id", "text", *_METRIC_COLUMNS, *result_columns
    )


def _find_boilerplate_lines(keyed_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each row's boilerplate line numbers and their word count, without shuffling text."""
    line = col("line")
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    normalized_line = regexp_replace(lower(line), r"\d+", "0")
    hashed_lines_df = stage(
        keyed_df.select(
            "host_key",
            *_ROW_KEYS,
            posexplode(lines(col("text"))).alias("number", "line")
        )
        .filter(line.rlike(WORD_PATTERN))
        .withColumn("line", normalize_whitespace(line))
        .withColumn("line_key", xxhash64("host_key", normalized_line))
        .select(
            "host_key", *_ROW_KEYS, "number", "line_key", (n_spaces + 1).alias("size")
        ),
        "lines",
    )
    n_documents = count_distinct("text_key")
    share_threshold = least(
        n_documents * rules.max_line_share, lit(rules.max_line_documents)
    )
    max_candidate_lines = (count("*") / (rules.min_line_documents + 1)).alias("members")
    host_limits_df = hashed_lines_df.groupBy("host_key").agg(
        share_threshold.alias("allowed"), max_candidate_lines
    )
    line_counts_df = hashed_lines_df.groupBy("host_key", "line_key").agg(
        n_documents.alias("holders"), member_count()
    )
    candidates_df = line_counts_df.filter(col("holders") > rules.min_line_documents)
    with_limits_df = SaltedGroupTable(host_limits_df, ["host_key"], "hosts").join(
        candidates_df, spread_by="line_key"
    )
    frequent_lines_df = with_limits_df.filter("holders > allowed").select(
        "line_key", "members"
    )

    matched_lines = collect_set(struct("number", "size"))
    n_removed_words = aggregate(
        matched_lines["size"], lit(0).cast("long"), lambda acc, size: acc + size
    )
    return (
        SaltedGroupTable(frequent_lines_df, ["line_key"], "frequent-lines")
        .join(hashed_lines_df, spread_by=struct(*_ROW_KEYS), how="semi")
        .groupBy(*_ROW_KEYS)
        .agg(
            matched_lines["number"].alias("line_numbers"),
            n_removed_words.alias("n_removed_words"),
        )
    )


def _quality_metrics(text: Column) -> list[Column]:
    """Build word metrics together and the rest separately, so Spark can prune unused columns."""

    def word_metrics(words: Column) -> Column:
        n_repeat_words = _count_repeated_words(
            words, let(_sorted_trigram_keys(words), _find_repeat_candidates)
        )
        word_chars = length(concat_ws("", words))
        return struct(
            *_cast_to_longs(
                n_words=F.size(words),
                word_chars=word_chars,
                n_repeat_words=n_repeat_words,
            )
        )

    lines_with_words = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))
    other_metrics = _cast_to_longs(
        n_symbols=regexp_count(text, lit("[#*$%&|<>]")),
        n_dup_lines=let(
            lines_with_words,
            lambda doc_lines: F.size(doc_lines) - F.size(array_distinct(doc_lines)),
        ),
    )
    return [inline(array(let(words_of(text), word_metrics))), *other_metrics]


def _cast_to_longs(**metrics: Column) -> list[Column]:
    return [metric.cast("long").alias(name) for name, metric in metrics.items()]


def _trigram_hash(words: Column, start: Column) -> Column:
    return xxhash64(words[start], words[start + 1], words[start + 2])


def _sorted_trigram_keys(words: Column) -> Column:
    """Return sorted trigram keys, packing 32 hash bits and the start index in a long for speed."""
    starts = index_range(F.size(words) - 2)
    return sort_array(
        transform(
            starts,
            lambda start: shiftleft(_trigram_hash(words, start), 32).bitwiseOR(start),
        )
    )


def _find_repeat_candidates(runs: Column) -> Column:
    """Return start indices of the sorted trigram keys whose 32-bit hash matches an adjacent key's."""

    def hash_matches_next(i: Column) -> Column:
        return shiftright(runs[i].bitwiseXOR(runs[i + 1]), 32) == 0

    def unpack_pair_starts(i: Column) -> Column:
        return array(
            *(key.bitwiseAND(2**32 - 1).cast("int") for key in (runs[i], runs[i + 1]))
        )

    match_indices = F.filter(index_range(F.size(runs) - 1), hash_matches_next)
    return array_distinct(flatten(transform(match_indices, unpack_pair_starts)))


def _count_repeated_words(words: Column, candidate_starts: Column) -> Column:
    """Count words in repeated trigrams, sorting candidates by full hash so repeats are adjacent."""

    def trigram_at(start: Column) -> Column:
        return struct(_trigram_hash(words, start).alias("key"), start.alias("at"))

    def find_repeated_starts(runs: Column) -> Column:
        def has_duplicate(trigram: Column, i: Column) -> Column:
            prev_trigram = get(runs, i - 1)
            next_trigram = get(runs, i + 1)
            return (trigram["key"] == prev_trigram["key"]) | (
                trigram["key"] == next_trigram["key"]
            )

        return F.filter(runs, has_duplicate)["at"]

    starts = let(
        sort_array(transform(candidate_starts, trigram_at)), find_repeated_starts
    )
    word_indices = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return F.size(array_distinct(word_indices))
