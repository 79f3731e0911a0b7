"""Test winnowing-based line deduplication against a brute-force reference."""

import random

import pytest

from fieldgauge.llm import queries
from fieldgauge.llm.line_dedup import remove_repeated_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    load_sample_texts,
    words,
)


def remove_duplicate_lines(texts, min_lines):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        removed_indices = set()
        for start in range(len(nonblank_indices) - min_lines + 1):
            run = tuple(
                lines[i].strip(" \t\x0b\x0c\r")
                for i in nonblank_indices[start : start + min_lines]
            )
            if run in seen:
                removed_indices.update(nonblank_indices[start : start + min_lines])
            seen.add(run)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        cleaned[doc_id] = (
            text and cleaned_text,
            len(nonblank_indices),
            len(removed_indices),
            sorted(removed_indices),
        )
    return cleaned


def collect_results(df):
    return {doc_id: tuple(row)[1:] for doc_id, row in collect_by_id(df).items()}


def test_sample_corpus_matches_brute_force(spark, tables):
    expected = remove_duplicate_lines(load_sample_texts(tables["sf0.01"]), 3)
    assert (
        collect_results(queries.repeated_line_runs(spark, tables["sf0.01"])) == expected
    )
    assert any(num_removed for _, _, num_removed, _ in expected.values())


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(1, 1), (3, 2), (4, 1), (6, 2)])
def test_random_low_cardinality_lines_match_brute_force(spark, min_lines, gram_lines):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b", "c c", "d", ""]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(80)]
    texts = dict(enumerate([*texts, *EDGE_CASE_TEXTS, "same\n" * 20_000], -40))
    result_df = remove_repeated_runs(
        create_documents_df(spark, texts), min_lines, gram_lines
    )
    assert collect_results(result_df) == remove_duplicate_lines(texts, min_lines)


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    text = "a\nb\nc"
    rows = [(1, text, 7, "x"), (1, text, 7, "x"), (2, "a", 7, "x"), (2, text, 7, "x")]
    schema = "doc_id long, text string, `first` int, n_lines string"
    docs_df = spark.createDataFrame([*rows, (None, text, 7, "x")], schema)
    assert collect_results(remove_repeated_runs(docs_df)) == {
        1: (text, 3, 0, [], 7),
        2: ("", 3, 3, [0, 1, 2], 7),
    }
    assert remove_repeated_runs(docs_df.limit(0)).collect() == []
