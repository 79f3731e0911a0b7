"""Test the pipeline stages on a synthetic corpus with a targeted case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    generate_text,
    load_sample_texts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_expected_content(spark):
    rng = random.Random(0)
    bodies = [generate_text(rng, 200) for _ in range(12)]
    repeated_lines = "\n".join(generate_text(rng, 5) for _ in range(3))
    passage = generate_text(rng, 60)
    texts = {doc_id: f"{bodies[doc_id]}\nHome | About" for doc_id in range(6)}
    texts |= {
        6: "too short",
        7: f"{repeated_lines}\n{bodies[7]}",
        8: f"{bodies[8]}\n{repeated_lines}",
    }
    texts |= {
        9: apply_random_edits(rng, bodies[0], 2),
        10: f"{bodies[10]} {passage}",
        11: f"{passage} {bodies[11]}",
    }
    texts |= {12: texts[7], 13: passage}
    expected_changes = [
        {doc_id: bodies[doc_id] for doc_id in range(6)} | {6: None},
        {8: bodies[8], 12: None},
        {9: None},
        {11: bodies[11], 13: None},
    ]
    docs_df = spark.createDataFrame(
        [(k, t, "en", "a", len(t)) for k, t in texts.items()], SCHEMA
    )
    for (_, stage_fn), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        texts = {
            doc_id: text for doc_id, text in (texts | stage_changes).items() if text
        }
        rows = collect_by_id(stage_fn(spark, docs_df, ""))
        assert rows == {
            doc_id: (doc_id, text, "en", "a", len(text))
            for doc_id, text in texts.items()
        }
        docs_df = spark.createDataFrame(list(rows.values()), SCHEMA)


def test_removes_entire_multiline_near_duplicate(spark):
    rng = random.Random(2)
    lines = [generate_text(rng, 40) for _ in range(15)]
    near_duplicate = [
        apply_random_edits(rng, line, 1) if i % 5 == 2 else line
        for i, line in enumerate(lines)
    ]
    rows = [
        (doc_id, "\n".join(text), "en", "a", None)
        for doc_id, text in enumerate([lines, near_duplicate])
    ]
    docs_df = corpus_pipeline.deduplicate_lines(
        spark, spark.createDataFrame(rows, SCHEMA), ""
    )
    assert (
        corpus_pipeline.deduplicate_documents(spark, docs_df, "").collect() == rows[:1]
    )


def test_removes_short_runs_at_any_coverage_without_masking_near_duplicates(spark):
    rng = random.Random(3)
    boilerplate = [generate_text(rng, 5) for _ in range(3)]
    bodies = [generate_text(rng, num_words) for num_words in (200, 2, 40)]
    # The last document is a rewrapped copy of the previous one, so only the original loses lines.
    texts = [
        [*boilerplate, bodies[0]],
        [*boilerplate, bodies[1]],
        boilerplate,
        [*boilerplate, bodies[2]],
        [" ".join(boilerplate), bodies[2]],
    ]
    rows = [
        (doc_id, "\n".join(text), "en", "a", None) for doc_id, text in enumerate(texts)
    ]
    docs_df = corpus_pipeline.deduplicate_lines(
        spark, spark.createDataFrame(rows, SCHEMA), ""
    )
    assert {doc_id: row.text for doc_id, row in collect_by_id(docs_df).items()} == {
        0: rows[0][1],
        1: bodies[1],
        3: bodies[2],
    }


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, name, function
):
    texts = [
        generate_text(random.Random(1), 30_000, vocabulary=10**6),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, None, None, "x", "x") for doc_id, text in enumerate(texts)
    ]
    rows += [rows[1], (None, *rows[1][1:])]
    docs_df = spark.createDataFrame(rows, f"{SCHEMA}, kept string, n_words string")
    result_df = function(spark, docs_df, "")
    if name == "best_fit_packing":
        assert {row.doc_id for row in result_df.collect()} == set(range(len(texts)))
    else:
        expected_rows = rows[: 1 if name == "quality_rules" else len(texts)]
        assert sorted(result_df.collect()) == [row[:5] for row in expected_rows]
        assert result_df.dtypes == docs_df.dtypes[:5]
    assert function(spark, docs_df.limit(0), "").collect() == []


def test_sample_corpus_end_to_end(spark, tables):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, tables["sf0.001"]).collect()
    }
    input_ids = set(load_sample_texts(tables["sf0.001"]))
    assert packed_ids < input_ids and len(packed_ids) > 0.7 * len(input_ids)
