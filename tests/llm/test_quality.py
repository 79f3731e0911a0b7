"""Test quality rules against metrics computed in plain Python."""

import random
import re
from collections import Counter

from fieldgauge.llm import queries
from fieldgauge.llm.quality import QualityRules, apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    load_sample_texts,
    words,
)

SCHEMA = "doc_id long, text string, source string"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def assert_metrics_match(result_df, texts):
    actual = {
        doc_id: tuple(row[name] for name in METRIC_COLUMNS)
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == {
        doc_id: compute_expected_metrics(text) for doc_id, text in texts.items()
    }


def test_sample_corpus_metrics_match_reference(spark, tables):
    result_df = queries.quality_verdicts(spark, tables["sf0.01"])
    assert_metrics_match(result_df, load_sample_texts(tables["sf0.01"]))
    assert result_df.where("base_failed AND kept").count() == 0
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )


def test_edge_case_and_long_text_metrics_match_reference(spark):
    long_text = generate_text(random.Random(0), 200_000, vocabulary=60)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, long_text, "a b c a b c\n\n#x\n#x\n#x \n"])
    )
    docs_df = spark.createDataFrame(
        [(doc_id, text, None) for doc_id, text in texts.items()], SCHEMA
    )
    result_df = apply_quality_rules(docs_df)
    assert_metrics_match(result_df, texts)
    assert {
        row.doc_id: row.text for row in result_df.where("NOT kept").collect()
    } == texts


def test_removes_boilerplate_only_from_host_that_repeats_it(spark):
    rng = random.Random(1)
    bodies = [generate_text(rng, 60) for _ in range(9)]
    menu = generate_text(rng, 45)
    rows = [(i, f"{bodies[i]}\n\n {menu.upper()}  Page {i * 7}", "a") for i in range(6)]
    rows += [
        (6, f"{menu} page 1\n{generate_text(rng, 10)}", "a"),
        (7, f"{bodies[7]}\n{menu} page 2", "b"),
    ]
    result = collect_by_id(apply_quality_rules(spark.createDataFrame(rows, SCHEMA)))

    assert all(result[i].text == bodies[i] + "\n" and result[i].kept for i in range(6))
    assert (result[0].n_removed_lines, result[0].n_removed_words) == (1, 47)
    assert result[6].depleted and not result[6].base_failed and not result[6].kept
    assert result[7].text == rows[7][1] and result[7].kept


def test_boilerplate_threshold_depends_on_host_size(spark):
    rng = random.Random(2)
    rows = [(i, generate_text(rng, 60) + "\nfooter" * (i < 10), "a") for i in range(40)]
    docs_df = spark.createDataFrame(rows, SCHEMA)

    def count_stripped_docs(**thresholds):
        result_df = apply_quality_rules(docs_df, rules=QualityRules(**thresholds))
        return result_df.where("n_removed_lines > 0").count()

    assert count_stripped_docs(max_line_share=0.25) == 0
    assert count_stripped_docs(max_line_share=0.25, max_line_documents=9) == 10


def test_handles_duplicates_null_ids_column_conflicts_and_empty_input(spark):
    text = generate_text(random.Random(3), 80)
    rows = [(doc_id, text, None, "mine", 1) for doc_id in [*range(10), 3, None]]
    docs_df = spark.createDataFrame(rows, f"{SCHEMA}, Kept string, row_key int")
    result_df = apply_quality_rules(docs_df)
    assert [(row.text, row.kept, row.row_key) for row in result_df.collect()] == [
        (text, True, 1)
    ] * 12
    assert "Kept" not in result_df.columns
    assert apply_quality_rules(docs_df.limit(0)).collect() == []


def test_quality_filter_tokenizes_once_and_prunes_unused_metrics(spark):
    docs_df = spark.createDataFrame(
        [(1, generate_text(random.Random(4), 80), "a")], SCHEMA
    )
    filtered_df = apply_quality_rules(docs_df).where("kept").select("doc_id")
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all")
        == 1
    )
    assert filtered_df.collect() == [(1,)]
