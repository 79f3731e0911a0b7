"""Test suffix automaton deduplication against a brute-force sliding-window reference."""

import random
from hashlib import sha256

import pytest

from fieldgauge.llm import queries, substring_dedup
from fieldgauge.llm.substring_dedup import remove_repeated_spans
from fieldgauge.llm.suffix_automaton import SuffixAutomaton, compile_automaton
from fieldgauge.plans.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    create_documents_df,
    generate_text,
    load_sample_texts,
    setting,
    words,
)


def compute_expected_words(texts, window_size):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - window_size + 1):
            if (window := tuple(tokens[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        remaining_words = [
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        ]
        expected[doc_id] = (len(tokens), len(removed_positions), remaining_words)
    return expected


def test_matching_statistics_count_only_earlier_occurrences():
    rng = random.Random(0)
    texts = {doc_id: rng.choices([b"a", b"b", b"c"], k=60) for doc_id in range(6)}
    reference_ids = (1, 3, 4)
    passages = [(doc_id, 0, b" ".join(texts[doc_id])) for doc_id in reference_ids]
    automaton = SuffixAutomaton(compile_automaton(passages))
    for doc_id, tokens in texts.items():
        expected = []
        for end in range(1, len(tokens) + 1):
            prior_docs = (
                texts[k][: end - 1 if k == doc_id else None]
                for k in reference_ids
                if k <= doc_id
            )
            prior_text = b"|".join(map(b"".join, prior_docs))
            match_lengths = (
                n
                for n in range(end + 1)
                if b"".join(tokens[end - n : end]) in prior_text
            )
            expected.append(max(match_lengths))
        assert automaton.matching_statistics(doc_id, 0, tokens) == expected


def test_sample_corpus_matches_reference(spark, tables):
    result = collect_by_id(queries.repeated_spans(spark, tables["sf0.01"]))
    expected = compute_expected_words(load_sample_texts(tables["sf0.01"]), 20)
    assert {doc_id: tuple(row)[1:] for doc_id, row in result.items()} == {
        doc_id: (
            n_words,
            n_removed,
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, (n_words, n_removed, remaining_words) in expected.items()
    }


@pytest.mark.parametrize("broadcast_limit", ["0", str(2**26)])
def test_many_small_shards_with_and_without_broadcast(spark, broadcast_limit):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    texts = [generate_text(rng, rng.randrange(80), vocabulary=3) for _ in range(60)]
    texts += [
        f"{generate_text(rng, 9)}\n{apply_random_edits(rng, passage, i % 3)}"
        for i in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, "ha " * 30_000]
    rng.shuffle(texts)
    texts = {(i - 90) * 2**40: text for i, text in enumerate(texts)}
    with setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        result = collect_by_id(
            remove_repeated_spans(
                create_documents_df(spark, texts), 8, seed_words=3, shard_words=200
            )
        )
    actual = {
        doc_id: (row.n_words, row.n_removed, words(row.text))
        for doc_id, row in result.items()
    }
    assert actual == compute_expected_words(texts, 8)
    assert all(
        row.text == texts[doc_id] for doc_id, row in result.items() if not row.spans
    )


def test_automaton_size_is_bounded_for_long_or_repetitive_documents(spark, monkeypatch):
    def compile_with_size_limit(passages):
        passages = list(passages)
        if sum(len(text.split()) for _, _, text in passages) > 10_000:
            raise MemoryError
        return compile_automaton(passages)

    monkeypatch.setattr(substring_dedup, "compile_automaton", compile_with_size_limit)
    rng = random.Random(2)
    long_text = generate_text(rng, 60_000)
    texts = {
        1: long_text,
        2: apply_random_edits(rng, long_text, 500),
        3: "tra la la " * 20_000,
    }
    texts[4] = f"{'ho ' * 19}{generate_text(rng, 2000)}{' ho' * 50_000}"
    result = collect_by_id(
        remove_repeated_spans(create_documents_df(spark, texts), 20, shard_words=1000)
    )
    actual = {
        doc_id: (row.n_words, row.n_removed, words(row.text))
        for doc_id, row in result.items()
    }
    assert actual == compute_expected_words(texts, 20)


def test_span_removal_preserves_whitespace_and_handles_edge_case_rows(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "x y z"),
        (2, "x  y a b\nc d z b c d w"),
    ]
    docs_df = spark.createDataFrame(
        [(*row, "mine", 5) for row in rows],
        "doc_id long, text string, spans string, cleaned int",
    )
    result = collect_by_id(remove_repeated_spans(docs_df, 3))
    assert {doc_id: tuple(row)[1:] for doc_id, row in result.items()} == {
        1: ("a b c d", 4, 0, [], 5),
        2: ("x  y\nz w", 11, 7, [(2, 6), (7, 10)], 5),
    }
    assert remove_repeated_spans(docs_df.limit(0)).collect() == []


def test_corpus_is_scanned_for_seeds_once(spark, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)

    def seeds_spy(*args, original_seeds=substring_dedup._seeds):
        *settings, batches = args
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield from original_seeds(*settings, [batch])

    monkeypatch.setattr(substring_dedup, "_seeds", seeds_spy)
    texts = {
        doc_id: generate_text(random.Random(doc_id % 9), 70) for doc_id in range(10)
    }
    result = collect_by_id(remove_repeated_spans(create_documents_df(spark, texts), 20))
    assert {doc_id: row.n_removed for doc_id, row in result.items() if row.spans} == {
        9: 70
    }
    assert rows_scanned.value == len(texts)
