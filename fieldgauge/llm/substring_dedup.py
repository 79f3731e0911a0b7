"""Exact substring deduplication of long word sequences using suffix automata.

The corpus is matched against itself. Streaming every document through every shard's automaton
would take quadratic time, so seeds are used to route candidate segments to the relevant shard:

1. A window's seed is its minimizer: the minimum hash of the shorter n-grams in it. Equal windows
   have equal seeds, and adjacent windows usually share one, so there are few seeds.
2. Documents are split into parts of bounded length. The segments around a repeated seed in the
   first part that contains it are the reference. Parts are hash-partitioned into shards, and each
   shard is compiled into a suffix automaton.
3. All segments around that seed are streamed through the shard's automaton. Where the matching
   statistics reach the threshold, the maximal span is removed.
4. A window missing from the seed's first part may still repeat in later parts. These windows are
   reprocessed with the whole window as the seed, until none is undecided.

Hashes are used only for routing. The automata compare the actual words, so the result is exact.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from fieldgauge.llm.batches import (
    Words,
    ngram_hashes,
    slice_batches,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from fieldgauge.llm.rows import (
    deduplicate_by_id,
    select_with_passthrough,
    prefix_passthrough_columns,
)
from fieldgauge.llm.salting import SaltedGroupTable, member_count
from fieldgauge.llm.staging import stage, stage_with_cleanup
from fieldgauge.llm.suffix_automaton import (
    MAX_BYTES_PER_SYMBOL,
    SuffixAutomaton,
    compile_automaton,
)
from fieldgauge.plans.joins import broadcast_limit, union_all

# A bucket processes about this many times its shard's words, to amortize automaton deserialization.
_SHARDS_PER_BUCKET = 8
# Parts are hash-partitioned, so each shard must hold several to keep shard sizes balanced.
_PARTS_PER_SHARD = 4

_SEED_SCHEMA = (
    "seed long, doc_id long, start int, first int, windows int, occurrences int"
)
_SEGMENT_SCHEMA = "doc_id long, start int, source long, is_reference boolean, n_words int, text binary"
_MATCH_SCHEMA = "doc_id long, start int, end int, undecided binary"
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, seed_words: int = 8, shard_words: int = 50_000
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts at an earlier position.

    Positions are ordered by ``doc_id``, then by word offset. Duplicates are detected against the
    original input. ``seed_words`` and ``shard_words`` (the mean shard size) affect performance but
    not the result. Automaton size is independent of document length.

    Returns each document with its cleaned ``text``, ``n_words``, ``n_removed`` and the maximal
    removed ``spans`` (zero-based word offsets, end exclusive). A gap between two retained words
    becomes a newline if it contained one, and a space otherwise. Null, empty and duplicate-free
    texts are unchanged. Rows with a null id are dropped; for duplicate ids, the row with the
    greatest text is kept. Other columns pass through unless they collide with an output column.
    """
    if min(min_words, seed_words, shard_words) < 1:
        raise ValueError("min_words, seed_words and shard_words must be positive")
    docs = deduplicate_by_id(prefix_passthrough_columns(docs), "doc_id", "text")

    def find_spans() -> DataFrame:
        passages = docs.select("doc_id", lit(0).alias("start"), "text")
        span_dfs = []
        for iteration in count():
            seed_size = min_words if iteration else min(seed_words, min_words)
            route_segments = partial(
                _route_candidate_segments,
                passages,
                min_words,
                seed_size,
                iteration,
                shard_words,
            )
            segments = stage_with_cleanup(
                docs.sparkSession, "stretches", route_segments
            )
            matches = stage(
                _match_segments(segments, min_words, shard_words), "findings"
            )
            span_dfs.append(matches.filter("undecided IS NULL"))
            passages = matches.selectExpr(
                "doc_id", "start", "undecided AS text"
            ).dropna()
            if passages.count() == 0:
                break
        spans = sort_array(collect_list(struct("start", "end")))
        return union_all(span_dfs).groupBy("doc_id").agg(spans.alias("spans"))

    spans = stage_with_cleanup(docs.sparkSession, "repeated-spans", find_spans)
    # Marked non-deterministic only so that a downstream filter does not evaluate the UDF twice.
    remove_spans_udf = arrow_udf(
        _remove_spans_from_batch, _CLEANED_SCHEMA
    ).asNondeterministic()
    cleaned = docs.join(spans, "doc_id", "left").withColumn(
        "cleaned", remove_spans_udf("text", "spans")
    )
    cleaned = cleaned.drop("text", "spans").select("*", "cleaned.*")
    return select_with_passthrough(
        cleaned, "doc_id", "text", "n_words", "n_removed", "spans"
    )


def _route_candidate_segments(
    passages: DataFrame, window: int, seed_size: int, salt: int, shard_words: int
) -> DataFrame:
    """Return segments of windows with a repeated seed; ``source`` hashes the seed's first part."""
    part_words = math.ceil(shard_words / _PARTS_PER_SHARD)
    seeds = passages.mapInArrow(
        partial(_seeds, window, seed_size, salt, part_words), _SEED_SCHEMA
    )
    seeds = stage_with_cleanup(
        passages.sparkSession, "repeated-seeds", partial(_filter_repeated_seeds, seeds)
    )
    part = struct("doc_id", expr(f"(start + first) DIV {part_words}").alias("number"))
    first_parts = seeds.groupBy("seed").agg(F.min(part).alias("part"), member_count())
    repeated = SaltedGroupTable(first_parts, ["seed"], "first-parts").join(
        seeds, spread_by="doc_id"
    )
    source = xxhash64("part")
    is_reference = col("part") == part
    runs = sort_array(collect_list(struct("first", "windows", source, is_reference)))
    routes = repeated.groupBy("doc_id", "start").agg(runs.alias("runs"))
    routed = passages.join(stage(routes, "routes"), ["doc_id", "start"])
    return routed.mapInArrow(
        partial(_extract_segments, window, part_words), _SEGMENT_SCHEMA
    )


def _filter_repeated_seeds(seeds: DataFrame) -> DataFrame:
    """Keep runs whose seed occurs more than once. This is highly selective and needs no sort."""
    seeds = stage(seeds, "seeds")
    counts = (
        seeds.groupBy("seed")
        .agg(F.sum("occurrences").alias("members"))
        .filter("members > 1")
    )
    return SaltedGroupTable(counts, ["seed"], "seed-counts").join(
        seeds, spread_by="doc_id", how="semi"
    )


def _match_segments(segments: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Match each segment against the automaton of the shard that contains its source part."""
    is_reference = col("is_reference")
    max_bytes = (col("n_words").cast("long") + 1) * MAX_BYTES_PER_SYMBOL + length(
        "text"
    )
    total_words, estimated_bytes = (
        segments.filter(is_reference).agg(F.sum("n_words"), F.sum(max_bytes)).first()
    )
    n_shards = math.ceil((total_words or 1) / shard_words)
    segments = segments.withColumn("shard", pmod("source", lit(n_shards)))
    reference = segments.filter(is_reference).select("shard", "doc_id", "start", "text")
    automata = reference.groupBy("shard").applyInArrow(
        _compile_shard, "shard long, automaton binary"
    )

    # Avoid skew on heavily referenced shards by scaling the bucket count with the words to match.
    n_buckets = ceil(F.sum("n_words") / (_SHARDS_PER_BUCKET * shard_words))
    by_shard = segments.groupBy("shard").agg(n_buckets.alias("lanes"), member_count())
    bucket_counts = SaltedGroupTable(by_shard, ["shard"], "lanes")
    buckets = (
        bucket_counts.join(segments, spread_by="doc_id")
        .groupBy("shard", pmod(xxhash64("doc_id", "start"), col("lanes")).alias("lane"))
        .agg(
            collect_list(struct("doc_id", "start", is_reference, "text")).alias(
                "stretches"
            )
        )
    )
    if (estimated_bytes or 0) <= broadcast_limit(segments.sparkSession):
        joined = buckets.join(broadcast(automata), "shard")
    else:
        bucket_ids = explode(sequence(lit(0), col("lanes") - 1))
        replicas = automata.join(bucket_counts.table, "shard").withColumn(
            "lane", bucket_ids
        )
        joined = buckets.join(replicas.hint("merge"), ["shard", "lane"])
    return joined.select("automaton", "stretches").mapInArrow(
        partial(_stream_matches, window), _MATCH_SCHEMA
    )


def _seeds(
    window: int,
    seed_size: int,
    salt: int,
    part_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each run of windows sharing a part and seed, with the seed's count within the run."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        minimizers = hashes = ngram_hashes(words.hashes(salt), seed_size)
        width = seed_size
        while width < window:
            step = min(width - seed_size + 1, window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        row, pos = words.windows(window)
        part = (batch["start"].to_numpy()[row] + pos - words.firsts[row]) // part_words
        run_offsets = run_starts(row, part, minimizers[pos])
        row, pos, n_windows = (
            row[run_offsets],
            pos[run_offsets],
            np.diff(run_offsets, append=len(pos)),
        )
        ngram_counts = n_windows + window - seed_size
        is_seed = hashes[concat_ranges(pos, ngram_counts)] == np.repeat(
            minimizers[pos], ngram_counts
        )
        yield pa.record_batch(
            {
                "seed": minimizers[pos].view(np.int64),
                "doc_id": batch["doc_id"].take(row),
                "start": batch["start"].take(row),
                "first": (pos - words.firsts[row]).astype(np.int32),
                "windows": n_windows.astype(np.int32),
                "occurrences": np.add.reduceat(
                    is_seed, sizes_to_offsets(ngram_counts)[:-1], dtype=np.int32
                ),
            }
        )


def _extract_segments(
    window: int, part_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs of windows with the same part and source, and extract their text."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        row = np.repeat(
            np.arange(batch.num_rows), batch["runs"].value_lengths().to_numpy()
        )
        first, n_windows, source, is_reference = map(
            np.asarray, batch["runs"].flatten().flatten()
        )
        start = batch["start"].to_numpy()[row] + first
        skipped = first - (np.cumsum(n_windows) - n_windows)
        boundaries = run_starts(row, start // part_words, source, is_reference, skipped)
        row, first = row[boundaries], first[boundaries]
        sizes = np.add.reduceat(n_windows, boundaries) + window - 1
        word_offsets = words.firsts[row] + first
        texts = map(
            words.stretch, word_offsets.tolist(), (word_offsets + sizes).tolist()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "start": start[boundaries],
                "source": source[boundaries],
                "is_reference": is_reference[boundaries],
                "n_words": sizes.astype(np.int32),
                "text": pa.array(texts, pa.binary()),
            }
        )


def _compile_shard(shard: pa.Table) -> pa.Table:
    passages = zip(*(shard[name].to_pylist() for name in ("doc_id", "start", "text")))
    return pa.table(
        {"shard": shard["shard"][:1], "automaton": [compile_automaton(passages)]}
    )


def _stream_matches(
    window: int, lanes: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows and the text of windows left undecided by this pass."""
    span_fields = {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}
    match_type = pa.struct(span_fields | {"undecided": pa.binary()})
    for batch in lanes:
        for serialized, segments in zip(batch["automaton"], batch["stretches"]):
            automaton = SuffixAutomaton(serialized.as_py())
            matches = []
            columns = (column.to_pylist() for column in segments.values.flatten())
            for doc_id, start, is_reference, text in zip(*columns):
                words = text.split()
                match_lengths = automaton.matching_statistics(doc_id, start, words)
                is_repeated = np.array(match_lengths[window - 1 :]) >= window
                boundaries = run_starts(is_repeated).tolist()
                for run_start, run_end in zip(
                    boundaries, [*boundaries[1:], len(is_repeated)]
                ):
                    end = run_end + window - 1
                    if is_repeated[run_start] or not is_reference:
                        undecided = (
                            None
                            if is_repeated[run_start]
                            else b" ".join(words[run_start:end])
                        )
                        matches.append(
                            (doc_id, start + run_start, start + end, undecided)
                        )
            yield pa.RecordBatch.from_struct_array(pa.array(matches, match_type))


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    fields = {"text": texts.type, "n_words": pa.int64(), "n_removed": pa.int64()}
    result_type = pa.struct({**fields, "spans": spans.type})
    cleaned = [pa.array([], result_type)]
    for batch in slice_batches([pa.record_batch({"text": texts, "spans": spans})]):
        words = Words.of(batch["text"])
        originals = batch["text"].cast(pa.large_binary()).to_pylist()
        rows = zip(
            originals, words.firsts.tolist(), words.counts.tolist(), batch["spans"]
        )
        results = [
            (
                _remove_spans_from_text(words, first, size, doc_spans.as_py())
                if doc_spans.is_valid
                else (text, size, 0, [])
            )
            for text, first, size, doc_spans in rows
        ]
        cleaned.append(pa.array(results, result_type))
    return pa.concat_arrays(cleaned)


def _remove_spans_from_text(
    words: Words, first: int, size: int, spans: list[dict[str, int]]
) -> tuple:
    """Remove sorted, possibly overlapping spans from a text; return a ``_CLEANED_SCHEMA`` row."""
    boundaries: list[int] = []
    for span in spans:
        if boundaries and span["start"] <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], span["end"])
        else:
            boundaries += [span["start"], span["end"]]
    parts, prev_end = [], 0
    for start, end in zip([0, *boundaries[1::2]], [*boundaries[::2], size]):
        if start < end:
            if parts:
                gap = words.stretch(first + prev_end - 1, first + start + 1)
                parts.append(b"\n" if b"\n" in gap else b" ")
            parts.append(words.stretch(first + start, first + end))
            prev_end = end
    merged_spans = list(zip(boundaries[::2], boundaries[1::2]))
    return (
        b"".join(parts),
        size,
        sum(end - start for start, end in merged_spans),
        merged_spans,
    )
