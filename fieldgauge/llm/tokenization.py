"""Encode documents as token ids and decode token ids back to text."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, octet_length

from fieldgauge.llm.batches import slice_batches
from fieldgauge.llm.bpe import Vocabulary
from fieldgauge.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from fieldgauge.llm.rows import prefix_passthrough_columns
from fieldgauge.llm.staging import stage
from fieldgauge.plans.workspace import scratch_scope, get_checkpoint_dir
from fieldgauge.sources.filesystem import Folder

# Each distinct word is encoded once per slice, so larger slices trade memory for speed.
SLICE_BYTES = 2**21
_COUNTING_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class Encoder:
    """Executor-side tokenizer. The optional lexicon caches BPE merges and never changes the ids."""

    vocabulary: Vocabulary
    lexicon_file: str | None = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        return _flat_map(
            _split_on_whitespace(texts),
            lambda chunks: _flat_map(self.vocabulary.words(chunks), self._ids),
        )

    def _ids(self, words: pa.Array) -> pa.ListArray:
        if self.lexicon_file is None:
            return self.vocabulary.merge(words)
        is_cached, cached_ids = Lexicon(SparkFiles.get(self.lexicon_file)).look_up(
            words
        )
        computed_ids = self.vocabulary.merge(words.filter(~is_cached))
        indices = np.where(
            is_cached, np.arange(len(words)), len(words) + np.cumsum(~is_cached) - 1
        )
        return pa.concat_arrays([cached_ids, computed_ids]).take(indices)


def compile_encoder(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_size: int = 100_000
) -> Encoder:
    """Build an encoder whose lexicon caches the ``lexicon_size`` most frequent words in ``text``.

    Only those words are collected to the driver. The lexicon is written to shared storage. Each
    executor, including any added later, fetches one copy for its workers to memory-map.
    """
    spark = docs.sparkSession
    texts = docs.select(col("text").cast("string").alias("text"))
    word_counts = (
        texts.mapInArrow(partial(_count_words, vocabulary), "word string, times long")
        .filter(octet_length("word").between(1, MAX_WORD_BYTES))
        .groupBy("word")
        .agg(F.sum("times").alias("times"))
    )
    with scratch_scope(spark):
        top_words = _most_frequent_words(
            stage(word_counts, "word-counts"), lexicon_size
        )
    word_bytes = top_words.cast(pa.binary()).to_pylist()
    ids = vocabulary.merge(top_words).to_pylist()
    filename = f"lexicon-{uuid.uuid4().hex}.fst"
    folder = Folder(spark, get_checkpoint_dir(spark))
    folder.publish(filename, compile_lexicon(zip(word_bytes, ids)))
    spark.sparkContext.addFile(f"{folder.qualified()}/{filename}")
    return Encoder(vocabulary, filename)


def encode_documents(
    docs: DataFrame, encoder: Encoder, decode: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text`` and return its ``doc_id`` and token ``ids``.

    No special tokens are added, but any that appear literally in the text map to their own ids.
    With ``decode``, the same pass also returns the ``decoded`` text. Null, empty and blank texts
    produce no tokens. Rows are processed independently, so null and duplicate ``doc_id`` values
    are preserved. Other columns are dropped.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=SLICE_BYTES):
            ids = encoder.encode(batch["text"])
            decoded = {"decoded": encoder.vocabulary.decode(ids)} if decode else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return (
        prefix_passthrough_columns(docs)
        .select("doc_id", "text")
        .mapInArrow(encode_batches, schema)
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column with the space-joined tokens of each row's ``ids``.

    This matches the tokenizers library when no decoder is configured. Null and unknown ids are
    skipped, and a null list decodes to an empty string.
    """
    decode_udf = arrow_udf(lambda ids: vocabulary.decode(ids), "string")
    return encoded.withColumn("decoded", decode_udf("ids"))


def _most_frequent_words(word_counts: DataFrame, top_n: int) -> pa.Array:
    """Return the ``top_n`` most frequent words.

    The frequency cutoff is computed first, so tasks do not send words that cannot qualify.
    """
    histogram = word_counts.groupBy("times").count().orderBy(desc("times")).take(top_n)
    running_totals = accumulate(n_words for _, n_words in histogram)
    min_freq = next(
        (freq for (freq, _), total in zip(histogram, running_totals) if total >= top_n),
        0,
    )
    top_words = (
        word_counts.filter(col("times") >= min_freq)
        .orderBy(desc("times"), "word")
        .limit(top_n)
    )
    return top_words.toArrow()["word"].combine_chunks()


def _split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split on ASCII whitespace. Safe because no word spans it and no character composes with it."""
    return pc.ascii_split_whitespace(texts.fill_null(""))


def _flat_map(
    lists: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``expand`` over each list, evaluating each distinct element only once."""
    dict_array = lists.values.dictionary_encode()
    expanded = expand(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(lists.offsets), expanded.values
    )


def _count_words(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=_COUNTING_SLICE_BYTES):
        chunks, counts = (
            _split_on_whitespace(batch["text"]).values.value_counts().flatten()
        )
        words = vocabulary.words(chunks)
        dict_array = words.values.dictionary_encode()
        totals = np.bincount(
            dict_array.indices, counts.take(words.value_parent_indices())
        )
        yield pa.record_batch(
            {"word": dict_array.dictionary, "times": totals.astype(np.int64)}
        )
