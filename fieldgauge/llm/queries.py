"""Predefined queries over corpus tables. Each takes a SparkSession and the tables' directory.

The queries run the operators with production settings and return digests of large outputs, such
as texts and token ids, so that two runs can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, regexp_extract, sha2, size

from fieldgauge.llm.bpe import Vocabulary
from fieldgauge.llm.embedding_dedup import find_near_duplicate_vectors
from fieldgauge.llm.expressions import normalize_whitespace
from fieldgauge.llm.line_dedup import remove_repeated_runs
from fieldgauge.llm.near_dedup import find_near_duplicates
from fieldgauge.llm.packing import pack_documents
from fieldgauge.llm.quality import apply_quality_rules
from fieldgauge.llm.substring_dedup import remove_repeated_spans
from fieldgauge.llm.tokenization import Encoder, compile_encoder, encode_documents
from fieldgauge.llm.url_filters import UrlRule, classify_urls
from fieldgauge.llm.warc import read_archives, write_archives
from fieldgauge.plans.workspace import new_scratch_path
from fieldgauge.sources.tables import read_table

REPEAT_WORDS = 20
VOCABULARY_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env var."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary(Path(vocabulary_dir, VOCABULARY_FILE))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict after per-source boilerplate removal."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs, host="source").drop("text", "source")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = _read_document_texts(spark, data_dir)
    encoder = compile_encoder(docs, load_vocabulary(tokenizer_dir))
    return encode_documents(docs, encoder, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed 2,048-token training sequences."""
    encoder = Encoder(load_vocabulary(tokenizer_dir))
    return pack_documents(
        _read_document_texts(spark, data_dir), encoder, with_ids=False
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's labelled pages.

    Labels are keyed by document, so they are joined on the ``doc_id`` at the end of the URL path.
    A page is ``bad`` if its document is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract("url", r"^[^?#]*/(\d+)(/|\.html?)?([?#]|$)", 1).try_cast(
        "long"
    )
    labels = read_table(spark, data_dir, "labels")
    labels = labels.selectExpr("doc_id", "quality = 0 OR toxic = 1 AS bad")
    return classify_urls(
        pages, pages.withColumn("doc_id", doc_id).join(labels, "doc_id"), URL_RULES
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage and return the records' metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).drop("url", "payload")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings, linking pairs with cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 20+ words and return word counts and a digest of each result."""
    cleaned = remove_repeated_spans(
        _read_document_texts(spark, data_dir), min_words=REPEAT_WORDS
    )
    digest = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that occur earlier in the corpus."""
    return remove_repeated_runs(_read_document_texts(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity (>= 0.85) of five-word shingles."""
    return find_near_duplicates(_read_document_texts(spark, data_dir), threshold=0.85)
