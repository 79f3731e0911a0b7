"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory. Every stage but
the last returns the ``documents`` schema, with ``n_chars`` recomputed for modified texts. Extra
columns are ignored, and empty input produces empty output. The first stage drops null and short
texts; later stages pass them through. From the second stage on, rows with a null id are dropped,
and rows with the same id are treated as a single document.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from fieldgauge.llm.line_dedup import remove_repeated_runs
from fieldgauge.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from fieldgauge.llm.packing import assemble_sequences, pack_documents
from fieldgauge.llm.quality import apply_quality_rules
from fieldgauge.llm.queries import REPEAT_WORDS, load_vocabulary
from fieldgauge.llm.salting import SaltedGroupTable, member_count
from fieldgauge.llm.staging import stage, stage_with_cleanup
from fieldgauge.llm.substring_dedup import remove_repeated_spans
from fieldgauge.llm.tokenization import Encoder
from fieldgauge.plans.workspace import scratch_scope
from fieldgauge.session import create_session
from fieldgauge.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
NEAR_COPY_SIMILARITY = 0.8


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate and drop short, repetitive or boilerplate-heavy documents."""
    evaluated = apply_quality_rules(docs.select(*COLUMNS), host="source")
    return _finalize_documents(
        evaluated.filter("kept"), changed=col("n_removed_lines") > 0
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of three or more lines, and drop documents left empty.

    Removing lines can make near-duplicates undetectable, so they are grouped on the original
    texts. If any line is removed from a group, only the document with the smallest id is kept.
    """
    docs = docs.select(*COLUMNS)
    cleaned = remove_repeated_runs(docs)
    cleaned = cleaned.join(
        _find_duplicates_in_trimmed_groups(docs, cleaned), "doc_id", "anti"
    )
    return _drop_emptied_documents(
        cleaned, removed=col("n_removed_lines"), of=col("n_lines")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs.select(*COLUMNS), threshold=NEAR_COPY_SIMILARITY)


def deduplicate_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans after their first occurrence, and drop documents left empty."""
    cleaned = remove_repeated_spans(docs.select(*COLUMNS), min_words=REPEAT_WORDS)
    return _drop_emptied_documents(cleaned, removed=col("n_removed"), of=col("n_words"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a packed sequence."""
    return pack_documents(docs, Encoder(load_vocabulary()))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_spans),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing intermediate results as Parquet."""

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *cleaning_stages, (_, final_stage_fn) = STAGES
        for name, stage_fn in cleaning_stages:
            docs = stage(stage_fn(spark, docs, sf_dir), name)
        return final_stage_fn(spark, docs, sf_dir)

    return stage_with_cleanup(spark, "packed-corpus", apply_stages)


def _find_duplicates_in_trimmed_groups(
    docs: DataFrame, cleaned: DataFrame
) -> DataFrame:
    """Return all but the smallest ``doc_id`` of each near-duplicate group with removed lines."""

    def find_duplicate_ids() -> DataFrame:
        grouped = find_near_duplicates(docs, threshold=NEAR_COPY_SIMILARITY)
        trimmed_groups = (
            grouped.join(cleaned.select("doc_id", "n_removed_lines"), "doc_id")
            .groupBy("component_id")
            .agg(F.sum("n_removed_lines").alias("lost"), member_count())
            .filter("members > 1 AND lost > 0")
        )
        salted_groups = SaltedGroupTable(trimmed_groups, ["component_id"], "cut-groups")
        return salted_groups.join(
            grouped.filter("NOT kept"), spread_by="doc_id"
        ).select("doc_id")

    return stage_with_cleanup(docs.sparkSession, "cut-copies", find_duplicate_ids)


def _drop_emptied_documents(
    cleaned: DataFrame, removed: Column, of: Column
) -> DataFrame:
    return _finalize_documents(
        cleaned.filter((removed == 0) | (removed < of)), changed=removed > 0
    )


def _finalize_documents(cleaned: DataFrame, changed: Column) -> DataFrame:
    n_chars = when(changed, length("text")).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*COLUMNS)


def main() -> None:
    """Run the pipeline on a folder's documents, and write one row for each training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder to create")
    args = parser.parse_args()
    with create_session("corpus pipeline") as spark, scratch_scope(spark):
        assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
