"""Read and write web pages as dictionary-compressed WARC archives.

Tasks stream files through PyArrow, so the folder must be on a file system it supports: a mount
shared by all executors, HDFS, S3, Google Cloud Storage or Azure.
"""

import math
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from fieldgauge.llm.batches import slice_batches, to_batches
from fieldgauge.llm.rows import deduplicate_by_id
from fieldgauge.llm.salting import SaltedGroupTable, member_count
from fieldgauge.llm.staging import stage, stage_with_cleanup
from fieldgauge.llm.warc_format import (
    page_record,
    parse_page,
    read_records,
    start_archive,
)
from fieldgauge.sources.filesystem import Folder

SUFFIX = ".warc.zst"

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int | None = None,
    training_bytes: int = 2**22,
    level: int = 3,
) -> DataFrame:
    """Write a WARC record per ``page_id``, ``url`` and ``html`` row to a folder with no archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    stored as a response and the rest as revisit records. Each partition is written as one archive;
    set ``archive_bytes`` to repartition to that target size first. An archive starts with a
    dictionary trained on its first ``training_bytes`` of records, which are a random sample. Each
    record is compressed as a separate frame to allow random access. A retried task overwrites its
    entire archive.

    Returns an index of each page's ``archive`` and frame ``offset`` and ``size``. Null HTML becomes
    an empty payload, a null or empty URL becomes ``about:blank``, and characters not allowed in a
    header are percent-encoded. Empty input writes no archives. Rows with a null ID are dropped, and
    the greatest row is kept for each duplicate ID. Other columns are ignored.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.count(SUFFIX):
        raise FileExistsError(f"{folder} already holds archives")
    target.create()
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(ifnull(html, '')) AS payload",
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")

    def write() -> DataFrame:
        # Deduplicate on SHA-256, since SHA-1 is vulnerable to collision attacks.
        digest_exprs = (
            "page_id",
            "sha2(payload, 256) AS key",
            "length(payload) AS size",
        )
        digests = stage(pages.selectExpr(*digest_exprs), "digests")
        partitioned = pages
        if archive_bytes:
            total_bytes = digests.agg(F.sum("size")).first()[0] or 1
            partitioned = pages.repartition(
                math.ceil(total_bytes / archive_bytes), "page_id"
            )
        writer = partial(
            _write_archive, target.qualified(), date, training_bytes, level
        )
        revisits = _find_revisits(digests.where(col("size") >= min_revisit_bytes))
        return (
            partitioned.join(revisits, "page_id", "left")
            .sortWithinPartitions(xxhash64("page_id"), "page_id")
            .mapInArrow(writer, from_arrow_schema(_INDEX_SCHEMA))
        )

    index = stage_with_cleanup(spark, "archive-index", write)
    if target.count(SUFFIX) != index.select("archive").distinct().count():
        raise OSError(
            f"not all archives arrived in {folder}; can every executor reach it?"
        )
    return index


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages written by ``write_archives``, failing on corrupt archives.

    Returns ``page_id``, ``url``, ``record_type``, the full payload's ``payload_bytes`` and
    ``payload_digest``, and either ``payload`` (responses) or the ``refers_to`` page ID (revisits).
    """
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter=f"*{SUFFIX}")
    return files.select("path").mapInArrow(
        _read_archives, from_arrow_schema(_PAGE_SCHEMA)
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    canonical_id = F.max("page_id").alias("refers_to")
    canonical = (
        digests.groupBy("key").agg(canonical_id, member_count()).where("members > 1")
    )
    duplicates = SaltedGroupTable(canonical, ["key"], "owners").join(
        digests, spread_by="page_id"
    )
    return stage(
        duplicates.where("page_id != refers_to").select("page_id", "refers_to"),
        "revisits",
    )


def _write_archive(
    folder: str,
    date: str,
    training_bytes: int,
    level: int,
    pages: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in slice_batches(pages, "payload") for row in batch.to_pylist()
    )
    records = ((row["page_id"], page_record(**row, date=date)) for row in rows)
    samples, sample_bytes = [], 0
    for page_id, record in records:
        samples.append((page_id, record))
        if (sample_bytes := sample_bytes + len(record)) >= training_bytes:
            break
    if not samples:
        return

    fs, path = FileSystem.from_uri(quote(folder, safe=":/@"))
    filename = f"part-{TaskContext.get().partitionId():05d}{SUFFIX}"
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    dictionary_frame, compressor = start_archive(
        [record for _, record in samples], level
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        archive.write(dictionary_frame)

        def append(page_id: int, record: bytes) -> dict:
            entry = {"page_id": page_id, "archive": filename, "offset": archive.tell()}
            return entry | {"size": archive.write(compressor.compress(record))}

        yield from to_batches(
            (append(*entry) for entry in chain(samples, records)), _INDEX_SCHEMA
        )
    fs.move(temp_path, f"{path}/{filename}")


def _read_archives(path_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in path_batches:
        for uri in batch["path"].to_pylist():
            fs, path = FileSystem.from_uri(quote(uri, safe=":/@"))
            with fs.open_input_stream(
                path, compression=None, buffer_size=2**20
            ) as archive:
                pages = (parse_page(*record) for record in read_records(archive))
                yield from to_batches(pages, _PAGE_SCHEMA)
