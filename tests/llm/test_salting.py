"""Test that salted joins distribute hot keys across tasks without changing operator results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from fieldgauge.llm import salting
from fieldgauge.llm.components import EDGE_SCHEMA, connected_components
from fieldgauge.llm.embedding_dedup import SignHashing, find_near_duplicate_vectors
from fieldgauge.llm.line_dedup import remove_repeated_runs
from fieldgauge.llm.near_dedup import find_near_duplicates
from fieldgauge.llm.quality import apply_quality_rules
from fieldgauge.llm.salting import ROWS_PER_SALT_SETTING, SaltedGroupTable, member_count
from fieldgauge.llm.substring_dedup import remove_repeated_spans
from fieldgauge.llm.url_filters import classify_urls
from fieldgauge.llm.warc import read_archives, write_archives
from fieldgauge.session import default_settings
from tests.llm.corpora import collect_by_id, create_documents_df, generate_text

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about 90% of rows have key 0 and a few have a null key."""
    return spark.range(0, 8000, 1, 4).selectExpr(
        "id", "nullif(if(id % 10 = 0, id % 7, 0), 6) AS k"
    )


@pytest.fixture
def narrow_lanes(spark):
    with default_settings(spark, {ROWS_PER_SALT_SETTING: "4"}):
        yield


@pytest.fixture
def flood():
    """Return 30 texts that share their first ten lines and each end with a unique line."""
    rng = random.Random(0)
    shared_lines = "\n".join(generate_text(rng, 20) for _ in range(10))
    return {
        doc_id: f"{shared_lines}\n{generate_text(rng, 2, vocabulary=10**9)}"
        for doc_id in range(30)
    }


def get_last_lines(texts):
    return {doc_id: text.rpartition("\n")[2] for doc_id, text in texts.items()}


def column(df, column_name, key="doc_id"):
    return {row_id: row[column_name] for row_id, row in collect_by_id(df, key).items()}


@pytest.mark.parametrize(("lane_rows", "is_spread"), [("50", True), ("8000", False)])
def test_hot_key_is_distributed_without_aqe(spark, skewed, lane_rows, is_spread):
    with default_settings(
        spark, NO_AQE_OR_BROADCAST_SETTINGS | {ROWS_PER_SALT_SETTING: lane_rows}
    ):
        table = SaltedGroupTable(
            skewed.groupBy("k").agg(member_count()), ["k"], "groups"
        )
        partition_counts = (
            table.join(skewed, "id").groupBy(spark_partition_id()).count().collect()
        )
    assert (max(row["count"] for row in partition_counts) < 2000) == is_spread


def test_rows_per_salt_increases_to_limit_hot_key_count(
    spark, skewed, narrow_lanes, monkeypatch
):
    def fake_broadcast(hot_keys_df):
        broadcast_row_counts.append(hot_keys_df.count())
        return hot_keys_df

    broadcast_row_counts = []
    monkeypatch.setattr(salting, "_MAX_CROWDED_KEYS", 3)
    monkeypatch.setattr(F, "broadcast", fake_broadcast)
    SaltedGroupTable(skewed.groupBy("k").agg(member_count()), ["k"], "groups")
    assert broadcast_row_counts == [1]


def test_quality_rules_with_skewed_host_and_line(spark, narrow_lanes, flood):
    docs_df = create_documents_df(spark, flood).withColumn("source", lit("a"))
    assert column(apply_quality_rules(docs_df), "text") == get_last_lines(flood)


def test_quality_rules_with_skewed_line_and_null_ids(spark, narrow_lanes, flood):
    rows = [(None, text, "a") for text in flood.values()]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned_texts = [row.text for row in apply_quality_rules(docs_df).collect()]
    assert sorted(cleaned_texts) == sorted(get_last_lines(flood).values())


def test_skewed_site_with_null_page_ids_is_distributed(spark):
    pages_df = spark.range(0, 4000, 1, 2).selectExpr(
        "bigint(NULL) AS page_id",
        "concat('http://one.test/', id) AS url",
        "false AS bad",
    )
    with default_settings(
        spark, NO_AQE_OR_BROADCAST_SETTINGS | {ROWS_PER_SALT_SETTING: "50"}
    ):
        partition_counts = (
            classify_urls(pages_df, pages_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) < 1000


@pytest.mark.parametrize(
    "remove_repeats", [remove_repeated_runs, remove_repeated_spans]
)
def test_dedup_with_heavily_repeated_passage(
    spark, narrow_lanes, flood, remove_repeats
):
    assert column(
        remove_repeats(create_documents_df(spark, flood)), "text"
    ) == get_last_lines(flood) | {0: flood[0]}


def test_near_dedup_with_many_duplicate_similar_and_blank_texts(
    spark, narrow_lanes, flood
):
    texts = (
        flood
        | dict.fromkeys(range(30, 50), flood[7])
        | dict.fromkeys(range(50, 60), " ")
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), block_bytes=20_000
    )
    assert column(result_df, "component_id") == {
        doc_id: doc_id if doc_id >= 50 else 0 for doc_id in texts
    }


def test_connected_components_with_skewed_root(spark, narrow_lanes):
    edges_df = spark.createDataFrame(
        [(node, node // 50) for node in range(1, 200)], EDGE_SCHEMA
    )
    roots_df = connected_components(edges_df, links_per_task=50)
    assert column(roots_df, "root", key="node") == dict.fromkeys(range(1, 200), 0)


def test_embedding_dedup_with_repeated_vector_and_signed_zeros(spark, narrow_lanes):
    similar_vectors = np.random.default_rng(0).normal([1, 2, 0], 0.01, (20, 3)).tolist()
    vectors = list(
        enumerate([*similar_vectors, *[[1.0, 2.0, 0.0], [1.0, 2.0, -0.0]] * 10])
    )
    vectors_df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    result_df = find_near_duplicate_vectors(
        vectors_df, hashing=SignHashing(2, 4), block_rows=8
    )
    assert sorted(result_df.collect()) == [
        (vec_id, 39, 0, vec_id == 0) for vec_id in range(40)
    ]


def test_url_filters_and_archives_with_skewed_site_and_payload(
    spark, narrow_lanes, tmp_path
):
    pages_df = spark.range(60).selectExpr(
        "id AS page_id",
        "concat('http://h', greatest(id, 40), if(id < 50, '.junk', '.fine'), '.test/') AS url",
        "'<p>same</p>' AS html",
        "id < 50 AS bad",
    )
    verdicts = column(classify_urls(pages_df, pages_df), "verdict", key="page_id")
    assert verdicts == {
        page_id: "block" if page_id < 50 else "allow" for page_id in range(60)
    }
    write_archives(pages_df, str(tmp_path))
    revisit_targets = column(
        read_archives(spark, str(tmp_path)), "refers_to", key="page_id"
    )
    assert revisit_targets == dict.fromkeys(range(59), 59) | {59: None}
