"""Tests for skew-resistant query plans and code paths normally reached only by large inputs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from fieldgauge.operators.spec import PERSON_PROFILE
from fieldgauge.operators.states import build_scan_states
from fieldgauge.plans import ordering
from fieldgauge.plans.joins import BROADCAST_LIMIT_SETTING
from fieldgauge.plans.workspace import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    new_scratch_path,
)
from fieldgauge.queries import (
    columns,
    quality,
    rollups,
)
from fieldgauge.session import default_settings
from fieldgauge.sources.tables import read_table

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 90% of rows have a null key."""
    return spark.range(0, 8000, 1, 32).selectExpr(
        "id", "if(id % 10 = 0, id % 7, NULL) AS k"
    )


def test_running_totals_split_duplicate_rows_across_partitions(spark, skewed):
    with default_settings(spark, NO_COALESCE_SETTINGS):
        totals_df = ordering.add_running_totals(
            skewed.select("k"), [], ["k"], {"rows": lit(1)}
        )
        assert get_max_partition_fraction(totals_df) < 0.25
        assert sorted(row.rows_so_far for row in totals_df.collect()) == list(
            range(1, 8001)
        )


def test_build_scan_states_does_not_shuffle(spark, tables):
    df = read_table(spark, tables["sf0.001"], "person_rows")
    assert "Exchange" not in get_executed_plan(
        build_scan_states(df, PERSON_PROFILE, ["batch_id"], ["line_no"])
    )


def test_dependencies_and_custom_aggregates_use_shared_scans(spark, tables):
    assert (
        get_executed_plan(quality.column_dependencies(spark, tables["sf0.001"])).count(
            "FileScan"
        )
        == 2
    )
    aggregates_df = columns.custom_aggregates_together(spark, tables["sf0.001"])
    assert get_executed_plan(aggregates_df).count("FileScan") == 1


def test_table_profile_uses_single_scan_with_column_pruning(spark, tables):
    plan = get_executed_plan(columns.table_profile(spark, tables["sf0.001"]))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<name:string,age:string,salary:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        columns.table_profile,
        columns.string_profile,
        columns.string_preview,
        quality.candidate_keys,
        quality.profile_limit_checks,
        rollups.profile_cube,
        rollups.rolling_week_profile,
        rollups.running_profile,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, tables, query):
    plan = get_executed_plan(query(spark, tables["sf0.001"]))
    assert not [
        node for node in ("Cartesian", "NestedLoop", "Python", "Arrow") if node in plan
    ]


def test_overlap_scans_and_shuffles_names_once(spark, tables):
    result = rollups.feed_name_overlap(spark, tables["sf0.001"])
    result.collect()
    final_plan = get_executed_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert "Cartesian" not in final_plan and "NestedLoop" not in final_plan


def test_names_are_normalized_once_after_aggregation(spark, tables):
    plan = get_executed_plan(quality.name_variants(spark, tables["sf0.001"]))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.rindex("Exchange")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(checkpoint_dir)


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), scratch_scope(spark):
        (inner_file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        raise InterruptedError
    assert not Path(inner_file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_default_settings_respect_user_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with default_settings(spark, {configured_key: "99", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert spark.conf.get(unset_key, None) is None
