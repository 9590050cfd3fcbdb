"""Plan shape: no Python on the hot path, pushdown to the scan, no single-partition shuffles."""

from __future__ import annotations

import pytest

from tablesync.jobs import history_jobs, table_jobs
from tablesync.jobs.common import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ history_jobs.apply_history_batch,
                                 ])
def test_no_python_and_no_single_partition(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = history_jobs.history_as_of(spark, sf001).select("account_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "LessThanOrEqual(valid_from" in pushed and "GreaterThanOrEqual(valid_to" in pushed
    assert "ReadSchema: struct<account_id:bigint,valid_from:timestamp_ntz,valid_to:timestamp_ntz>" in plan


def test_truncation_prunes_columns(spark, sf001):
    plan = _plan(table_jobs.truncate_live_before(spark, sf001).select("account_id"))
    assert "ReadSchema: struct<account_id:bigint,synced_at:timestamp_ntz>" in plan


def test_tasks_read_a_bounded_part_of_a_table(spark, tmp_path):
    spark.range(5_000_000).selectExpr("xxhash64(id) as id").coalesce(1).write.parquet(f"{tmp_path}/t.parquet")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert read_table(spark, str(tmp_path), "t").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_large_shuffles_have_more_parts_than_the_session_sets(spark, tmp_path):
    spark.range(8_000_000).selectExpr("xxhash64(id) as id").write.parquet(f"{tmp_path}/t.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert read_table(spark, str(tmp_path), "t").repartition("id").rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
