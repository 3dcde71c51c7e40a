"""Session settings that jobs rely on."""

from __future__ import annotations

import pytest

from ledgerlake.session import apply_job_settings


@pytest.mark.parametrize("key", ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"])
def test_tasks_are_small_unless_the_session_says_otherwise(spark, key):
    session = spark.newSession()
    apply_job_settings(session)
    assert session.conf.get(key) == "16m"
    session.conf.set(key, "48m")
    apply_job_settings(session)
    assert session.conf.get(key) == "48m"


def test_a_task_holds_few_shuffled_rows_however_few_partitions_the_session_asks_for(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "10k")
    apply_job_settings(session)
    assert session.range(200_000).groupBy("id").count().rdd.getNumPartitions() > 4


def test_a_task_reads_many_small_files(spark, tmp_path):
    folder = str(tmp_path / "by_day")
    spark.range(120).selectExpr("id", "id AS day").write.partitionBy("day").parquet(folder)
    session = spark.newSession()
    apply_job_settings(session)
    assert session.read.parquet(folder).rdd.getNumPartitions() <= 10
