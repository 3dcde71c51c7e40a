"""Lake tables: atomic replacement, layouts, formats and schema routing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans.storage import Lake, by_date, by_id, resolve_schema_name, schema_location, \
    schema_routed_write
from tests.conftest import d, rows


@pytest.fixture()
def lake(spark):
    return Lake.fresh(spark, "test")


def people(spark, n, tag):
    return spark.createDataFrame([(i, f"{tag}{i}", d("2020-01-0%d" % (1 + i % 3)) if i % 4 else None)
                                  for i in range(n)], "id bigint, name string, day date")


def test_store_replaces_whole_table(spark, lake):
    lake.store(people(spark, 5, "old"), "people")
    back = lake.store(people(spark, 3, "new"), "people")
    assert rows(back) == rows(people(spark, 3, "new"))
    assert len(lake.versions("people")) == 1


def test_failed_write_keeps_old_contents(spark, lake):
    lake.store(people(spark, 5, "old"), "people")
    broken = people(spark, 5, "bad").withColumn("name", F.raise_error(F.lit("write interrupted")))
    with pytest.raises(Exception):
        lake.store(broken, "people")
    assert rows(lake.table("people")) == rows(people(spark, 5, "old"))


def test_partitioned_layout_keeps_column_order_and_prunes(spark, lake):
    src = people(spark, 40, "p")
    back = lake.store(src, "people", by_date("day"))
    assert back.columns == ["id", "name", "day"]
    assert rows(back) == rows(src)
    assert lake.partitions("people").count() == 4  # three dates and the null date
    one = back.where(F.col("day") == d("2020-01-02"))
    assert rows(one) == rows(src.where(F.col("day") == d("2020-01-02")))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()


def test_rows_are_computed_once_for_a_partitioned_write(spark, lake):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    src = people(spark, 40, "p")
    lake.store(src.mapInArrow(counted, src.schema), "people", by_date("day"))
    assert computed.value == 40


def test_bucketed_layout_round_trip(spark, lake):
    src = people(spark, 50, "b")
    back = lake.store(src, "people", by_id("id", buckets=4))
    assert rows(back) == rows(src)
    meta = spark.sql(f"DESCRIBE TABLE EXTENDED {lake.qualified(lake.current_version('people'))}").collect()
    assert any(r[0] == "Num Buckets" and r[1] == "4" for r in meta)


def test_orc_with_no_codec(spark):
    lake = Lake.fresh(spark, "orc", file_format="orc", codec="none")
    src = spark.createDataFrame([(1, 2, "coupon", None), (3, 4, "credit_card", None)],
                                "payment_id bigint, order_id bigint, payment_method string, amount decimal(18,2)")
    back = lake.store(src, "payments")
    assert back.schema == src.schema and rows(back) == rows(src)
    folder = schema_location(spark, lake.schema).replace("file:", "")
    files = [f for _, _, fs in os.walk(folder) for f in fs if f.startswith("part-")]
    assert files and all(f.endswith(".orc") and ".snappy" not in f and ".zlib" not in f for f in files)


def test_schema_name_resolution():
    assert resolve_schema_name("shop") == "shop"
    assert resolve_schema_name("shop", "  sales ") == "sales"


def test_schema_routed_write_creates_and_reuses(spark, tmp_path):
    tables = {"a": people(spark, 3, "a"), "b": people(spark, 2, "b")}
    where = str(tmp_path / "routed")
    out = schema_routed_write(spark, tables, "default_shop", " routed_shop ", where)
    assert rows(out) == [("a", "routed_shop", 3), ("b", "routed_shop", 2)]
    assert schema_location(spark, "routed_shop").rstrip("/").endswith("routed")
    again = schema_routed_write(spark, {"a": people(spark, 4, "a")}, "default_shop", "routed_shop", where)
    assert rows(again) == [("a", "routed_shop", 4)]
