"""Layered rebuilds: raw, staging, intermediate, marts, quality, then the data tests.

Each layer reads the stored tables of the layer before it, so a single layer
can be rebuilt on its own and a stopped run can resume from its first
unfinished layer. Tables are replaced atomically (see ``storage.Lake``), so a
table half-written by a stopped run is never visible.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.checks import check_suite
from ledgerlake.plans.dictionary import data_dictionary
from ledgerlake.plans.models import (
    INTERMEDIATE_TABLES, MART_TABLES, MODEL_TABLES, QUALITY_TABLES, STAGING_TABLES,
    intermediate_layer, mart_layer, quality_layer, staging_layer,
)
from ledgerlake.plans.storage import UNPARTITIONED, Lake, Layout, by_date, by_id
from ledgerlake.settings import RAW_TABLES
from ledgerlake.sources.raw import RawTables

LAYERS: tuple[str, ...] = ("raw", "staging", "intermediate", "marts", "quality")
LAYER_TABLES: dict[str, tuple[str, ...]] = {
    "raw": RAW_TABLES,
    "staging": STAGING_TABLES,
    "intermediate": INTERMEDIATE_TABLES,
    "marts": MART_TABLES,
    "quality": QUALITY_TABLES,
}
LAYOUTS: dict[str, Layout] = {
    "stg_customers": by_id("customer_id"),
    "stg_orders": by_date("order_date"),
    "stg_payments": by_id("order_id"),
    "customer_orders": by_id("customer_id"),
    "customer_payments": by_id("customer_id"),
    "order_payments": by_id("order_id"),
    "dim_customers": UNPARTITIONED,
    "fct_orders": by_date("order_date"),
    "row_count_check": by_date("insert_date"),
    "status_distribution": by_date("insert_date"),
}
CHECK_RESULTS = "check_results"
PROGRESS = "refresh_progress"
DATA_DICTIONARY = "data_dictionary"


class FailedTests(UserWarning):
    """Declared data tests failed on the stored tables; the check results name them."""


def stored(lake: Lake, names: Sequence[str]) -> dict[str, DataFrame]:
    return {name: lake.table(name) for name in names}


def build_layer(layer: str, lake: Lake, raw: RawTables | None = None,
                as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The tables of one layer, built from the stored tables of earlier layers."""
    if layer == "raw":
        if raw is None:
            raise ValueError("the raw layer needs the raw inputs")
        return raw.as_dict()
    if layer == "staging":
        t = stored(lake, RAW_TABLES)
        return staging_layer(RawTables(t["raw_customers"], t["raw_orders"], t["raw_payments"]))
    if layer == "intermediate":
        return intermediate_layer(stored(lake, STAGING_TABLES))
    if layer == "marts":
        return mart_layer(stored(lake, STAGING_TABLES + INTERMEDIATE_TABLES))
    if layer == "quality":
        return quality_layer(stored(lake, ("fct_orders",)), as_of)
    raise ValueError(f"unknown layer {layer!r}")


def row_counts(lake: Lake, rebuilt: Sequence[tuple[str, str]]) -> DataFrame:
    """(layer, table_name, row_count) counted from the stored tables."""
    return reduce(DataFrame.unionByName, [
        lake.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer, name in rebuilt
    ])


def refresh_layers(lake: Lake, raw: RawTables | None, layers: Sequence[str] = LAYERS,
                   as_of: dt.datetime | None = None) -> list[tuple[str, str]]:
    """Rebuild and store the named layers strictly in order; one stamp for the run.

    Which of them are finished is stored before each layer, so that a rerun
    after a stop starts with the first one that isn't.
    """
    unknown = set(layers) - set(LAYERS)
    if unknown:
        raise ValueError(f"unknown layers {sorted(unknown)}")
    stamp = as_of or dt.datetime.now(dt.timezone.utc)
    rebuilt = []
    planned = [layer for layer in LAYERS if layer in layers]
    for layer in planned:
        _note_progress(lake, planned, planned.index(layer))
        for name, rows in build_layer(layer, lake, raw, stamp).items():
            lake.store(rows, name, LAYOUTS.get(name, UNPARTITIONED))
            rebuilt.append((layer, name))
    _note_progress(lake, planned, len(planned))
    return rebuilt


def _note_progress(lake: Lake, planned: Sequence[str], finished: int) -> None:
    """Store which layers a run still has to build. Layers that an earlier run left open stay open."""
    left = list(planned[finished:])
    if lake.exists(PROGRESS):
        left += [r.layer for r in lake.table(PROGRESS).collect() if r.layer not in planned]
    lake.store(lake.spark.createDataFrame([(layer,) for layer in left], "layer string"), PROGRESS)


def run_tests(lake: Lake) -> DataFrame:
    """Run the declared data tests on the stored tables and store their results."""
    return lake.store(check_suite(stored(lake, MODEL_TABLES[:-2])), CHECK_RESULTS)


def lakehouse_refresh(lake: Lake, raw: RawTables | None, layers: Sequence[str] = LAYERS,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Full (or partial) rebuild, then the data tests, then the data dictionary.

    Returns one row per rebuilt table with its stored row count. The tests run
    once all tables that they read are stored. If any fail, the caller gets a
    ``FailedTests`` warning, which Python's warning filters can turn into an
    error, and the data dictionary is not written.
    """
    rebuilt = refresh_layers(lake, raw, layers, as_of)
    if not all(lake.exists(name) for name in MODEL_TABLES[:-2]):
        return row_counts(lake, rebuilt)
    failed = [f"{r.check_name} of {r.table_name}.{r.column_name}"
              for r in run_tests(lake).where(F.col("status") == "fail").collect()]
    if failed:
        warnings.warn(f"{len(failed)} data tests failed: {', '.join(failed)}", FailedTests, stacklevel=2)
    elif all(lake.exists(name) for name in MODEL_TABLES):
        lake.store(data_dictionary(stored(lake, MODEL_TABLES)), DATA_DICTIONARY)
    return row_counts(lake, rebuilt)


def first_unfinished_layer(lake: Lake) -> str | None:
    """The first layer that a stopped run left open or that has a table not yet stored, or None."""
    left = {r.layer for r in lake.table(PROGRESS).collect()} if lake.exists(PROGRESS) else set()
    for layer in LAYERS:
        if layer in left or not all(lake.exists(name) for name in LAYER_TABLES[layer]):
            return layer
    return None


def resume_refresh(lake: Lake, raw: RawTables | None, stopped_layer: str | None = None,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Rebuild from the layer where a previous run stopped (given or detected) onward."""
    start = stopped_layer or first_unfinished_layer(lake) or LAYERS[-1]
    return lakehouse_refresh(lake, raw, LAYERS[LAYERS.index(start):], as_of)


def amount_totals(lake: Lake, sums: dict[str, str | None]) -> DataFrame:
    """(table_name, row_count, amount_total) for stored tables; column None gives a null total."""
    frames = []
    for name, column in sums.items():
        total = F.sum(F.col(column)) if column else F.lit(None)
        frames.append(lake.table(name).agg(
            F.count(F.lit(1)).alias("row_count"), total.cast("decimal(28,2)").alias("amount_total")
        ).select(F.lit(name).alias("table_name"), "row_count", "amount_total"))
    return reduce(DataFrame.unionByName, frames)


def quality_verdicts(lake: Lake) -> DataFrame:
    """Both stored quality tables' verdicts as one table."""
    rc = lake.table("row_count_check").select(
        F.lit("row_count_check").alias("table_name"), F.lit(None).cast("string").alias("status"),
        F.col("validation_status").alias("verdict"), "insert_date")
    sd = lake.table("status_distribution").select(
        F.lit("status_distribution").alias("table_name"), "status",
        F.col("distribution_status").alias("verdict"), "insert_date")
    return rc.unionByName(sd)


# DuckDB statements over the built tables stating what each refresh reports.
def _counts_sql(rows: Sequence[tuple[str, str, str | None]], with_layer: bool) -> str:
    parts = []
    for layer, name, column in rows:
        total = f"CAST(sum({column}) AS DECIMAL(28,2))" if column else "CAST(NULL AS DECIMAL(28,2))"
        head = f"'{layer}' AS layer, " if with_layer else ""
        tail = "" if with_layer else f", {total} AS amount_total"
        parts.append(f"SELECT {head}'{name}' AS table_name, count(*) AS row_count{tail} FROM {name}")
    return "\nUNION ALL\n".join(parts)


STAGING_REFRESH_SQL = _counts_sql(
    [("staging", "stg_customers", None), ("staging", "stg_orders", None), ("staging", "stg_payments", "amount")],
    False)
INTERMEDIATE_REFRESH_SQL = _counts_sql(
    [("i", "customer_orders", None), ("i", "customer_payments", "total_amount"),
     ("i", "order_payments", "total_amount")], False)
MARTS_REFRESH_SQL = _counts_sql(
    [("m", "dim_customers", "customer_lifetime_value"), ("m", "fct_orders", "amount")], False)


def layer_counts_sql(layers: Sequence[str] = LAYERS) -> str:
    """DuckDB statement of the row count of every table in the given layers."""
    quality_ctes = ("WITH row_count_check AS (SELECT 1 AS one),"
                    " status_distribution AS (SELECT DISTINCT status FROM fct_orders)\n")
    return quality_ctes + "\nUNION ALL\n".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for layer in layers for name in LAYER_TABLES[layer])


LAKEHOUSE_REFRESH_SQL = layer_counts_sql(LAYERS)
