"""Declared data tests. Each test returns its violations and passes when there are none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.settings import ORDER_STATUSES, PAYMENT_METHODS

# The project's declared tests: (table, column) pairs, lists and relationships.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("stg_customers", "customer_id"),
    ("stg_orders", "order_id"),
    ("stg_payments", "payment_id"),
    ("customer_orders", "customer_id"),
    ("order_payments", "order_id"),
    ("dim_customers", "customer_id"),
    ("fct_orders", "order_id"),
)
NOT_NULL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("stg_customers", "customer_id"),
    ("stg_orders", "order_id"),
    ("stg_payments", "payment_id"),
    ("customer_orders", "customer_id"),
    ("customer_payments", "customer_id"),
    ("order_payments", "order_id"),
    ("dim_customers", "customer_id"),
    ("fct_orders", "order_id"),
    ("fct_orders", "customer_id"),
)
ACCEPTED_VALUES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_orders", "status", ORDER_STATUSES),
    ("stg_payments", "payment_method", PAYMENT_METHODS),
)
# (child table, child column, parent table, parent column)
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("customer_payments", "customer_id", "stg_orders", "customer_id"),
    ("fct_orders", "customer_id", "dim_customers", "customer_id"),
)


def duplicated_values(rows: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring in more than one row, with their row count."""
    return (
        rows.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def rejected_values(rows: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-null values outside ``accepted`` (exact match), with their row count."""
    return (
        rows.where(~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-null child keys with no parent row, with their child row count.

    Child keys are counted before the anti join and parent keys are made
    distinct, so both join sides hold one row per key however skewed the keys.
    """
    counts = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    parents = parent.select(F.col(field).alias("value")).where(F.col("value").isNotNull()).distinct()
    return counts.join(parents, on="value", how="left_anti")


def _tag(df: DataFrame, table: str, column: str, *rest: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), *rest)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_unique(tables: Mapping[str, DataFrame],
                 columns: Sequence[tuple[str, str]] = UNIQUE_COLUMNS) -> DataFrame:
    """Duplicated values of every column declared unique."""
    return _union([
        _tag(duplicated_values(tables[t], c), t, c, F.col("value").cast("bigint").alias("value"), "n_records")
        for t, c in columns
    ])


def check_not_null(tables: Mapping[str, DataFrame],
                   columns: Sequence[tuple[str, str]] = NOT_NULL_COLUMNS) -> DataFrame:
    """Null count of every column declared not null, one row each.

    Columns of one table are counted in a single aggregate pass over it.
    """
    by_table: dict[str, list[str]] = {}
    for t, c in columns:
        by_table.setdefault(t, []).append(c)
    frames = []
    for t, cols in by_table.items():
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_n{i}")
                                 for i, c in enumerate(cols)])
        stacked = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        frames.append(counts.selectExpr(f"'{t}' AS table_name",
                                        f"stack({len(cols)}, {stacked}) AS (column_name, n_null)"))
    return _union(frames)


def check_accepted_values(tables: Mapping[str, DataFrame],
                          specs: Sequence[tuple[str, str, Sequence[str]]] = ACCEPTED_VALUES) -> DataFrame:
    """Values outside the accepted lists."""
    return _union([
        _tag(rejected_values(tables[t], c, values), t, c, F.col("value").cast("string").alias("value"), "n_records")
        for t, c, values in specs
    ])


def check_relationships(tables: Mapping[str, DataFrame],
                        specs: Sequence[tuple[str, str, str, str]] = RELATIONSHIPS) -> DataFrame:
    """Child keys without a parent, for every declared relationship."""
    return _union([
        _tag(orphan_keys(tables[t], c, tables[pt], pc), t, c,
             F.col("value").cast("bigint").alias("value"), "n_records")
        for t, c, pt, pc in specs
    ])


def _key_tests(rows: DataFrame, table: str, key: str, filled: Sequence[str]) -> DataFrame:
    """Failures of the unique test of ``key`` and of the not_null tests of ``filled``, from one pass over the table."""
    per_value = rows.groupBy(F.col(key).alias("value")).agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(filled)])
    counts = per_value.agg(
        F.count_if(F.col("value").isNotNull() & (F.col("n_records") > 1)).alias("_repeated"),
        *[F.coalesce(F.sum(f"_n{i}"), F.lit(0)).cast("bigint").alias(f"_n{i}") for i in range(len(filled))])
    stacked = ", ".join([f"'{key}', 'unique', _repeated", *(f"'{c}', 'not_null', _n{i}" for i, c in enumerate(filled))])
    return counts.selectExpr(f"'{table}' AS table_name", f"stack({1 + len(filled)}, {stacked}) AS (column_name, check_name, failures)")


def check_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All declared tests, one row each with its failure count and pass/fail status.

    failures is the number of rows the test returns: duplicated values,
    null rows, rejected distinct values, or child rows lacking a parent.
    A table with a unique column is read once for that test and all its not_null tests.
    """
    def row(df: DataFrame, t: str, c: str, name: str, failures) -> DataFrame:
        return df.agg(failures.cast("bigint").alias("failures")).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.lit(name).alias("check_name"), "failures",
        )

    count_rows = F.count(F.lit(1))
    keyed = dict(UNIQUE_COLUMNS)
    frames = [_key_tests(tables[t], t, key, [c for of, c in NOT_NULL_COLUMNS if of == t]) for t, key in keyed.items()]
    frames.append(check_not_null(tables, [(t, c) for t, c in NOT_NULL_COLUMNS if t not in keyed]).select(
        "table_name", "column_name", F.lit("not_null").alias("check_name"), F.col("n_null").alias("failures")))
    frames += [
        row(rejected_values(tables[t], c, v), t, c, "accepted_values", count_rows) for t, c, v in ACCEPTED_VALUES
    ]
    frames += [
        row(orphan_keys(tables[t], c, tables[pt], pc), t, c, "relationships",
            F.coalesce(F.sum("n_records"), F.lit(0)))
        for t, c, pt, pc in RELATIONSHIPS
    ]
    return _union(frames).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


# DuckDB statements over the built tables stating what each check returns.
CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS BIGINT) AS value, count(*) AS n_records "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_COLUMNS
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {t}"
    for t, c in NOT_NULL_COLUMNS
)

CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS n_records FROM {t} "
    f"WHERE {c} NOT IN ({', '.join(repr(v) for v in values)}) GROUP BY {c}"
    for t, c, values in ACCEPTED_VALUES
)

CHECK_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(ch.{c} AS BIGINT) AS value, count(*) AS n_records "
    f"FROM {t} ch WHERE ch.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = ch.{c}) "
    f"GROUP BY ch.{c}"
    for t, c, pt, pc in RELATIONSHIPS
)

CHECK_SUITE_SQL = "WITH suite AS (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS check_name, "
     f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures"
     for t, c in UNIQUE_COLUMNS]
    + [f"SELECT '{t}', '{c}', 'not_null', (SELECT count(*) FROM {t} WHERE {c} IS NULL)" for t, c in NOT_NULL_COLUMNS]
    + [f"SELECT '{t}', '{c}', 'accepted_values', (SELECT count(DISTINCT {c}) FROM {t} "
       f"WHERE {c} NOT IN ({', '.join(repr(v) for v in values)}))" for t, c, values in ACCEPTED_VALUES]
    + [f"SELECT '{t}', '{c}', 'relationships', (SELECT count(*) FROM {t} ch WHERE ch.{c} IS NOT NULL AND "
       f"NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = ch.{c}))" for t, c, pt, pc in RELATIONSHIPS]
) + """
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM suite
"""
