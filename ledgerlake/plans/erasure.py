"""Erasing names and e-mail addresses of deleted customers from every stored table.

Tables are found by their columns: those that have a customer's id and any part
of the profile. Rows stay, only the profile becomes null. Tables that hold
nothing more of an erased customer aren't touched, so the job can run again at any time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.changes import PROFILE_COLUMNS, latest_profile_changes
from ledgerlake.plans.storage import Lake


class NotErased(RuntimeError):
    """A stored table still holds the profile of an erased customer."""


def erased_customers(customer_updates: DataFrame) -> DataFrame:
    """Ids whose latest change is a delete."""
    return latest_profile_changes(customer_updates).where("op = 'delete'").select("customer_id")


def _key(columns: list[str]) -> str | None:
    """The column with the customer's id, if a table has one and holds a part of the profile."""
    if not set(columns) & set(PROFILE_COLUMNS):
        return None
    return next((c for c in ("customer_id", "id") if c in columns), None)


def _held(rows: DataFrame, key: str, erased: DataFrame) -> DataFrame:
    """Rows with a name or address of an erased customer."""
    known = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in PROFILE_COLUMNS if c in rows.columns])
    return rows.where(known).join(erased.select(F.col("customer_id").alias(key)), key, "left_semi")


def leftovers(lake: Lake, erased: DataFrame) -> list[str]:
    """Every stored version, read by anyone or not, that still holds the profile of an erased customer."""
    stored = [t.name for t in lake.spark.catalog.listTables(lake.schema) if t.tableType != "VIEW"]
    keys = {name: _key(lake.table(name).columns) for name in stored}
    return sorted(name for name, key in keys.items() if key and not _held(lake.table(name), key, erased).isEmpty())


def erase(lake: Lake, erased: DataFrame) -> None:
    """Erase the profiles of ``erased`` (``customer_id``, each once) from all tables of the lake and drop their older versions.

    Raises ``NotErased`` if a search through all stored versions finds any of them afterwards.
    """
    for name in lake.names():
        rows = lake.table(name)
        if not (key := _key(rows.columns)):
            continue
        lake.drop_versions(lake.superseded(name))
        if _held(rows, key, erased).isEmpty():
            continue
        marked = rows.join(erased.select(F.col("customer_id").alias(key), F.lit(True).alias("_erased")), key, "left")
        blanked = [F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PROFILE_COLUMNS else F.col(c) for c in rows.columns]
        lake.store(marked.select(*blanked), name, lake.layout(name))
    if found := leftovers(lake, erased):
        raise NotErased(", ".join(found))
