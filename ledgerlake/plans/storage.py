"""Lake tables: atomic replacement behind views, partitioned and bucketed layouts, formats.

Each stored table is written as a new versioned table and then exposed under
its plain name by ``CREATE OR REPLACE VIEW``, a single catalog operation, so
readers see either the complete old or the complete new contents. A failed
write leaves the view on the old version. Older versions are dropped only
after the view points at the new one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import run_folder, run_schema_name

# Default file codec per format: uncompressed files.
UNCOMPRESSED = {"parquet": "uncompressed", "orc": "none"}
_VERSION_MARK = "__v"
_SERVED = "served_version"
_NEXT = "next_version"
# The view that names the release which tables published together belong to.
RELEASE = "published_release"
# Finer than the usual number of order dates, so that a task's share follows the size of its rows.
PARTITION_SHARES = 1000


@dataclass(frozen=True)
class Layout:
    """How a table's files are laid out.

    ``partition_by``: one directory per value of that column.
    ``bucket_by``: hash buckets on that column, so later joins and aggregates
    on it can skip the shuffle; used for id columns, where a directory per
    value would create one directory per key.
    """

    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int | None = None


UNPARTITIONED = Layout()


def by_date(column: str) -> Layout:
    return Layout(partition_by=column)


def by_id(column: str, buckets: int | None = None) -> Layout:
    return Layout(bucket_by=column, buckets=buckets)


@dataclass(frozen=True)
class Version:
    """A stored version of a table, and its columns in the order in which readers get them."""

    table: str
    columns: tuple[str, ...]

    def listed(self, known: Sequence[str] | None = None) -> str:
        """The columns for a SELECT; those that aren't ``known`` are null."""
        return ", ".join(f"`{c}`" if known is None or c in known else f"NULL AS `{c}`" for c in self.columns)


def _by_partition(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with those of one partition value in one task, unless they are too many for it.

    Dealing by hash computes ``rows`` once; by range, Spark would compute them a first time to draw the bounds.
    """
    return rows.hint("rebalance", PARTITION_SHARES, column)


@dataclass
class Lake:
    """A catalog schema of lake tables, created at ``location`` when missing."""

    spark: SparkSession
    schema: str
    location: str | None = None
    file_format: str = "parquet"
    codec: str | None = None
    _created: bool = field(default=False, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "lake", **kwargs) -> "Lake":
        """A new schema of its own under the session's checkpoint folder."""
        return cls(spark, run_schema_name(purpose), run_folder(spark, purpose), **kwargs)

    def create(self) -> "Lake":
        if not self._created:
            where = f" LOCATION '{self.location}'" if self.location else ""
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema}`{where}")
            self._created = True
        return self

    def qualified(self, name: str) -> str:
        return f"`{self.schema}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def versions(self, name: str) -> list[str]:
        prefix = name + _VERSION_MARK
        return sorted(t.name for t in self.spark.catalog.listTables(self.schema) if t.name.startswith(prefix))

    def store(self, rows: DataFrame, name: str, layout: Layout = UNPARTITIONED,
              file_format: str | None = None, codec: str | None = None) -> DataFrame:
        """Replace table ``name`` with ``rows`` atomically and return it read back.

        Columns keep their order: the view reselects them, undoing the move of
        a partition column to the end of the files' schema.
        """
        self.create()
        older = self.versions(name)
        self.serve(name, self.write_version(rows, name, layout, file_format, codec))
        self.drop_versions(older)
        return self.table(name)

    def write_version(self, rows: DataFrame, name: str, layout: Layout = UNPARTITIONED, file_format: str | None = None,
                      codec: str | None = None, as_distributed: bool = False) -> Version:
        """Store ``rows`` as a version of ``name`` that no reader sees yet.

        With ``as_distributed``, each task writes the rows that it has, one file for each partition or bucket.
        """
        self.create()
        fmt = file_format or self.file_format
        compression = codec or self.codec or UNCOMPRESSED.get(fmt, "none")
        version = f"{name}{_VERSION_MARK}{time.time_ns()}{uuid.uuid4().hex[:6]}"
        writer_rows = rows
        if as_distributed:
            pass
        elif layout.partition_by:
            writer_rows = _by_partition(rows, layout.partition_by)
        elif layout.bucket_by:
            n = layout.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer_rows = rows.hint("rebalance", n, layout.bucket_by)
        writer = writer_rows.write.format(fmt).option("compression", compression).mode("errorifexists")
        if layout.partition_by:
            writer = writer.partitionBy(layout.partition_by)
        elif layout.bucket_by:
            n = layout.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer = writer.bucketBy(n, layout.bucket_by).sortBy(layout.bucket_by)
        writer.saveAsTable(self.qualified(version))
        return Version(version, tuple(rows.columns))

    def serve(self, name: str, version: Version) -> None:
        """Let readers of ``name`` see a written version."""
        self._set_view(name, f"SELECT {version.listed()} FROM {self.qualified(version.table)}", {_SERVED: version.table})

    def _set_view(self, name: str, query: str, properties: Mapping[str, str]) -> None:
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ({listed}) AS {query}")

    def _set_release(self, release: str) -> None:
        self._set_view(RELEASE, f"SELECT '{release}' AS release", {"release": release})

    def publish(self, versions: Mapping[str, Version]) -> None:
        """Serve written versions of several tables from one moment on.

        First each view takes in the new version beside the old one, then the
        release that they all read is replaced, which is a single catalog
        operation. A stop at any point leaves either all old or all new
        contents visible. A table published for the first time is empty until
        then. Older versions are dropped afterwards.
        """
        if not self.exists(RELEASE):
            self._set_release("none")
        release = uuid.uuid4().hex
        older = [v for name, new in versions.items() for v in self.versions(name) if v != new.table]
        published = f"(SELECT release FROM {self.qualified(RELEASE)})"
        for name, new in versions.items():
            query = f"SELECT {new.listed()} FROM {self.qualified(new.table)} WHERE {published} = '{release}'"
            properties = {_NEXT: new.table, "release": release}
            if served := self.current_version(name):
                known = self.table(served).columns
                query = (f"SELECT {new.listed(known)} FROM {self.qualified(served)} WHERE {published} <> '{release}' "
                         f"UNION ALL {query}")
                properties[_SERVED] = served
            self._set_view(name, query, properties)
        self._set_release(release)
        for name, new in versions.items():
            self.serve(name, new)
        self.drop_versions(older)

    def drop_versions(self, versions: list[str]) -> None:
        for version in versions:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(version)}")

    def append(self, rows: DataFrame, name: str) -> None:
        """Append rows to the current version of ``name`` in place (columns by name)."""
        target = self.qualified(self.current_version(name))
        order = [f.name for f in self.spark.table(target).schema.fields]
        rows.select(*order).write.insertInto(target, overwrite=False)
        self.spark.catalog.refreshTable(target)

    def put_partitions(self, rows: DataFrame, name: str) -> None:
        """Write ``rows`` into the partitions of ``name`` that they belong to. Whatever those held is replaced."""
        target = self.qualified(self.current_version(name))
        order = [f.name for f in self.spark.table(target).schema.fields]
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        rows.select(*order).write.insertInto(target, overwrite=True)
        self.spark.catalog.refreshTable(target)

    def rewrite_partitions(self, name: str, rows: DataFrame, column: str, affected: DataFrame) -> None:
        """Replace, in place, the partitions of ``name`` whose ``column`` value is in ``affected``.

        ``rows`` holds the complete new contents of those partitions. They are
        staged first (so the rewrite does not read the files it replaces), then
        written with dynamic partition overwrite, which touches only the
        partitions present in ``rows``; affected partitions left without rows
        are dropped. Other partitions are not rewritten.
        """
        target = self.qualified(self.current_version(name))
        order = [f.name for f in self.spark.table(target).schema.fields]
        staged_name = f"{name}__staged{uuid.uuid4().hex[:12]}"
        rows.select(*order).write.format(self.file_format).saveAsTable(self.qualified(staged_name))
        staged = self.table(staged_name)
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        _by_partition(staged, column).write.insertInto(target, overwrite=True)
        present = staged.select(column).distinct()
        wanted = affected.select(column).distinct()
        emptied = wanted.join(present, wanted[column].eqNullSafe(present[column]), "left_anti")
        # One row per partition value at most: bounded by the number of partitions.
        for row in emptied.collect():
            value = "null" if row[0] is None else f"'{row[0]}'"
            self.spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION (`{column}` = {value})")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(staged_name)}")
        self.spark.catalog.refreshTable(target)

    def current_version(self, name: str) -> str | None:
        """The version that the view serves. A newer one may be left from a run that stopped before the swap."""
        if not self.exists(name):
            return None
        found = self._properties(name)
        if _NEXT in found and found["release"] == self._properties(RELEASE)["release"]:
            return found[_NEXT]
        return found.get(_SERVED)

    def _properties(self, view: str) -> dict[str, str]:
        return {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(view)}").collect()}

    def superseded(self, name: str) -> list[str]:
        """Versions that no reader sees: older ones, and those of runs that stopped before the swap."""
        served = self.current_version(name)
        return [version for version in self.versions(name) if version != served]

    def names(self) -> list[str]:
        """The tables that are served under a plain name."""
        found = [t.name for t in self.spark.catalog.listTables(self.schema) if _VERSION_MARK not in t.name]
        return sorted(name for name in found if self.current_version(name))

    def description(self, version: str) -> dict[str, str]:
        """What the catalog knows of a stored version, such as its location, format and number of buckets."""
        return {r[0]: r[1] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(version)}").collect()}

    def layout(self, name: str) -> Layout:
        """How the files of the served version are laid out."""
        version = self.current_version(name)
        columns = self.spark.catalog.listColumns(f"{self.schema}.{version}")
        buckets = self.description(version).get("Num Buckets")
        return Layout(next((c.name for c in columns if c.isPartition), None), next((c.name for c in columns if c.isBucket), None),
                      int(buckets) if buckets else None)

    def partitions(self, name: str) -> DataFrame:
        """The stored partitions of the table's current version."""
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified(self.current_version(name))}")


def resolve_schema_name(default_schema: str, custom_schema: str | None = None) -> str:
    """The custom schema name, trimmed, when given; else the default. Never a suffix."""
    if custom_schema is None:
        return default_schema
    return custom_schema.strip()


def schema_routed_write(spark: SparkSession, tables: dict[str, DataFrame], default_schema: str,
                        custom_schema: str | None = None, location: str | None = None) -> DataFrame:
    """Store each table in the resolved schema, created at ``location`` if missing.

    Returns one row per table: its name, the resolved schema and the stored
    row count, counted from the stored table.
    """
    lake = Lake(spark, resolve_schema_name(default_schema, custom_schema), location).create()
    frames = []
    for name, rows in tables.items():
        stored = lake.store(rows, name)
        frames.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(lake.schema).alias("schema_name"), "row_count"
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def schema_location(spark: SparkSession, schema: str) -> str:
    """Where a schema stores its tables."""
    rows = spark.sql(f"DESCRIBE SCHEMA `{schema}`").collect()
    found = {r[0]: r[1] for r in rows}
    return found.get("Location", "")


# DuckDB statement of what the schema-routed write reports for the raw tables.
SCHEMA_ROUTED_WRITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'shop_raw' AS schema_name, count(*) AS row_count FROM {t}"
    for t in ("raw_customers", "raw_orders", "raw_payments")
)
