"""Merging small files of stored tables and removing versions that nobody reads.

A table is rewritten only if one of its partitions or buckets holds two files
that fit into one of the target size. The new version is complete before readers
are switched to it. So every table stays readable, a stopped run leaves nothing
but another unread version, and a second run finds nothing to do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.storage import Lake

TARGET_SIZE = 128 << 20
_REPORT = "table_name string, row_count bigint, files_before bigint, files_after bigint, versions_left bigint"


def _place(path: Column) -> Column:
    """A file's folder, which is its partition, and the bucket at the end of its name."""
    return F.concat_ws("#", F.regexp_extract(path, "^(?:file:/*)?(.*)/", 1), F.regexp_extract(path, r"_([0-9]+)\.c[0-9]+[^/]*$", 1))


def file_groups(lake: Lake, name: str) -> DataFrame:
    """Per partition or bucket of the served version: its ``place``, files, bytes, and the bytes of its two smallest files.

    Only the listing is read, by tasks. No file is opened.
    """
    location = lake.description(lake.current_version(name))["Location"]
    files = (lake.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
             .load(location).select(_place(F.col("_metadata.file_path")).alias("place"), "length"))
    sizes = F.sort_array(F.collect_list("length"))
    return files.groupBy("place").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.slice(sizes, 1, 2).alias("_least")).select(
        "place", "files", "bytes", F.when(F.size("_least") == 2, F.col("_least")[0] + F.col("_least")[1]).alias("two_smallest"))


def _tasks(groups: list[tuple[str, int, int]], target: int, at_once: int) -> list[tuple[str, int, int]]:
    """The first task and the number of tasks for each (place, files, bytes).

    A task writes about ``target`` bytes: a part of a large place, or several small places. Small tables are
    still spread over ``at_once`` tasks.
    """
    capacity = max(1, min(target, sum(size for _, _, size in groups) // at_once))
    out, task, filled = [], 0, 0
    for place, files, size in sorted(groups):
        parts = max(1, min(files, size // target))
        if filled and (parts > 1 or filled + size > capacity):
            task, filled = task + 1, 0
        out.append((place, task, parts))
        if parts > 1:
            task += parts
        else:
            filled += size
    return out


def pack(lake: Lake, name: str, target_size: int = TARGET_SIZE) -> tuple[int, int]:
    """Rewrite a table until no partition or bucket holds two files that are together smaller than ``target_size``.

    Merged files may turn out smaller than their parts, hence the repetition; each one leaves fewer files.
    Returns the number of files before and after.
    """
    before = None
    while True:
        groups = file_groups(lake, name).collect()  # one row per partition and bucket
        files = sum(g.files for g in groups)
        before = files if before is None else before
        if all(g.two_smallest is None or g.two_smallest >= target_size for g in groups):
            return before, files
        version = lake.current_version(name)
        tasks = _tasks([(g.place, g.files, g.bytes) for g in groups], target_size, lake.spark.sparkContext.defaultParallelism)
        places = lake.spark.createDataFrame(tasks, "_place string, _task int, _parts int")
        columns = lake.table(name).columns
        rows = lake.table(version).select(*columns, _place(F.col("_metadata.file_path")).alias("_place")).join(
            F.broadcast(places), "_place", "left")  # files that came in since the listing are kept as well
        part = F.pmod(F.xxhash64(*columns), F.coalesce("_parts", F.lit(1))).cast("int")
        task = F.coalesce("_task", F.lit(0)) + part
        rows = rows.repartitionById(max(first + parts for _, first, parts in tasks), task).select(*columns)
        packed = lake.write_version(rows, name, lake.layout(name), lake.description(version)["Provider"], as_distributed=True)
        lake.serve(name, packed)
        lake.drop_versions([version])


def maintain(lake: Lake, target_size: int = TARGET_SIZE) -> DataFrame:
    """Pack every served table and drop its unread versions; returns rows, files before and after, and versions left per table."""
    files = {}
    for name in lake.names():
        lake.drop_versions(lake.superseded(name))
        files[name] = pack(lake, name, target_size)
    rows = [lake.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(before).cast("bigint").alias("files_before"),
        F.lit(after).cast("bigint").alias("files_after"),
        F.lit(len(lake.versions(name))).cast("bigint").alias("versions_left")) for name, (before, after) in files.items()]
    return reduce(DataFrame.unionByName, rows, lake.spark.createDataFrame([], _REPORT))
