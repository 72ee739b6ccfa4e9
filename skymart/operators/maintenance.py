"""Keyed maintenance of Parquet tables: upserts, column upserts, insert-if-absent.

Plain Parquet has no MERGE, and Spark refuses to overwrite a path it is
reading. A keyed merge therefore works on the partitions the batch touches:
the touched partitions of the stored table are merged with the batch, the
result is written to a staging folder, and the staged partitions then replace
the stored ones with a dynamic partition overwrite. Untouched partitions are
never read or rewritten. The partition column must be a function of the key
(for example the date of the key's timestamp), so a key always lives in one
partition. One writer per table is assumed; the swap is per partition, not
atomic across partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.stats import first_per_key, null_safe_join

# Tasks at most that share the rows of one partition in latest_by_partition.
SHARES = 8


def merge_by_key(
    current: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] | None = None,
    partition_col: str | None = None,
) -> DataFrame:
    """Rows of ``current`` and ``batch`` with one row per key.

    Without ``order`` batch rows replace current rows with the same key. With
    ``order`` the row with the greatest order tuple wins whichever side it is
    on, which makes replaying a batch a no-op. With ``partition_col`` as well the rows
    are laid out for a table by it (see :func:`latest_by_partition`).
    """
    cols = current.columns
    batch = batch.select(*cols)
    if order is None:
        kept = null_safe_join(current, batch.select(*keys).distinct(), keys, "left_anti")
        return kept.select(*cols).unionByName(batch)
    both = current.unionByName(batch)
    if partition_col:
        return latest_by_partition(both, partition_col, keys, order)
    return first_per_key(both, keys, order, largest=True).select(*cols)


def latest_by_partition(rows: DataFrame, partition_col: str, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` tuple of each key, laid out for a table by ``partition_col``.

    The partition is a function of the key, so rows dealt out by partition and a share of the
    keys have all copies of a key together and few partitions in each task. One shuffle then
    serves both the pick and the write (``write_partitioned`` with ``laid_out``).
    """
    share = F.pmod(F.xxhash64(*keys), F.lit(SHARES)).alias("__share")
    dealt = rows.select("*", share).repartition(partition_col, "__share")
    groups = [partition_col, "__share", *[k for k in keys if k != partition_col]]
    return first_per_key(dealt, groups, order, largest=True).select(*rows.columns)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str], flag: str | None = None) -> DataFrame:
    """Target rows unchanged plus batch rows whose key the target lacks.

    With ``flag`` a boolean column of that name tells which side a row came from.
    """
    cols = target.columns
    stored = target.select(*keys).distinct()
    # Rows that are dealt out by key already aren't shuffled again for a plain join on the key.
    # Only keys with a NULL need the null-safe one, which compares other expressions.
    filled = reduce(and_, [F.col(k).isNotNull() for k in keys])
    new = batch.select(*cols).where(filled).join(stored.where(filled), list(keys), "left_anti").select(*cols)
    new = new.unionByName(null_safe_join(batch.select(*cols).where(~filled), stored.where(~filled), keys, "left_anti"))
    if flag:
        return target.withColumn(flag, F.lit(True)).unionByName(new.withColumn(flag, F.lit(False)))
    return target.unionByName(new)


def upsert_columns(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """On a key in both, take ``update_cols`` from the batch, NULL included (never
    coalesced), and keep the target's other columns; insert batch-only keys whole
    and keep target-only keys."""
    cols = target.columns
    t = target.withColumn("__in_t", F.lit(True))
    b = batch.select(*cols).withColumn("__in_b", F.lit(True))
    b = b.select(*keys, "__in_b", *[F.col(c).alias(f"__b_{c}") for c in cols if c not in keys])
    joined = null_safe_join(t, b, keys, "full")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("__in_b"), F.col(f"__b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("__in_t"), F.col(c)).otherwise(F.col(f"__b_{c}")).alias(c))
    return joined.select(*out)


def write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite", whole: bool = False, laid_out: bool = False) -> None:
    """Write a table partitioned by ``partition_col``. An overwrite replaces the partitions that
    ``df`` has, or with ``whole`` all of them.

    The rows are rebalanced on the partition column first: AQE splits a hot
    partition value over several tasks and packs small ones together, so the
    write is neither skewed nor a flood of small files. Within a task rows are
    sorted by the partition column, so each file is written once. Rows that are
    ``laid_out`` already, with few partitions in each task, are not shuffled again.
    """
    (
        (df if laid_out else rebalance(df, partition_col))
        .sortWithinPartitions(partition_col)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def empty_partitions(spark: SparkSession, path: str, partition_col: str, values: Iterable) -> None:
    """Take all rows from some partitions of the table at ``path``.

    An overwrite leaves partitions without new rows as they are, so each of these gets an
    empty file in place of its old ones.
    """
    for value in values:
        folder = f"{path}/{partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        if table_exists(spark, folder):
            schema = spark.read.parquet(folder).schema
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def touched_partitions(batch: DataFrame, partition_col: str) -> list:
    """Distinct partition values of a batch (a short list: the dates a load touches)."""
    return [r[0] for r in batch.select(partition_col).distinct().collect()]


def rebalance(df: DataFrame, *cols: str) -> DataFrame:
    """Spread rows over tasks by ``cols``, letting AQE split skewed values."""
    return df.hint("rebalance", *cols)


def in_partitions(partition_col: str, values: Iterable) -> Column:
    """Whether a row is in one of the partitions, of which NULL may be one."""
    inside = F.col(partition_col).isin([v for v in values if v is not None])
    return inside | F.col(partition_col).isNull() if None in values else inside


def append_if_absent(spark: SparkSession, path: str, batch: DataFrame, partition_col: str, keys: Sequence[str]) -> None:
    """Add the rows of ``batch`` whose key the partitioned table at ``path`` lacks.

    Stored rows never change by this, so only their keys are read, in the partitions that the
    batch touches, and nothing is written again. ``batch`` is read twice; pass a stored one.
    """
    if table_exists(spark, path):
        touched = in_partitions(partition_col, touched_partitions(batch, partition_col))
        stored = spark.read.parquet(path).where(touched).select(*keys)
        batch = null_safe_join(batch, stored, keys, "left_anti")
    write_partitioned(batch, path, partition_col, mode="append")


def upsert_table(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    partition_col: str,
    staging_path: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    laid_out: bool = False,
) -> DataFrame:
    """Merge ``batch`` into the partitioned Parquet table at ``path``.

    ``merge(current, batch)`` combines the stored rows of the touched
    partitions with the batch (see :func:`merge_by_key`, :func:`upsert_columns`
    and :func:`insert_if_absent`). Only the touched partitions are read (a
    static partition filter on the scan), merged, staged and swapped in; a new
    table is created when ``path`` holds none. ``laid_out`` says that ``merge`` lays
    its rows out for the write (see :func:`latest_by_partition`). Returns the stored table.
    """
    if not table_exists(spark, path):
        write_partitioned(merge(batch.limit(0), batch), path, partition_col, laid_out=laid_out)
        return spark.read.parquet(path)
    stored = spark.read.parquet(path)
    values = touched_partitions(batch, partition_col)
    if not values:
        return stored
    current = stored.where(in_partitions(partition_col, values)).select(*batch.columns)
    merged = merge(current, batch.select(*batch.columns))
    staging_path = f"{staging_path}/{uuid.uuid4().hex}"  # apart from what an earlier call staged
    write_partitioned(merged, staging_path, partition_col, laid_out=laid_out)
    left: set = set()
    if table_exists(spark, staging_path):
        # Each staged file holds one partition value already, so the swap copies
        # files into place without another shuffle.
        # The schema keeps partition values of the type that the batch has.
        staged = spark.read.schema(merged.schema).parquet(staging_path).select(*stored.columns)
        left = set(touched_partitions(staged, partition_col))
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
    empty_partitions(spark, path, partition_col, set(values) - left)
    delete_folder(spark, staging_path)
    return spark.read.parquet(path)


def is_partitioned(spark: SparkSession, path: str, partition_col: str) -> bool:
    """Whether a table with partitions by ``partition_col`` is stored at ``path``."""
    fs, folders = _hadoop_path(spark, f"{path}/{partition_col}=*")
    return bool(fs.globStatus(folders))


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that ``path`` is on, and the path as an object of it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself and no longer needs."""
    fs, folder = _hadoop_path(spark, path)
    fs.delete(folder, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """False when ``path`` is missing or holds no data files.

    Anything else that goes wrong is raised: a table that can't be read just now is still
    there, and a caller that took it for a new one would overwrite it.
    """
    fs, root = _hadoop_path(spark, path)
    if not fs.exists(root):
        return False
    above = len(fs.getFileStatus(root).getPath().toString())
    files = fs.listFiles(root, True)
    while files.hasNext():
        inside = files.next().getPath().toString()[above:].strip("/").split("/")
        # Files of unfinished writes and markers start with an underscore or a dot.
        if not any(part.startswith((".", "_")) for part in inside):
            return True
    return False
