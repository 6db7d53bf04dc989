"""Stored tables that are replaced atomically, and key-ordered layouts.

A store is a folder of numbered versions; each version holds one or more
tables::

    <store>/v0000000001/<table>/part-*.parquet
    <store>/_commits/v0000000001/part-*.json      {"version": 1, "batch_id": ...}

A version becomes visible only once its commit record exists, and readers
take the highest committed version, so a run that fails half way leaves the
previous version in place, and a rerun replaces the tables by committing a
new version. The commit record can name the input batch a version applied,
which makes merges idempotent. Nothing is ever deleted: superseded versions
stay until an operator removes them.

``clustered`` stores rows range-partitioned and sorted by key, so Parquet's
per-row-group min/max statistics let key-prefix and key-range filters skip
most of the data.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"
COMMIT_SCHEMA = "version long, batch_id string"

Writer = Callable[[DataFrameWriter], DataFrameWriter]


def _version_name(version: int) -> str:
    return f"v{version:010d}"


def commit_records(spark: SparkSession, store: str) -> DataFrame | None:
    """``version, batch_id`` of every commit of a store; None when it has no commits."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(os.path.join(store, COMMITS))
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, store: str) -> int | None:
    """The highest committed version; None when ``store`` is no store or has no commits."""
    records = commit_records(spark, store)
    return None if records is None else records.agg(F.max("version")).first()[0]


def is_applied(spark: SparkSession, store: str, batch_id: str) -> bool:
    """Whether the application of a batch to the store has been committed."""
    records = commit_records(spark, store)
    return records is not None and not records.where(F.col("batch_id") == batch_id).isEmpty()


def table_path(store: str, version: int, table: str) -> str:
    return os.path.join(store, _version_name(version), table)


def commit_tables(
    store: str,
    tables: dict[str, DataFrame | tuple[DataFrame, Writer]],
    batch_id: str | None = None,
    fmt: str = "parquet",
) -> int:
    """Writes every table as part of the store's next version, then commits them together.

    A table is a DataFrame, or a DataFrame with a function shaping its writer
    (for example ``lambda w: w.partitionBy("month")``). A version folder is
    never reused: a number held by an uncommitted folder (a failed or
    concurrent run) is skipped.
    """
    first = next(iter(tables.values()))
    spark = (first[0] if isinstance(first, tuple) else first).sparkSession
    version = (latest_version(spark, store) or 0) + 1
    while True:
        try:
            _write_version(store, version, tables, fmt)
            break
        except AnalysisException as error:
            if "PATH_ALREADY_EXISTS" not in str(error):
                raise
            # A failed or concurrent run holds this number: take the next one.
            version += 1
    record = spark.range(1).select(
        F.lit(version).cast("long").alias("version"), F.lit(batch_id).cast("string").alias("batch_id")
    )
    record.coalesce(1).write.mode("errorifexists").json(os.path.join(store, COMMITS, _version_name(version)))
    return version


def _write_version(store: str, version: int, tables: dict, fmt: str) -> None:
    for name, spec in tables.items():
        df, shape = spec if isinstance(spec, tuple) else (spec, None)
        w = df.write.mode("errorifexists").format(fmt)
        if shape is not None:
            w = shape(w)
        w.save(table_path(store, version, name))


def commit(df: DataFrame, store: str, writer: Writer | None = None, batch_id: str | None = None, fmt: str = "parquet") -> int:
    """Commits ``df`` as the single table ``data`` of the store's next version."""
    return commit_tables(store, {"data": (df, writer) if writer else df}, batch_id=batch_id, fmt=fmt)


def read_committed(
    spark: SparkSession, store: str, table: str = "data", fmt: str = "parquet", schema=None
) -> DataFrame:
    """A table of the store's latest committed version."""
    version = latest_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"no committed version under {store}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(store, version, table))


def clustered(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``keys``: each output file holds one key range."""
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, store: str, keys: list[str], partition_by: list[str] | None = None) -> int:
    """Commits ``df`` in key order, optionally under partition folders, as the store's next version."""
    shaped = clustered(df, (partition_by or []) + keys)
    return commit(shaped, store, (lambda w: w.partitionBy(*partition_by)) if partition_by else None)
