"""Reading the shop's datasets from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per dataset. Reads are cast to the
declared types column by column. Nested lists and maps keep their stored
field types until an operator extracts a field, because a cast of a whole
nested column stops Parquet from reading only the fields a query uses;
operators that return whole rows call ``conform(..., nested=True)`` last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from shoplens.schemas import TABLES
from shoplens.sources import store


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _is_nested_collection(dtype) -> bool:
    return isinstance(dtype, (ArrayType, MapType))


def conform(df: DataFrame, name: str, nested: bool = False) -> DataFrame:
    """Casts columns to the declared types of dataset ``name``; absent columns become nulls.

    With ``nested=False`` list and map columns keep their stored element types.
    Structs are cast field-wise, which keeps nested pruning.
    """
    schema: StructType = TABLES[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source_type = present[field.name]
        c = F.col(field.name)
        if source_type != field.dataType and (nested or not _is_nested_collection(field.dataType)):
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


class ShopTables:
    """Lazily opened datasets of one folder, with declared top-level types: ``tables.sessions``, ``tables["users"]``.

    The folder holds ``<name>.parquet`` tables, or it is a store such as ``ingest_json`` writes; of a store, the
    version that was the latest when the object was made is read.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.version = store.latest_version(spark, data_dir)

    def as_stored(self, name: str) -> DataFrame:
        """The dataset with the columns and types of its files."""
        stored = self.version is not None
        path = store.table_path(self.data_dir, self.version, name) if stored else table_path(self.data_dir, name)
        return self.spark.read.parquet(path)

    def __getitem__(self, name: str) -> DataFrame:
        return conform(self.as_stored(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self[name]
        raise AttributeError(name)
