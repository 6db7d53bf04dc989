"""Running functions of this package in Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends this package's source to the executors, once per application, so that tasks can import it."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root, name = os.path.split(package)
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="shoplens-code-"), name), "zip", root, name)
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` for a function from record batches to dicts of equally long columns, cast to ``schema``."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(spark_schema)

    def run(batches):
        for columns in function(batches):
            values = [columns[field.name] for field in arrow]
            yield pa.RecordBatch.from_arrays(
                [v.cast(f.type) if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, arrow)],
                names=arrow.names,
            )

    return df.mapInArrow(run, spark_schema)


def free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    return "_" * (max(map(len, docs.columns)) + 1)


def with_rest(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` as two columns, ``rest`` (a struct of the other columns) and ``text``, whatever the columns' names."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(F.struct(*others, F.lit(0).alias(free_name(docs))).alias("rest"), F.col(f"`{text}`").cast("string").alias("text"))


def without_rest(rows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The inverse of ``with_rest``: the columns of ``docs`` in their order."""
    return rows.select(*[F.col("text").alias(text) if c == text else F.col(f"rest.`{c}`").alias(c) for c in docs.columns])
