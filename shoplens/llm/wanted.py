"""Dropping most unwanted rows of a large table before it is shuffled for a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workers import ship_package

#: Bits of the filter, whatever the number of keys: 8 MB in every task.
FILTER_BITS = 1 << 26


def maybe_wanted(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``column`` may be among ``keys``: all that are, and few others.

    The keys' hashes travel as a bitmap of fixed size. Null is never wanted. Both columns must have the same type.
    """
    ship_package(rows.sparkSession)
    bits = keys.filter(F.col(key).isNotNull()).select(_bit_of(key).alias("bit"))
    mask = F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))")
    words = bits.groupBy(F.shiftright("bit", 6).cast("int").alias("word")).agg(mask.alias("mask")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("mask").to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def known(bit: pa.Array) -> pa.Array:
        at = bit.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return rows.filter(F.col(column).isNotNull()).filter(known(_bit_of(column)))


def _bit_of(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
