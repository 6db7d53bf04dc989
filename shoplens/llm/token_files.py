"""Token-id files: ids of a corpus in document order, as compressed planes with an index.

Ids are cut into blocks of fixed size. A block is transposed, so that equal
bytes (or equal bits) of all its ids lie together, and each plane is compressed
with zstandard on its own. High planes of small ids vanish almost entirely, and
planes that are zero throughout are not stored. Files are Parquet tables with
one row per run of whole documents: their ids and lengths, the blocks' index and
the planes. Any row can be read on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.tokenizing import SLICE_BYTES, encoder_source
from shoplens.llm.workers import map_batches

BLOCK_IDS = 1 << 16
ROW_IDS = 1 << 20
LEVEL = 3

SCHEMA = (
    "shard int, first_id long, n_ids long, doc_lengths array<long>, "
    "blocks array<struct<n_ids: int, bits: boolean, plane_sizes: array<int>>>, planes binary"
)


def encode_blocks(ids: np.ndarray, block_ids: int = BLOCK_IDS, bits: bool = False, level: int = LEVEL) -> tuple[list[dict], bytes]:
    """The index entries and the compressed planes of ``ids`` (unsigned 32-bit), block by block."""
    pack = zstandard.ZstdCompressor(level=level).compress
    index, planes = [], []
    for at in range(0, len(ids), block_ids):
        block = np.ascontiguousarray(ids[at : at + block_ids], "<u4")
        width = int(block.max()).bit_length()
        if bits:
            parts = [np.packbits((block >> k & 1).astype(np.uint8)).tobytes() for k in range(width)]
        else:
            parts = [column.tobytes() for column in block.view(np.uint8).reshape(-1, 4).T[: -(-width // 8)]]
        parts = [pack(part) for part in parts]
        planes += parts
        index.append({"n_ids": len(block), "bits": bits, "plane_sizes": [len(part) for part in parts]})
    return index, b"".join(planes)


def decode_blocks(index: list[dict], planes: bytes) -> np.ndarray:
    """The inverse of ``encode_blocks``."""
    unpack, at, out = zstandard.ZstdDecompressor().decompress, 0, []
    for block in index:
        n = block["n_ids"]
        ids = np.zeros(n, np.uint32)
        for k, size in enumerate(block["plane_sizes"]):
            plane = np.frombuffer(unpack(planes[at : at + size]), np.uint8)
            plane = np.unpackbits(plane, count=n) if block["bits"] else plane
            ids |= plane.astype(np.uint32) << np.uint32(k if block["bits"] else 8 * k)
            at += size
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = 1, bits: bool = False,
) -> None:
    """Tokenizes every text, appends ``end_id`` and writes the ids to the new folder ``path`` in ascending ``key`` order.

    Null and empty texts hold the end id alone. Rows with a null key come first, and rows with equal keys follow
    each other in the order of their texts.
    """
    encoder = encoder_source(docs.sparkSession, tokenizer_path)
    kind = docs.schema[key].dataType.simpleString()

    def write(batches):
        encode, shard, first_id = encoder().encode, TaskContext.get().partitionId(), 0
        keys, lengths, parts, held = [], [], [], 0

        def row():
            nonlocal keys, lengths, parts, held, first_id
            index, planes = encode_blocks(np.concatenate(parts), bits=bits)
            out = {
                "keys": pa.array([keys], pa.list_(key_type)), "shard": [shard], "first_id": [first_id], "n_ids": [held],
                "doc_lengths": [lengths], "blocks": [index], "planes": [planes],
            }
            first_id += held
            keys, lengths, parts, held = [], [], [], 0
            return out

        for batch in tb.slices(batches, "text", SLICE_BYTES):
            key_type = batch.schema.field("key").type
            ids, bounds = encode(batch.column("text"), end_id)
            keys += batch.column("key").to_pylist()
            lengths += np.diff(bounds).tolist()
            parts.append(ids)
            held += len(ids)
            if held >= ROW_IDS:
                yield row()
        if keys:
            yield row()

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    map_batches(ordered, write, f"keys array<{kind}>, {SCHEMA}").write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document of the folder: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian, 32 bits each)."""
    stored = spark.read.parquet(path)
    kind = stored.schema["keys"].dataType.elementType.simpleString()
    # One total per writing task: as few numbers as the write had tasks.
    totals = sorted(tuple(r) for r in stored.groupBy("shard").agg(F.sum("n_ids")).collect())
    before, shard_start = 0, {}
    for shard, n_ids in totals:
        shard_start[shard] = before
        before += n_ids

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                stored = batch.slice(row, 1)
                ids = decode_blocks(stored.column("blocks")[0].as_py(), stored.column("planes")[0].as_py())
                lengths = np.array(stored.column("doc_lengths")[0].as_py(), np.int64)
                edges = np.concatenate([[0], np.cumsum(lengths)])
                first = shard_start[stored.column("shard")[0].as_py()] + stored.column("first_id")[0].as_py()
                offsets = pa.py_buffer((edges * 4).astype(np.int64))
                yield {
                    "key": stored.column("keys")[0].values, "start": first + edges[:-1], "n_tokens": lengths,
                    "ids": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(ids.astype("<u4"))]),
                }

    return map_batches(stored, read, f"key {kind}, start long, n_tokens long, ids binary").withColumnRenamed("key", key)
