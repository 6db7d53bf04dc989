"""Packing tokenized documents into training sequences of even attention cost.

A sequence's cost is linear plus quadratic in the length of each document piece
in it. Every task packs its own documents in groups of bounded size, so packing
needs no shuffle, and a rerun of a task gives the same sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.tokenizing import PART_BYTES, encoder_source
from shoplens.llm.workers import map_batches

CAPACITY = 2048
#: Sequences that are filled together; a larger group balances better and holds more ids in memory.
GROUP = 256
LINEAR_COST = 1.0
#: Cost of one pair of tokens that attend to each other, in units of one token's linear cost.
QUADRATIC_COST = 1 / 2048

SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balance(lengths: np.ndarray, capacity: int, linear: float = LINEAR_COST, quadratic: float = QUADRATIC_COST) -> list[tuple[int, int, int, int, int]]:
    """Places pieces of the given lengths (each at most ``capacity``) into as few sequences as hold them.

    Longest first, each piece goes to the cheapest sequence with room for it; if none has room, it is cut and
    fills the cheapest open sequence. Returns (piece, start in the piece, length, sequence, offset) rows.
    """
    n = -(-int(lengths.sum()) // capacity)
    cost, room = np.zeros(n), np.full(n, capacity)
    placed = []
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            target = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            size = min(left, int(room[target]))
            placed.append((int(piece), start, size, target, capacity - int(room[target])))
            cost[target] += linear * size + quadratic * size * size
            room[target] -= size
            start, left = start + size, left - size
    return placed


def pack_documents(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = 1,
    capacity: int = CAPACITY, group: int = GROUP,
) -> DataFrame:
    """One row per document piece: ``key``, its ``start`` and ``length`` in the document's ids, the document's
    ``doc_tokens``, the ``sequence_id`` and ``offset`` it is packed at, and its ``ids`` (little-endian, 32 bits each).

    Every document's ids end with ``end_id``. Full stretches of ``capacity`` ids are sequences of their own; the
    remainders are balanced by ``balance``. At most one sequence's worth of room stays empty per group. Null and
    empty texts hold the end id alone, and repeated rows are packed as documents of their own.
    """
    encoder = encoder_source(docs.sparkSession, tokenizer_path)
    kind = docs.schema[key].dataType.simpleString()

    def pack(batches):
        encode, next_id = encoder().encode, TaskContext.get().partitionId() << 33
        waiting, held = [], 0

        def rows(pieces):
            keys, *values = zip(*pieces)
            names = ("start", "length", "doc_tokens", "sequence_id", "offset", "ids")
            return {"key": pa.array(keys, key_type), **dict(zip(names, values))}

        def filled():
            nonlocal next_id, waiting, held
            lengths = np.array([len(ids) for *_, ids in waiting], np.int64)
            pieces = []
            for piece, at, size, sequence, offset in balance(lengths, capacity):
                name, start, total, ids = waiting[piece]
                pieces.append((name, start + at, size, total, next_id + sequence, offset, ids[at : at + size].tobytes()))
            next_id += -(-held // capacity)
            waiting, held = [], 0
            return rows(pieces)

        for batch in tb.slices(batches, "text", PART_BYTES):
            key_type = batch.schema.field("key").type
            ids, bounds = encode(batch.column("text"), end_id)
            whole = []
            for name, first, last in zip(batch.column("key").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                total = last - first
                rest = total // capacity * capacity
                for start in range(0, rest, capacity):
                    whole.append((name, start, capacity, total, next_id, 0, ids[first + start : first + start + capacity].tobytes()))
                    next_id += 1
                if rest < total:
                    waiting.append((name, rest, total, ids[first + rest : last].copy()))
                    held += total - rest
                if held >= group * capacity:
                    yield filled()
            if whole:
                yield rows(whole)
        if waiting:
            yield filled()

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    return map_batches(rows, pack, f"key {kind}, {SCHEMA}").withColumnRenamed("key", key)
