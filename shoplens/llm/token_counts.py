"""Token counts of whole documents, without making their ids.

A text is cut into pre-tokens, the stretches that a tokenizer never merges
across. The tokenizer counts each distinct pre-token of the corpus once. The
most frequent ones, a fixed number, travel to the tasks, which add them up while
they read; only the others are joined to their documents, so that no word can
gather a large share of the rows in one task.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.graph import settled
from shoplens.llm.tokenizing import split_points
from shoplens.llm.workers import map_batches

#: Pre-tokens that tasks count on their own: 12 bytes each.
FREQUENT = 1 << 16
#: Distinct pre-tokens a task gathers before it passes them on.
HELD = 1 << 19


def special_pattern(definition: str) -> re.Pattern[bytes] | None:
    """A pattern for the special strings of a tokenizer's definition, or None if it has none."""
    added = json.loads(definition).get("added_tokens") or []
    if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
        raise ValueError("special strings that depend on their neighbours are not supported")
    strings = sorted((token["content"].encode() for token in added), key=len, reverse=True)
    return re.compile(b"|".join(map(re.escape, strings))) if strings else None


def _special_spans(data: np.ndarray, bounds: np.ndarray, pattern: re.Pattern[bytes]) -> list[tuple[int, int]]:
    """Where special strings stand, from left to right within each row."""
    text, at, spans = data.tobytes(), 0, []
    while found := pattern.search(text, at):
        end = int(bounds[np.searchsorted(bounds, found.start(), side="right")])
        if found.end() > end:
            found = pattern.search(text, found.start(), end)
        if found:
            spans.append(found.span())
        at = found.end() if found else end
    return spans


def pre_tokens(values: pa.Array, pattern: re.Pattern[bytes] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rows' bytes, the bounds of all pre-tokens in them, the row of each, and the rows' sizes in bytes.

    Every special string is a pre-token of its own.
    """
    data, bounds = tb.text_bytes(values)
    cuts = split_points(data, bounds)
    if pattern and (spans := _special_spans(data, bounds, pattern)):
        starts, ends = np.array(spans).T
        inside = np.searchsorted(starts, cuts, side="left") > np.searchsorted(ends, cuts, side="right")
        cuts = np.union1d(cuts[~inside], np.concatenate([starts, ends[ends < len(data)]]))
    return data, np.append(cuts, len(data)), np.searchsorted(bounds, cuts, side="right") - 1, np.diff(bounds)


def _merged(parts: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Hashes, counts and strings with each hash once."""
    hashes, counts = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return distinct, np.bincount(which, counts).astype(np.int64), pa.concat_arrays([part[2] for part in parts]).take(pa.array(first))


def _distinct_pieces(pattern: re.Pattern[bytes] | None):
    def run(batches):
        parts, held = [], 0
        for batch in tb.slices(batches, "text"):
            data, edges, _, _ = pre_tokens(batch.column("text"), pattern)
            hashes, first, counts = np.unique(tb.range_hashes(data, edges[:-1], edges[1:]), return_index=True, return_counts=True)
            offsets, strings = pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
            pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, offsets, strings).take(pa.array(first))
            parts.append((hashes, counts, pieces))
            held += len(hashes)
            if held >= HELD:
                parts = [_merged(parts)]
                held = len(parts[0][0])
                if held >= HELD // 2:
                    yield dict(zip(("hash", "n", "piece"), (parts[0][0].view(np.int64), *parts[0][1:])))
                    parts, held = [], 0
        if held:
            hashes, counts, pieces = _merged(parts)
            yield {"hash": hashes.view(np.int64), "n": counts, "piece": pieces}

    return run


def _piece_sizes(definition):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in tb.slices(batches, "piece"):
            encoded = tokenizer.encode_batch_fast(batch.column("piece").to_pylist(), add_special_tokens=False)
            yield {"hash": batch.column("hash"), "n": batch.column("n"), "n_tokens": [len(e) for e in encoded]}

    return run


def _known_and_rest(pattern: re.Pattern[bytes] | None, frequent):
    """Each row's tokens in frequent pre-tokens, and how often it has each of the others."""

    def run(batches):
        hashes, sizes = frequent.value
        for batch in tb.slices(batches, "text"):
            data, edges, row, n_bytes = pre_tokens(batch.column("text"), pattern)
            found = tb.range_hashes(data, edges[:-1], edges[1:])
            at = np.searchsorted(hashes, found)
            at[at == len(hashes)] = 0
            known = hashes[at] == found if len(hashes) else np.zeros(len(found), bool)
            other, owner = found[~known], row[~known]
            order = np.lexsort((other, owner))
            other, owner = other[order], owner[order]
            new = np.flatnonzero(np.concatenate([[True], (other[1:] != other[:-1]) | (owner[1:] != owner[:-1])])) if len(other) else order
            lists = np.searchsorted(owner[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield {
                "key": batch.column("key"),
                "n_bytes": n_bytes,
                "known": tb.sums_by_row(row[known], sizes[at[known]], batch.num_rows),
                "rest": pa.ListArray.from_arrays(lists, pa.StructArray.from_arrays(
                    [pa.array(other[new].view(np.int64)), pa.array(np.diff(np.append(new, len(other))).astype(np.int32))], ["hash", "n"]
                )),
            }

    return run


def _least_count(sizes: DataFrame, most: int) -> int:
    """A count that at most ``most`` pre-tokens reach, and that nearly so many do.

    Counts are grouped by their powers of two and the next four bits, so the driver sees a few hundred numbers.
    """
    power = F.floor(F.log2("n"))
    step = F.greatest(F.pow(F.lit(2.0), power - 4), F.lit(1.0))
    edge = (F.floor(F.col("n") / step) * step).cast("long")
    total, least = 0, (1 << 63) - 1
    for count, n in sorted(map(tuple, sizes.groupBy(edge.alias("edge")).count().collect()), reverse=True):
        total += n
        if total > most:
            break
        least = count
    return least


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_bytes`` (of UTF-8) and ``n_tokens``.

    Counts are those of the tokenizer file's library for the whole text, without tokens added at its ends. Special
    strings inside a text count as the library takes them by default, as one token. Null and empty texts have no
    tokens. Rows with equal or null keys are counted one by one. Other columns of ``docs`` are ignored.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    pattern, kind = special_pattern(definition), docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))

    pieces = map_batches(texts.select("text"), _distinct_pieces(pattern), "hash long, n long, piece string")
    pieces = pieces.groupBy("hash", "piece").agg(F.sum("n").alias("n"))
    sizes = settled(map_batches(pieces, _piece_sizes(context.broadcast(definition)), "hash long, n long, n_tokens long"))
    top = sizes.filter(F.col("n") >= _least_count(sizes, frequent)).select("hash", "n_tokens").toPandas()
    hashes = top["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    shared = context.broadcast((hashes[order], top["n_tokens"].to_numpy(np.int64)[order]))

    schema = f"key {kind}, n_bytes long, known long, rest array<struct<hash: long, n: int>>"
    counted = settled(map_batches(texts, _known_and_rest(pattern, shared), schema)).withColumn("row", F.monotonically_increasing_id())
    rest = counted.select("row", F.inline("rest")).join(sizes.select("hash", "n_tokens"), "hash")
    rest = rest.groupBy("row").agg(F.sum(F.col("n") * F.col("n_tokens")).alias("others"))
    return counted.join(rest, "row", "left").select(
        F.col("key").alias(key), "n_bytes", (F.col("known") + F.coalesce("others", F.lit(0))).alias("n_tokens")
    )
