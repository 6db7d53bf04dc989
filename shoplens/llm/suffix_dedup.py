"""Removing long byte strings that an earlier document already has.

Texts are cut into blocks around content-defined anchors, so that equal strings of
the given length lie in blocks with equal anchors, wherever they stand. Only blocks
whose anchor occurs in several documents matter. Equal blocks are told by their hashes;
the different ones of an anchor are dealt out by anchor, and each shard sorts their
suffixes by induction to find the strings they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.suffix_array import common_prefixes, suffix_array
from shoplens.llm.workers import map_batches

LENGTH = 50
ANCHOR = 16
#: Bits kept of an anchor's hash. Anchors that clash only bring more blocks together, and fewer bits take less shuffling.
ANCHOR_BITS = 48
SLICE_BYTES = 1 << 20
SHARD_BYTES = 4 << 20
#: Hashes looked at together for their minima, few enough to stay in the processor's cache, and the bits that number them.
PART, PLACE_BITS = 1 << 16, 17
ANCHORS_AT_ONCE = 1 << 20
COPIED = np.int64(1)


def last_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the place of the smallest one by its high bits, the last one of equals.

    The low bits are replaced by places, counted from the end, so that a minimum brings its place along.
    """
    low, places = np.uint64((1 << PLACE_BITS) - 1), []
    for begin in range(0, len(hashes) - width + 1, PART):
        part = hashes[begin : begin + PART + width - 1]
        least, size = (part & ~low) | np.arange(len(part), dtype=np.uint64)[::-1], 1
        while size < width:
            step = min(size, width - size)
            least = np.minimum(least[step:], least[:-step])
            size += step
        places.append(begin + len(part) - 1 - (least & low).astype(np.int64))
    return np.concatenate(places)


def anchored_blocks(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Row, anchor hash, first and last string start of each block of a slice of texts.

    A string's anchor is the piece of ``ANCHOR`` bytes in it with the smallest hash, the last one of equals. A block is
    a run of strings with the same anchor, so there are ``length - ANCHOR + 1`` strings in it at most.
    """
    n, width = len(data) - length + 1, length - ANCHOR + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, none
    starts = np.arange(len(data) - ANCHOR + 1)
    hashes = tb.range_hashes(data, starts, starts + ANCHOR)
    at = last_minima(hashes, width)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    inside = np.flatnonzero(np.arange(n) + length <= bounds[row + 1])
    if not len(inside):
        return none, none, none, none
    first = np.concatenate([[True], (np.diff(at[inside]) != 0) | (np.diff(row[inside]) != 0)])
    begins, stops = inside[first], inside[np.append(first[1:], True)]
    return row[begins], (hashes[at[begins]] >> np.uint64(64 - ANCHOR_BITS)).view(np.int64), begins, stops


def block_hashes(data: np.ndarray, anchor: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each block's bytes. Its lowest bit is free: ``COPIED`` marks blocks that a document with a smaller id has too."""
    return ((tb.mix(tb.range_hashes(data, begins, stops + LENGTH) ^ anchor.view(np.uint64)) >> np.uint64(1)) << np.uint64(1)).view(np.int64)


def _anchors(batches):
    """Each document's distinct blocks, by their hashes."""
    for batch in tb.slices(batches, "text", SLICE_BYTES):
        data, bounds = tb.text_bytes(batch.column("text"))
        row, anchor, begins, stops = anchored_blocks(data, bounds)
        content = block_hashes(data, anchor, begins, stops)
        _, first = np.unique(tb.row_keys(content.view(np.uint64), row), return_index=True)
        first.sort()
        yield {"id": batch.column("id").take(pa.array(row[first])), "anchor": anchor[first], "content": content[first]}


def _shared_blocks(batches):
    """The blocks that matter to other documents. Rows come by anchor, content and id.

    Of equal blocks all but the first document's are marked as copied. The first one's is needed, without a mark, only if other
    blocks have its anchor. The last block of one round is looked at again in the next, so a row can come twice.
    """
    parts, waiting, n = [], True, 0
    while waiting:
        batch = next(batches, None)
        waiting = batch is not None
        if waiting:
            parts.append([batch.column(name).to_numpy() for name in ("id", "anchor", "content")])
            n += batch.num_rows
        if not n or (waiting and n < ANCHORS_AT_ONCE):
            continue
        ids, anchor, content = (np.concatenate(columns) for columns in zip(*parts))
        first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])))
        copied = ids > np.repeat(ids[first], np.diff(np.append(first, len(ids))))
        meets = anchor[first][1:] == anchor[first][:-1]
        needed = first[np.append(meets, False) | np.append(False, meets)]
        yield {"id": np.concatenate([ids[copied], ids[needed]]), "content": np.concatenate([content[copied] | COPIED, content[needed]])}
        last = first[-1:]
        parts, n = [[ids[last], anchor[last], content[last]]], 1


def _blocks(batches):
    """What each document's list ``contents`` names: the bytes of blocks to compare, and runs of copied blocks.

    A run has a ``size`` and no bytes.
    """
    for batch in tb.slices(batches, "text", SLICE_BYTES):
        data, bounds = tb.text_bytes(batch.column("text"))
        row, anchor, begins, stops = anchored_blocks(data, bounds)
        content = block_hashes(data, anchor, begins, stops)
        lists = batch.column("contents")
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        listed = tb.row_keys(lists.flatten().to_numpy().view(np.uint64), owner)
        copied = np.flatnonzero(np.isin(tb.row_keys((content | COPIED).view(np.uint64), row), listed))
        keep = np.isin(tb.row_keys(content.view(np.uint64), row), listed)

        ends = stops[copied] + LENGTH
        opens = np.append(True, (begins[copied][1:] > ends[:-1]) | (row[copied][1:] != row[copied][:-1]))[: len(copied)]
        run, last = copied[opens], ends[np.append(opens[1:], True)[: len(copied)]]
        row, anchor, begins, ends = (np.concatenate(pair) for pair in (
            (row[keep], row[run]), (anchor[keep], tb.row_keys(anchor[run].view(np.uint64), begins[run]).view(np.int64)),
            (begins[keep], begins[run]), (stops[keep] + LENGTH, begins[run]),
        ))
        size = np.concatenate([np.zeros(keep.sum(), np.int64), last - begins[len(begins) - len(run) :]])
        flat, edges = gather_ranges(data, begins, ends)
        yield {
            "id": batch.column("id").take(pa.array(row)), "anchor": anchor, "at": begins - bounds[row], "size": size,
            "block": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(flat)]),
        }


def gather_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ranges one after the other, and their bounds."""
    sizes = ends - starts
    edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return data[np.arange(edges[-1]) + np.repeat(starts - edges[:-1], sizes)], edges


def first_owners(data: np.ndarray, bounds: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every byte position of a shard's blocks: the smallest owner of a block with the ``LENGTH`` bytes from there.

    Positions without as many bytes left in their block have their own block's owner.
    """
    block = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(data)) + block
    # Two symbols that no UTF-8 text has after the shift: 1 ends a block, 0 the shard.
    text = np.ones(len(data) + len(bounds), np.uint8)
    text[place] = data + np.uint8(2)
    text[-1] = 0
    order = suffix_array(text, depth=LENGTH + 12)
    shared = common_prefixes(np.append(text, np.zeros(LENGTH, np.uint8)), order, LENGTH)
    position = np.full(len(text), -1)
    position[place] = np.where(np.arange(len(data)) + LENGTH <= bounds[block + 1], np.arange(len(data)), -1)
    full = position[order] >= 0
    at, new = position[order][full], ~shared[order][full]
    least = owner[block]
    if len(at):
        new[0] = True
        group = np.cumsum(new) - 1
        least[at] = np.minimum.reduceat(owner[block[at]], np.flatnonzero(new))[group]
    return least


def _shared_spans(batches: Iterator[pa.RecordBatch]):
    """Spans of each block that documents with smaller ids have too, and the runs of copied blocks. Rows come by anchor and id.

    If an anchor's rows go on in the next slice, the first row of each of its distinct blocks goes along.
    """
    carried = None
    for batch in tb.slices(batches, "block", SHARD_BYTES):
        size = batch.column("size").to_numpy()
        runs = batch.filter(pa.array(size > 0))
        if runs.num_rows:
            start = runs.column("at").to_numpy()
            yield {"id": runs.column("id"), "start": start, "end": start + runs.column("size").to_numpy()}
        batch = batch.filter(pa.array(size == 0))
        if not batch.num_rows:
            continue
        known = carried.num_rows if carried is not None else 0
        rows = pa.Table.from_batches([carried, batch] if known else [batch]).combine_chunks()
        ids, anchor = rows["id"].to_numpy(), rows["anchor"].to_numpy()
        data, bounds = tb.text_bytes(rows["block"].chunk(0))
        rank = np.unique(ids, return_inverse=True)[1]
        content = tb.mix(tb.range_hashes(data, bounds[:-1], bounds[1:]) ^ anchor.view(np.uint64))
        by_rank = np.argsort(rank, kind="stable")
        _, first, same = np.unique(content[by_rank], return_index=True, return_inverse=True)
        first, which = by_rank[first], np.empty(len(rows), np.int64)
        which[by_rank] = same
        flat, edges = gather_ranges(data, bounds[first], bounds[first + 1])
        least = first_owners(flat, edges, rank[first])

        n_starts = np.diff(bounds) - LENGTH + 1
        owners, row_edges = gather_ranges(least, edges[which], edges[which] + n_starts)
        row = np.repeat(np.arange(len(rows)), n_starts)
        earlier = np.flatnonzero(owners < rank[row])
        earlier = earlier[row[earlier] >= known]
        # The strings of a block overlap, so what is removed of it is one span.
        hit, begins = np.unique(row[earlier], return_index=True)
        if len(hit):
            offset = earlier - row_edges[row[earlier]]
            at = rows["at"].to_numpy()[hit]
            ends = np.append(begins[1:], len(earlier)) - 1
            yield {"id": rows["id"].combine_chunks().take(pa.array(hit)), "start": at + offset[begins], "end": at + offset[ends] + LENGTH}
        last = first[anchor[first] == anchor[-1]]
        carried = rows.take(pa.array(np.sort(last))).combine_chunks().to_batches()[0]


def _cut(batches):
    for batch in tb.slices(batches, "text", SLICE_BYTES):
        data, bounds = tb.text_bytes(batch.column("text"))
        spans = batch.column("spans")
        row = np.repeat(np.arange(batch.num_rows), spans.fill_null([]).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        flat = spans.flatten()
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, bounds[row] + flat.field("start").to_numpy(), 1)
        np.add.at(edge, bounds[row] + flat.field("end").to_numpy(), -1)
        gone = np.cumsum(edge[:-1]) > 0
        sizes = np.diff(bounds)
        whole = batch.column("is_copy").to_numpy(zero_copy_only=False).astype(bool) & (sizes >= LENGTH)
        gone |= np.repeat(whole, sizes)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        first = bounds[:-1][sizes > 0]
        opens[first] = gone[first]
        removed, runs = (np.concatenate([[0], np.cumsum(mask)]) for mask in (gone, opens))
        edges = (bounds - removed[bounds]).astype(np.int64)
        yield {
            "id": batch.column("id"), "n_bytes": sizes, "n_removed": np.diff(removed[bounds]), "n_spans": np.diff(runs[bounds]),
            "kept": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data[~gone]))]),
        }


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Every byte goes that lies in a string of 50 bytes which also starts in a document with a smaller integer key.
    Strings are judged on the texts as given, and never reach over a document's end. Null texts are empty. Rows with
    equal keys are one another's equals: neither removes anything from the other. A row without a key keeps its
    text and takes nothing from others.
    """
    kind = docs.schema[key].dataType.simpleString()
    every = docs.select(F.col(f"`{key}`").alias("id"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    texts = every.filter("id is not null")

    digest = [F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size")]
    digests = texts.select("id", *digest)
    groups = digests.groupBy("hash", "size").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    copies = digests.join(groups, ["hash", "size"]).filter("id > first").select("id").distinct()

    # Whatever a copy has in common with others, its first original has too.
    single = texts.join(copies, "id", "left_anti")
    anchors = map_batches(single, _anchors, f"id {kind}, anchor long, content long")
    by_anchor = anchors.repartition("anchor").sortWithinPartitions("anchor", "content", "id")
    shared = map_batches(by_anchor, _shared_blocks, f"id {kind}, content long")
    lists = shared.groupBy("id").agg(F.collect_list("content").alias("contents"))
    blocks = map_batches(single.join(lists, "id"), _blocks, f"id {kind}, anchor long, at long, size long, block binary")
    ordered = blocks.repartition("anchor").sortWithinPartitions("anchor", "id")
    spans = map_batches(ordered, _shared_spans, f"id {kind}, start long, end long")
    spans = spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    found = texts.join(spans, "id", "left").join(copies.withColumn("is_copy", F.lit(True)), "id", "left")
    none = F.expr("cast(array() as array<struct<start: long, end: long>>)")
    found = found.select("id", "text", F.coalesce("spans", none).alias("spans"), F.coalesce("is_copy", F.lit(False)).alias("is_copy"))
    rest = every.filter("id is null").select("id", "text", none.alias("spans"), F.lit(False).alias("is_copy"))
    return map_batches(found.unionByName(rest), _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", key)
