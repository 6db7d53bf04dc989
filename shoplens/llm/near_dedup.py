"""Near-duplicate documents: circulant MinHash, banding and exact verification.

A document is the set of its distinct five-word shingles. Two permutations give
the whole signature: the first places each shingle on a ring, the second is a
table read from that place on, once for each circular shift. Documents that
agree in a band of the signature are compared on their full sets. Equal sets are
merged before that, and the members of a band are compared with its first member
before others, so that a group of copies costs a row per member, not per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.graph import connected_components, settled
from shoplens.llm.wanted import maybe_wanted
from shoplens.llm.workers import map_batches

SHINGLE = 5
MIN_PERCENT = 75
#: A pair at the threshold shares at least one of 40 bands of 5 rows with probability 0.99998.
BANDS, ROWS = 40, 5
RING = 1 << 20
#: One bit of each signature value, in so many words: pairs that differ in more than MAX_DIFFERENT of the bits are not
#: compared on their sets. At the threshold an eighth of the bits differs, and this limit is five deviations away.
BIT_WORDS = 4
MAX_DIFFERENT = 48
#: Of sets up to this size, 32 bits of each shingle go with the signature. They are compared while joining, because a
#: large group of edited copies has very many pairs just below the threshold.
SMALL_SET = 256
CHUNK = 4096


def shingle_sets(values: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of each row's distinct shingles, sorted within the row, the row of each, and the number of rows.

    A text with fewer words than a shingle has one, its whole sequence of words; a text without words has none.
    """
    words = tb.split_words(values, lower=True)
    hashes, counts = words.hashes(), words.counts()
    found, at = tb.windows(hashes, words.row, SHINGLE)
    parts, rows = [found], [words.row[at]]
    for n in range(1, SHINGLE):
        short = counts[words.row] == n
        found, at = tb.windows(hashes[short], words.row[short], n)
        parts.append(found)
        rows.append(words.row[short][at])
    found, row = np.concatenate(parts), np.concatenate(rows)
    order = np.argsort(found)
    order = order[np.argsort(row[order].astype(np.uint16 if words.n_rows < 1 << 16 else np.int64), kind="stable")]
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], row[new], words.n_rows


def circulant_signatures(found: np.ndarray, row: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """``size`` minima per row: of the second permutation's table, shifted by 0, 1, 2, ... places."""
    table = np.random.default_rng(1).permutation(RING).astype(np.uint32)
    shifts = np.lib.stride_tricks.sliding_window_view(np.concatenate([table, table[:size]]), size)
    place = (tb.mix(found ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(44)).astype(np.int64)
    out = np.full((n_rows, size), RING, np.uint32)
    for at in range(0, len(found), CHUNK):
        mine = row[at : at + CHUNK]
        first = np.flatnonzero(np.concatenate([[True], mine[1:] != mine[:-1]]))
        least = np.minimum.reduceat(shifts[place[at : at + CHUNK]], first, axis=0)
        out[mine[first]] = np.minimum(out[mine[first]], least)
    return out


BITS = [f"bits_{k}" for k in range(BIT_WORDS)]


def _low_bits(signature: np.ndarray) -> np.ndarray:
    """The lowest bit of every signature value, packed into ``BIT_WORDS`` integers per row."""
    bits = np.packbits((signature.reshape(len(signature), BANDS * ROWS) & np.uint64(1)).astype(np.uint8), axis=1)
    return np.pad(bits, ((0, 0), (0, 8 * BIT_WORDS - bits.shape[1]))).view(np.int64)


def _small_sets(found: np.ndarray, edges: np.ndarray) -> pa.Array:
    """32 bits of each of a row's shingles if there are at most ``SMALL_SET``, else null."""
    sizes = np.diff(edges)
    large = sizes > SMALL_SET
    offsets = np.concatenate([[0], np.cumsum(np.where(large, 0, sizes))]).astype(np.int32)
    values = found[np.repeat(~large, sizes)].astype(np.uint32).view(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=pa.array(large))


def _similar(a: str, b: str) -> Column:
    """Whether two shingle sets reach the threshold; null if either is null."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= MIN_PERCENT * (F.size(a) + F.size(b) - common)


def _sketch(batches):
    for batch in tb.slices(batches, "text"):
        found, row, n = shingle_sets(batch.column("text"))
        signature = circulant_signatures(found, row, n, BANDS * ROWS).astype(np.uint64).reshape(n, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS)).copy()
        for k in range(ROWS):
            keys = tb.mix(keys * np.uint64(tb.MULTIPLIER) + signature[:, :, k])
        sums = np.concatenate([[np.uint64(0)], np.cumsum(tb.mix(found))])
        edges = np.searchsorted(row, np.arange(n + 1))
        yield {
            "id": batch.column("id"), "n_shingles": np.diff(edges), "set_hash": (sums[edges[1:]] - sums[edges[:-1]]).view(np.int64),
            "small_set": _small_sets(found, edges),
            **dict(zip(BITS, _low_bits(signature).T)),
            "bands": pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), keys.reshape(-1).view(np.int64)),
        }


def _sets(batches):
    for batch in tb.slices(batches, "text"):
        found, row, n = shingle_sets(batch.column("text"))
        edges = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
        yield {"id": batch.column("id"), "shingles": pa.ListArray.from_arrays(edges, found.view(np.int64))}


def _candidates(members: DataFrame, small_sets: DataFrame | None = None) -> DataFrame:
    """Pairs (``a``, ``b``) of members of a band that may be similar and are still in different components.

    Without ``small_sets`` each member is paired with the band's first only, else with every other. Sizes and signature bits are tested while joining,
    so that documents that merely share a passage make no rows.
    """
    spread = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("first"))
    open_ = members.join(spread.filter("low < high"), "band").drop("low", "high")
    if small_sets is None:
        heads, exact = open_.filter(F.col("id") == F.col("first")), F.lit(True)
    else:
        heads = open_ = open_.join(small_sets, "id")
        exact = F.col("a.small_set").isNull() | F.col("b.small_set").isNull() | _similar("a.small_set", "b.small_set")
    a, b = heads.alias("a"), open_.alias("b")
    different = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in BITS), F.lit(0))
    alike = 100 * F.least("a.n_shingles", "b.n_shingles") >= MIN_PERCENT * F.greatest("a.n_shingles", "b.n_shingles")
    apart = (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
    pairs = a.join(b, (F.col("a.band") == F.col("b.band")) & apart & alike & (different <= MAX_DIFFERENT) & exact)
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame, kind: str) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    wanted = settled(wanted)
    sets = map_batches(maybe_wanted(texts, "id", wanted, "id").join(wanted, "id", "left_semi"), _sets, f"id {kind}, shingles array<long>")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    return both.filter(_similar("of_a", "of_b")).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets have a Jaccard similarity of 0.75 or more; ``component_id`` is the
    smallest key reachable over links, and ``kept`` marks the document that bears it. Documents without words are
    linked with nothing. Rows with the same key count as one document and share its fate. A row without a key is
    kept, is linked with nothing and has itself, null, as its component.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    sketches = settled(map_batches(texts, _sketch, f"id {kind}, n_shingles long, set_hash long, small_set array<int>, {', '.join(f'{c} long' for c in BITS)}, bands array<long>"))
    texts = texts.filter("id is not null")
    filled = sketches.filter("id is not null and n_shingles > 0")

    equal = filled.groupBy("set_hash", "n_shingles").agg(F.min("id").alias("a"), F.max("id").alias("last"))
    copies = filled.join(equal.filter("a < last"), ["set_hash", "n_shingles"]).filter("id > a")
    links = settled(copies.select("a", F.col("id").alias("b")))
    single = filled.join(links, filled["id"] == links["b"], "left_anti")
    bands = single.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    members = settled(bands.join(shared.select("band"), "band", "left_semi").join(single.select("id", "n_shingles", *BITS), "id"))

    near = settled(_verified(settled(_candidates(members.withColumn("component", F.col("id")))), texts, kind))
    labels = connected_components(near)
    labelled = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rest = _verified(settled(_candidates(labelled, single.select("id", "small_set"))), texts, kind)
    labels = connected_components(links.unionByName(near).unionByName(rest))
    component = F.coalesce("component", F.col("id"))
    return sketches.join(labels, "id", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest key."""
    dropped = near_duplicates(docs, key, text).filter("not kept").select(key).distinct()
    return docs.join(dropped, key, "left_anti").select(*docs.columns)
