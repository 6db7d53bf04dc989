"""Ranked search for texts over a whole corpus, by bit-sliced Bloom signatures.

Every document has a Bloom signature of its terms and of how often it has them.
A block of documents stores its signatures transposed: one slice holds the same
bit of all its documents, so a few slices, combined, show which documents may
have a term. The weights of those terms, summed, bound each document's score from
above. The best documents by bound are scored exactly and set a threshold for
each search; every document whose bound reaches it is then scored from its text.
All others provably rank lower.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.decontamination import SEPARATORS
from shoplens.llm.graph import settled
from shoplens.llm.wanted import maybe_wanted
from shoplens.llm.workers import map_batches

TOP = 50
#: Documents scored first for each search, as a multiple of those asked for.
FIRST = 4
#: A term enters a signature once for each of these numbers of occurrences that it reaches.
OCCURRENCES = (1, 2, 3, 4, 5, 6, 8, 11, 16)
#: Bits set for each entry, and the least number of bits there are for each.
HASHES, BITS = 6, 12
BLOCK_DOCS, BLOCK_BYTES = 1024, 1 << 19
#: Distinct terms whose document counts a task gathers before it passes them on.
HELD = 1 << 19
#: Bytes of searches that travel to the tasks at once.
SEARCH_BYTES = 1 << 18
#: Documents whose terms are laid out side by side while scoring.
CHUNK = 512


def _entries(hashes: np.ndarray, level: int) -> np.ndarray:
    return tb.mix(hashes + np.uint64((level + 1) * tb.MULTIPLIER & (1 << 64) - 1))


def _places(entries: np.ndarray, width: int) -> np.ndarray:
    """The bits of each entry in a signature of ``width`` (a power of two)."""
    step = (entries >> np.uint64(32)) | np.uint64(1)
    return ((entries[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) & np.uint64(width - 1)).astype(np.int64)


def _term_counts(words: tb.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of every distinct term of a row, in row order."""
    hashes, row = words.hashes(), words.row
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])])) if len(row) else order
    return row[new], hashes[new], np.diff(np.append(new, len(row)))


class _Pending:
    """Documents of similar size that wait for their block to fill up."""

    def __init__(self, width: int):
        self.width, self.room = width, max(8, min(BLOCK_DOCS, 8 * BLOCK_BYTES // width))
        self.keys, self.sizes, self.docs, self.entries = [], [], [], []

    def add(self, key, size: int, entries: np.ndarray) -> None:
        self.docs.append(np.full(len(entries), len(self.keys)))
        self.keys.append(key)
        self.sizes.append(size)
        self.entries.append(entries)

    def row(self, key_type: pa.DataType) -> dict:
        bits = np.zeros((self.width, -(-len(self.keys) // 8) * 8), np.uint8)
        bits[_places(np.concatenate(self.entries), self.width), np.concatenate(self.docs)[:, None]] = 1
        return {
            "keys": pa.array([self.keys], pa.list_(key_type)), "sizes": [self.sizes], "width": [self.width],
            "slices": [np.packbits(bits, axis=1).tobytes()], "terms": [None], "term_docs": [None],
        }


def _signatures(batches):
    waiting: dict[int, _Pending] = {}
    terms, held, key_type = [], 0, None

    def statistics() -> dict:
        hashes, docs = terms[0]
        return {
            "keys": pa.nulls(1, pa.list_(key_type)), "sizes": [None], "width": [None], "slices": [None],
            "terms": [hashes.view(np.int64)], "term_docs": [docs],
        }

    for batch in tb.slices(batches, "text"):
        key_type = batch.schema.field("key").type
        words = tb.split_words(batch.column("text"), SEPARATORS, lower=True)
        row, hashes, n = _term_counts(words)
        levels = [(row[n >= least], _entries(hashes[n >= least], level)) for level, least in enumerate(OCCURRENCES)]
        owner, entries = (np.concatenate([part[k] for part in levels]) for k in (0, 1))
        order = np.argsort(owner, kind="stable")
        entries, edges = entries[order], np.searchsorted(owner[order], np.arange(words.n_rows + 1))
        for k, (key, size) in enumerate(zip(batch.column("key").to_pylist(), words.counts().tolist())):
            if size:
                width = 1 << int((edges[k + 1] - edges[k]) * BITS - 1).bit_length()
                block = waiting.setdefault(width, _Pending(width))
                block.add(key, size, entries[edges[k] : edges[k + 1]])
                if len(block.keys) == block.room:
                    yield waiting.pop(width).row(key_type)
        terms.append(np.unique(hashes, return_counts=True))
        held += len(terms[-1][0])
        if held >= HELD:
            terms = [_summed(terms)]
            held = len(terms[0][0])
            if held >= HELD // 2:
                yield statistics()
                terms, held = [], 0
    for block in waiting.values():
        yield block.row(key_type)
    if held:
        terms = [_summed(terms)]
        yield statistics()


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    hashes, which = np.unique(np.concatenate([h for h, _ in parts]), return_inverse=True)
    return hashes, np.bincount(which, np.concatenate([n for _, n in parts])).astype(np.int64)


def write_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Stores the signatures of ``docs``, and how many documents have each term, in the new folder ``path``.

    Documents of similar size share a block, so that a signature's length suits its document. Null, empty and other
    texts without terms are left out.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = f"keys array<{kind}>, sizes array<long>, width int, slices binary, terms array<long>, term_docs array<long>"
    map_batches(rows, _signatures, schema).write.parquet(path)


@dataclass
class _Searches:
    """A bounded block of searches: their ids, the terms of all and the numbers of each one's terms."""

    ids: list
    terms: np.ndarray
    own: list[np.ndarray]
    n_docs: int = 0
    n_terms: int = 0
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, rows: list) -> _Searches:
        words = tb.split_words(pa.array([r["text"] for r in rows], pa.large_string()), SEPARATORS, lower=True)
        row, hashes, _ = _term_counts(words)
        terms, number = np.unique(hashes, return_inverse=True)
        return cls([r["id"] for r in rows], terms, np.split(number, np.searchsorted(row, np.arange(1, len(rows)))))

    def weigh(self, n_docs: int, n_terms: int, term_docs: dict[int, int]) -> None:
        """Sets the terms' weights: the rarer a term, the higher."""
        self.n_docs, self.n_terms = n_docs, n_terms
        ratios = [(2 * n_docs + 2) / (2 * term_docs.get(k, 0) + 1) for k in range(len(self.terms))]
        self.weights = np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)

    def shares(self, occurrences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term's weight is multiplied with, by its occurrences in a document and the document's terms."""
        length = 50 + 50 * sizes * self.n_docs // self.n_terms
        return 1_000_000_000 * occurrences // (1000 * occurrences + 20 * length)

    def totals(self, term: np.ndarray, doc: np.ndarray, shares: np.ndarray, n: int) -> np.ndarray:
        """The score of each of ``n`` documents for each search, from (term, document, share) triples."""
        table = np.zeros((len(self.terms), n), np.int64)
        table[term, doc] = self.weights[term] * shares
        return np.stack([table[own].sum(axis=0) for own in self.own])


def _bounds(searches: _Searches, sizes: np.ndarray, width: int, slices: bytes) -> np.ndarray:
    """An upper bound of every document's score for every search."""
    table = np.frombuffer(slices, np.uint8).reshape(width, -1)
    here = lambda level: np.bitwise_and.reduce(table[_places(_entries(searches.terms, level), width)], axis=1)
    term, doc = np.nonzero(np.unpackbits(here(0), axis=1, count=len(sizes)))
    most, open_ = np.ones(len(term), np.int64), np.arange(len(term))
    for level in range(1, len(OCCURRENCES)):
        present = here(level)[term[open_], doc[open_] >> 3] >> (7 - (doc[open_] & 7)).astype(np.uint8) & 1
        open_ = open_[present == 1]
        last = level + 1 == len(OCCURRENCES)
        most[open_] = sizes[doc[open_]] if last else OCCURRENCES[level + 1] - 1
    return searches.totals(term, doc, searches.shares(np.minimum(most, sizes[doc]), sizes[doc]), len(sizes))


def _blocks(batches):
    """Keys, sizes, width and slices of every block."""
    for batch in batches:
        for k in range(batch.num_rows):
            keys, sizes = batch.column("keys")[k].values, batch.column("sizes")[k].values.to_numpy()
            yield keys, sizes, batch.column("width")[k].as_py(), batch.column("slices")[k].as_py()


def _best_bounds(shared, top: int):
    """For each search the keys of the task's ``top`` documents by bound."""

    def run(batches):
        searches, best, keys, key_type = shared.value, None, None, pa.null()
        for own, sizes, width, slices in _blocks(batches):
            bounds = _bounds(searches, sizes, width, slices)
            names, key_type = np.empty(len(own), object), own.type
            names[:] = own.to_pylist()
            names = np.broadcast_to(names, bounds.shape)
            if best is not None:
                bounds, names = np.concatenate([best, bounds], axis=1), np.concatenate([keys, names], axis=1)
            order = np.argpartition(-bounds, min(top, bounds.shape[1]) - 1, axis=1)[:, :top]
            best, keys = np.take_along_axis(bounds, order, axis=1), np.take_along_axis(names, order, axis=1)
        if best is not None:
            search, at = np.nonzero(best)
            yield {"search": search, "key": pa.array(keys[search, at], key_type), "score": best[search, at]}

    return run


def _not_excluded(shared, least: np.ndarray):
    """Documents whose bound reaches the threshold of a search, with the numbers of those searches."""

    def run(batches):
        for keys, sizes, width, slices in _blocks(batches):
            doc, search = np.nonzero((_bounds(shared.value, sizes, width, slices) >= least[:, None]).T)
            docs, first = np.unique(doc, return_index=True)
            lists = pa.ListArray.from_arrays(np.append(first, len(doc)).astype(np.int32), pa.array(search.astype(np.int32)))
            yield {"key": keys.take(pa.array(docs)), "searches": lists}

    return run


def _exact(shared, least: np.ndarray):
    """Scores of the documents for the searches they come with, from their texts, where they reach the threshold."""

    def run(batches):
        searches = shared.value
        for large in tb.slices(batches, "text"):
            for at in range(0, large.num_rows, CHUNK):
                batch = large.slice(at, CHUNK)
                words = tb.split_words(batch.column("text"), SEPARATORS, lower=True)
                row, hashes, n = _term_counts(words)
                term = np.searchsorted(searches.terms, hashes)
                term[term == len(searches.terms)] = 0
                known = searches.terms[term] == hashes
                row, term, n = row[known], term[known], n[known]
                scores = searches.totals(term, row, searches.shares(n, words.counts()[row]), words.n_rows)
                wanted = batch.column("searches")
                search, doc = wanted.flatten().to_numpy(), np.repeat(np.arange(words.n_rows), wanted.value_lengths().to_numpy())
                found = scores[search, doc]
                keep = found >= least[search]
                yield {"search": search[keep], "key": batch.column("key").take(pa.array(doc[keep])), "score": found[keep]}

    return run


def _term_documents(shared):
    def run(batches):
        terms = shared.value.terms
        for batch in batches:
            for k in range(batch.num_rows):
                hashes, docs = (batch.column(c)[k].values.to_numpy() for c in ("terms", "term_docs"))
                at = np.searchsorted(hashes.view(np.uint64), terms)
                at[at == len(hashes)] = 0
                found = np.flatnonzero(hashes.view(np.uint64)[at] == terms)
                yield {"term": found, "docs": docs[at[found]]}

    return run


def _ranked(scores: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("search").orderBy(F.desc("score"), "key")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def search(
    path: str, docs: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The ``top`` best documents of the index at ``path`` for every item: ``item_id``, ``rank``, ``key``, ``score``.

    ``docs`` are the documents the index was made of. A document scores for each distinct term it shares with the
    item: rare terms weigh more, repeated ones gain less each time, and long documents gain less. Equal scores rank by
    key. Documents without a common term do not appear, so an item can have fewer rows, or none. Documents with equal
    keys are ranked one by one; those without a key count in the statistics but are not returned.
    """
    spark = docs.sparkSession
    index = spark.read.parquet(path)
    blocks = index.filter("slices is not null").select("keys", "sizes", "width", "slices")
    n_docs, n_terms = blocks.select(F.size("keys").alias("n"), F.expr("aggregate(sizes, 0L, (a, b) -> a + b)").alias("terms")).agg(F.sum("n"), F.sum("terms")).first()
    kind, item_kind = docs.schema[key].dataType.simpleString(), items.schema[item_id].dataType.simpleString()
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    items = items.select(F.col(f"`{item_id}`").alias("id"), F.col(f"`{item_text}`").cast("string").alias("text"))
    n_parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SEARCH_BYTES) or 1

    out = spark.createDataFrame([], f"{item_id} {item_kind}, rank int, {key} {kind}, score long")
    for part in range(n_parts if n_docs else 0):
        searches = _Searches.of(items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_parts)) == part).collect())
        if not len(searches.terms):
            continue
        unweighted = spark.sparkContext.broadcast(searches)
        counts = map_batches(index.filter("terms is not null").select("terms", "term_docs"), _term_documents(unweighted), "term int, docs long")
        searches.weigh(n_docs, n_terms, dict(counts.groupBy("term").agg(F.sum("docs")).collect()))
        shared = spark.sparkContext.broadcast(searches)

        scored = f"search int, key {kind}, score long"
        none = np.ones(len(searches.ids), np.int64)
        first = map_batches(blocks, _best_bounds(shared, FIRST * top), f"search int, key {kind}, score long").filter("key is not null")
        first = _ranked(first, FIRST * top).groupBy("key").agg(F.collect_set("search").alias("searches"))
        # A fixed number of documents for each search, and a bounded number of searches.
        seeds = map_batches(texts.join(F.broadcast(settled(first)), "key"), _exact(shared, none), scored)
        least = none.copy()
        for row in _ranked(seeds, top).filter(F.col("rank") == top).collect():
            least[row["search"]] = row["score"]

        open_ = settled(map_batches(blocks, _not_excluded(shared, least), f"key {kind}, searches array<int>").filter("key is not null"))
        open_ = open_.select("key", F.explode("searches").alias("search")).groupBy("key").agg(F.collect_set("search").alias("searches"))
        found = map_batches(maybe_wanted(texts, "key", open_, "key").join(open_, "key"), _exact(shared, least), scored)
        names = F.broadcast(spark.createDataFrame(list(enumerate(searches.ids)), f"search int, id {item_kind}"))
        out = out.unionByName(_ranked(found, top).join(names, "search").select(F.col("id").alias(item_id), "rank", F.col("key").alias(key), "score"))
    return out
