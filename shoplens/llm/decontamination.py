"""Finding and removing test-set phrases in training documents.

Every task indexes its documents shard by shard with an FM-index over word
numbers and searches all test phrases in it at once. Words that occur in no
test item cannot lie in a phrase, so only runs of test words are indexed;
nothing is shuffled. Test items travel to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.fm_index import FMIndex
from shoplens.llm.workers import map_batches, with_rest, without_rest
from shoplens.session import checkpoint_root

WINDOW = 10
BLOCK_BYTES = 16 << 20

#: Everything in ASCII but digits and letters separates words; A-Z are lower-cased first.
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Phrases:
    """The distinct windows of a block of test items as rows of word numbers, and the items that hold each."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int):
        words = tb.split_words(pa.array(texts, pa.large_string()), SEPARATORS, lower=True)
        hashes = words.hashes()
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        per_item = words.counts()
        first = np.cumsum(per_item) - per_item
        rows, items = [], []
        for item, (start, n) in enumerate(zip(first, per_item)):
            for at in range(max(1, n - window + 1)) if n else ():
                phrase = numbers[start + at : start + min(n, at + window)]
                rows.append(np.pad(phrase, (0, window - len(phrase)), constant_values=-1))
                items.append(item)
        table = np.array(rows, np.int64).reshape(len(rows), window)
        self.words, which = np.unique(table, axis=0, return_inverse=True)
        self.lengths = (self.words >= 0).sum(axis=1)
        pairs = np.unique(np.stack([which.reshape(-1), np.array(items, np.int64)], axis=1), axis=0)
        self.item_of, self.first_item = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.words) + 1))
        self.item_ids = item_ids


def _occurrences(phrases: Phrases, words: tb.Words) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and first word of every occurrence of a phrase within one document of the shard."""
    none = np.zeros(0, np.int64)
    if not len(phrases.words) or not len(words.starts):
        return none, none
    hashes = words.hashes()
    number = np.searchsorted(phrases.vocabulary, hashes)
    number[number == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[number] == hashes
    edge = np.flatnonzero(np.diff(np.concatenate([[-1], np.where(known, words.row, -1), [-1]])) != 0)
    starts, ends = edge[:-1], edge[1:]
    long = known[starts] & (ends - starts >= phrases.lengths.min())
    starts, sizes = starts[long], (ends - starts)[long]
    if not len(starts):
        return none, none
    slots = np.cumsum(sizes + 1) - sizes - 1
    place = np.full(int((sizes + 1).sum()), -1)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place[np.repeat(slots, sizes) + inside] = np.repeat(starts, sizes) + inside
    index = FMIndex(np.where(place < 0, 0, number[place] + 1))
    which, at = index.locate(*index.search(phrases.words + 1, phrases.lengths))
    return which, place[at]


def _scan(phrases: Phrases, clean: bool):
    """The task function: adds one block's spans and item ids to each row's, and cuts the spans out if asked."""

    def scan(batches):
        for batch in tb.slices(batches, "text"):
            words = tb.split_words(batch.column("text"), SEPARATORS, lower=True)
            which, at = _occurrences(phrases, words)
            hit = tb.covered(len(words.starts), at, phrases.lengths[which])
            spans = [[(s["start"], s["end"]) for s in row] for row in batch.column("spans").to_pylist()]
            items = [set(row) for row in batch.column("item_ids").to_pylist()]
            change = np.diff(np.concatenate([[-1], np.where(hit, words.row, -1), [-1]]))
            edges = np.flatnonzero(change)
            for first, last in zip(edges[:-1], edges[1:]):
                if hit[first]:
                    row = words.row[first]
                    base = words.bounds[row]
                    spans[row].append((int(words.starts[first] - base), int(words.ends[last - 1] - base)))
            found = np.unique(np.stack([words.row[at], which], axis=1), axis=0) if len(at) else ()
            for row, phrase in found:
                owners = phrases.item_of[phrases.first_item[phrase] : phrases.first_item[phrase + 1]]
                items[row].update(phrases.item_ids[i] for i in owners)
            spans = [merge_spans(row) for row in spans]
            inside = _words_inside(words, spans)
            texts = batch.column("text")
            if clean:
                texts = pa.array([_cut(t, s) if s else t for t, s in zip(texts.to_pylist(), spans)], pa.string())
            yield {
                "rest": batch.column("rest"),
                "text": texts,
                "n_words": words.counts(),
                "n_hit": inside,
                "spans": [[{"start": a, "end": b} for a, b in row] for row in spans],
                "item_ids": [sorted(row) for row in items],
            }

    return scan


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges as one, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _words_inside(words: tb.Words, spans: list[list[tuple[int, int]]]) -> np.ndarray:
    counts = np.zeros(words.n_rows, np.int64)
    for row, ranges in enumerate(spans):
        for start, end in ranges:
            base = words.bounds[row]
            counts[row] += np.searchsorted(words.starts, base + end) - np.searchsorted(words.starts, base + start)
    return counts


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    data = text.encode()
    ends = [0, *[end for _, end in spans]]
    return b"".join(data[a:b] for a, b in zip(ends, [*[start for start, _ in spans], len(data)])).decode()


def _scanned(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str, window: int, block_bytes: int, clean: bool) -> DataFrame:
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    rest = with_rest(docs, text)
    rows = rest.withColumns(
        {"spans": F.expr("cast(array() as array<struct<start: long, end: long>>)"), "item_ids": F.expr("cast(array() as array<string>)")}
    )
    schema = (
        f"rest {rest.schema['rest'].dataType.simpleString()}, text string, n_words long, n_hit long, "
        "spans array<struct<start: long, end: long>>, item_ids array<string>"
    )
    for block in range(blocks):
        if block:
            checkpoint_root(docs.sparkSession)
            rows = rows.checkpoint()
        mine = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases([r["id"] for r in mine], [r["text"] for r in mine], window)
        rows = map_batches(rows, _scan(phrases, clean and block == blocks - 1), schema)
    return rows


def find_phrases(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` without their text, plus what each shares with the test items.

    A phrase is ``window`` consecutive words of an item, or a whole shorter item. ``n_hit`` of the document's
    ``n_words`` words lie inside phrases, in the merged byte ranges ``spans``; ``item_ids`` are the items with a
    phrase in the document, as sorted strings. Null and empty texts have no words; items without words match
    nothing, and an item without an id is listed as an empty string. Each repeated row gets its own result.
    Results take the place of columns of ``docs`` with their names.
    """
    rows = _scanned(docs, items, text, item_id, item_text, window, block_bytes, clean=False)
    found = ["n_words", "n_hit", "spans", "item_ids"]
    keep = [F.col(f"rest.`{c}`").alias(c) for c in docs.columns if c != text and c.lower() not in found]
    return rows.select(*keep, *found)


def remove_phrases(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with all test phrases cut out of their texts; documents made of nothing else are dropped."""
    rows = _scanned(docs, items, text, item_id, item_text, window, block_bytes, clean=True)
    return without_rest(rows.filter((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words"))), docs, text)
