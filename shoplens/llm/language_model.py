"""A class-based bigram language model, trained on a corpus and used to score it.

Exchange clustering assigns words to classes. A word's probability is that of its
class after the class before it, times its share of its own class. The most
frequent words are exchanged one by one, which gives the classes. Then every other
word of the corpus moves to the class that suits its own neighbours best, in sweeps
over the whole text. Frequent words' counts and classes travel to the tasks, all
others are joined.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.workers import map_batches
from shoplens.session import work_dir

#: Words exchanged one by one, and groups that the others start in, by their last three bytes.
SINGLE_WORDS, ENDINGS = 768, 256
UNITS = SINGLE_WORDS + ENDINGS + 1
END = UNITS - 1
CLASSES = 48
SWEEPS = 8
#: Sweeps in which all other words move to the classes that suit their neighbours.
WORD_SWEEPS = 2
#: Words that make up at least this part of the text have their counts sent to every task. There can be no more
#: of them than its inverse, 32 MB at most, and in natural text there are far fewer.
SENT_SHARE = 1 / (1 << 21)
#: Weight of the classes' overall shares in each class's transitions, in tokens.
PRIOR = 20.0
BASE_PRIOR = 0.1
SLICE_BYTES = 4 << 20
#: An occurrence of a word, with the classes on both sides.
NEIGHBOURS = np.dtype([("word", "<i8"), ("before", "u1"), ("after", "u1")])
#: Tokens in a group of words that move together, and words whose neighbours are counted at once.
GROUP_TOKENS, WORDS_AT_ONCE = 1 << 18, 1 << 13


def is_held_out(key: Column, folds: int = 10) -> Column:
    """Whether a document stays out of training: one in ``folds``, by the CRC-32 of its key as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds == 0


def _read_words(batch) -> tuple[tb.Words, np.ndarray, np.ndarray]:
    """Lower-cased words of a slice, their hashes and the number of each one's ending."""
    words = tb.split_words(batch.column("text"), lower=True)
    ending = tb.range_hashes(words.data, np.maximum(words.starts, words.ends - 3), words.ends) % np.uint64(ENDINGS)
    return words, words.hashes().view(np.int64), ending.astype(np.int64)


def _count(batches):
    for batch in tb.slices(batches, "text", 2 * SLICE_BYTES):
        _, hashes, ending = _read_words(batch)
        word, at, n = np.unique(hashes, return_index=True, return_counts=True)
        yield {"word": word, "ending": ending[at], "n": n}


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each unit, given how often each follows each; the last unit keeps the last class to itself.

    Starting from classes dealt by frequency, every unit in turn moves to the class that gives the text the highest
    likelihood, until a sweep moves nothing.
    """
    pairs = pairs.astype(np.float64)
    n = len(pairs)
    of = np.full(n, classes - 1)
    by_frequency = np.argsort(-pairs[:-1].sum(axis=1), kind="stable")
    of[by_frequency] = np.arange(n - 1) % (classes - 1)
    member = np.eye(classes)[of]
    after, before = pairs @ member, pairs.T @ member
    joint = member.T @ after
    weigh = lambda x: x * np.log(np.maximum(x, 1))
    free = np.arange(classes - 1)
    for _ in range(sweeps):
        moved = 0
        for unit in by_frequency:
            own, old = pairs[unit, unit], of[unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            rows, columns = joint.sum(axis=1), joint.sum(axis=0)
            gain = (weigh(joint + right) - weigh(joint)).sum(axis=1) + (weigh(joint + left[:, None]) - weigh(joint)).sum(axis=0)
            own_class = np.diag(joint)
            gain += weigh(own_class + right + left + own) + weigh(own_class) - weigh(own_class + right) - weigh(own_class + left)
            out, in_ = right.sum() + own, left.sum() + own
            gain -= weigh(rows + out) - weigh(rows) + weigh(columns + in_) - weigh(columns)
            new = int(free[np.argmax(gain[free])])
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                of[unit] = new
                after[:, old] -= pairs[:, unit]
                after[:, new] += pairs[:, unit]
                before[:, old] -= pairs[unit]
                before[:, new] += pairs[unit]
                moved += 1
        if not moved:
            break
    return of


class WordTable:
    """The sent words, sorted by hash, with their counts, units and classes; a last entry stands for all other words.

    ``before`` is the class a word counts as when another follows it. Words not sent count as their ending's class there.
    """

    def __init__(self, word: np.ndarray, n: np.ndarray, ending: np.ndarray):
        order = np.argsort(word)
        self.word, self.n = word[order], np.append(n[order], 0)
        #: The words come most frequent first, and the first are units of their own.
        self.unit = np.append(np.where(order < SINGLE_WORDS, order, SINGLE_WORDS + ending[order]), -1)
        self.of = self.before = np.zeros(len(word) + 1, np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place, -1 for words not sent."""
        if not len(self.word):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.word, hashes), len(self.word) - 1)
        return np.where(self.word[at] == hashes, at, -1)

    def units(self, at: np.ndarray, ending: np.ndarray) -> np.ndarray:
        return np.where(at < 0, SINGLE_WORDS + ending, self.unit[at])

    def classes_before(self, at: np.ndarray, ending: np.ndarray, class_of: np.ndarray) -> np.ndarray:
        return np.where(at < 0, class_of[SINGLE_WORDS + ending], self.before[at])


def _with_ends(words: tb.Words, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """One value per token, with ``end`` after each row's words, and each row's first token."""
    bounds = np.concatenate([[0], np.cumsum(words.counts() + 1)])
    out = np.full(bounds[-1], end)
    out[np.arange(len(values)) + words.row] = values
    return out, bounds


@dataclass
class ClassModel:
    """Log10 probabilities by class, and the totals of the training text."""

    table: WordTable
    class_of: np.ndarray
    transition: np.ndarray
    size: np.ndarray
    #: The share of all words not seen in training, by the class before them.
    unseen: np.ndarray
    tokens: int
    words: int
    documents: int


def _smoothed(joint: np.ndarray) -> np.ndarray:
    """Each class's transitions as probabilities, drawn towards the classes' overall shares."""
    size = joint.sum(axis=0)
    share = (size + 1) / (size + 1).sum()
    return (joint + PRIOR * share) / (joint.sum(axis=1, keepdims=True) + PRIOR)


def _move_words(texts: DataFrame, table: WordTable, class_of: np.ndarray, joint: np.ndarray, groups: int, path: str) -> tuple[DataFrame, np.ndarray]:
    """One sweep: every word that is no unit of its own moves to the class that suits all its neighbours best.

    The words are dealt by hash into ``groups``, each small enough for a task to hold. Returns these words with ``n``
    and ``class``, and how often each class now follows each class before it.
    """
    shared, end_class = texts.sparkSession.sparkContext.broadcast((table, class_of)), class_of[END]
    step, size = _smoothed(joint), joint.sum(axis=0) + 1
    # How well each class (column) suits a neighbour's class, before the word and after it.
    fit = np.concatenate([np.log(step / size), np.log(step.T)])
    fit[:, end_class] = -1e6

    def neighbours(batches):
        (table, class_of), settled = shared.value, np.zeros(CLASSES * CLASSES, np.int64)
        for batch in tb.slices(batches, "text", SLICE_BYTES):
            words, hashes, ending = _read_words(batch)
            at = table.find(hashes)
            units = table.units(at, ending)
            around, _ = _with_ends(words, table.classes_before(at, ending, class_of), end_class)
            around = np.concatenate([[end_class], around, [end_class]])
            unit, _ = _with_ends(words, units, END)
            single = (unit < SINGLE_WORDS) | (unit == END)
            settled += np.bincount(around[:-2][single] * CLASSES + class_of[unit[single]], minlength=CLASSES * CLASSES)
            other = np.zeros(int((~single).sum()), NEIGHBOURS)
            other["word"], other["before"], other["after"] = hashes[units >= SINGLE_WORDS], around[:-2][~single], around[2:][~single]
            other = other[np.argsort(other["word"])]
            # Runs of the sorted hashes are groups of words.
            group = ((other["word"] >> 32) + (1 << 31)) * groups >> 32
            first = np.flatnonzero(np.diff(group, prepend=-1))
            edges = np.append(first, len(other)).astype(np.int32) * NEIGHBOURS.itemsize
            near = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(other.tobytes())])
            yield {"group": group[first], "near": near, "settled": pa.nulls(len(first), pa.binary())}
        yield {"group": [TaskContext.get().partitionId() % groups], "near": [b""], "settled": [settled.tobytes()]}

    def move(batches):
        joint, member = np.zeros((CLASSES, CLASSES)), np.eye(CLASSES)

        def placed(near):
            nonlocal joint
            near = np.frombuffer(b"".join(near), NEIGHBOURS)
            near = near[np.argsort(near["word"])]
            first = np.flatnonzero(np.concatenate([[True], near["word"][1:] != near["word"][:-1]])[: len(near)])
            edges = np.append(first, len(near))
            for start in range(0, len(first), WORDS_AT_ONCE):
                cut = edges[start : start + WORDS_AT_ONCE + 1]
                some, n = near[cut[0] : cut[-1]], np.diff(cut)
                row = np.repeat(np.arange(len(n)) * CLASSES, n)
                before, after = (np.bincount(row + some[side], minlength=len(n) * CLASSES).reshape(-1, CLASSES).astype(float) for side in ("before", "after"))
                best = np.argmax(before @ fit[:CLASSES] + after @ fit[CLASSES:], axis=1)
                joint += before.T @ member[best]
                yield {"word": near["word"][cut[:-1]], "n": n, "class": best, "joint": pa.nulls(len(n), pa.binary())}

        last, held = None, []
        for batch in batches:
            for group, near, settled in zip(*(batch.column(name) for name in ("group", "near", "settled"))):
                if group != last:
                    yield from placed(held)
                    last, held = group, []
                held.append(near.as_buffer())
                if settled.is_valid:
                    joint += np.frombuffer(settled.as_buffer(), np.int64).reshape(CLASSES, CLASSES)
        yield from placed(held)
        yield {"word": [None], "n": [None], "class": [None], "joint": [joint.astype(np.int64).tobytes()]}

    found = map_batches(texts, neighbours, "group long, near binary, settled binary").repartition("group").sortWithinPartitions("group")
    map_batches(found, move, "word long, n long, class int, joint binary").write.parquet(path)
    moved = texts.sparkSession.read.parquet(path)
    # One small table per task.
    joints = [np.frombuffer(row[0], np.int64) for row in moved.filter("joint IS NOT NULL").select("joint").collect()]
    return moved.filter("word IS NOT NULL").select("word", "n", "class"), sum(joints, np.zeros(CLASSES * CLASSES, np.int64)).reshape(CLASSES, CLASSES)


def train(docs: DataFrame, key: str, text: str) -> tuple[ClassModel, DataFrame]:
    """The model of all given texts, and the table of all words that are no units of their own: ``word`` (a hash), ``n`` and ``class``."""
    spark = docs.sparkSession
    path = work_dir(spark, "word_counts", uuid.uuid4().hex)
    texts = docs.select(F.col(f"`{text}`").cast("string").alias("text"))
    counted = map_batches(texts, _count, "word long, ending int, n long")
    counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).write.parquet(f"{path}/counts")
    counts, documents = spark.read.parquet(f"{path}/counts"), texts.count()

    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    sent = F.col("n") >= tokens * SENT_SHARE
    top = counts.filter(sent).toPandas().sort_values(["n", "word"], ascending=[False, True])
    table = WordTable(top["word"].to_numpy(), top["n"].to_numpy(), top["ending"].to_numpy())
    shared = spark.sparkContext.broadcast(table)

    def follow(batches):
        seen = np.zeros(UNITS * UNITS, np.int64)
        for batch in tb.slices(batches, "text", SLICE_BYTES):
            words, hashes, ending = _read_words(batch)
            units, bounds = _with_ends(words, shared.value.units(shared.value.find(hashes), ending), END)
            if len(units):
                seen += np.bincount(np.concatenate([[END], units[:-1]]) * UNITS + units, minlength=UNITS * UNITS)
        pair = np.flatnonzero(seen)
        yield {"pair": pair, "n": seen[pair]}

    # At most UNITS squared pairs, whatever the corpus.
    found = map_batches(texts, follow, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(UNITS * UNITS, np.int64)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(UNITS, UNITS)
    class_of = exchange_clusters(pairs)
    member = np.eye(CLASSES)[class_of]
    joint = member.T @ pairs @ member

    table.of = class_of[table.unit]
    for sweep in range(WORD_SWEEPS):
        table.before = table.of
        moved, joint = _move_words(texts, table, class_of, joint, 1 + tokens // GROUP_TOKENS, f"{path}/sweep_{sweep}")
        now = moved.filter(sent).select("word", "class").toPandas()
        table.of = table.of.copy()
        table.of[table.find(now["word"].to_numpy())] = now["class"].to_numpy()

    # Words seen once tell how many are still unseen.
    once = np.full(CLASSES, 0.5)
    for row in moved.filter("n = 1").groupBy("class").count().collect():
        once[row["class"]] += row["count"]
    np.add.at(once, table.of[(table.n == 1) & (table.unit < SINGLE_WORDS)], 1)
    size, transition = joint.sum(axis=0) + once, _smoothed(joint)
    model = ClassModel(
        table, class_of, np.log10(transition), np.log10(size), np.log10(transition @ (once / size)), tokens + documents, words + (documents > 0), documents,
    )
    return model, moved


def score(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score``, ``score`` and ``perplexity``.

    Scores are log10 probabilities of the whole text, ended by one end token. ``score`` is the class model's;
    ``base_score`` takes each word by its smoothed frequency alone. Null and empty texts hold the end token only,
    and repeated rows are scored on their own. With no training text every word is unseen.
    """
    model, counts = train(training, key, text)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    total = float(np.log10(model.tokens + BASE_PRIOR * (model.words + 1)))
    kind = docs.schema[key].dataType.simpleString()

    def read(batches):
        next_id, m = TaskContext.get().partitionId() << 33, shared.value
        end_class = m.class_of[END]
        end_score = (np.log10(m.documents) if m.documents else np.log10(0.5)) - m.size[end_class]
        for batch in tb.slices(batches, "text", SLICE_BYTES):
            words, hashes, ending = _read_words(batch)
            rows = words.n_rows
            at = m.table.find(hashes)
            n, of = m.table.n[at], m.table.of[at]
            path, bounds = _with_ends(words, m.table.classes_before(at, ending, m.class_of), end_class)
            before = np.concatenate([[end_class], path[:-1]])
            ends = bounds[1:] - 1
            before_end, before = before[ends], np.delete(before, ends)
            found = n > 0
            sums = lambda row, values: np.bincount(row, weights=values, minlength=rows)
            yes = words.row[found]
            steps = m.transition[before[found], of[found]] + np.log10(n[found]) - m.size[of[found]]
            ids = next_id + np.arange(rows)
            next_id += rows
            yield {
                "row": ids, "word": tb.mix(ids).view(np.int64), "n": np.zeros(rows, int), "before": np.zeros(rows, int),
                "document": [
                    {"key": k, "n_tokens": t, "n_known": s, "base_score": b, "score": p}
                    for k, t, s, b, p in zip(
                        batch.column("key").to_pylist(), np.diff(bounds).tolist(),
                        (sums(yes, None).astype(int) + (m.documents > 0)).tolist(),
                        (sums(yes, np.log10(n[found] + BASE_PRIOR) - total) + np.log10(m.documents + BASE_PRIOR) - total).tolist(),
                        (sums(yes, steps) + m.transition[before_end, end_class] + end_score).tolist(),
                    )
                ],
            }
            word, row, before = hashes[~found], words.row[~found], before[~found]
            order = np.lexsort((before, word, row))
            word, row, before = word[order], row[order], before[order]
            if len(word):
                first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (row[1:] != row[:-1]) | (before[1:] != before[:-1])]))
                yield {
                    "row": ids[row[first]], "word": word[first], "n": np.diff(np.append(first, len(word))),
                    "before": before[first], "document": [None] * len(first),
                }

    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    document = f"struct<key: {kind}, n_tokens: long, n_known: long, base_score: double, score: double>"
    parts = map_batches(texts, read, f"row long, word long, n int, before int, document {document}")
    seen = F.col("trained").isNotNull()
    step = F.element_at(F.lit((model.transition - model.size).ravel()), F.col("before") * CLASSES + F.col("class") + 1)
    unseen = F.element_at(F.lit(model.unseen), F.col("before") + 1)
    joined = parts.join(counts.withColumnRenamed("n", "trained"), "word", "left").select(
        "row", F.col("document.key").alias("key"), F.col("document.n_tokens").alias("n_tokens"),
        F.coalesce("document.n_known", F.when(seen, F.col("n")).otherwise(0)).alias("n_known"),
        F.coalesce("document.base_score", F.col("n") * (F.log10(F.coalesce("trained", F.lit(0)) + BASE_PRIOR) - total)).alias("base_score"),
        F.coalesce("document.score", F.col("n") * F.when(seen, F.log10("trained") + step).otherwise(unseen)).alias("score"),
    )
    return joined.groupBy("row").agg(
        F.max("key").alias(key), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"),
    ).drop("row").withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
