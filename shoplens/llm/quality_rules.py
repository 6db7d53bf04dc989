"""Repetition rules: how much of a document lies inside repeated lines and n-grams.

Each document is measured on its whole text in one pass without a shuffle.
N-grams of several lengths are found by rolling hashes over its words; the
characters of every word inside a repeated n-gram count once per length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.workers import map_batches

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_WORD_PERCENT = 20
WINDOW = 5

#: Largest share of a document's characters inside n-grams that occur twice or more, by n-gram length.
MAX_COVERAGE = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
#: The same outside of repeated lines, so that a header or footer found twice does not count as a repeated passage.
MAX_PASSAGE_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines that repeat an earlier line.
MAX_LINE_COVERAGE = 0.30

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_coverage double, ngram_coverage map<int, double>, passage_coverage map<int, double>"
)


def repetition_measures(docs: DataFrame, key: str = "doc_id", text: str = "text", lengths=tuple(MAX_COVERAGE)) -> DataFrame:
    """One row per input row: ``key``, word and symbol counts, and repetition shares.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` counts words
    in five-word windows found twice or more. ``ngram_coverage`` maps each n-gram length to the share of word
    characters inside repeated n-grams, ``passage_coverage`` does so without the words of lines found twice or more,
    and ``line_coverage`` is the share of characters in repeated lines.
    A null, empty or blank text has zero counts and shares. Rows with equal keys are measured separately.
    """
    kind = docs.schema[key].dataType.simpleString()
    symbols = np.zeros(256, bool)
    symbols[[ord(c) for c in SYMBOLS]] = True

    def measure(batches):
        for batch in tb.slices(batches, "text"):
            words = tb.split_words(batch.column("text"))
            data, bounds, n = words.data, words.bounds, words.n_rows
            chars = tb.code_points(data)
            sizes = chars[words.ends] - chars[words.starts]
            word_chars = tb.sums_by_row(words.row, sizes, n)
            marks = np.concatenate([[0], np.cumsum(symbols[data])])

            breaks = np.flatnonzero(data == 10)
            starts = np.union1d(bounds[:-1][bounds[1:] > bounds[:-1]], breaks + 1)
            starts = starts[starts < len(data)]
            line_row = np.searchsorted(bounds, starts, side="right") - 1
            after = np.searchsorted(breaks, starts)
            ends = np.minimum(np.append(breaks, len(data))[after], bounds[line_row + 1])
            with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
            starts, ends, line_row = starts[with_word], ends[with_word], line_row[with_word]
            repeats, later = tb.repeated(tb.row_keys(tb.range_hashes(data, starts, ends), line_row))
            line_chars = chars[ends] - chars[starts]
            in_lines = tb.sums_by_row(line_row, line_chars, n)
            in_repeats = tb.sums_by_row(line_row, line_chars * later, n)

            hashes = words.hashes()
            inside = {}
            for length in {WINDOW, *lengths}:
                found, at = tb.windows(hashes, words.row, length)
                twice, _ = tb.repeated(tb.row_keys(found, words.row[at]))
                inside[length] = tb.covered(len(hashes), at[twice], length)
            share = lambda chars: tb.sums_by_row(words.row, chars, n) / np.maximum(word_chars, 1)
            single = sizes * ~repeats[np.searchsorted(starts, words.starts, side="right") - 1] if len(starts) else sizes
            shares = {k: share(sizes * inside[k]) for k in lengths}
            passages = {k: share(single * inside[k]) for k in lengths}
            yield {
                "key": batch.column("key"),
                "n_words": words.counts(),
                "word_chars": word_chars,
                "n_symbols": marks[bounds[1:]] - marks[bounds[:-1]],
                "n_dup_lines": tb.sums_by_row(line_row, later, n),
                "n_repeat_words": tb.sums_by_row(words.row, inside[WINDOW], n),
                "line_coverage": in_repeats / np.maximum(in_lines, 1),
                "ngram_coverage": [[(k, float(shares[k][i])) for k in lengths] for i in range(n)],
                "passage_coverage": [[(k, float(passages[k][i])) for k in lengths] for i in range(n)],
            }

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return map_batches(rows, measure, f"key {kind}, {SCHEMA}").withColumnRenamed("key", key)


def judge(
    measures: DataFrame, max_coverage: dict[int, float] = MAX_COVERAGE, max_line_coverage: float = MAX_LINE_COVERAGE,
    max_passage_coverage: dict[int, float] = MAX_PASSAGE_COVERAGE,
) -> DataFrame:
    """Adds ``base_failed`` (too short, or too many words in repeated windows) and ``kept``.

    A document is kept if it passes the base rule and no repetition share exceeds its limit.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_WORD_PERCENT * F.col("n_words"))
    within = F.col("line_coverage") <= max_line_coverage
    for length, most in max_coverage.items():
        within &= F.col("ngram_coverage")[length] <= most
    for length, most in max_passage_coverage.items():
        within &= F.col("passage_coverage")[length] <= most
    return measures.withColumn("base_failed", base).withColumn("kept", ~base & within)


def filter_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the repetition rules keep, with all their columns."""
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    measured = judge(repetition_measures(inner.withColumn("text", F.col(f"doc.`{text}`")), key="doc"))
    return measured.filter("kept").select("doc.*")
