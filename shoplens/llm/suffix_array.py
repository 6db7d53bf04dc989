"""Suffix arrays by induced sorting, one character bucket at a time, with numpy."""

from __future__ import annotations

import numpy as np

from shoplens.llm.fm_index import suffix_order


def smaller_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last suffix counts as smaller."""
    n = len(text)
    rises = np.ones(n, bool)
    rises[:-1] = text[:-1] < text[1:]
    decided = np.ones(n, bool)
    decided[:-1] = text[:-1] != text[1:]
    at = np.where(decided, np.arange(n), n)
    return rises[np.minimum.accumulate(at[::-1])[::-1]]


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order: larger ones from the left, then smaller ones
    from the right. A bucket's entries are taken together, and runs of one character in as many steps as they are long."""
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.full(len(text), -1)
    seed_counts = np.bincount(text[seeds], minlength=256)
    seed_ends = np.cumsum(seed_counts)

    def place(found: np.ndarray, edge: np.ndarray, step: int) -> None:
        letter = text[found]
        by_letter = np.argsort(letter, kind="stable")
        letter = letter[by_letter]
        many = np.bincount(letter, minlength=256)
        nth = np.arange(len(found)) - (np.cumsum(many) - many)[letter]
        order[edge[letter] + step * nth - (step < 0)] = found[by_letter]
        edge += step * many

    head = starts.copy()
    for c in np.flatnonzero(counts):
        done = starts[c]
        while done < head[c]:
            before = order[done : head[c]] - 1
            done = head[c]
            place(before[(before >= 0) & ~smaller[before]], head, 1)
        before = seeds[seed_ends[c] - seed_counts[c] : seed_ends[c]] - 1
        place(before[(before >= 0) & ~smaller[before]], head, 1)
    tail = ends.copy()
    order[tail[text[-1]] - 1] = len(text) - 1
    tail[text[-1]] -= 1
    for c in np.flatnonzero(counts)[::-1]:
        done = ends[c]
        while done > tail[c]:
            before = order[tail[c] : done][::-1] - 1
            done = tail[c]
            place(before[(before >= 0) & smaller[before]], tail, -1)
        before = order[starts[c] : head[c]][::-1] - 1
        place(before[(before >= 0) & smaller[before]], tail, -1)
    return order


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of the suffixes of ``text`` (bytes, of which the last occurs once and is the smallest) in order.

    The leftmost-smaller substrings are sorted by induction and named, and the string of their names, at most half as
    long, is sorted by doubling. With ``depth``, suffixes that agree in that many characters can come in any order.
    """
    smaller = smaller_types(text)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) > 1:
        rough = _induce(text, smaller, seeds[np.argsort(text[seeds], kind="stable")])
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        by_name = rough[is_seed[rough]]
        number = np.zeros(len(text), np.int64)
        number[seeds] = np.arange(len(seeds))
        ends = np.append(seeds[1:], len(text) - 1) + 1
        length = ends - seeds
        same = _equal(text, by_name[:-1], by_name[1:], length[number[by_name[:-1]]], length[number[by_name[1:]]])
        names = np.zeros(len(seeds), np.int64)
        names[number[by_name]] = np.concatenate([[0], np.cumsum(~same)])
        # Two of these suffixes never start side by side, so each name stands for two characters at least.
        seeds = seeds[suffix_order(names, depth and depth // 2 + 1)]
    return _induce(text, smaller, seeds)


def _equal(text: np.ndarray, a: np.ndarray, b: np.ndarray, length_a: np.ndarray, length_b: np.ndarray) -> np.ndarray:
    """Whether the substrings that start at ``a`` and ``b`` are equal."""
    same = length_a == length_b
    open_, k = np.flatnonzero(same), 0
    while len(open_):
        match = text[a[open_] + k] == text[b[open_] + k]
        same[open_[~match]] = False
        k += 1
        open_ = open_[match]
        open_ = open_[length_a[open_] > k]
    return same


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """In text order: whether each suffix shares ``length`` characters (8 at least) with the one before it in ``order``.

    The last ``length`` suffixes of the text never do.
    """
    packed = np.zeros(len(text), np.uint64)
    for k in range(8):
        packed[: max(len(text) - k, 0)] |= text[k:].astype(np.uint64) << np.uint64(8 * k)
    shared = np.zeros(len(text), bool)
    before, after = order[:-1], order[1:]
    open_ = np.flatnonzero((before < len(text) - length) & (after < len(text) - length))
    for k in [*range(0, length - 8, 8), length - 8]:
        open_ = open_[packed[before[open_] + k] == packed[after[open_] + k]]
    shared[after[open_]] = True
    return shared
