"""Fast tokenization of whole text columns with a trained tokenizer file.

Both word-level and byte-level BPE vocabularies split a text before they merge,
so each piece between safe split points always gets the same ids. A task looks
the pieces of a slice up by their 64-bit hashes, encodes only those it has not
met before, and assembles the ids of all rows with numpy.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from shoplens.llm import textbytes as tb

SLICE_BYTES = 8 << 20
#: Text encoded at once: it needs about 16 times its size in memory.
PART_BYTES = 1 << 20
#: Pieces a worker remembers (about 45 MB, twice that while it learns); the ids of further ones are forgotten after their slice.
MAX_PIECES = 1_500_000
#: Pieces encoded at once: the library needs about a kilobyte for each.
BATCH = 2_000
#: Pieces encoded as one text, with a mark between them: a text of its own costs more than a short piece.
RUN = 50
MARK = "\x01"

_encoders: dict[str, PieceEncoder] = {}

ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[c for c in range(0x21, 0x7F) if not ALNUM[c] and c != ord("'")]] = True


class PieceIds:
    """Ids of pieces by the pieces' hashes: sorted hashes, and where each one's ids stand."""

    def __init__(self, kind: np.dtype) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, kind)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's place, and whether it is known."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        return at, self.hashes[at] == hashes

    def add(self, hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> PieceIds:
        """These and further pieces, whose hashes are sorted; ``starts`` and ``sizes`` say where in ``ids`` each one's ids stand."""
        more, at = PieceIds(self.ids.dtype), np.searchsorted(self.hashes, hashes)
        more.hashes = np.insert(self.hashes, at, hashes)
        more.starts = np.insert(self.starts, at, len(self.ids) + starts)
        more.sizes = np.insert(self.sizes, at, sizes)
        more.ids = np.concatenate([self.ids, ids.astype(self.ids.dtype)])
        return more


class PieceEncoder:
    """A tokenizer with a memory of the pieces it has encoded."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        same = [self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("word a", "\n Word  A ")]
        #: True if case and white space make no difference to the ids.
        self.folds = same[0] == same[1]
        self.gap = f" {MARK} " if self.folds else f" {MARK}"
        self.gap_ids = self.tokenizer.encode(self.gap, add_special_tokens=False).ids
        self.known = PieceIds(np.min_scalar_type(max(self.tokenizer.get_vocab().values())))

    def _joins(self, piece: str) -> bool:
        """Whether a piece gets the same ids between two gaps as on its own."""
        return MARK not in piece and (self.folds or (piece[0] in " \t\n\v\f\r" and not piece[-1].isspace()))

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the number of each text's."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum())), sizes

    def _encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same as ``_encode_texts``, for pieces that can be joined."""
        runs = [self.gap.join([*pieces[at : at + RUN], ""]) for at in range(0, len(pieces), RUN)]
        ids, _ = self._encode_texts(runs)
        ends = np.flatnonzero(ids == self.gap_ids[-1]) + 1 if self.gap_ids else []
        if len(ends) != len(pieces):
            # This vocabulary has no id of its own for the mark.
            return self._encode_texts(pieces)
        own = np.ones(len(ids), bool)
        for k in range(1, len(self.gap_ids) + 1):
            own[ends - k] = False
        return ids[own], np.diff(ends, prepend=0) - len(self.gap_ids)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces, and where each piece's stand in them: starts and sizes."""
        joins = np.fromiter(map(self._joins, pieces), bool, len(pieces))
        sizes, ids = np.zeros(len(pieces), np.int64), []
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        for which, encode in ((order[: joins.sum()], self._encode_joined), (order[joins.sum() :], self._encode_texts)):
            for at in range(0, len(which), BATCH):
                batch = which[at : at + BATCH]
                found, sizes[batch] = encode([pieces[k] for k in batch])
                ids.append(found)
        starts = np.empty(len(pieces), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate(ids), starts, sizes

    def _ids_of(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids that cover all pieces of a slice, and where each piece's stand in them: starts and sizes."""
        hashes = tb.range_hashes(data, edges[:-1], edges[1:])
        # Only distinct pieces are looked up, in the order of the known ones.
        order = np.argsort(hashes)
        ordered = hashes[order]
        first = np.ones(len(hashes), bool)
        first[1:] = ordered[1:] != ordered[:-1]
        which = np.empty(len(hashes), np.int64)
        which[order] = np.cumsum(first) - 1
        distinct, ids = ordered[first], self.known
        at, found = ids.find(distinct)
        if not found.all():
            pieces = pa.LargeStringArray.from_buffers(len(hashes), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data))
            pieces = pieces.take(pa.array(order[first][~found])).to_pylist()
            ids = ids.add(distinct[~found], *self._encode_pieces(pieces))
            if len(ids.hashes) <= MAX_PIECES:
                self.known = ids
            at, _ = ids.find(distinct)
        return ids.ids, ids.starts[at][which], ids.sizes[at][which]

    def encode(self, values: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids in one array, each row's followed by ``end_id``, and the rows' bounds; null is empty."""
        rows = pa.record_batch([values], names=["text"])
        parts = [self._encoded(part.column("text"), end_id) for part in tb.slices(iter([rows]), "text", PART_BYTES)]
        sizes = [np.diff(bounds) for _, bounds in parts]
        none = np.zeros(0, np.uint32)
        return np.concatenate([none, *[ids for ids, _ in parts]]), np.concatenate([[0], np.cumsum(np.concatenate([none, *sizes]), dtype=np.int64)])

    def _encoded(self, values: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = tb.text_bytes(values)
        cuts = split_points(data, bounds)
        edges = np.append(cuts, len(data))
        if self.folds:
            visible = ~tb.WHITE_SPACE[data]
            before = np.concatenate([[0], np.cumsum(visible)])
            data, edges = tb.LOWER[data[visible]], before[edges]
        known, starts, sizes = self._ids_of(np.ascontiguousarray(data), edges)
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = total[np.searchsorted(cuts, bounds)] + np.arange(len(bounds))
        out = np.full(at[-1], end_id, np.uint32)
        own = np.ones(len(out), bool)
        own[at[1:] - 1] = False
        out[own] = known[np.arange(total[-1]) + np.repeat(starts - total[:-1], sizes)]
        return out, at


def split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a text can be cut without changing any id.

    That is at each row's start, before a run of ASCII white space unless other white space precedes it, and
    between an ASCII letter or digit and a punctuation mark other than an apostrophe.
    """
    cut = np.zeros(len(data), bool)
    if len(data):
        space = tb.WHITE_SPACE[data]
        cut[1:] = (space[1:] & ~space[:-1]) | (PUNCTUATION[data[1:]] & ALNUM[data[:-1]])
        foreign = np.flatnonzero(cut[1:] & (data[:-1] >= 0x80)) + 1
        cut[foreign[_ends_in_white_space(data, foreign)]] = False
        cut[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    return np.flatnonzero(cut)


def _ends_in_white_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a white-space character outside ASCII ends at each position."""
    last, second, third = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    general = (second == 0x80) & ((last <= 0x8A) | np.isin(last, (0xA8, 0xA9, 0xAF)))
    return (
        ((second == 0xC2) & np.isin(last, (0x85, 0xA0)))
        | ((third == 0xE1) & (second == 0x9A) & (last == 0x80))
        | ((third == 0xE2) & (general | ((second == 0x81) & (last == 0x9F))))
        | ((third == 0xE3) & (second == 0x80) & (last == 0x80))
    )


def encoder_source(spark, path: str) -> Callable[[], PieceEncoder]:
    """A function for tasks that returns their worker's encoder for the tokenizer file at ``path`` on the driver."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    digest, shared = hashlib.sha256(definition.encode()).hexdigest(), spark.sparkContext.broadcast(definition)

    def encoder() -> PieceEncoder:
        if digest not in _encoders:
            _encoders.clear()
            _encoders[digest] = PieceEncoder(shared.value)
        return _encoders[digest]

    return encoder
