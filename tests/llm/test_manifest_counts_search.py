"""The dataset manifest, token counts and ranked search on small made-up tables, against direct computation."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import lexical_search, merkle, token_counts

COLUMNS = ["doc_id", "lang", "text"]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, tree string, n string, key string, path string, rank string"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + 8])) for i in range(0, len(below), 8)])
    return levels


def _siblings(levels: list[list[str]], at: int):
    for level in levels[:-1]:
        first = at - at % 8
        yield "".join(level[first:at] + level[at + 1 : first + 8])
        at //= 8


def _direct_manifest(rows: list[tuple]) -> dict:
    """Leaf, subroot, root and digest of the siblings by key, for distinct keys."""
    groups: dict = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _levels([_leaf(r) for r in groups[g]]) for g in names}
    top = _levels([trees[g][-1][0] for g in names])
    return {
        row[0]: (_leaf(row), trees[g][-1][0], top[-1][0], _hash("".join([*_siblings(trees[g], i), *_siblings(top, k)])))
        for k, g in enumerate(names) for i, row in enumerate(groups[g])
    }


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: odd white space, special strings whole and cut short, repeated, empty, null and very long ones."""
    draw = random.Random(3)
    words = [a + b for a in "ka lo mi ren Tu vas".split() for b in "da el fo nir pö".split()]
    some = [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 60))) for _ in range(120)]
    odd = [None, "", " \n", "a <|endoftext|>  b", "x<|endoftext|><|endoftext|>y <|endof", "text|>  z\n\n", "don't  'll", "a　 b", some[0]]
    return [*some, *some[:30], *odd, " ".join(draw.choice(words) for _ in range(30_000)), "ö" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, ("en", None, "é")[i % 3], *"abcde") for i, t in enumerate(texts)], SCHEMA)


def test_layout_places_each_node_once_and_subtrees_together():
    for levels in range(1, 6):
        places = [merkle.address(d, np.arange(8**d), levels) for d in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(merkle.tree_size(levels)))
    below = np.concatenate([merkle.address(d, np.arange(8 ** (d - 2)), 5) for d in (2, 3, 4)])
    assert np.ptp(below) == merkle.tree_size(3) - 1


def test_manifest_matches_direct_trees_and_finds_changes(spark, docs, scratch):
    manifest = merkle.write_manifest(docs, f"{scratch}/manifest", COLUMNS)
    now = docs.filter("doc_id <> 7").replace("don't  'll", "do not", "text")
    rows = merkle.verify(manifest, now).collect()
    expected = _direct_manifest([tuple(r) for r in docs.select(*COLUMNS).collect()])
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in rows} == expected
    changed = {r["doc_id"]: r["folded_root"] for r in rows if not r["verified"]}
    altered = docs.filter(docs["text"] == "don't  'll").first()["doc_id"]
    assert set(changed) == {7, altered} and changed[7] is None and changed[altered] != rows[0]["root"]


def test_manifest_of_several_blocks_and_of_odd_tables(spark, scratch):
    many = spark.range(5000).selectExpr("id as doc_id", "if(id = 0, 'b', 'a') as lang", "string(id * 7) as text")
    rows = merkle.verify(merkle.write_manifest(many, f"{scratch}/many", COLUMNS), many).collect()
    expected = _direct_manifest([(i, "b" if i == 0 else "a", str(i * 7)) for i in range(5000)])
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in rows} == expected
    assert all(r["verified"] for r in rows)

    odd = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (1, "a", "y"), (1, "a", "z")], "doc_id long, lang string, text string")
    assert [r["verified"] for r in merkle.verify(merkle.write_manifest(odd, f"{scratch}/odd", COLUMNS), odd).collect()] == [True] * 4
    empty = merkle.write_manifest(odd.limit(0), f"{scratch}/empty", COLUMNS)
    assert merkle.verify(empty, odd).count() == 0 and empty.root == sha256(b"").digest()


@pytest.mark.parametrize("frequent", [0, 5, token_counts.FREQUENT])
def test_token_counts_match_the_tokenizer(docs, texts, frequent):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, path, frequent=frequent).collect()}
    assert found == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def _direct_ranking(texts: list, items: list[tuple], top: int) -> list[tuple]:
    lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    terms = lambda text: TERM.findall((text or "").translate(lower))
    docs = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    sizes = {i: sum(c.values()) for i, c in docs.items()}
    n_docs, n_terms, having = len(docs), sum(sizes.values()), Counter(t for c in docs.values() for t in c)
    out = []
    for item, text in items:
        scores = Counter()
        for term in set(terms(text)):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[term] + 1)))
            for i, c in docs.items():
                if c[term]:
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 20 * (50 + 50 * sizes[i] * n_docs // n_terms)))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:top]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return out


def test_search_ranks_like_scoring_every_document(spark, docs, texts, scratch):
    items = [(1, texts[0]), (2, None), (3, ""), (4, "Kada unknown PÖ renpö"), (5, texts[5] + " " + texts[9]), (6, texts[0])]
    table = spark.createDataFrame(items, "item_id long, text string")
    lexical_search.write_index(docs, f"{scratch}/index")
    for top in (3, 50):
        found = lexical_search.search(f"{scratch}/index", docs, table, top=top)
        assert sorted(map(tuple, found.collect())) == _direct_ranking(texts, items, top)
    lexical_search.write_index(docs.limit(0), f"{scratch}/empty")
    assert lexical_search.search(f"{scratch}/empty", docs.limit(0), table).count() == 0
    assert lexical_search.search(f"{scratch}/index", docs, table.limit(0)).count() == 0
