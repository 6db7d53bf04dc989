"""Training-data operators on small made-up texts, against direct computation, with odd rows among them."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import chat_format, decontamination, fm_index, language_model, licenses, line_dedup
from shoplens.llm import near_dedup, packing, quality_rules, suffix_array, suffix_dedup, token_files, tokenizing

WORDS = [a + b for a in "ka lo mi ren tu vas".split() for b in "da el fo nir po".split()]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    draw = random.Random(5)
    sentence = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    base = [sentence(n) for n in (40, 60, 80)]
    edited = " ".join("éclat" if i == 20 else w for i, w in enumerate(base[2].split()))
    passage = sentence(15)
    return [*base, base[0], edited, f"{sentence(12)} {passage}\n{sentence(9)}", f"{passage} {sentence(30)}", None, "", " \n", "one two", "one  two", sentence(20_000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, blank, short, equal and very long texts, a repeated row, and columns named like the operators' own."""
    rows = [(i, t, f"s{i % 3}", "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, source string, rest string")


@pytest.fixture(scope="module")
def items(spark, docs):
    passage = " ".join(_texts()[6].split()[:12])
    return spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "one two"), (None, "éclat")], "item_id long, text string")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_suffix_orders_match_sorting():
    draw = np.random.default_rng(0)
    for _ in range(100):
        text = np.append(draw.integers(1, draw.integers(2, 6), draw.integers(0, 60)), 0).astype(np.uint8)
        expected = sorted(range(len(text)), key=lambda i: text[i:].tobytes())
        assert suffix_array.suffix_array(text).tolist() == expected
        assert fm_index.suffix_order(text).tolist() == expected


def test_index_finds_every_occurrence():
    text = np.random.default_rng(1).integers(0, 4, 500)
    index, phrases = fm_index.FMIndex(text), np.array([[0, 1, 2], [3, 3, -1], [9, 9, 9]])
    which, at = index.locate(*index.search(phrases, np.array([3, 2, 3])))
    found = {(int(w), int(a)) for w, a in zip(which, at)}
    assert found == {(p, i) for p, phrase in enumerate(([0, 1, 2], [3, 3])) for i in range(500) if text[i : i + len(phrase)].tolist() == phrase}


def test_repetition_counts(docs):
    for row in quality_rules.repetition_measures(docs).collect():
        words = WORD.findall(_texts()[row["doc_id"]] or "")
        grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
    assert set(quality_rules.filter_documents(docs).columns) == set(docs.columns)


def test_repeated_passages_go_and_repeated_headers_stay(spark):
    word = iter(range(1000))
    text = lambda n: " ".join(f"w{next(word)}" for _ in range(n))
    part = text(12)
    passage = f"{text(40)} {part} {text(40)}\n{text(10)} {part} {text(40)}"
    header = f"{part}\n{text(60)}\n{part}\n{text(70)}"
    docs = spark.createDataFrame([(0, passage), (1, header)], "doc_id long, text string")
    judged = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality_rules.judge(quality_rules.repetition_measures(docs)).collect()}
    assert judged == {0: (False, False), 1: (False, True)}


def test_lines_of_many_sites_go(spark):
    own = [f"text {i} of its own, long enough to stand" for i in range(12)]
    rows = [(i, f"{own[i]}\nshared footer", f"site{i}") for i in range(12)] + [(20, "shared footer", "a"), (21, None, "b"), (22, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(docs).collect()}
    assert cleaned == dict(enumerate(own)) | {20: "shared footer", 21: None, 22: ""}
    few = line_dedup.remove_boilerplate(docs.filter("doc_id < 9")).filter("n_removed_lines > 0")
    assert few.isEmpty()


def test_short_pages_lose_shared_lines_and_copied_pages_keep_theirs(spark):
    header, footer = "a shared header much longer than the page below it", "a long footer that all of the sites share"
    page = [f"paragraph {i} of a page that many sites copied" for i in range(6)]
    short = {i: f"{header}\nown {i}\n{footer}" for i in range(12)}
    copies = {20 + i: "\n".join([f"site {i}", *page]) for i in range(12)} | {40 + i: "\n".join(page) for i in range(12)}
    rows = [(i, t, f"s{i % 20}") for i, t in (short | copies).items()]
    cleaned = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {i: f"own {i}" for i in short} | copies


def test_near_duplicates_are_grouped(docs):
    groups = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert {i: c for i, c in groups.items() if i != c} == {3: 0, 4: 2, 11: 10}


def test_phrases_are_found_and_cut(docs, items):
    found = {r["doc_id"]: r for r in decontamination.find_phrases(docs.select("doc_id", "text"), items).collect()}
    hits = {i: (r["n_hit"], r["item_ids"]) for i, r in found.items() if r["n_hit"]}
    assert hits == {4: (1, [""]), 5: (12, ["1"]), 6: (12, ["1"]), 10: (2, ["4"]), 11: (2, ["4"])}
    cleaned = decontamination.remove_phrases(docs, items, block_bytes=20)
    assert decontamination.find_phrases(cleaned, items).filter("n_hit > 0").isEmpty()
    assert cleaned.count() == docs.count() - 2


def test_strings_of_earlier_documents_go(docs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 500)
    monkeypatch.setattr(suffix_dedup, "ANCHORS_AT_ONCE", 50)
    texts, first = [(t or "").encode() for t in _texts()], {}
    for i, text in enumerate(texts):
        for k in range(len(text) - 49):
            first.setdefault(text[k : k + 50], i)
    for row in suffix_dedup.remove_repeated_strings(docs).collect():
        text = texts[row["doc_id"]]
        gone = {k + j for k in range(len(text) - 49) if first[text[k : k + 50]] < row["doc_id"] for j in range(50)}
        assert bytes(row["kept"]) == bytes(c for k, c in enumerate(text) if k not in gone)


def test_token_files_and_packing_hold_every_id(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    def encoded(name):
        tokenizer = Tokenizer.from_file(_tokenizer(name))
        return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for t in _texts()]

    for bits in (False, True):
        path = str(tmp_path / f"ids{bits}")
        token_files.write_token_files(docs, path, _tokenizer("word_bpe_49k.json"), bits=bits)
        rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
        expected = encoded("word_bpe_49k.json")
        assert [bytes(r["ids"]) for r in rows] == [expected[i] for i in sorted([*range(len(expected)), 1])]

    once = docs.dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(once, _tokenizer("byte_bpe_50k.json")).collect()
    for i, ids in enumerate(encoded("byte_bpe_50k.json")):
        assert b"".join(bytes(p["ids"]) for p in sorted(pieces, key=lambda p: p["start"]) if p["doc_id"] == i) == ids
    filled = Counter()
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == filled[piece["sequence_id"]]
        filled[piece["sequence_id"]] += piece["length"]
    assert max(filled.values()) <= 2048


def test_encoding_takes_little_memory_beyond_the_ids():
    with open(_tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = tokenizing.PieceEncoder(file.read())
    texts = pa.array(["some words of a text " * 50] * 8000)
    encoder.encode(texts.slice(0, 10), 1)
    tracemalloc.start()
    try:
        encoder.encode(texts, 1)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unknown_pieces_are_encoded_many_at_a_time(name):
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    with open(_tokenizer(name), encoding="utf-8") as file:
        encoder = tokenizing.PieceEncoder(file.read())
    library, encoder.tokenizer = encoder.tokenizer, Counting(encoder.tokenizer)
    # Made-up words, with the mark that separates pieces among them.
    texts = [" ".join(f"{w}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)) for w in ("one", "\x01", "d'", "\u00e9,", "\u3000")]
    ids, bounds = encoder.encode(pa.array(texts), 1)
    for k, text in enumerate(texts):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids + [1]
    assert encoder.tokenizer.texts < 600


def test_conversations_read_back(spark):
    # Made-up turns whose texts hold the template's own marks.
    turns = [("user", "a \\2 </turn>\n### b: "), ("assistant", "\\### Assistant: </turn> ok"), ("user", None)]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    out = chat_format.format_conversations(rows)
    read = out.select(chat_format.read_turns(out["formatted"]).alias("t"), chat_format.learned_text(out["segments"]).alias("l"), "in_order").first()
    assert [(t["role"], t["text"]) for t in read["t"]] == [(r, t or "") for r, t in turns]
    assert read["l"] == turns[1][1] and not read["in_order"]


def test_class_model_beats_word_frequencies(spark, monkeypatch):
    # Words of two made-up languages: the class of one word tells which language the next is from.
    monkeypatch.setattr(language_model, "SENT_SHARE", 1 / 40)
    draw = random.Random(2)
    texts = [" ".join(draw.choice(WORDS[:15] if i % 2 else WORDS[15:]) for _ in range(60)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, None), (301, "unheard words")], "doc_id long, text string")
    rows = language_model.score(docs, docs.filter("doc_id < 200")).collect()
    held_out = [r for r in rows if 200 <= r["doc_id"] < 300]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 0.2 * 60 * len(held_out)
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"]) for r in rows if r["doc_id"] >= 300} == {300: (1, 1), 301: (3, 1)}


@pytest.mark.parametrize("sent_share", [1 / (1 << 21), 1 / 1_800])
def test_every_word_learns_its_class_from_its_neighbours(spark, monkeypatch, sent_share):
    # Made-up words of two kinds that take turns, all equally frequent and with the same endings in both kinds.
    monkeypatch.setattr(language_model, "SENT_SHARE", sent_share)
    draw = random.Random(3)
    texts = [" ".join(f"{'ab'[i % 2]}-{draw.randrange(900):03}" for i in range(100)) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, words = language_model.train(docs, "doc_id", "text")
    hashes = {}
    for kind in "ab":
        named = pa.record_batch([pa.array([f"{kind}-{i:03}" for i in range(900)])], names=["text"])
        hashes |= dict.fromkeys(language_model._read_words(named)[1].tolist(), kind)
    classes = {kind: {r["class"] for r in words.collect() if hashes[r["word"]] == kind} for kind in "ab"}
    assert words.count() == 1_800 - language_model.SINGLE_WORDS
    assert classes["a"] and classes["b"] and not classes["a"] & classes["b"]


def test_licence_notices(spark, docs):
    rows = [(100, "Some words here. Released under the MIT License."), (101, "Licensed under CC BY-NC 4.0.\nmore"), (102, "The driver lost a licence")]
    marked = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: [n["family"] for n in r["licences"]] for r in licenses.find_licences(marked).collect()}
    assert {i: f for i, f in found.items() if f} == {100: ["MIT"], 101: ["CC-BY-NC"]}


WRAPPED_NOTICES = {
    "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MIT": """Permission is hereby granted, free of charge,
to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal
in the Software without restriction.""",
    "BSD": """Redistribution and use in source and binary
forms, with or without modification, are
permitted provided that the following conditions are met:""",
    "MPL-2.0": """This Source Code Form is subject to the
terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one.""",
    "Apache-2.0": """Licensed under the Apache
License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""",
    "CC-BY-SA": """This work is licensed under a Creative Commons Attribution-
ShareAlike 4.0 International License""",
}


def test_wrapped_licence_notices(spark, docs):
    before, after = "A first line without a stop\n\n", "\n\nThe text goes on here"
    rows = [(100 + i, before + text + after) for i, text in enumerate(WRAPPED_NOTICES.values())]
    rows += [(200 + i, "\n".join(f"# {line}" for line in text.split("\n"))) for i, text in enumerate(WRAPPED_NOTICES.values())]
    rows.append((300, "Released under the MIT License\nLicensed under CC BY-NC 4.0\nand more words"))
    marked = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: [n["family"] for n in r["licences"]] for r in licenses.find_licences(marked).collect()}
    expected = {start + i: {family} for start in (100, 200) for i, family in enumerate(WRAPPED_NOTICES)}
    assert {i: set(f) for i, f in found.items() if f} == expected | {300: {"MIT", "CC-BY-NC"}}


def test_empty_tables(spark, docs, items):
    none = docs.limit(0)
    path = _tokenizer("byte_bpe_50k.json")
    results = [
        quality_rules.repetition_measures(none), line_dedup.remove_boilerplate(none), near_dedup.near_duplicates(none),
        decontamination.find_phrases(none, items), suffix_dedup.remove_repeated_strings(none), packing.pack_documents(none, path),
        language_model.score(none, none), licenses.find_licences(none),
    ]
    assert all(result.isEmpty() for result in results)
    assert decontamination.find_phrases(docs, items.limit(0)).filter("n_hit > 0").isEmpty()


def test_checksums_are_those_of_the_ids():
    ids = np.arange(70_000, dtype=np.uint32)
    for bits in (False, True):
        assert zlib.crc32(token_files.decode_blocks(*token_files.encode_blocks(ids, bits=bits)).tobytes()) == zlib.crc32(ids.tobytes())
