"""Documents whose own columns are named like the operators' results and inner columns."""

from __future__ import annotations

from shoplens.llm import decontamination, line_dedup


def test_columns_named_like_results_do_no_harm(spark):
    line = "the same footer on every site"
    rows = [(i, f"s{i}", f"page number {i} has its own words\n{line}", -1, -2, -3, -4) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, N_lines long, n_removed_lines long, n_words long, _ long")
    items = spark.createDataFrame([("a", "same footer")], "item_id string, text string")

    cleaned = line_dedup.remove_boilerplate(docs)
    assert cleaned.columns == docs.columns
    assert {tuple(r) for r in cleaned.collect()} == {(i, s, t.split("\n")[0], *own) for i, s, t, *own in rows}

    found = decontamination.find_phrases(docs, items)
    assert {(r["n_words"], r["n_hit"], r["N_lines"], r["_"]) for r in found.select("n_words", "n_hit", "N_lines", "_").collect()} == {(13, 2, -1, -4)}
    assert decontamination.remove_phrases(docs, items).columns == docs.columns
