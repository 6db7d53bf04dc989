"""Removing boilerplate: lines that many distinct sites carry.

The number of distinct sites per line comes from HyperLogLog sketches, which
Spark merges while it aggregates, so a line that half of all pages carry costs
no more than any other. Only lines whose estimate is close to the threshold are
counted exactly. Everything is built from Spark's own operators.

Copies of whole pages share lines as well. Their lines are told from boilerplate
by their company: boilerplate also stands in pages of other text, while the lines
of a copied page come together and hardly anywhere else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workers import free_name
from shoplens.session import work_dir

MIN_SITES = 10
#: Estimates this close to the threshold, as a share of it, are replaced by exact counts.
MARGIN = 0.15
#: This many shared lines in one document that never stand in pages of other text are the text of a copied page.
COPIED_LINES = 3
SKETCH_BITS = 12


def _lines(docs: DataFrame, key: str, site: str, text: str) -> DataFrame:
    """One row per non-blank line: its document, position, site, length and the hash of its trimmed text."""
    line = F.expr("btrim(line, ' \\t\\r')")
    return (
        docs.select(*_document_key(key, text), F.col(f"`{site}`").cast("string").alias("site"), F.length(text).alias("text_chars"), F.split(text, "\n").alias("lines"))
        .select("id", "text_hash", "site", "text_chars", F.posexplode("lines").alias("at", "line"))
        .filter(line != "")
        .select("id", "text_hash", "site", "text_chars", "at", F.length("line").alias("chars"), F.xxhash64(line).alias("line_hash"))
    )


def _document_key(key: str, text: str) -> list[Column]:
    return [F.col(f"`{key}`").alias("id"), F.xxhash64(text).alias("text_hash")]


def boilerplate_hashes(lines: DataFrame, min_sites: int = MIN_SITES, margin: float = MARGIN) -> DataFrame:
    """Hashes of the lines found on at least ``min_sites`` distinct sites; a null site is no site."""
    spread = lines.groupBy("line_hash").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    clear = spread.filter(F.col("sites") > min_sites * (1 + margin)).select("line_hash")
    close = spread.filter(F.col("sites").between(min_sites * (1 - margin), min_sites * (1 + margin)))
    exact = lines.select("line_hash", "site").join(close, "line_hash", "left_semi").distinct()
    confirmed = exact.groupBy("line_hash").agg(F.count("site").alias("sites")).filter(F.col("sites") >= min_sites)
    return clear.unionByName(confirmed.select("line_hash"))


def _lines_to_cut(shared: DataFrame, min_sites: int, margin: float, copied_lines: int) -> DataFrame:
    """The positions of each document's shared lines (``shared_at``), and of those that are not a copied page's (``cut``).

    A line is known as boilerplate if ``min_sites`` sites hold it among at least as much other text. Documents
    with less other text lose all shared lines too, unless ``copied_lines`` or more of them are not known as such.
    """
    spark = shared.sparkSession
    path = work_dir(spark, "shared_lines", uuid.uuid4().hex)
    shared.groupBy("id", "text_hash").agg(
        F.collect_set(F.struct("at", "chars", "line_hash")).alias("shared"), F.max("text_chars").alias("text_chars"),
        F.collect_set("site").alias("sites"),
    ).withColumn(
        "amid_text", 2 * F.aggregate("shared", F.lit(0).cast("long"), lambda total, x: total + x["chars"]) <= F.col("text_chars")
    ).drop("text_chars").write.parquet(path)
    found = spark.read.parquet(path)
    amid, crowded = found.filter("amid_text"), found.filter("not amid_text")
    amid_lines = amid.select(F.explode("sites").alias("site"), "shared").select("site", F.explode("shared.line_hash").alias("line_hash"))
    known = boilerplate_hashes(amid_lines, min_sites, margin).withColumn("known", F.lit(True))
    judged = (
        crowded.select("id", "text_hash", F.explode("shared").alias("line")).select("id", "text_hash", "line.at", "line.line_hash")
        .join(known, "line_hash", "left").groupBy("id", "text_hash")
        .agg(F.collect_set("at").alias("shared_at"), F.collect_set(F.when(F.col("known"), F.col("at"))).alias("known"))
    )
    cut = F.when(F.size("shared_at") - F.size("known") >= copied_lines, F.col("known")).otherwise(F.col("shared_at"))
    return amid.select("id", "text_hash", F.col("shared.at").alias("shared_at"), F.col("shared.at").alias("cut")).unionByName(
        judged.select("id", "text_hash", "shared_at", cut.alias("cut"))
    )


def remove_boilerplate(
    docs: DataFrame, key: str = "doc_id", site: str = "source", text: str = "text",
    min_sites: int = MIN_SITES, margin: float = MARGIN, copied_lines: int = COPIED_LINES,
) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` or more distinct sites share.

    Adds ``n_lines`` and ``n_removed_lines``; if ``docs`` has a column of that name, its own stays instead. Lines are compared without surrounding blanks; blank lines stay.
    The text of copied pages stays for document-level deduplication: ``copied_lines`` or more shared lines that come
    together but not in pages of other text, and every document without a line of its own. Every row comes back
    once: repeated rows are cleaned alike, null texts stay null with no lines, empty ones have one blank line.
    """
    lines = _lines(docs, key, site, text)
    shared = lines.join(boilerplate_hashes(lines, min_sites, margin), "line_hash", "left_semi")
    found = _lines_to_cut(shared, min_sites, margin, copied_lines)
    # The lines are split below the join, so that the projection above it reads them as a column.
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text], F.lit(0).alias(free_name(docs))).alias("rest"),
        *_document_key(key, text), F.split(text, "\n").alias("lines"),
    )
    both = split.alias("d").join(
        found.alias("f"), F.col("d.id").eqNullSafe(F.col("f.id")) & (F.col("d.text_hash") == F.col("f.text_hash")), "left"
    )
    without = lambda positions: F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col(positions))
    has_own = F.exists(without("shared_at"), lambda at: F.btrim(F.col("lines")[at], F.lit(" \t\r")) != "")
    removes = F.col("cut").isNotNull() & has_own
    cleaned = F.when(removes, F.array_join(F.transform(without("cut"), lambda at: F.col("lines")[at]), "\n")).otherwise(F.array_join("lines", "\n"))
    columns = [cleaned.alias(c) if c == text else F.col(f"rest.`{c}`").alias(c) for c in docs.columns]
    measures = {
        "n_lines": F.coalesce(F.size("lines"), F.lit(0)).cast("long"),
        "n_removed_lines": F.when(removes, F.size("cut")).otherwise(0).cast("long"),
    }
    taken = {c.lower() for c in docs.columns}
    return both.select(*columns, *[measure.alias(name) for name, measure in measures.items() if name not in taken])
