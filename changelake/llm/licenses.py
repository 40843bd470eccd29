"""Find licence notices in documents by MinHash over overlapping text windows.

Each template and each document is a sequence of three-word shingles.  A
window of ``WINDOW`` shingles is summed up by one value per band: its least hash,
and its least in reversed order.  A window starts at every shingle.  Where a document holds at least
``CONTAINMENT`` of a template, changed words leave some ``WINDOW`` shingles in
a row intact: that window has the same shingles on both sides, so all its
bands agree for certain.  A template that shares a minimum is then checked
exactly: at least ``CONTAINMENT`` of its shingles must be in the document, and
those that tell it from similar notices of other licences.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from changelake.llm.notices import NOTICES
from changelake.llm.words import words

SHINGLE_WORDS = 3
WINDOW = 3
#: The minimum of a window in two orders of the hashes.
BANDS = (F.least, F.greatest)
CONTAINMENT = 0.8

#: A line that names its licence by identifier, and what may join several.
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)"
_TAG_PARTS = r"(?i)[()]|\bWITH\s+\S+|\b(?:AND|OR)\b|\s+"


def _shingles(text: str | Column) -> Column:
    """Hashes of the shingles of a text without case, punctuation and comment marks."""
    plain = words(F.translate(F.lower(text), "-/*#<>.,;:()\"'`“”", " " * 6))
    return F.transform(F.array(plain), lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)])))[0]


def _tagged(text: str) -> Column:
    """Licences named by identifier lines, without "only" and "or later"."""
    named = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_TAG), F.lit(1)), lambda t: F.split(t, _TAG_PARTS)))
    plain = F.transform(named, lambda t: F.regexp_replace(t, r"(?i)(-only|-or-later|\+|\.)$", ""))
    return F.when(F.contains(F.lower(text), F.lit("spdx-license-identifier")),
                  F.array_remove(F.array_distinct(plain), "")).otherwise(F.array().cast("array<string>"))


def _minima(shingles: str, band: Callable[..., Column]) -> Column:
    """The band's value of the window that starts at each shingle."""
    return F.transform(shingles, lambda first, i: band(
        first, *[F.get(shingles, i + k) for k in range(1, WINDOW)]))


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later steps read instead of computing them again."""
    made = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.explode(F.array(made)).alias("_made")).select(*df.columns, "_made.*")


def _differences(notice: Row, listed: Sequence[Row]) -> tuple[list[list[int]], list[list[int]]]:
    """What tells a notice from those of other licences that share most of its words.

    First the shingles that only this notice has, for each such other notice:
    they name the version, say, and must be in the document.  A notice that is
    part of a longer one has none; then what the longer one adds must not be.
    """
    shingles = {*notice.template}
    others = [{*other.template} for other in listed if other.license != notice.license]
    similar = [other for other in others if 2 * len(shingles & other) >= len(shingles)]
    return ([sorted(shingles - other) for other in similar if shingles - other],
            [sorted(other - shingles) for other in similar if shingles < other])


def _hash_lists(lists: list[list[int]]) -> Column:
    return F.array(*map(F.lit, lists)).cast("array<array<bigint>>")


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences whose notice a document holds.

    ``notices`` are at most a few hundred pairs of identifier and text with at
    least three words.  Licences named by an ``SPDX-License-Identifier`` line
    count as held whole, whether or not a notice of them is known.  Returns one row per document row and licence found:
    ``doc_id, license`` and ``containment``, the largest share of a notice's
    shingles that the document holds.  NULL and empty texts hold none.
    """
    spark: SparkSession = docs.sparkSession
    known = _once(spark.createDataFrame(list(enumerate(notices)), "number int, notice struct<license:string,text:string>"),
                  template=F.array_distinct(_shingles("notice.text")))
    # Around a notice shorter than a window, the text decides the minima.
    minima = F.when(F.size("template") < WINDOW, F.col("template")).otherwise(
        F.array_distinct(F.flatten(F.array(*[_minima("template", band) for band in BANDS]))))
    listed = known.select("number", "notice.license", "template", minima.alias("minima")).collect()
    templates = F.array(*[F.struct(
        F.lit(row.license).alias("license"), F.lit(row.template).alias("shingles"),
        F.lit(row.minima).alias("minima"), _hash_lists(own).alias("own"), _hash_lists(more).alias("more"))
        for row in listed for own, more in [_differences(row, listed)]])
    indexed = F.lit(sorted({value for row in listed for value in row.minima}))
    short = F.lit(sorted({value for row in listed if len(row.template) < WINDOW for value in row.template})
                  ).cast("array<bigint>")

    read = _once(docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                             F.col(text).alias("text")), shingles=_shingles("text"), tagged=_tagged("text")).drop("text")
    shared = _once(read, hits=F.flatten(F.array(*[
        F.array_intersect(_minima("shingles", band), indexed) for band in BANDS],
        F.array_intersect("shingles", short))))
    # Checked where the document is: only matches are shuffled, never texts.
    held = lambda part: F.size(F.array_intersect(part, "shingles")) / F.size(part)
    matches = F.filter(
        F.transform(F.filter(templates, lambda t: F.arrays_overlap(t["minima"], "hits")),
                    lambda t: F.struct(t["license"].alias("license"), held(t["shingles"]).alias("containment"),
                                       t["own"].alias("own"), t["more"].alias("more"))),
        lambda m: (m["containment"] >= CONTAINMENT) & F.forall(m["own"], lambda part: held(part) >= 0.5)
        & ~F.exists(m["more"], lambda part: held(part) >= CONTAINMENT))
    checked = shared.where((F.size("hits") > 0) | (F.size("tagged") > 0)).select("doc_id", "row", F.explode(F.concat(
        F.transform(matches, lambda m: F.struct(m["license"].alias("license"), m["containment"].alias("containment"))),
        F.transform("tagged", lambda t: F.struct(t.alias("license"), F.lit(1.0).alias("containment"))))).alias("match"))
    return (checked.groupBy("row", "match.license")
            .agg(F.first("doc_id").alias("doc_id"), F.max("match.containment").alias("containment"))
            .select("doc_id", "license", "containment"))
