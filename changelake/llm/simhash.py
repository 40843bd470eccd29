"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, seen as eight bytes at fixed positions.  Two
fingerprints that differ in at most ``max_distance`` bits differ in at most
as many bytes, so they share at least ``8 - max_distance`` positional bytes.
That guaranteed minimum drives an inverted index: its terms are the sets of
that many positional bytes, so a pair meets in the index exactly when its
count of shared bytes reaches the minimum.  Pairs that meet are tallied and
then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.components import connected_components
from changelake.session import checkpointed

SEED = 42
#: Longest posting list of which all pairs are compared; longer lists are
#: linked through shared neighbours, which needs no pairs.
PAIRED_POSTINGS = 16

_LOW_BITS = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)
_BLOCK = 255 * 256


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    The text is lower-cased in A-Z and cut at ASCII blanks.  Every shingle
    counts as often as it occurs; a text with fewer words than a shingle is
    one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    total = len(words) - length + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, total)
    set_bits = np.zeros((8, 8), np.int64)
    for start in range(0, total, _BLOCK):
        # One byte per bit position: up to 255 rows add up without overflow.
        lanes = (hashes[start:start + _BLOCK, None] >> _SHIFTS) & _LOW_BITS
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        set_bits += sums.view(np.uint8).reshape(-1, 8, 8).sum(0, dtype=np.int64)
    majority = (2 * set_bits > total).T.reshape(64)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """The SimHash of a text column; NULL counts as an empty text."""

    @F.arrow_udf("long")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_fingerprint(t.as_py() or b"", shingle_words)
                            for t in texts.cast(pa.binary())], pa.int64())

    return of_batches(F.col(text))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_distance``.

    ``fingerprints`` has one column ``fingerprint`` of distinct values.
    Returns ``a, b``: every row is a pair within the distance, and any two
    fingerprints within the distance are joined by a chain of rows.  Posting
    lists of up to ``PAIRED_POSTINGS`` fingerprints give all their pairs; in
    longer ones, fingerprints are linked to the smallest of those that share
    a neighbour one bit away, of which there are at most 65.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    value = F.col("fingerprint")
    masks = [sum(0xFF << 8 * p for p in kept) for kept in combinations(range(8), 8 - max_distance)]
    index = fingerprints.select(value, F.explode(F.array(*[
        F.struct(F.lit(i).alias("positions"), value.bitwiseAND(F.lit(_signed(m))).alias("bytes"))
        for i, m in enumerate(masks)])).alias("term")).select("fingerprint", "term.*")
    term = ["positions", "bytes"]
    shared = index.groupBy(term).agg(F.count("*").alias("postings")).where("postings > 1")
    listed = checkpointed(index.join(shared.hint("merge"), term))

    short = listed.where(F.col("postings") <= PAIRED_POSTINGS).drop("postings")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared_bytes = sum(
        F.when(differing.bitwiseAND(F.lit(_signed(0xFF << 8 * p))) == 0, 1).otherwise(0)
        for p in range(8))
    pairs = (short.withColumnRenamed("fingerprint", "a")
             .join(short.withColumnRenamed("fingerprint", "b").hint("merge"), term)
             .where("a < b").select("a", "b").distinct()
             .where(shared_bytes >= 8 - max_distance)
             .where(F.bit_count(differing) <= max_distance))

    crowded = listed.where(F.col("postings") > PAIRED_POSTINGS).select("fingerprint").distinct()
    one_bit = [F.struct(value.bitwiseXOR(F.lit(_signed(1 << bit))).alias("at"),
                        F.lit(max_distance == 2).alias("central")) for bit in range(64)]
    near = crowded.select(value, F.explode(F.array(
        F.struct(value.alias("at"), F.lit(True).alias("central")), *one_bit)).alias("n"))
    centre = F.min(F.when(F.col("n.central"), value)).over(Window.partitionBy("n.at"))
    through = near.select(centre.alias("a"), value.alias("b")).where("a <> b").distinct()
    return pairs.unionByName(through)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked within ``max_distance`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    lower-case hex digits) and ``component_id``, the smallest ``doc_id``
    reachable over links, itself included.  NULL and blank texts have
    fingerprint 0 and are linked like any other; a NULL ``doc_id`` never
    names a group but belongs to one.  An empty table gives an empty result.
    All tables joined here grow with the documents, so none is broadcast.
    """
    marked = checkpointed(docs.select(F.col(doc_id).alias("doc_id"),
                                      fingerprint(text, shingle_words).alias("fingerprint")))
    same = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"),
                                             F.count("*").alias("copies"))
    linked = connected_components(fingerprint_links(same.select("fingerprint"), max_distance)).hint("merge")
    members = same.join(linked, same.fingerprint == linked.node)
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = (members.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
               .unionByName(same.where("copies > 1").join(linked, same.fingerprint == linked.node,
                                                          "left_anti")
                            .select("fingerprint", F.col("first_id").alias("component_id"))))
    return (marked.join(grouped.hint("merge"), "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                            doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group: the one with the smallest ``doc_id``.

    Rows are told apart by id and text, so different texts that share an id are
    judged each on its own; of rows equal in both one stays.  A row without a
    ``doc_id`` is never taken for a copy and always stays.
    """
    text_hash = F.xxhash64(text)
    marked = checkpointed(docs.select(F.col(doc_id).alias("id"), text_hash.alias("text_hash"),
                                      fingerprint(text, shingle_words).alias("fingerprint"))
                          .where("id IS NOT NULL"))
    first = F.min(F.struct("id", "text_hash")).alias("first")
    same = checkpointed(marked.groupBy("fingerprint").agg(first))
    linked = connected_components(fingerprint_links(same.select("fingerprint"), max_distance))
    group = F.coalesce("component", "fingerprint").alias("group")
    kept = checkpointed(same.join(linked, same.fingerprint == linked.node, "left")
                        .groupBy(group).agg(F.min("first").alias("first")).select("first.*"))

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(
        F.col(doc_id).alias("id"), text_hash.alias("text_hash")).alias("key"))
    is_row = (F.col("key.id") == F.col("id")) & (F.col("key.text_hash") == F.col("text_hash"))
    repeated = marked.groupBy("id", "text_hash").agg(F.count("*").alias("rows")).where("rows > 1")
    stay = rows.join(kept, is_row, "left_semi")
    if not repeated.isEmpty():
        once = stay.join(repeated, is_row, "left_semi").dropDuplicates(["key"])
        stay = stay.join(repeated, is_row, "left_anti").unionByName(once)
    return stay.unionByName(rows.where("key.id IS NULL")).select("row.*")
