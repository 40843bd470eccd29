"""Deal documents into shards that all carry the mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.session import checkpointed

#: Rows that are sorted together, about; ranks in larger groups add up counts.
SORTED_ROWS = 1000


def _ranked(rows: DataFrame, group: str, place: str, buckets: int, rank: str) -> DataFrame:
    """Number the rows of each group from 0 by ``place``, a number from 0 to below 1.

    Rows are sorted within buckets of places; the rows of earlier buckets are
    counted, so no task sorts a whole group.
    """
    bucket = F.floor(F.col(place) * buckets)
    within = Window.partitionBy(group, "_bucket").orderBy(place, "doc_id", "text_crc32", "size")
    rows = rows.withColumn("_bucket", bucket)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
              .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (rows.withColumn("_row", F.row_number().over(within)).join(starts, [group, "_bucket"])
            .withColumn(rank, F.col("_start") + F.col("_row") - 1).drop("_bucket", "_start", "_row"))


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: str = "shards",
                       doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Interleave the sources in proportion and cut the result into shards.

    The rows of each source are shuffled by a seeded hash and ranked; sorting
    all rows by rank over source size spreads every source evenly, and cuts
    at equal distances give each shard the mixture of the whole.

    Returns one row per row of ``docs``: ``doc_id, size`` (UTF-8 bytes plus
    1), ``text_crc32, shard, slot``.  Shards differ by at most one row and
    slots have no gaps.  NULL texts are empty with size 1; NULL is a source
    of its own; rows that repeat exactly are dealt one by one.
    """
    body = F.coalesce(text, F.lit(""))
    unit = lambda *columns: F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(2.0 ** 53)
    slim = checkpointed(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("stratum"),
        unit(doc_id, text).alias("place")))
    total = slim.count()
    buckets = total // SORTED_ROWS + 1
    sizes = slim.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    ranked = _ranked(slim, "stratum", "place", buckets, "rank").join(sizes, "stratum")
    # The stratum's own offset keeps small sources from all meeting in the middle.
    fraction = (F.col("rank") + unit("stratum")) / F.col("stratum_rows")
    spread = checkpointed(ranked.select("doc_id", "size", "text_crc32", F.lit(0).alias("all"),
                                        fraction.alias("fraction")))
    placed = _ranked(spread, "all", "fraction", buckets, "position")
    shard = F.expr(f"(position * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - first)
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
