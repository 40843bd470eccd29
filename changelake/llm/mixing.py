"""Mix sources to target weights by hash thresholds.

Every document has a fixed place in the range of a 64-bit hash.  For each
source, word counts are summed by hash bucket, the bucket in which the
source's budget runs out is found, and only that bucket is split further.
The mix is then a filter, hash below threshold, without any sorting, and a
larger budget always takes a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.words import count_words
from changelake.session import checkpointed

#: Hash bits told apart by each of the nested histograms.  A source has at
#: most 2 ** LEVEL_BITS buckets at a time, whatever its number of documents.
LEVEL_BITS = 14
LEVELS = 3
PLACE_BITS = LEVEL_BITS * LEVELS
#: Per-source tables of up to so many rows (some MB) are broadcast to the
#: documents; longer ones are joined by shuffling.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float = 1.0,
                   most: float = 3.0) -> DataFrame:
    """Share out ``share`` of all words by weight.

    ``sizes`` has ``source, source_size``, one row per source.  Sources in
    code-point order, NULL last, take ``weights`` in turn, over and over.  No
    target exceeds ``most`` times its source's size; what a source cannot
    take goes to the others by weight.  Returns ``source, source_size,
    target``.  The windows below run over sources, not documents.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]),
                   F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))))
    everything = Window.partitionBy()
    weighed = sizes.select("source", "source_size", weight.alias("weight"),
                           (F.lit(float(most)) * F.col("source_size")).alias("limit"))
    # Sources that reach their limit first come first; the level is what one
    # unit of weight gets once all sources before this one have stopped.
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    from_here = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    budget = F.least(F.lit(float(share)) * F.sum("source_size").over(everything),
                     F.sum("limit").over(everything))
    levels = weighed.withColumn("level", (budget - before) / from_here)
    stops = F.col("limit") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~stops, F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(
        stops, F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def _by_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join a per-source table, keyed ``of``, to documents."""
    few = sources.count() <= BROADCAST_SOURCES
    return docs.join(F.broadcast(sources) if few else sources, F.expr("source <=> of"))


def _thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find per source the place below which documents fill its target.

    A source first gives as many whole copies of itself as fit (``copies``).
    Each level then sums words by bucket inside the boundary bucket found so
    far, and moves ``threshold`` to the first bucket that no longer fits.
    ``rest`` is what is still open; it is less than the words at the
    threshold.
    """
    size = F.greatest(F.col("source_size"), F.lit(1))
    copies = F.floor(F.col("target") / size)
    found = targets.select(F.col("source").alias("of"), "source_size", "target",
                           copies.alias("copies"), (F.col("target") - copies * size).alias("rest"),
                           F.lit(0).cast("long").alias("threshold"))
    for level in range(1, LEVELS + 1):
        below = PLACE_BITS - level * LEVEL_BITS
        inside = _by_source(docs, found).where(
            F.shiftright("place", below + LEVEL_BITS) == F.shiftright("threshold", below + LEVEL_BITS))
        bucket = F.shiftleft(F.shiftright("place", below), below)
        state = ["of", "source_size", "target", "copies", "rest"]
        summed = inside.groupBy(*state, bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        summed = summed.withColumn("upto", F.sum("words").over(
            Window.partitionBy("of").orderBy("bucket")))
        fits = F.col("upto") <= F.col("rest")
        found = checkpointed(summed.groupBy(*state).agg(
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("full"),
            # Everything fits only in a source without words, which gives nothing.
            F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.max("bucket")).alias("threshold"))
            .withColumn("rest", F.col("rest") - F.col("full")).drop("full"))
    return found


def _places(docs: DataFrame, seed: str, doc_id: str, text: str, source: str) -> DataFrame:
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 64 - PLACE_BITS)
    return docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                       count_words(text).alias("size"), place.alias("place"))


def _copies(placed: DataFrame, plan: DataFrame) -> DataFrame:
    once_more = (F.col("place") < F.col("threshold")) | F.col("place").eqNullSafe(F.col("last"))
    copies = F.when(F.col("size") > 0, F.col("copies") + once_more.cast("long")).otherwise(0)
    return _by_source(placed, plan).withColumn("copies", copies)


def _plan(placed: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    found = _thresholds(placed, checkpointed(source_targets(sizes, weights, share, most)))
    open_words = F.abs(F.col("size") - F.col("rest"))
    last = (_by_source(placed, found)
            .where((F.col("place") >= F.col("threshold")) & (open_words < F.col("rest")))
            .groupBy(F.col("of").alias("at"))
            .agg(F.min_by("place", F.struct(open_words, "place")).alias("last")))
    return checkpointed(found.join(last, F.expr("of <=> at"), "left").drop("at", "rest"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0,
                most: float = 3.0, seed: str = "mix", doc_id: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """Say how often each document enters the mix.

    Returns one row per row of ``docs``: ``doc_id, source, size`` (words),
    ``source_size, target`` (words of its source, there and wanted) and
    ``copies``, from 0 to ``most``.  Documents without words are never taken.
    The place of a document depends only on the seed, its id and its text, so
    reruns agree and rows that repeat exactly are taken together.  A last
    document per source, the one whose size is nearest to what the threshold
    leaves open, brings the source as near to its target as one more document
    can.  NULL is a source of its own.
    """
    placed = checkpointed(_places(docs.select(doc_id, text, source), seed, doc_id, text, source)
                          .withColumn("row", F.col("row")[doc_id]))
    return _copies(placed, _plan(placed, weights, share, most)).select(
        F.col("row").alias("doc_id"), "source", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0,
                    most: float = 3.0, seed: str = "mix", doc_id: str = "doc_id",
                    text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix with all their columns, each as often as taken.

    The thresholds are applied to the documents as they are read, so whole
    texts are neither sorted nor shuffled.
    """
    placed = _places(docs, seed, doc_id, text, source)
    plan = _plan(checkpointed(placed.drop("row")), weights, share, most)
    return (_copies(placed, plan).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))
