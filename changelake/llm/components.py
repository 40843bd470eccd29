"""Connected components of a link table, found with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one ordered type; direction, repeats and
    links of a node to itself do not matter, and links with a NULL end are
    ignored.  Returns ``node, component`` for every node that has a link to
    another one.

    Large-star and small-star steps alternate until nothing changes, which
    takes a number of rounds logarithmic in the longest chain.  Each step
    keeps one link per node and neighbour, so the table never grows, and a
    node with very many links is reduced by a partial minimum before its
    rows are shuffled.  Both sides of each join grow with the links, so they
    are merged; broadcasting one would gather it on the driver.
    """
    a, b = links.columns
    links = checkpointed(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(f"`{a}` IS NOT NULL AND `{b}` IS NOT NULL").where("a <> b").distinct())
    state = None
    while state != (state := _digest(links)):
        links = checkpointed(_small_star(_large_star(links)))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Attach the larger neighbours of each node to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(lowest.hint("merge"), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = (links.join(lowest.hint("merge"), "a").where("b <> low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct()
