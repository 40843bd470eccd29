"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut into halves and each half has its own codebook, so that the
pairs of codewords form a fine grid of cells, which grows with the table.
Every vector lives in its nearest cell and also visits the neighbouring cells,
nearest first, until the target recall is met.  How far that is depends on the
data, so it is measured on vectors whose partners are looked up among all
others.  The vectors of a cell are then compared exactly with each other and
with its visitors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.components import connected_components
from changelake.session import checkpointed

#: Vectors the codebooks are fitted on, at most; picked by hash.
SAMPLE = 20_000
#: Vectors wanted in a cell, about.  Comparing a chunk of vectors costs less
#: than sending them to many small cells.
CELL_VECTORS = 1000
#: Codewords per half, at most: a million cells serve a billion vectors.
MAX_CODEWORDS = 1000
#: Vectors compared at once; fuller cells are compared chunk by chunk.
CHUNK = 2000
#: Share of its partners that a vector must meet, on average.
TARGET_RECALL = 0.99
#: Vectors whose partners are looked up to measure the reach, at most; picked by hash.
QUERIES = 4000
#: Vectors with partners that such a measurement needs.
EXAMPLES = 20
#: Steps in which the reach is measured.
_STEPS = 100

_MET = "vec_id long, vector array<double>, cell int, home boolean"
_LINKS = "vec_id long, links long, root long"


def _codebook(points: np.ndarray, codewords: int, rounds: int = 12) -> np.ndarray:
    """Codewords of one half by k-means from evenly spaced starting points."""
    centres = points[np.linspace(0, len(points) - 1, codewords).astype(int)].copy()
    for _ in range(rounds):
        nearest = (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        for word in np.unique(nearest):
            centres[word] = points[nearest == word].mean(0)
    return centres


def _boundary_distances(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each point, and how far each other codeword's region is."""
    squares = ((centres ** 2).sum(1) - 2 * points @ centres.T) + (points ** 2).sum(1)[:, None]
    nearest = squares.argmin(1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)[nearest]
    gap = (squares - squares[np.arange(len(points)), nearest][:, None]) / (2 * np.maximum(apart, 1e-12))
    gap[apart < 1e-12] = np.inf
    gap[np.arange(len(points)), nearest] = 0
    return nearest, gap


class _Grid:
    """The cells around some points: their own, and how far away the others are."""

    def __init__(self, points: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        half, self._words = books[0].shape[1], len(books[1])
        first, gap1 = _boundary_distances(points[:, :half], books[0])
        second, gap2 = _boundary_distances(points[:, half:], books[1])
        self.home = first * self._words + second
        self._squares = gap1 ** 2, gap2 ** 2

    def square_to(self, row: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Squared distance of points to cells, at most the true one."""
        return self._squares[0][row, cell // self._words] + self._squares[1][row, cell % self._words]

    def visited(self, square: float) -> tuple[np.ndarray, np.ndarray]:
        """Points and the cells they visit within a squared distance.

        Each half gives its codewords in reach; a point visits their pairs that
        are in reach together.  Two vectors meet once: in the lower of their
        two home cells.
        """
        (row, one), (other, two) = (np.nonzero(squares <= square) for squares in self._squares)
        # Every first codeword of a point is paired with all its second ones.
        ends = np.searchsorted(other, np.arange(len(self.home) + 1))
        seconds = np.diff(ends)[row]
        pair = np.arange(seconds.sum()) - np.repeat(np.cumsum(seconds) - seconds, seconds)
        row, one = np.repeat(row, seconds), np.repeat(one, seconds)
        cell = one * self._words + two[ends[row] + pair]
        keep = (cell <= self.home[row]) & (self.square_to(row, cell) <= square)
        return row[keep], cell[keep]


def _unit_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of length one, at most ``CHUNK`` at once."""
    for batch in batches:
        for start in range(0, len(batch), CHUNK):
            part = batch.iloc[start:start + CHUNK]
            yield part.id.to_numpy(), np.stack(part.vector.to_numpy()) / part.norm.to_numpy()[:, None]


def _square_reach(clean: DataFrame, queries: np.ndarray, books: tuple[np.ndarray, np.ndarray],
                  threshold: float) -> float:
    """Squared distance within which cells are visited to meet the target recall.

    The partners of the queries are looked up among all vectors.  Of queries
    that are partners themselves one counts, so that no large group decides for
    all.  With too few examples to tell, the reach is as far as a partner can be.
    """
    farthest = 2 - 2 * threshold + 1e-9
    queries = queries[~np.tril(queries @ queries.T >= threshold, -1).any(1)]
    asked = _Grid(queries, books)

    def partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(queries), _STEPS + 1), np.int64)
        for _, points in _unit_chunks(batches):
            grid = _Grid(points, books)
            query, row = np.nonzero(queries @ points.T >= threshold)
            square = np.where(grid.home[row] < asked.home[query], asked.square_to(query, grid.home[row]),
                              grid.square_to(row, asked.home[query]))
            np.add.at(counts, (query, np.ceil(np.minimum(square / farthest, 1) * _STEPS).astype(int)), 1)
        query, step = np.nonzero(counts)
        yield pd.DataFrame({"query": query, "step": step, "links": counts[query, step]})

    counts = np.zeros((len(queries), _STEPS + 1))
    for found in clean.mapInPandas(partners, "query int, step int, links long").groupBy("query", "step").agg(
            F.sum("links").alias("links")).collect():
        counts[found.query, found.step] = found.links
    counts[:, 0] -= 1  # the query itself
    counts = counts[counts.sum(1) > 0]
    if len(counts) < EXAMPLES:
        return farthest
    recall = (counts.cumsum(1) / counts.sum(1, keepdims=True)).mean(0)
    return farthest * int(np.argmax(recall >= TARGET_RECALL)) / _STEPS


def _linked(vectors: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Count the links between two chunks of a cell, or within one, and name
    the smallest vector that each reaches by them."""
    chunk, points = vectors.chunk.to_numpy(), np.stack(vectors.vector.to_numpy())
    low, high = (np.flatnonzero(chunk == vectors[side].iloc[0]) for side in ("low", "high"))
    ids = vectors.vec_id.to_numpy()
    met = points[low] @ points[high].T >= threshold
    met &= ids[low, None] != ids[high]
    links = np.zeros(len(ids), np.int64)
    links[high] = met.sum(0)
    links[low] = met.sum(1)
    one, other = np.nonzero(met)
    one, other = low[one], high[other]
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, one, root[other])
        np.minimum.at(root, other, root[one])
    return pd.DataFrame({"vec_id": ids, "links": links, "root": root})[links > 0]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id",
                           embedding: str = "embedding") -> DataFrame:
    """Link vectors whose cosine reaches ``threshold``, in double precision.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other
    vectors found linked directly) and ``component_id`` (smallest ``vec_id``
    reachable by links, itself included).  Vectors that are NULL, zero or hold
    NULL or non-finite components have no links; nor do rows with the same id
    or vectors of different lengths.  No pair below the threshold is linked.  A
    vector can be expected to have ``TARGET_RECALL`` of its links; small tables
    are searched whole.
    """
    components = F.col(embedding).cast("array<double>")
    norm = F.sqrt(F.aggregate(components, F.lit(0.0), lambda total, x: total + x * x))
    usable = (F.col("norm") > 0) & (F.col("norm") < float("inf")) & F.col("id").isNotNull()
    clean = (vectors.select(F.col(vec_id).alias("id"), components.alias("vector"), norm.alias("norm"))
             .where(usable & ~F.isnan("norm")))
    # Vectors of each length have an index of their own.
    lengths = clean.groupBy(F.size("vector").alias("length")).count().where("count > 1").collect()
    found = reduce(DataFrame.unionByName, [
        _meetings(clean.where(F.size("vector") == n.length), n["count"], threshold) for n in lengths],
        vectors.sparkSession.createDataFrame([], _LINKS))
    found = checkpointed(found)
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select("vec_id", "root"))
    result = vectors.select(F.col(vec_id).alias("vec_id")).join(links, "vec_id", "left").join(
        groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component", "vec_id").alias("component_id"))


def _index(clean: DataFrame, count: int, threshold: float) -> tuple[tuple[np.ndarray, np.ndarray], float]:
    """Codebooks of both halves and the squared distance within which to visit."""
    picked = clean.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector", "norm").toPandas()
    sample = np.stack(picked.vector.to_numpy()) / picked.norm.to_numpy()[:, None]
    half = sample.shape[1] // 2
    words = int(np.clip(np.sqrt(count / CELL_VECTORS), 1, min(MAX_CODEWORDS, len(sample))))
    books = _codebook(sample[:, :half], words), _codebook(sample[:, half:], words)
    return books, _square_reach(clean, sample[:QUERIES], books, threshold) if words > 1 else 0.0


def _meetings(clean: DataFrame, count: int, threshold: float) -> DataFrame:
    """Links of vectors of one length, by the cells in which they meet."""
    books, square = _index(clean, count, threshold)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, points in _unit_chunks(batches):
            grid = _Grid(points, books)
            row, cell = grid.visited(square)
            yield pd.DataFrame({"vec_id": ids[row], "vector": list(points[row]),
                                "cell": cell, "home": cell == grid.home[row]})

    met = clean.mapInPandas(visits, _MET)
    chunks = lambda of: F.ceil(F.count_if(of) / CHUNK).cast("int")
    # One row per cell, at most MAX_CODEWORDS ** 2.
    fill = checkpointed(met.groupBy("cell").agg(
        chunks(F.col("home")).alias("homes"), chunks(~F.col("home")).alias("visitors")).where("homes > 0"))
    # Chunks of a cell's own vectors come first.  They meet all chunks, those
    # of visitors only the cell's own.
    place = F.xxhash64("vec_id")
    chunk = F.when(F.col("home"), F.pmod(place, "homes")).otherwise(F.col("homes") + F.pmod(place, "visitors"))
    partners = F.when(F.col("home"), F.col("homes") + F.col("visitors")).otherwise(F.col("homes"))
    dealt = (met.join(F.broadcast(fill), "cell").withColumn("chunk", chunk.cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
             .withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other")))
    return (dealt.groupBy("cell", "low", "high")
            .applyInPandas(lambda rows: _linked(rows, threshold), _LINKS))
