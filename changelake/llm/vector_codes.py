"""Compress vectors to one byte per part by codebooks learned on all of them.

Vectors are cut into equal parts and every part position has a codebook, which
k-means rounds improve.  Most parts keep their entry from round to round, so
distances to all entries need not be computed again: each part remembers a few
closest other entries with ordered lower bounds on their distances, and one
outer bound for the rest.  Entries that moved loosen the bounds.  As long as
the assigned entry is nearer than the bounds allow for others, nothing changes;
where that is uncertain, integer distances decide, first to the remembered
entries, then to all.  How many entries are worth remembering is adapted after
every round.  Everything that decides a result is integer arithmetic, so
results do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, ByteType, FloatType, IntegerType, LongType, StructField,
                               StructType)

from changelake.session import work_dir

#: Steps per unit into which components are rounded down.
SCALE = 4096
#: Largest absolute value of a rounded component, so that errors fit a long.
LIMIT = 2 ** 27
#: Share of the parts settled by bounds that the remembered entries must settle.
SETTLED = 0.99
#: Relative slack for the rounding of bounds.
_SLACK = 1e-5

#: Stands for no further entry; finite, so that bounds can be reckoned with.
_FAR = 1e37

_BOUNDS = StructType([StructField(name, ArrayType(kind)) for name, kind in (
    ("codes", ByteType()), ("near", ByteType()), ("lower", FloatType()), ("outer", FloatType()), ("needed", ByteType()))])


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of points to entries, in whole numbers."""
    return ((points - entries) ** 2).sum(-1)


def _nearest(squares: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Order of each row by distance; ties go to the lower entry."""
    return np.lexsort((index, squares), axis=-1)


class PartBounds:
    """Assignments of some parts of one position, with bounds on other entries.

    ``near`` are the remembered entries of each part, ``lower`` their bounds in
    ascending order and ``outer`` the bound for all further entries.  ``needed``
    counts the bounds that could not rule out a nearer entry.
    """

    def __init__(self, points: np.ndarray, code: np.ndarray, near: np.ndarray, lower: np.ndarray,
                 outer: np.ndarray):
        self.points, self.code, self.near, self.lower, self.outer = points, code, near, lower, outer
        self.remembered = near.shape[1]
        self.needed = np.full(len(points), self.remembered + 1)

    @classmethod
    def measured(cls, points: np.ndarray, book: np.ndarray, remembered: int) -> PartBounds:
        """Parts assigned by their distances to all entries."""
        empty = lambda kind, *width: np.zeros((len(points), *width), kind)
        new = cls(points, empty(int), empty(int, remembered), empty(np.float32, remembered), empty(np.float32))
        new._measure(np.arange(len(points)), book)
        return new

    def remember(self, fewer: int) -> None:
        """Keep only the first bounds; the last one then holds for all others."""
        rest = np.concatenate([self.lower[:, fewer:], self.outer[:, None]], 1)
        self.near, self.lower, self.outer, self.remembered = self.near[:, :fewer], self.lower[:, :fewer], rest.min(1), fewer

    def _measure(self, rows: np.ndarray, book: np.ndarray) -> None:
        """Assign rows by their distances to all entries."""
        index = np.broadcast_to(np.arange(len(book)), (len(rows), len(book)))
        self._keep_closest(rows, index, _squares(self.points[rows, None], book[None]), None)

    def _keep_closest(self, rows: np.ndarray, index: np.ndarray, squares: np.ndarray,
                      outer: np.ndarray | None) -> None:
        order = _nearest(squares, index)
        index, squares = np.take_along_axis(index, order, 1), np.take_along_axis(squares, order, 1)
        below = (np.sqrt(squares) * (1 - _SLACK)).astype(np.float32)
        self.code[rows] = index[:, 0]
        self.near[rows] = index[:, 1:self.remembered + 1]
        self.lower[rows] = below[:, 1:self.remembered + 1]
        if outer is None:
            outer = below[:, self.remembered + 1] if index.shape[1] > self.remembered + 1 else _FAR
        self.outer[rows] = outer

    def move(self, book: np.ndarray, moved: np.ndarray) -> None:
        """Follow entries that moved by at most ``moved`` to ``book``."""
        farthest = moved.max(initial=0)
        outer = self.outer - farthest - _SLACK * (1 + abs(self.outer) + farthest)
        lower = self.lower - moved[self.near] - _SLACK * (1 + abs(self.lower) + moved[self.near])
        bounds = np.concatenate([lower, outer[:, None]], 1)
        # A bound also holds for every entry behind it, so they stay ordered.
        bounds = np.minimum.accumulate(bounds[:, ::-1], 1)[:, ::-1].astype(np.float32)
        self.lower, self.outer = bounds[:, :-1], bounds[:, -1]
        own = np.sqrt(_squares(self.points, book[self.code])) * (1 + _SLACK)
        self.needed = (bounds <= own[:, None]).sum(1)
        near = np.flatnonzero((self.needed > 0) & (self.needed <= self.remembered))
        index = np.concatenate([self.code[near, None], self.near[near]], 1)
        self._keep_closest(near, index, _squares(self.points[near, None], book[index]), self.outer[near])
        self._measure(np.flatnonzero(self.needed > self.remembered), book)


def _columns(batch: pa.RecordBatch, parts: int, *names: str) -> Iterator[tuple[np.ndarray, ...]]:
    """For each part position, the values of list columns."""
    flat = [batch.column(name).flatten().to_numpy() for name in names]
    shaped = [f.reshape(batch.num_rows, parts, len(f) // max(batch.num_rows * parts, 1)) for f in flat]
    wide = [f.astype(np.int64) if f.dtype.kind == "i" else f for f in shaped]
    for part in range(parts):
        yield tuple(f[:, part] for f in wide)


def _list(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list per row out of one array per part position."""
    flat = np.stack(values, 1)
    flat = flat.reshape(len(flat), -1)
    ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(flat.ravel(), kind))


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray, moved: np.ndarray | None,
              remembered: int) -> Iterator[pa.RecordBatch]:
    """Assign every part to its nearest entry, by its bounds if it has any."""
    for batch in batches:
        if moved is None:
            states = [PartBounds.measured(points, book, remembered)
                      for book, (points,) in zip(books, _columns(batch, len(books), "steps"))]
        else:
            columns = _columns(batch, len(books), "steps", "codes", "near", "lower", "outer")
            states = [PartBounds(points, code[:, 0], near, lower, outer[:, 0])
                      for points, code, near, lower, outer in columns]
            for state, book, by in zip(states, books, moved):
                state.remember(remembered)
                state.move(book, by)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("steps"), _list([s.code for s in states], pa.int8()),
             _list([s.near for s in states], pa.int8()), _list([s.lower for s in states], pa.float32()),
             _list([s.outer for s in states], pa.float32()), _list([s.needed for s in states], pa.int8())],
            ["row", "steps", *_BOUNDS.names])


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """Per part position and entry, how many parts it has and their sums."""
    parts, entries, size = shape
    total = np.zeros((parts, entries, size + 1), np.int64)
    for batch in batches:
        for sums, (points, code) in zip(total, _columns(batch, parts, "steps", "codes")):
            np.add.at(sums, code[:, 0], np.concatenate([np.ones_like(code), points], 1))
    columns = [pa.array(axis.ravel()) for axis in (*np.indices(total.shape), total)]
    yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "place", "total"])


def _whole_steps(vector: Column, scale: int, size: int) -> Column:
    """Components as whole steps rounded down, filled up with zeros to ``size``."""
    clipped = lambda x: F.least(F.greatest(x.cast("double") * scale, F.lit(float(-LIMIT))), F.lit(float(LIMIT)))
    steps = F.transform(vector, lambda x: F.floor(clipped(x)).cast("int"))
    return F.concat(steps, F.array_repeat(F.lit(0), F.lit(size) - F.size(vector)))


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = SCALE,
                     vec_id: str = "vec_id", embedding: str = "embedding",
                     keep: Sequence[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook per part position and encode all vectors by them.

    Components become whole steps of ``1 / scale``, rounded down.  Codebooks
    start as the parts of the vectors with the smallest ids and are improved
    ``rounds`` times: every part goes to its nearest entry, ties to the lower
    one, and entries become the mean of their parts, rounded down.

    Returns the codes and the codebooks.  The codes have one row per usable
    vector: ``row`` (a struct of its id and the columns to ``keep``), ``codes``
    (one entry number per part) and ``error``, the squared distance to these
    entries in whole steps.  ``books[part, entry]`` is an entry.

    Vectors that are NULL or hold NULL or non-finite components are left out.
    Repeated rows count as often as they occur; rows without an id come last.
    Shorter vectors, and lengths that the parts do not divide, are filled up
    with zeros; components beyond ``LIMIT`` steps count as ``LIMIT``.  An empty
    table gives an empty result with empty codebooks.
    """
    if not 1 < entries <= 127:
        raise ValueError("a codebook has 2 to 127 entries")
    spark, vector = vectors.sparkSession, F.col(embedding)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(vector.isNotNull() & finite)
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 0
    steps = usable.select(F.struct(vec_id, *keep).alias("row"),
                          _whole_steps(vector, scale, -(-longest // parts) * parts).alias("steps"))
    first = steps.orderBy(F.col(f"row.`{vec_id}`").asc_nulls_last(), "steps").limit(entries).collect()
    books = np.array([r.steps for r in first], np.int64).reshape(len(first), parts, -(-longest // parts))
    books = books.transpose(1, 0, 2)
    encoded = StructType([steps.schema["row"]]).add("codes", ArrayType(IntegerType())).add("error", LongType())
    if not first:
        return spark.createDataFrame([], encoded), books
    known = StructType(steps.schema.fields + _BOUNDS.fields)
    folder, state, moved = work_dir(spark, "vector_codes"), steps, None
    least = min(max(len(first) // 8, 1), len(first) - 1)
    remembered = max(len(first) // 4, least)
    for number in range(rounds + 1):
        assign = partial(_assigned, books=books, moved=moved, remembered=remembered)
        # The next round starts from the written bounds, whatever executors are lost.
        state.mapInArrow(assign, known).write.parquet(f"{folder}/{number}")
        state = spark.read.schema(known).parquet(f"{folder}/{number}")
        if number < rounds:
            new = _means(state, books)
            moved, books = np.sqrt(((new - books) ** 2).sum(-1)) * (1 + _SLACK), new
            remembered = _worth_remembering(state, least, remembered)
    return state.mapInArrow(partial(_errors, books=books), encoded), books


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Entries as the mean of their parts, rounded down; unused entries stay."""
    parts, entries, size = books.shape
    total = np.zeros((parts, entries, size + 1), np.int64)
    sums = state.mapInArrow(partial(_sums, shape=books.shape), "part long, entry long, place long, total long")
    # As many rows as the codebooks have components, whatever the table holds.
    for r in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
        total[r.part, r.entry, r.place] = r.total
    count = total[:, :, :1]
    return np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), books)


def _worth_remembering(state: DataFrame, least: int, most: int) -> int:
    """The fewest remembered entries that settle nearly all parts which they can settle."""
    counts = dict(state.select(F.explode("needed").alias("n")).where(F.col("n").between(1, most))
                  .groupBy("n").count().collect())
    enough, settled = SETTLED * sum(counts.values()), 0
    for remembered in range(1, most + 1):
        settled += counts.get(remembered, 0)
        if settled >= enough:
            return max(remembered, least)
    return most


def _errors(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The codes of every vector with its squared distance to their entries."""
    for batch in batches:
        columns = list(_columns(batch, len(books), "steps", "codes"))
        error = sum(_squares(points, book[code[:, 0]]) for book, (points, code) in zip(books, columns))
        codes = _list([code for _, code in columns], pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("row"), codes, pa.array(error)], ["row", "codes", "error"])
