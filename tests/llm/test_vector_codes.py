"""Vector codes against plain k-means in whole numbers."""

import math

import numpy as np
import pytest

from changelake.llm.vector_codes import PartBounds, compress_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, codes string, steps string"


def _plain(steps, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by measuring all distances in every round."""
    cut = steps.reshape(len(steps), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for number in range(rounds + 1):
        squares = ((cut[:, :, None] - books[None]) ** 2).sum(-1)
        codes = squares.argmin(-1)
        if number < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    mine = cut[codes[:, p] == e, p]
                    if len(mine):
                        books[p, e] = mine.sum(0) // len(mine)
    return codes, squares.min(-1).sum(1), books


@pytest.mark.parametrize("count,dim,spread", [(3000, 64, 0.1), (500, 20, 1e-3), (9, 16, 1.0), (1, 8, 1.0), (2, 8, 1.0)])
def test_codes_match_plain_rounds(spark, count, dim, spread):
    """Made-up vectors in loose groups, with repeated values so that distances tie."""
    rng = np.random.default_rng(count)
    points = np.round(rng.normal(size=(count, dim)) * spread + rng.integers(0, 3, (count, 1)) * spread, 4)
    odd = [(None, None), (-5, None), (-4, [None] * dim), (-3, [math.inf] * dim), (-2, [math.nan] * dim)]
    rows = [(i, p.tolist(), i % 3 or None, "x", None) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows + [(*o, 1, "x", None) for o in odd], SCHEMA).repartition(3)
    codes, books = compress_vectors(table, keep=["label"])
    padded = np.zeros((count, -(-dim // 8) * 8), np.int64)
    padded[:, :dim] = np.floor(points * 4096)
    want_codes, want_error, want_books = _plain(padded)
    assert (books == want_books).all()
    got = sorted(codes.collect(), key=lambda r: r.row.vec_id)
    assert [r.row.vec_id for r in got] == list(range(count))
    assert [r.row.label for r in got] == [r[2] for r in rows]
    assert (np.array([r.codes for r in got]) == want_codes).all()
    assert (np.array([r.error for r in got]) == want_error).all()


def test_bounds_hold_however_entries_move():
    rng = np.random.default_rng(5)
    points, book = rng.integers(-50, 50, (2000, 3)), rng.integers(-50, 50, (16, 3))
    state = PartBounds.measured(points, book, 6)
    for remembered in (6, 5, 3, 3, 2, 2, 2):
        new = book + rng.integers(-4, 5, book.shape) * (rng.random((16, 1)) < 0.4)
        state.remember(remembered)
        state.move(new, np.sqrt(((new - book) ** 2).sum(1)) * 1.00001)
        book = new
        squares = ((points[:, None] - book[None]) ** 2).sum(-1)
        assert (state.code == squares.argmin(1)).all()
        others = np.sqrt(np.take_along_axis(squares, state.near, 1))
        assert (state.lower <= others + 1e-6).all()
    assert (state.needed == 0).mean() > 0.3


def test_odd_rows(spark):
    rows = [(None, [1.0] * 8, None, "", ""), (1, [1.0], 1, "", ""), (1, [1.0], 1, "", ""), (2, [1e300] * 8, 1, "", ""), (3, [], 2, "", "")]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert codes.count() == 5 and books.shape == (8, 5, 1)
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and codes.columns == ["row", "codes", "error"]
