"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from changelake.llm import embeddings

SCHEMA = "vec_id long, embedding array<double>"


def _links(vectors, threshold=0.9):
    met = vectors @ vectors.T >= threshold
    return met.sum(1) - 1


def test_partners_are_met_where_vectors_vary_in_few_directions(spark, monkeypatch):
    """Made-up vectors with a steep spectrum; pairs have a cosine just above the threshold."""
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 12)
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    spread = np.arange(1, 129) ** -1.0
    basis = np.linalg.qr(rng.normal(size=(128, 128)))[0]
    draw = lambda: unit((rng.normal(size=(1500, 128)) * spread) @ basis)
    first, other = draw(), draw()
    other = unit(other - (other * first).sum(1, keepdims=True) * first)
    vectors = np.concatenate([first, 0.905 * first + np.sqrt(1 - 0.905 ** 2) * other])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(table).collect()}
    wanted = _links(vectors)
    assert all(found[i] <= n for i, n in enumerate(wanted))
    assert sum(found.values()) >= 0.98 * wanted.sum()


def test_every_length_has_its_own_links(spark):
    """Made-up vectors of three lengths; one of them is alone."""
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.1, 0.0]), (0, [1.0]),
            (5, None), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]), (8, [None, 1.0]), (9, [-1.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id)
           for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), **{i: (0, i) for i in (0, 5, 6, 7, 8, 9)}}


def test_links_of_large_groups_are_counted_once_over_many_cells(spark, monkeypatch):
    """Made-up groups of near copies among unrelated vectors, in cells of several chunks."""
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 50)
    monkeypatch.setattr(embeddings, "CHUNK", 40)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(120, 32))
    groups = np.repeat(centres, [400] + [6] * 119, axis=0)
    vectors = np.concatenate([groups + rng.normal(size=groups.shape) * 0.05, rng.normal(size=(2000, 32))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(table).collect()}
    wanted = _links(vectors)
    assert all(found[i][0] <= n for i, n in enumerate(wanted))
    assert np.mean([found[i][0] / n for i, n in enumerate(wanted) if n]) >= 0.97
    assert len({found[i][1] for i in range(400)}) == 1
