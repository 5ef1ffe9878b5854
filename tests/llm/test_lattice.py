"""Lattice points and near-duplicate vectors against brute force."""

import numpy as np

from quarry.llm import lattice


def test_nearest_points():
    x = np.random.default_rng(2).normal(0, 2, (300, 8))
    near = lattice.nearest_points(x)
    assert len(lattice.NEIGHBOURS) == 240 and np.allclose((lattice.NEIGHBOURS ** 2).sum(axis=1), 2)
    own = ((x - near) ** 2).sum(axis=1)
    assert (own[:, None] <= ((x[:, None] - near[:, None] - lattice.NEIGHBOURS) ** 2).sum(axis=2) + 1e-9).all()


def test_links_and_groups(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK", 30)  # cuts the large cells
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(0, 0.05, (20, 16)), base[:1] + rng.normal(0, 0.04, (90, 16)), base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i < 40 else 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, base[0].tolist(), None)]
    found = {r["vec_id"]: r for r in lattice.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(found) == len(rows)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:len(vectors)]])
    close = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    reach = np.linalg.matrix_power(close.astype(float), 8) > 0
    assert [found[i]["n_links"] for i in range(len(vectors))] == (close.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(vectors))] == reach.argmax(axis=1).tolist()
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i in range(900, 905))


def test_many_vectors_probing_a_small_cell(spark, monkeypatch):
    """No task gets more than two blocks of vectors, though most of them only probe their neighbours' cells."""
    def small_only(rows, *options, compare=lattice._compare):
        assert len(rows) <= 2 * 60
        return compare(rows, *options)

    monkeypatch.setattr(lattice, "BLOCK", 30)
    monkeypatch.setattr(lattice, "_compare", small_only)
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(size=(1, 16)) + rng.normal(0, 0.02, (400, 16)), rng.normal(size=(200, 16))]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    found = lattice.near_duplicates(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                                          "vec_id long, embedding array<float>, label int")).collect()
    assert {r["vec_id"]: r["n_links"] for r in found} == dict(enumerate(((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()))
