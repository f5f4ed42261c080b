"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from tessera.llm import jobs, near_vectors
from tessera.llm.near_vectors import near_vector_groups


def by_all_pairs(ids: list, vectors: list, least: float = 0.9) -> dict:
    unit = np.stack([np.asarray(v, float) for v in vectors])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    root = np.array(ids)
    while True:
        lower = np.minimum(root, np.where(linked, root, root.max()).min(1))
        if (lower == root).all():
            return {i: (i, int(n), int(r), bool(i == r)) for i, n, r in zip(ids, linked.sum(1), root)}
        root = lower


def groups_of_copies(random, groups: int, size: int, noise: float) -> np.ndarray:
    centres = random.normal(size=(groups, 16))
    return np.concatenate([centres + noise * random.normal(size=centres.shape) for _ in range(size)])


def test_whole_table(spark, odd_dir):
    rows = jobs.read_table(spark, odd_dir, "embeddings").select("vec_id", "embedding").collect()
    usable = [(i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    expected = by_all_pairs(*zip(*usable)) | {i: (i, 0, i, True) for i, _ in rows if i not in {u for u, _ in usable}}
    result = jobs.vector_groups(spark, odd_dir)
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert {r[0]: tuple(r) for r in result.collect()} == expected


def test_many_cells_and_blocks(spark, monkeypatch):
    """Small cells and blocks, so that neighbours meet across both; the index may miss a few of the farthest."""
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 60)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 100)
    random = np.random.default_rng(3)
    vectors = np.concatenate([groups_of_copies(random, 150, 4, 0.2), groups_of_copies(random, 1, 300, 0.22), random.normal(size=(400, 16))])
    ids = [int(i) for i in random.permutation(len(vectors))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    expected = by_all_pairs(ids, list(vectors))
    got = {r[0]: tuple(r) for r in near_vector_groups(table).collect()}
    links, found = (sum(r[1] for r in rows.values()) for rows in (expected, got))
    assert all(got[i][1] <= expected[i][1] for i in ids)
    assert found >= 0.99 * links
    assert sum(got[i][2] == expected[i][2] for i in ids) >= 0.99 * len(ids)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0, 0.0]), (3, [1.0, 0.0, 0.0]), (9, [2.0, 0.1, 0.0]), (1, None), (2, [0.0, 0.0, 0.0]), (4, [1.0, None, 0.0]),
            (6, [nan, 1.0, 0.0]), (7, [inf, 1.0, 0.0]), (8, [1.0, 0.0]), (10, []), (11, [0.0, 1e-200, 0.0]), (12, [0.0, 1e200, 0.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, key string, links int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vector_groups(table).collect()}
    assert got == {5: (2, 3), 3: (2, 3), 9: (2, 3), 11: (1, 11), 12: (1, 11)} | {i: (0, i) for i in (1, 2, 4, 6, 7, 8, 10)}


def test_no_vectors(spark):
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
