"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from cartflow.llm.vectors import bucket_keys, near_duplicates


def test_links_and_components_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((30, 16))
    near = np.concatenate([b + 0.02 * rng.standard_normal((k % 7, 16)) for k, b in enumerate(base)])
    vectors = [*base.tolist(), *near.tolist(), *[base[3].tolist()] * 40, (base[4] * 1e200).tolist(), (base[4] * 3).tolist()]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0], [2.0, 0.0]]
    rows = [(i, v, i) for i, v in enumerate(odd + vectors)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")).collect()}

    units = np.zeros((len(rows), 16))
    for i, vector in enumerate(odd + vectors):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            scaled = np.array(vector) / np.abs(vector).max()
            units[i, : len(vector)] = scaled / np.linalg.norm(scaled)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.array([min([root[i], *root[linked[i]]]) for i in range(len(rows))])
    assert got == {i: (int(linked[i].sum()), int(root[i])) for i in range(len(rows))}


def test_pairs_at_the_threshold_mostly_meet():
    rng = np.random.default_rng(2)
    a, b = rng.standard_normal((2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = 0.95 * a + np.sqrt(1 - 0.95**2) * b
    met = (bucket_keys(a) == bucket_keys(near)).any(axis=1).mean()
    assert met > 0.97
    assert (bucket_keys(a) == bucket_keys(b)).mean() < 0.01


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("cartflow.llm.vectors.BLOCK_ROWS", 10)
    rows = [(i, [1.0, i / 1000]) for i in range(60)]
    got = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)} and len(got) == 60


def test_no_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
