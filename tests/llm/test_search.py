"""Exact search against scoring every pair."""

import numpy as np

from cartflow.llm import search


def plain(queries, vectors, k):
    out = set()
    for q, a in queries.items():
        scored = sorted((-float(np.dot(a, b)), v) for v, b in vectors.items() if v != q)[:k]
        out |= {(q, i + 1, v, -s) for i, (s, v) in enumerate(scored)}
    return out


def found(spark, queries, vectors, k):
    tables = [spark.createDataFrame([(i, [float(x) for x in v], 1) for i, v in t.items()], "vec_id long, vector array<double>, score int") for t in (vectors, queries)]
    return {tuple(r) for r in search.top_k(*tables, k).collect()}


def test_equals_scoring_every_pair(spark, monkeypatch):
    for name, rows in (("BLOCK_ROWS", 8), ("SHELF_ROWS", 50), ("PART_ROWS", 100), ("QUERY_ROWS", 20)):
        monkeypatch.setattr(search, name, rows)
    rng = np.random.default_rng(3)
    vectors = {int(i) * 7 - 300: rng.integers(-4, 5, 6) for i in range(300)}
    vectors |= {10_000 + i: np.array([1, 1, 0, 0, 0, 0]) for i in range(50)}
    queries = {i: v for n, (i, v) in enumerate(vectors.items()) if n % 6 == 0}
    assert found(spark, queries, vectors, 5) == plain(queries, vectors, 5)


def test_few_candidates_and_none(spark):
    one = {1: [1, 2], 2: [3, 0]}
    assert found(spark, one, one, 5) == {(1, 1, 2, 3.0), (2, 1, 1, 3.0)}
    assert found(spark, {}, one, 5) == found(spark, one, {}, 5) == set()


def test_blocks_below_the_kth_score_are_skipped(monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", 10)
    vectors = np.zeros((1000, 2))
    vectors[500:510] = 5
    ids = np.arange(1000)

    class Counted(np.ndarray):
        reads = 0

        def __getitem__(self, key):
            Counted.reads += isinstance(key, slice)
            return super().__getitem__(key)

    scores, best = search.top_scores(np.array([-1]), np.ones((1, 2)), ids, vectors.view(Counted), 5)
    assert best.tolist() == [[500, 501, 502, 503, 504]] and Counted.reads == 2 * 100 + 1
