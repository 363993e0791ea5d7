import numpy as np

from skusync.llm.neighbours import KMeansTree, nearest_neighbours


def brute_force(vectors, queries, count):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids])
    found = {}
    for q in queries:
        scores = (matrix * np.array(vectors[q])).sum(axis=1)
        scores[ids == q] = -np.inf
        order = np.lexsort((ids, -scores))[:min(count, len(ids) - 1)]
        found[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return found


def searched(spark, rows, count):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, leaf long")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), count).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_and_order(spark):
    rng = np.random.default_rng(4)
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(rng.normal(size=(3000, 16)))}
    for i in range(1000, 1400):
        vectors[i] = vectors[1000]
    found = searched(spark, [(i, v, 1) for i, v in vectors.items()], 20)
    want = brute_force(vectors, range(0, 3000, 20), 20)
    assert found.keys() == want.keys() and all(len(f) == 20 for f in found.values())
    assert sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want) >= 0.9 * 20 * len(want)
    assert found[1000] == want[1000] and found[1380] == want[1380]
    assert all(list(f) == sorted(f, key=lambda x: (-x[1], x[0])) for f in found.values())


def test_small_clusters_get_all_neighbours(spark, monkeypatch):
    rng, centres = np.random.default_rng(5), 10 * np.eye(12)
    tree = KMeansTree(np.vstack([centres.mean(axis=0), centres]), [list(range(1, 13)), *[[]] * 12])
    monkeypatch.setattr(KMeansTree, "fit", lambda sample: tree)
    rows = [(i, (centres[0 if i % 100 == 0 else 1 + i % 11] + rng.normal(size=12) / 100).tolist(), 1) for i in range(1200)]
    assert {len(f) for f in searched(spark, rows, 20).values()} == {20}


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 0), (1, None, 0), (2, [0.0, 0.0], 0), (3, [float("nan"), 1.0], 0), (4, [None, 1.0], 0), (5, [float("inf"), 1.0], 0),
            (6, [0.5, 0.5], 0), (7, [0.5, 0.25], 0), (8, [1.0], 0), (9, [], 0), (20, None, 0), (40, [0.0, 2.0], 0)]
    assert searched(spark, rows, 20) == {0: [(6, 0.5), (7, 0.5), (40, 0.0)], 40: [(6, 1.0), (7, 0.5), (0, 0.0)]}
    assert searched(spark, rows[1:6], 20) == {} == searched(spark, [], 20)
