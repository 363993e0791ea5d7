import numpy as np

from skusync.llm import negatives
from skusync.llm.negatives import CodedVectors, encode, mine_negatives


def brute_force(rows, anchors):
    """The same search with every pair of vectors multiplied out."""
    found = set()
    for anchor in anchors:
        if anchor not in rows:
            continue
        label, vector = rows[anchor]
        scores = sorted((-int(np.dot(v, vector)), i, own == label) for i, (own, v) in rows.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            inside = [(n, i) for n, i, same in scores if not same and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside, 1)}
    return found


def mined(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, label string, embedding array<float>, entry long")
    return set(map(tuple, mine_negatives(table, table.where("vec_id % 50 = 0")).collect()))


def scaled(vector):
    return np.floor(np.array(vector, np.float32).astype(float) * 256).astype(int).tolist()


def test_equal_to_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "INDEX_BLOCK", 300)
    monkeypatch.setattr(negatives, "ASKED_BLOCK", 7)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 70)) + 2 * np.eye(3, 70)[rng.integers(0, 3, 1500)]
    vectors[400:900] = vectors[400]  # a third of all rows are equal
    rows = [(i, "abc"[i % 3 if i < 700 else 0], v.tolist(), 1) for i, v in enumerate(vectors)]
    want = brute_force({i: (label, scaled(v)) for i, label, v, _ in rows}, range(0, 1500, 50))
    assert len(want) > 1000 and mined(spark, rows) == want


def test_estimates_stay_within_their_error():
    rng = np.random.default_rng(2)
    vectors = np.vstack([rng.normal(size=(200, 64)) * 256, np.eye(64)[:20] * 300, np.zeros((1, 64))]).astype(int)
    codes, alignments, rest = encode(vectors.astype(float))
    coded = CodedVectors.__new__(CodedVectors)
    coded.codes, coded.alignments, coded.rest = codes.transpose(1, 2, 0), alignments.T.astype(np.float32), rest.astype(np.float32)
    coded.length = np.linalg.norm(vectors, axis=1).astype(np.float32)
    estimate, error = coded.estimates(coded, slice(None))
    assert (np.abs(estimate - vectors @ vectors.T) <= error).all()
    assert np.median(error) < 0.35 * np.median(coded.length) ** 2


def test_odd_rows_take_no_part(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, "a", [1.0, 0.0], 1), (1, "a", [1.0, 0.5], 1), (2, "b", [0.5, 0.5], 1), (3, "b", [0.5, 0.1], 1), (3, "b", [0.5, 0.1], 1), (4, None, [0.6, 0.0], 1),
            (5, "b", None, 1), (6, "b", [0.5, None], 1), (7, "b", [inf, 0.0], 1), (8, "b", [nan, 0.0], 1), (9, "b", [0.5], 1), (10, "b", [], 1),
            (None, "b", [0.5, 0.5], 1), (11, "b", [1e30, 0.0], 1), (50, "c", [1.0, 1.0], 1), (100, None, None, 1)]
    usable = {i: (label, scaled(v)) for i, label, v, _ in rows[:5] + rows[14:15]}
    assert mined(spark, rows) == brute_force(usable, [0, 50]) == {(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 3, 65536, 32768)}
    assert mined(spark, []) == set() == mined(spark, rows[5:6])
