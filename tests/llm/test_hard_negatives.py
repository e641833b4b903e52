"""Hard negatives against the comparison of every anchor with every row."""

import numpy as np
import pytest

from pitlane.llm import hard_negatives


@pytest.fixture
def small_tasks(monkeypatch):
    for name, rows in (("BLOCK_ROWS", 150), ("PART_ROWS", 9), ("MEMBERS", 4), ("STRETCH", 16)):
        monkeypatch.setattr(hard_negatives, name, rows)


def test_negatives_equal_brute_force(spark, small_tasks):
    rng = np.random.default_rng(4)
    x = rng.integers(-3, 9, (400, 6)).astype(float)
    x[:120] = x[0]  # a third of all rows are equal
    x[200:220] = 0
    label = rng.integers(0, 4, 400)
    rows = [(i, x[i].tolist(), int(label[i])) for i in range(400)]
    odd = [(900, None, 1), (901, x[1].tolist(), None), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (903, [float("nan")] * 6, 1), (904, [1.0] * 5, 1), (None, x[1].tolist(), 1)]
    vectors = spark.createDataFrame(rows + odd + rows[:40], "vec_id long, embedding array<double>, label int").repartition(3)
    want = set()
    for a in range(0, 400, 10):
        scores = x @ x[a]
        order = np.lexsort((np.arange(400), -scores))
        for p in [i for i in order if label[i] == label[a] and i != a][:5]:
            near = [i for i in order if label[i] != label[a] and 0.8 * scores[p] <= scores[i] <= scores[p]][:3]
            want |= {(a, int(p), k + 1, int(i), scores[p], scores[i]) for k, i in enumerate(near)}
    found = hard_negatives.mine(vectors, vectors.where("vec_id % 10 = 0"), positives=5, negatives=3, clusters=5).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_walk_stops_early():
    """With clustered vectors the bound spares most of the list, and the result stays exact."""
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(0, 0.05, (2000, 8)) + np.eye(8)[k] * 3 for k in range(8)])
    candidates = {"ids": np.arange(len(x)), "labels": np.zeros(len(x), int), "x": x}
    seen = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            seen.append(other.shape[1] if other.ndim > 1 else 0)
            return np.asarray(self) @ np.asarray(other)

    asked = {"ids": np.arange(20), "labels": np.zeros(20, int), "x": x[:20].view(Counted), "low": np.full(20, -np.inf), "high": np.full(20, np.inf)}
    rows, at, scores = hard_negatives.walk(asked, candidates, np.eye(8)[0], True, 5)
    everything = x[:20] @ x.T
    np.fill_diagonal(everything, -np.inf)
    assert np.allclose(np.sort(scores.reshape(20, 5)), np.sort(everything)[:, -5:]) and sum(seen) < len(x) / 2


def test_without_anchors_or_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine(vectors, vectors.limit(0)).collect() == []
    assert hard_negatives.mine(vectors.limit(0), vectors.limit(0)).collect() == []
    assert hard_negatives.mine(vectors, vectors).collect() == []
