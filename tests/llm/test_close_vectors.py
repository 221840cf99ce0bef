"""Groups of close vectors against every pair's cosine."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import close_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_groups(rows):
    """``(vec_id, n_links, component_id, kept)`` by comparing all pairs of a label."""
    good = [(i, np.array(v, float)) for i, (key, v, label) in enumerate(rows)
            if key is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, below = [0] * len(rows), {i: i for i in range(len(rows))}

    def root(i):
        while below[i] != i:
            i = below[i]
        return i

    for a, (i, u) in enumerate(good):
        for j, v in good[:a]:
            if rows[i][2] == rows[j][2] and len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root(i), root(j)), key=lambda k: rows[k][0])
                below[high] = low
    return sorted(((r[0], links[i], rows[root(i)][0], r[0] == rows[root(i)][0]) for i, r in enumerate(rows)), key=str)


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors: loose and tight groups, chains, many equal ones, and unusable ones."""
    rng = np.random.default_rng(9)
    rows = []
    for centre in rng.standard_normal((12, 16)):
        for spread in (0.05, 0.25, 0.35):
            rows += [(centre + spread * rng.standard_normal(16)) * rng.uniform(0.1, 9) for _ in range(12)]
    angles = np.arange(0, 2.5, 0.3)  # each is close to the next one only
    rows += [np.r_[np.cos(a), np.sin(a), np.zeros(14)] for a in angles]
    rows += [rows[5]] * 40
    rows = [(int(i), [float(x) for x in np.float32(v)], int(i % 2)) for i, v in zip(rng.permutation(len(rows)) + 100, rows)]
    return rows + [(1, None, 0), (2, [0.0] * 16, 0), (3, [float("nan")] * 16, 0), (4, [None] * 16, 0), (5, [], 0),
                   (6, rows[0][1], None), (7, [1.0, 2.0], 0), (8, [2.0, 4.0], 0), (9, [float("inf")] * 16, 1),
                   (None, rows[0][1], rows[0][2])]


@pytest.mark.parametrize("tile_rows", [close_vectors.TILE_ROWS, 50])
def test_groups_equal_a_comparison_of_all_pairs(spark, vectors, monkeypatch, tile_rows):
    monkeypatch.setattr(close_vectors, "TILE_ROWS", tile_rows)
    df = spark.createDataFrame(vectors, SCHEMA).withColumns({c: F.lit("other") for c in ("key", "own", "copies", "component_id")})
    found = sorted((tuple(r) for r in close_vectors.close_vectors(df).collect()), key=str)
    expected = plain_groups(vectors)
    assert found == [(i, n, c, True if i is None else k) for i, n, c, k in expected]
    assert 50 < sum(k for *_, k in found) < len(found) - 50


def test_bounds_hold_and_leave_few_pairs_open():
    rng = np.random.default_rng(10)
    units = rng.standard_normal((300, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes, scales, errors = close_vectors.quantised(units * 3)
    rough = (codes.astype(float) @ codes.T.astype(float)) * scales[:, None] * scales
    slack = errors[:, None] + (1 + errors[:, None]) * errors
    assert (np.abs(rough - units @ units.T) <= slack).all() and slack.max() < 0.03


def test_empty_table(spark):
    assert close_vectors.close_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
