"""Near-duplicate vectors and hard negatives against comparisons of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from assetflow.llm import hard_negatives, vector_dedup

NAN, INF = float("nan"), float("inf")


def table(spark, rows):
    return spark.createDataFrame([(i, v if v is None else [x if x is None else float(x) for x in v], label, "x") for i, v, label in rows],
                                 "vec_id long, embedding array<double>, label int, N_links string")


ODD = [(9001, None, 1), (9002, [], 1), (9003, [0, 0, 0], 1), (9004, [1, None, 0], 1), (9005, [NAN, 1, 0], 1),
       (9006, [INF, 1, 0], 1), (9007, [1, 0, 0], None), (9008, [1, 0], 1), (None, [1, 0, 0], 1)]


def clusters(rnd, n, dim=3):
    """Vectors in tight and loose clusters, a third of them equal."""
    centre = rnd.standard_normal((4, dim))
    x = centre[rnd.integers(0, 4, n)] + 0.3 * rnd.standard_normal((n, dim))
    x[: n // 3] = x[0]
    return x


@pytest.mark.parametrize("block,bucket", [(8192, 1024), (16, 8)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block, bucket):
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_dedup, "BUCKET_VECTORS", bucket)
    monkeypatch.setattr(vector_dedup, "MISS", 1e-9)
    x, labels = clusters(np.random.default_rng(2), 240), np.arange(240) % 2
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(x, labels))]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    reach = near.copy()
    for _ in range(8):
        reach = reach @ reach
    want = {i: (int(near[i].sum()) - 1, int(reach[i].argmax())) for i in range(240)}
    want |= {i: (0, i) for i, _, _ in ODD if i}
    got = vector_dedup.near_duplicate_vectors(table(spark, rows + rows[:5] + ODD)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(want)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_tables_follow_the_number_of_vectors():
    for most in (0, 10, 10 ** 5, 10 ** 9):
        planes, tables = vector_dedup.plan_tables(most, 0.93)
        chance = (1 - np.arccos(0.93) / np.pi) ** planes
        assert (1 - chance) ** tables <= vector_dedup.MISS * 1.001


@pytest.mark.parametrize("scale", [1, 10.0 ** 6, 10.0 ** 18])
def test_packed_products_are_exact(scale):
    rnd = np.random.default_rng(1)
    a, c = (hard_negatives.whole_steps(scale * rnd.standard_normal((n, 9)), 256) for n in (5, 37))
    exact = lambda m: np.array([[int(v) for v in row] for row in m], object)
    assert (hard_negatives.packed_products(a, c) == exact(a) @ exact(c).T).all()


def negatives_of(x, labels, ids, anchors):
    q = np.floor(256 * x).astype(int)
    out = set()
    for i in anchors:
        score = q @ q[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fit = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            out |= {(ids[i], ids[p], n + 1, ids[j], score[p], score[j]) for n, j in enumerate(fit)}
    return out


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    x, ids = clusters(np.random.default_rng(4), 200), np.arange(200)
    labels = ids % 3
    rows = [(int(i), v.tolist(), int(label)) for i, v, label in zip(ids, x, labels)]
    odd = [r for r in ODD if r[0] != 9003]      # a zero vector takes part
    got = hard_negatives.hard_negatives(table(spark, rows + rows[:5] + odd), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == negatives_of(x, labels, ids, range(0, 200, 10))


def test_anchors_repeated_for_each_shard_are_not_broadcast(spark):
    rows = [(i, [1.0, i], i % 2) for i in range(20)]
    found = hard_negatives.hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_vectors(spark):
    none = table(spark, ODD[:1]).limit(0)
    assert vector_dedup.near_duplicate_vectors(none).count() == 0
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table(spark, [(1, [1.0], 1)]), F.lit(True)).count() == 0
