"""Hard negatives against a search through all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.llm import hard_negatives


def brute_force(table, asks):
    """The rule written down plainly, for rows of (id, vector, label)."""
    sound = [(i, np.floor(np.array(v, float) * 256).astype(int).tolist(), label) for i, v, label in table
             if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]

    def score(a, b):
        return sum(x * y for x, y in zip(a[1], b[1]))

    out = set()
    for anchor in filter(lambda row: asks(row[0]), sound):
        ranked = sorted(((-score(anchor, row), row[0], row[2]) for row in sound if row[0] != anchor[0]))
        for p, positive, _ in [row for row in ranked if row[2] == anchor[2]][:5]:
            fits = [row for row in ranked if row[2] != anchor[2] and 50 * -p <= 100 * -row[0] <= 95 * -p][:3]
            out |= {(anchor[0], positive, rank, negative, -p, -n)
                    for rank, (n, negative, _) in enumerate(fits, 1)}
    return out


def table(seed, rows=260, size=12):
    random_ = np.random.default_rng(seed)
    centres = random_.standard_normal((6, size))
    vectors = centres[random_.integers(0, 6, rows)] + 0.6 * random_.standard_normal((rows, size))
    vectors *= random_.uniform(0.2, 3, (rows, 1))
    vectors[100:140] = vectors[100]         # equal rows, so ties
    out = [(i, vector.tolist(), int(label)) for i, (vector, label) in
           enumerate(zip(vectors, random_.integers(0, 4, rows)))]
    return out + [(1000, None, 1), (1010, [0.0] * size, 1), (1020, [float("nan")] * size, 1),
                  (1030, [1.0, None], 1), (1040, out[0][1], None), (1050, out[1][1][:3], 2), (1060, [], 2)]


@pytest.mark.parametrize("seed", [1, 2])
def test_hard_negatives_equal_brute_force(spark, scratch_dir, monkeypatch, seed):
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_BUCKET", 40)
    monkeypatch.setattr(hard_negatives, "BUCKETS_PER_TASK", 2)
    rows = table(seed)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, scratch_dir + "/h")
    assert {tuple(row) for row in found.collect()} == brute_force(rows, lambda i: i % 10 == 0)


def test_pruning_skips_most_rows_and_none_that_counts():
    random_ = np.random.default_rng(5)
    vectors = random_.standard_normal((4000, 8))
    vectors = np.floor(2560 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))     # of similar length
    bucket = hard_negatives.Bucket(vectors)
    looked_at = 0
    for anchor in vectors[:50]:
        plain = vectors @ anchor
        for least in (0.9 * plain.max(), 0.5 * plain.max(), 0, -1000):
            rows = np.arange(4000)[bucket.reaching(anchor, np.linalg.norm(anchor), least)]
            assert set(np.flatnonzero(plain >= least)) <= set(rows)
        looked_at += len(np.arange(4000)[bucket.reaching(anchor, np.linalg.norm(anchor), 0.9 * plain.max())])
    assert looked_at < 0.2 * 50 * 4000


def test_nothing_to_mine(spark, scratch_dir):
    schema = "vec_id long, embedding array<double>, label int"
    empty = spark.createDataFrame([], schema)
    assert hard_negatives.mine(empty, F.col("vec_id") % 10 == 0, scratch_dir + "/a").count() == 0
    one = spark.createDataFrame([(0, [1.0, 2.0], 1)], schema)
    assert hard_negatives.mine(one, F.col("vec_id") % 10 == 0, scratch_dir + "/b").count() == 0
