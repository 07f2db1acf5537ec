import random

import pytest

from tabml.operators.areas import TASK_ROWS, area_partitions, score_areas


def brute(points):
    """Areas by walking the sorted points in Python."""
    P = sum(y for _, y in points)
    N = len(points) - P
    scores = sorted({s for s, _ in points}, reverse=True)
    tp = fp = 0
    roc = pr = 0.0
    prev = None
    for s in scores:
        p = sum(1 for x, y in points if x == s and y == 1)
        n = sum(1 for x, y in points if x == s and y == 0)
        roc += n * (tp + p / 2)
        tp += p
        fp += n
        prec = tp / (tp + fp)
        pr += p * (prec + (prec if prev is None else prev)) / 2
        prev = prec
    return roc / (P * N), pr / P


def _areas(spark, points, **kw):
    df = spark.createDataFrame([(float(s), float(y)) for s, y in points], "score double, label double")
    return score_areas(df, **kw).first()


def test_golden(spark):
    r = _areas(spark, [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)])
    assert round(r.auc_roc, 6) == 0.833333 and round(r.auc_pr, 6) == 0.847222
    r = _areas(spark, [(0.9, 0), (0.9, 1), (0.1, 1), (0.05, 0)])
    assert round(r.auc_roc, 6) == 0.625 and round(r.auc_pr, 6) == 0.541667


def test_matches_brute_force_across_buckets(spark):
    rng = random.Random(3)
    points = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(3000)]
    roc, pr = brute(points)
    for buckets in (1, 5, 16):
        r = _areas(spark, points, buckets=buckets)
        assert abs(r.auc_roc - roc) < 1e-12 and abs(r.auc_pr - pr) < 1e-12
        assert r.n == 3000 and r.n_pos == sum(y for _, y in points)


def test_binned_is_close(spark):
    rng = random.Random(5)
    points = [(rng.random(), int(rng.random() < 0.4)) for _ in range(5000)]
    roc, _ = brute(points)
    r = _areas(spark, points, exact=False)
    assert abs(r.auc_roc - roc) < 0.005


def test_one_class_gives_null(spark):
    r = _areas(spark, [(0.2, 1), (0.4, 1)])
    assert r.auc_roc is None and r.auc_pr is None and r.n == 2


def test_groups(spark):
    df = spark.createDataFrame([("a", 0.9, 1.0), ("a", 0.1, 0.0), ("b", 0.9, 0.0), ("b", 0.1, 1.0)],
                               "g string, score double, label double")
    got = {r.g: r.auc_roc for r in score_areas(df, group=("g",)).collect()}
    assert got == {"a": 1.0, "b": 0.0}


def test_no_rows_count_as_zero(spark):
    got = score_areas(spark.createDataFrame([], "score double, label double")).first()
    assert (got.n, got.n_pos, got.auc_roc, got.auc_pr) == (0, 0, None, None)


def test_areas_over_given_partitions_bound_the_rows_of_a_task(spark):
    """Rows dealt to more tasks than the session shuffles to give the same areas, ties included."""
    assert area_partitions(spark, 300 * TASK_ROWS) == 300
    rows = spark.range(2000).selectExpr("id % 3 as g", "cast(id * 7919 % 500 as double) as score", "cast(id % 7 < 2 as double) as label")
    want, got = (sorted(map(tuple, score_areas(rows, group=("g",), partitions=p).collect())) for p in (None, 40))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [x for r in got for x in r[3:]] == pytest.approx([x for r in want for x in r[3:]], abs=1e-12)
