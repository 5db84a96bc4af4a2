import numpy as np

from claimflow.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>"


def test_whitening_equals_numpy_over_the_distinct_vectors(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(2500, 6)) @ rng.normal(size=(6, 6)) / 8).astype(np.float32)
    rows = [(i, [float(v) for v in p]) for i, p in enumerate(points)]
    rows += [(5000 + i, rows[7][1]) for i in range(900)]  # copies have no weight in mean and covariance
    odd = [(9000, None), (9001, []), (9002, [None] * 6), (9003, [float("nan")] * 6), (9004, [float("inf")] + [0.0] * 5), (9005, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 n", "'a' place", "2 x", "0 component")
    got = whitened_vectors(spark, table).collect()

    x = {i: np.floor(256 * np.array(p)).astype(int) for i, p in rows}
    fitted = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fitted), fitted.sum(0)
    covariance = np.cov(fitted.T, bias=True)
    variances, axes = np.linalg.eigh(covariance)
    assert len(got) == 4 * len(rows)
    signs = {}
    for r in got:
        own, k = x[r.vec_id], r.component
        assert r.n == n and r.deviation == int(((n * own - sums) ** 2).sum())
        assert abs(r.explained - variances[-k] / np.trace(covariance)) < 1e-9 and r.identity_error < 1e-9
        value = (own - sums / n) @ axes[:, -k] / np.sqrt(variances[-k])
        if abs(value) > 1e-3:
            sign = signs.setdefault(k, np.sign(value * r.whitened))
            assert abs(sign * r.whitened - value) < 1e-7


def test_constant_components_are_zero(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.5]), (2, [1.0, 0.25]), (3, [1.0, 0.25])], SCHEMA)
    got = {(r.vec_id, r.component): r for r in whitened_vectors(spark, rows).collect()}
    assert len(got) == 6 and all(got[i, 2].whitened == got[i, 2].explained == 0 for i in (1, 2, 3))
    assert abs(abs(got[1, 1].whitened) - 1) < 1e-12 and got[1, 1].explained == 1
    single = whitened_vectors(spark, rows.limit(1)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in single] == [(1, 0, 0.0)] * 2
    assert whitened_vectors(spark, rows.limit(0)).count() == 0
