"""Distribution and cutoff operators against direct NumPy computations on built values.

Values include repeats, a single extreme value and the maximum itself, so
bin edges, ties in order statistics and flat stretches of a curve are hit.
"""

import math
import random

import numpy as np
import pytest

from chromaflow.operators import distribution as dist
from chromaflow.operators import kde, mixture


def frame(spark, values, name="x"):
    return spark.createDataFrame([(float(v),) for v in values], f"{name} DOUBLE")


def built_values(seed=5, n=3000):
    rng = np.random.default_rng(seed)
    noise = rng.normal(3.2, 0.35, size=int(n * 0.6))
    signal = rng.normal(5.0, 0.55, size=n - int(n * 0.6))
    x = np.concatenate([noise, signal, np.full(40, 4.0), [9.5]])
    return np.round(x, 3)


def test_histogram_equals_numpy(spark):
    x = built_values()
    got = dist.histogram(spark, frame(spark, x), 100).orderBy("bin").toPandas()
    counts, edges = np.histogram(x, bins=100)
    dens, _ = np.histogram(x, bins=100, density=True)
    assert got["count"].tolist() == counts.tolist()
    assert np.allclose(got["density"], dens, rtol=1e-12)
    assert np.allclose(got["lo"], edges[:-1], rtol=1e-12)
    assert got["hi"].iloc[-1] == x.max()


def test_exact_percentiles_equal_numpy(spark):
    x = built_values(seed=9)
    df = frame(spark, x, "v")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 1.0]
    # A tiny slice forces the narrowing rounds that large tables need.
    got = dist.exact_percentiles(df, "v", probs, len(x), accuracy=100)
    want = np.percentile(x, [p * 100 for p in probs])
    for p, w in zip(probs, want):
        assert got[p] == pytest.approx(w, rel=1e-12), p


def test_exact_percentiles_of_repeated_value(spark):
    df = frame(spark, [7.0] * 500 + [1.0, 2.0], "v")
    got = dist.exact_percentiles(df, "v", [0.5, 0.99], 502, accuracy=100)
    assert got == {0.5: 7.0, 0.99: 7.0}


def test_percentile_at_the_border_of_two_heavily_repeated_values(spark):
    df = spark.range(20_000).selectExpr("IF(id < 10000, 1.0D, 2.0D) AS v")
    assert dist.exact_percentiles(df, "v", [0.5, 0.25], 20_000, accuracy=100) == {0.5: 1.5, 0.25: 1.0}


def test_area_summary_matches_numpy(spark):
    x = np.exp(built_values(seed=2))
    row = dist.area_summary(spark, frame(spark, x, "v")).collect()[0]
    assert row.n == len(x)
    assert row.mean == pytest.approx(x.mean(), rel=1e-12)
    assert row.std == pytest.approx(x.std(ddof=1), rel=1e-9)
    assert (row.min, row.max) == (x.min(), x.max())
    for p in dist.SUMMARY_PERCENTILES:
        assert getattr(row, f"p{p}") == pytest.approx(np.percentile(x, p), rel=1e-12)


def direct_kde(x, points=1000, factor=0.2):
    h = factor * x.std(ddof=1)
    grid = np.linspace(x.min(), x.max(), points)
    d = (grid[:, None] - x[None, :]) / h
    return grid, np.exp(-0.5 * d * d).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))


def test_kde_curve_equals_direct_sum(spark):
    x = built_values(seed=4)
    got = kde.kde_curve(spark, frame(spark, x)).orderBy("idx").toPandas()
    grid, dens = direct_kde(x)
    assert got["idx"].tolist() == list(range(1000))
    assert np.allclose(got["x"], grid, rtol=1e-12)
    assert np.allclose(got["density"], dens, rtol=1e-9, atol=1e-15)


def test_binned_kde_within_stated_bound(spark):
    x = built_values(seed=8)
    got = kde.binned_curve(spark, frame(spark, x)).orderBy("idx").toPandas()
    _, dens = direct_kde(x)
    h = 0.2 * x.std(ddof=1)
    assert np.abs(got["density"].to_numpy() - dens).max() <= kde.binning_error_bound(h)


def test_kde_of_constant_values_is_empty(spark):
    assert kde.kde_curve(spark, frame(spark, [2.0] * 10)).count() == 0


def curve(spark, ys):
    return spark.createDataFrame([(i, float(i) / 10, float(y)) for i, y in enumerate(ys)],
                                 "idx INT, x DOUBLE, density DOUBLE")


def test_kde_cutoff_takes_first_strict_minimum(spark):
    # Edge minima and a flat valley (equal neighbours) are not minima; the first strict one wins.
    ys = [0.1, 0.5, 0.4, 0.4, 0.6, 0.3, 0.7, 0.2, 0.9, 0.05]
    row = kde.kde_cutoff(spark, curve(spark, ys)).collect()[0]
    assert row.n_minima == 2
    assert row.first_x == pytest.approx(0.5)
    assert row.kde_cutoff == pytest.approx(10 ** 0.5)


def test_kde_cutoff_without_minimum_is_null(spark):
    row = kde.kde_cutoff(spark, curve(spark, [0.1, 0.2, 0.3, 0.3, 0.2])).collect()[0]
    assert row.n_minima == 0 and row.kde_cutoff is None


def plain_em(x, iters=5000):
    """Two-component EM on raw values, started from the halves of the sorted sample."""
    xs = np.sort(x)
    halves = np.array_split(xs, 2)
    pi = np.array([0.5, 0.5])
    mu = np.array([h.mean() for h in halves])
    var = np.array([h.var() for h in halves])
    prev = -np.inf
    for _ in range(iters):
        logp = np.log(pi) - 0.5 * np.log(2 * np.pi * var) - 0.5 * (x[:, None] - mu) ** 2 / var
        top = logp.max(axis=1, keepdims=True)
        lse = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
        r = np.exp(logp - lse[:, None])
        nk = r.sum(axis=0)
        pi, mu = nk / len(x), (r * x[:, None]).sum(axis=0) / nk
        var = (r * (x[:, None] - mu) ** 2).sum(axis=0) / nk
        ll = lse.mean()
        if ll - prev < 1e-13:
            break
        prev = ll
    return pi, mu, np.sqrt(var)


def test_mixture_fit_recovers_known_components(spark):
    rng = np.random.default_rng(42)
    x = np.concatenate([rng.normal(3.0, 0.3, 6000), rng.normal(5.0, 0.5, 4000)])
    comps = mixture.fit_mixture(frame(spark, x))
    assert [c["component"] for c in comps] == [1, 2]
    pi, mu, sd = plain_em(x)
    order = np.argsort(mu)
    for c, k in zip(comps, order):
        assert c["mean"] == pytest.approx(mu[k], abs=1e-4)
        assert c["sigma"] == pytest.approx(sd[k], abs=1e-4)
        assert c["weight"] == pytest.approx(pi[k], abs=1e-4)
    assert comps[0]["mean"] == pytest.approx(3.0, abs=0.03)
    assert comps[1]["mean"] == pytest.approx(5.0, abs=0.05)


def normal_pdf(x, m, s):
    return math.exp(-0.5 * ((x - m) / s) ** 2) / (s * math.sqrt(2 * math.pi))


def test_crossing_has_equal_densities():
    rng = random.Random(1)
    for _ in range(200):
        m1, m2 = rng.uniform(2, 4), rng.uniform(4.5, 7)
        s1, s2 = rng.uniform(0.1, 1.0), rng.uniform(0.1, 1.0)
        if abs(s1 - s2) < 1e-3:
            continue
        x = mixture.crossing(m1, s1, m2, s2)
        assert normal_pdf(x, m1, s1) == pytest.approx(normal_pdf(x, m2, s2), rel=1e-6)
    assert mixture.crossing(3.0, 0.5, 5.0, 0.5) == 4.0


def test_resolve_cutoff_choices():
    est = mixture.combine(20000.0, 15000.0)
    assert est == {"cutoff_high": 20000.0, "cutoff_low": 15000.0, "cutoff_mean": 17500.0}
    assert mixture.combine(None, 15000.0)["cutoff_low"] == 15000.0
    assert mixture.resolve_cutoff(est, "mean") == 17500.0
    assert mixture.resolve_cutoff(est, "custom", 123.0) == 123.0
    for bad in (0.0, -5.0, None):
        with pytest.raises(ValueError):
            mixture.resolve_cutoff(est, "custom", bad)
    with pytest.raises(ValueError):
        mixture.resolve_cutoff(est, "median")
