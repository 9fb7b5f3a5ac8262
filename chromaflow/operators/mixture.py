"""Two-component Gaussian mixture on log areas: noise and real signal.

Default fit (``method="binned"``): one partial aggregation reduces the
values to counts on a fine grid (``bins`` cells, independent of the data
size); expectation-maximisation runs to tight convergence over those
weighted cells inside a single task; then one exact EM step over all
values, as a distributed aggregation, gives the final parameters and the
log-likelihood of the data.  With 65,536 cells the grid moves a value by at
most 1e-4 of the log range, far below the precision of the fit.
``method="spark_ml"`` runs Spark ML's distributed ``GaussianMixture``
(seeded) on the raw values instead, one job per EM iteration.

The cutoff is where the
two component normal densities are equal, with the mixture weights ignored:

    x = (m1 s2^2 - m2 s1^2 + s1 s2 sqrt((m1 - m2)^2 + 2 (s2^2 - s1^2) ln(s2 / s1))) / (s2^2 - s1^2)

and the midpoint of the means when the deviations are equal.  The
estimates of the density valley and of the mixture are combined into a
high (max), low (min) and mean cutoff on the linear area scale.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaflow.functions.arrays import lit

SEED = 42


def _em_cells(k: int, tol: float, max_iter: int):
    """EM over weighted cells (x, w) of one group; returns k rows (weight, mean, var)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf["x"].to_numpy(dtype=float)
        w = pdf["w"].to_numpy(dtype=float)
        order = np.argsort(x)
        x, w = x[order], w[order]
        total = w.sum()
        # Start from equal-weight slices of the sorted values.
        edges = np.searchsorted(np.cumsum(w), total * np.arange(1, k) / k)
        parts = np.split(np.arange(len(x)), edges)
        pi = np.array([w[p].sum() / total for p in parts])
        mu = np.array([np.average(x[p], weights=w[p]) for p in parts])
        var = np.array([max(np.average((x[p] - m) ** 2, weights=w[p]), 1e-6) for p, m in zip(parts, mu)])
        prev = -np.inf
        for _ in range(max_iter):
            logp = (np.log(pi)[None, :] - 0.5 * np.log(2 * np.pi * var)[None, :]
                    - 0.5 * (x[:, None] - mu[None, :]) ** 2 / var[None, :])
            top = logp.max(axis=1, keepdims=True)
            lse = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
            ll = float((w * lse).sum() / total)
            r = np.exp(logp - lse[:, None]) * w[:, None]
            nk = r.sum(axis=0)
            pi = nk / total
            mu = (r * x[:, None]).sum(axis=0) / nk
            var = np.maximum((r * (x[:, None] - mu[None, :]) ** 2).sum(axis=0) / nk, 1e-6)
            if ll - prev < tol:
                break
            prev = ll
        else:
            raise RuntimeError(f"the mixture fit did not converge in {max_iter} steps")
        return pd.DataFrame({"weight": pi, "mean": mu, "var": var})
    return run


def _exact_step(x: DataFrame, comps: list[dict]) -> tuple[list[dict], float]:
    """One EM step over all values (one aggregation); returns new components and log-likelihood."""
    k = len(comps)
    logps = [f"(ln({lit(c['weight'])}) - 0.5 * ln(2 * pi() * {lit(c['sigma'] ** 2)}) "
             f"- 0.5 * pow(x - {lit(c['mean'])}, 2) / {lit(c['sigma'] ** 2)})" for c in comps]
    top = f"greatest({', '.join(logps)})"
    lse = f"({top} + ln({' + '.join(f'exp({lp} - {top})' for lp in logps)}))"
    resp = [f"exp({lp} - {lse})" for lp in logps]
    aggs = [F.expr(f"sum({lse})").alias("ll"), F.count(F.lit(1)).alias("n")]
    for i, r in enumerate(resp):
        aggs += [F.expr(f"sum({r})").alias(f"r{i}"), F.expr(f"sum({r} * x)").alias(f"rx{i}"),
                 F.expr(f"sum({r} * x * x)").alias(f"rxx{i}")]
    row = x.agg(*aggs).collect()[0]
    out = []
    for i in range(k):
        nk = row[f"r{i}"]
        mean = row[f"rx{i}"] / nk
        var = max(row[f"rxx{i}"] / nk - mean * mean, 1e-6)
        out.append({"weight": nk / row["n"], "mean": mean, "sigma": math.sqrt(var)})
    return out, row["ll"]


def fit_mixture(x: DataFrame, k: int = 2, method: str = "binned", bins: int = 1 << 16,
                seed: int = SEED, tol: float = 1e-10, max_iter: int = 20_000) -> list[dict]:
    """Components sorted by mean: [{component, weight, mean, sigma}] (k rows, on the driver)."""
    if method == "binned":
        comps = _fit_binned(x, k, bins, tol, max_iter)
    elif method == "spark_ml":
        comps = _fit_spark_ml(x, k, seed)
    else:
        raise ValueError(f"unknown mixture method {method!r}")
    comps.sort(key=lambda c: c["mean"])
    for i, c in enumerate(comps):
        c["component"] = i + 1
    return comps


def _fit_binned(x: DataFrame, k: int, bins: int, tol: float, max_iter: int) -> list[dict]:
    x = x.select("x").persist()
    try:
        lo, hi = x.agg(F.min("x"), F.max("x")).collect()[0]
        if lo is None:
            return []  # no values, no components
        width = (hi - lo) / bins if hi > lo else 1.0
        cells = (x.selectExpr(f"LEAST(CAST(floor((x - {lit(lo)}) / {lit(width)}) AS INT), {bins - 1}) AS j")
                 .groupBy("j").agg(F.count(F.lit(1)).cast("double").alias("w"))
                 .selectExpr(f"(CAST(j AS DOUBLE) + 0.5) * {lit(width)} + {lit(lo)} AS x", "w"))
        # The cell table has at most ``bins`` rows whatever the data size: one bounded group.
        fitted = (cells.groupBy(F.lit(0).alias("g")).applyInPandas(
            _em_cells(k, tol, max_iter), "weight DOUBLE, mean DOUBLE, var DOUBLE").collect())
        comps = [{"weight": r.weight, "mean": r.mean, "sigma": math.sqrt(r.var)} for r in fitted]
        comps, _ = _exact_step(x, comps)
    finally:
        x.unpersist()
    return comps


def _fit_spark_ml(x: DataFrame, k: int, seed: int) -> list[dict]:
    n = x.count()
    vec = VectorAssembler(inputCols=["x"], outputCol="features").transform(x.select("x")).select("features")
    vec = vec.persist()
    try:
        # Stop when the mean log-likelihood gains less than 1e-6 per EM iteration.
        model = GaussianMixture(k=k, seed=seed, tol=1e-6 * max(n, 1), maxIter=1000).fit(vec)
        gaussians = model.gaussians
        comps = [{"weight": float(w), "mean": float(g.mean[0]), "sigma": math.sqrt(float(g.cov.toArray()[0, 0]))}
                 for w, g in zip(model.weights, gaussians)]
    finally:
        vec.unpersist()
    return comps


def mixture_table(spark: SparkSession, comps: list[dict]) -> DataFrame:
    return spark.createDataFrame([(c["component"], c["weight"], c["mean"], c["sigma"]) for c in comps],
                                 "component INT, weight DOUBLE, mean DOUBLE, sigma DOUBLE")


def crossing(m1: float, s1: float, m2: float, s2: float) -> float:
    """Point between the means where the two unweighted normal densities are equal."""
    if s1 == s2:
        return (m1 + m2) / 2
    root = math.sqrt((m1 - m2) ** 2 + 2 * (s2 ** 2 - s1 ** 2) * math.log(s2 / s1))
    return (m1 * s2 ** 2 - m2 * s1 ** 2 + s1 * s2 * root) / (s2 ** 2 - s1 ** 2)


def gmm_cutoff_table(spark: SparkSession, comps: list[dict]) -> DataFrame:
    if not comps:
        return spark.createDataFrame([(None,) * 6], "m1 DOUBLE, s1 DOUBLE, m2 DOUBLE, s2 DOUBLE, log_cutoff DOUBLE, gmm_cutoff DOUBLE")
    c1, c2 = comps[0], comps[1]
    x = crossing(c1["mean"], c1["sigma"], c2["mean"], c2["sigma"])
    return spark.createDataFrame([(c1["mean"], c1["sigma"], c2["mean"], c2["sigma"], x, 10 ** x)],
                                 "m1 DOUBLE, s1 DOUBLE, m2 DOUBLE, s2 DOUBLE, log_cutoff DOUBLE, gmm_cutoff DOUBLE")


def component_curves(curve: DataFrame, comps: list[dict]) -> DataFrame:
    """Unweighted normal density of each component on the curve's grid; no rows if there was nothing to fit."""
    if not comps:
        return curve.limit(0).selectExpr("idx", "x", "CAST(NULL AS DOUBLE) AS density_1", "CAST(NULL AS DOUBLE) AS density_2")
    def pdf(c: dict) -> str:
        m, s = lit(c["mean"]), lit(c["sigma"])
        return f"exp(-0.5 * pow((x - {m}) / {s}, 2)) / ({s} * sqrt(2 * pi()))"
    return curve.selectExpr("idx", "x", f"{pdf(comps[0])} AS density_1", f"{pdf(comps[1])} AS density_2")


def combine(kde_cutoff: float | None, gmm_cutoff: float | None) -> dict:
    found = [v for v in (kde_cutoff, gmm_cutoff) if v is not None]
    if not found:
        return dict.fromkeys(("cutoff_high", "cutoff_low", "cutoff_mean"))
    return {"cutoff_high": max(found), "cutoff_low": min(found), "cutoff_mean": sum(found) / len(found)}


# Named choices of a working cutoff.
CUTOFF_CHOICES = ["low", "high", "mean", "custom"]


def resolve_cutoff(estimates: dict, choice: str, custom: float | None = None) -> float:
    """The working cutoff for a choice; a custom value must be a positive number."""
    if choice == "custom":
        if custom is None or not custom > 0:
            raise ValueError(f"a custom cutoff must be a positive number, got {custom!r}")
        return float(custom)
    if choice not in ("low", "high", "mean"):
        raise ValueError(f"unknown cutoff choice {choice!r}; expected one of {CUTOFF_CHOICES}")
    return estimates[f"cutoff_{choice}"]
