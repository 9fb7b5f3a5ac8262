"""Gaussian kernel density of log areas and the noise cutoff at its first valley.

The curve is evaluated on an even grid from min to max.  One partial
aggregation reduces the values to moments (count and sums of powers of the
distance to the middle) on cells far narrower than the bandwidth; a series
around each cell's middle then gives the sum of its kernels at every grid
point to about 1e-12.  So the work at the grid depends on the range of the
values in bandwidths, not on their number.

``binned_curve`` first reduces the values to weights on a fine grid
(linear binning, one partial aggregation), then evaluates the kernels from
the bins: the cost no longer grows with the number of values, and the
error is bounded by ``w^2 / (8 h^3 sqrt(2 pi))`` for bin width ``w``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chromaflow.functions.arrays import lit

GRID_POINTS = 1000
BANDWIDTH_FACTOR = 0.2
CHUNK = 2048
CELLS_PER_BANDWIDTH = 50
MOMENTS = 5


def curve_stats(x: DataFrame) -> dict:
    s = x.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("std"),
              F.min("x").alias("lo"), F.max("x").alias("hi")).collect()[0]
    return s.asDict()


def _grid(lo: float, hi: float, points: int) -> np.ndarray:
    return np.linspace(lo, hi, points)


def _kernel_sums(grid: np.ndarray, h: float):
    """Sums of the kernels of all cells: a cell has its middle ``x`` and moments ``m0``, ``m1``... in bandwidths."""
    def run(batches):
        acc = np.zeros(len(grid))
        for pdf in batches:
            moments = [pdf[c].to_numpy(dtype=float) for c in pdf.columns if c != "x"]
            xs = pdf["x"].to_numpy(dtype=float)
            for start in range(0, len(xs), CHUNK):
                some = slice(start, start + CHUNK)
                t = (grid[None, :] - xs[some, None]) / h
                # Hermite polynomials: exp(-(t - d)^2 / 2) = exp(-t^2 / 2) * sum of He_k(t) d^k / k!
                before, poly, series = 0.0, np.ones_like(t), 0.0
                for k, m in enumerate(moments):
                    series = series + poly * (m[some, None] / math.factorial(k))
                    before, poly = poly, t * poly - k * before
                acc += (np.exp(-0.5 * t * t) * series).sum(axis=0)
        yield pd.DataFrame({"idx": np.arange(len(grid), dtype=np.int32), "s": acc})
    return run


def grid_x(lo: float, hi: float, points: int) -> str:
    """The value at grid point ``idx``."""
    return f"CASE WHEN idx = {points - 1} THEN {lit(hi)} ELSE CAST(idx AS DOUBLE) * {lit((hi - lo) / (points - 1))} + {lit(lo)} END"


def grid_table(spark: SparkSession, stats: dict, points: int = GRID_POINTS) -> DataFrame:
    """idx and x of the grid on which curves are given; empty for values without spread, which have no curve."""
    if not stats["n"] or not stats["std"]:
        return spark.createDataFrame([], "idx INT, x DOUBLE")
    return spark.range(points).selectExpr("CAST(id AS INT) AS idx").selectExpr("idx", f"{grid_x(stats['lo'], stats['hi'], points)} AS x")


def _assemble(spark: SparkSession, sums: DataFrame, lo: float, hi: float, n: float, h: float,
              points: int) -> DataFrame:
    norm = n * h * math.sqrt(2 * math.pi)
    return (sums.groupBy("idx").agg(F.sum("s").alias("s"))
            .selectExpr("idx", f"{grid_x(lo, hi, points)} AS x", f"s / {lit(norm)} AS density"))


def kde_curve(spark: SparkSession, x: DataFrame, points: int = GRID_POINTS,
              factor: float = BANDWIDTH_FACTOR, stats: dict | None = None) -> DataFrame:
    """idx, x, density of the Gaussian KDE with bandwidth ``factor`` x sample std."""
    s = stats or curve_stats(x)
    if not s["n"] or s["std"] is None or s["std"] == 0:
        return spark.createDataFrame([], "idx INT, x DOUBLE, density DOUBLE")
    h = factor * s["std"]
    grid = _grid(s["lo"], s["hi"], points)
    w = h / CELLS_PER_BANDWIDTH
    middle = f"((CAST(j AS DOUBLE) + 0.5) * {lit(w)} + {lit(s['lo'])})"
    cells = (x.selectExpr("x", f"CAST(floor((x - {lit(s['lo'])}) / {lit(w)}) AS BIGINT) AS j")
             .selectExpr("j", f"(x - {middle}) / {lit(h)} AS d")
             .groupBy("j").agg(*(F.expr(f"sum(pow(d, {k}))").alias(f"m{k}") for k in range(MOMENTS)))
             .selectExpr(f"{middle} AS x", *(f"m{k}" for k in range(MOMENTS))))
    sums = cells.mapInPandas(_kernel_sums(grid, h), "idx INT, s DOUBLE")
    return _assemble(spark, sums, s["lo"], s["hi"], s["n"], h, points)


def binned_curve(spark: SparkSession, x: DataFrame, points: int = GRID_POINTS,
                 factor: float = BANDWIDTH_FACTOR, bins_per_bandwidth: int = 50,
                 stats: dict | None = None) -> DataFrame:
    """KDE from linearly binned values; bin width is ``h / bins_per_bandwidth``."""
    s = stats or curve_stats(x)
    if not s["n"] or s["std"] is None or s["std"] == 0:
        return spark.createDataFrame([], "idx INT, x DOUBLE, density DOUBLE")
    h = factor * s["std"]
    lo = s["lo"]
    w = h / bins_per_bandwidth
    t = f"(x - {lit(lo)}) / {lit(w)}"
    weights = (x.selectExpr(f"CAST(floor({t}) AS BIGINT) AS j", f"{t} - floor({t}) AS f")
               .selectExpr("inline(array(named_struct('j', j, 'w', 1 - f), named_struct('j', j + 1, 'w', f)))")
               .groupBy("j").agg(F.sum("w").alias("w"))
               .selectExpr(f"CAST(j AS DOUBLE) * {lit(w)} + {lit(lo)} AS x", "w"))
    grid = _grid(lo, s["hi"], points)
    sums = weights.mapInPandas(_kernel_sums(grid, h), "idx INT, s DOUBLE")
    return _assemble(spark, sums, lo, s["hi"], s["n"], h, points)


def binning_error_bound(h: float, bins_per_bandwidth: int = 50) -> float:
    """Largest absolute density error of linear binning with bin width h / bins_per_bandwidth."""
    w = h / bins_per_bandwidth
    return w * w / (8 * h ** 3 * math.sqrt(2 * math.pi))


def valleys(curve: DataFrame) -> DataFrame:
    """Interior grid points strictly lower than both neighbours.

    The curve has one row per grid point (a fixed, small number), so an
    ordered window over the whole curve is cheap.
    """
    w = Window.orderBy("idx")
    return (curve.withColumn("prev", F.lag("density").over(w)).withColumn("next", F.lead("density").over(w))
            .filter("prev IS NOT NULL AND next IS NOT NULL AND density < prev AND density < next"))


def kde_cutoff(spark: SparkSession, curve: DataFrame) -> DataFrame:
    """n_minima, first_x (lowest-index minimum) and kde_cutoff = 10^first_x."""
    return (valleys(curve)
            .agg(F.count(F.lit(1)).cast("int").alias("n_minima"), F.min_by("x", "idx").alias("first_x"))
            .selectExpr("n_minima", "first_x", "pow(10, first_x) AS kde_cutoff"))
