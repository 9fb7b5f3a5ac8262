"""Distribution of positive peak areas: summary, exact and approximate percentiles, histogram.

Exact percentiles use distributed selection rather than a single-task
sort: an approximate quantile sketch brackets every target rank, one
counting pass says how many values lie below each bracket, and a running
count over range partitions of the values inside finds the exact ones.
Percentiles interpolate linearly between order statistics at position
``p x (n - 1)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chromaflow.functions.arrays import lit
from chromaflow.sources.tables import materialise

# Percentiles reported by the area summary.
SUMMARY_PERCENTILES = [25, 50, 75, 90, 95, 99]


def positive_values(long: DataFrame, column: str = "area") -> DataFrame:
    """Cells that are not NULL, not NaN and > 0, as column ``v``."""
    return long.selectExpr(f"{column} AS v").filter("v IS NOT NULL AND NOT isnan(v) AND v > 0")


def log10_values(values: DataFrame) -> DataFrame:
    return values.selectExpr("log10(v) AS x")


def _rank_targets(n: int, probs: list[float]) -> dict[float, tuple[int, int, float]]:
    out = {}
    for p in probs:
        pos = p * (n - 1)
        k = int(math.floor(pos))
        out[p] = (k, min(k + 1, n - 1), pos - k)
    return out


def exact_order_statistics(df: DataFrame, column: str, ranks: list[int], n: int, accuracy: int = 10_000) -> dict[int, float]:
    """Values at the given 0-based ranks of ``column`` (NULLs excluded), by the same route at any size.

    A sketch brackets each rank and one aggregation counts what lies below and inside.  The distinct values inside
    the brackets are spread over range partitions with their counts, so a running count within a partition, added to
    the totals of those before it, finds the wanted ranks.  A rank that the sketch missed is looked for among all
    values.  The driver sees one total per partition and one row per rank.
    """
    ranks, slack = sorted(set(ranks)), 2.0 / accuracy
    values = df.select(F.col(column).alias("v")).where("v IS NOT NULL")
    points = ", ".join(lit(min(1.0, max(0.0, (r + 0.5) / n + d))) for r in ranks for d in (-slack, slack))
    bounds = values.agg(F.expr(f"percentile_approx(v, array({points}), {accuracy})")).first()[0]
    edges = list(zip(bounds[0::2], bounds[1::2]))
    counted = values.agg(*(F.expr(f"count_if(v {test} {lit(v)})") for pair in edges for test, v in zip(("<", "<="), pair))).first()
    brackets = [(lo, hi, below, upto) if below <= r < upto else (-math.inf, math.inf, 0, n)
                for r, (lo, hi), below, upto in zip(ranks, edges, counted[0::2], counted[1::2])]
    apart: list[tuple] = []
    for lo, hi, below, upto in sorted(brackets):
        if apart and lo <= apart[-1][1]:
            first = apart.pop()
            lo, hi, below, upto = first[0], max(first[1], hi), first[2], max(first[3], upto)
        apart.append((lo, hi, below, upto))
    inside = " OR ".join("true" if lo == -math.inf else f"v BETWEEN {lit(lo)} AND {lit(hi)}" for lo, hi, _, _ in apart)
    placed = materialise(values.where(inside).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
                         .repartitionByRange(df.sparkSession.sparkContext.defaultParallelism, "v")
                         .withColumn("part", F.spark_partition_id()), "order-statistics")
    totals = sorted(tuple(r) for r in placed.groupBy("part").agg(F.sum("n")).collect())
    wanted = {}  # rank -> (partition, rank within it)
    for r in ranks:
        at = 0
        for _, _, below, upto in apart:
            if below <= r < upto:
                at += r - below
                break
            at += upto - below
        for part, total in totals:
            if at < total:
                wanted[r] = part, at
                break
            at -= total
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    hit = " OR ".join(f"(part = {part} AND upto - n <= {at} AND {at} < upto)" for part, at in set(wanted.values()))
    rows = placed.withColumn("upto", upto).where(hit).collect()
    return {r: next(x.v for x in rows if x.part == part and x.upto - x.n <= at < x.upto) for r, (part, at) in wanted.items()}


def exact_percentiles(df: DataFrame, column: str, probs: list[float], n: int, **kw) -> dict[float, float | None]:
    if n == 0:
        return {p: None for p in probs}
    targets = _rank_targets(n, probs)
    ranks = sorted({r for k, k1, _ in targets.values() for r in (k, k1)})
    vals = exact_order_statistics(df, column, ranks, n, **kw)
    return {p: vals[k] + (vals[k1] - vals[k]) * f for p, (k, k1, f) in targets.items()}


def area_summary(spark: SparkSession, values: DataFrame) -> DataFrame:
    """One row: n, mean, std, min, percentiles 25..99, max of the values ``v``."""
    values = values.persist()
    try:
        s = values.agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                       F.min("v").alias("min"), F.max("v").alias("max")).collect()[0]
        pct = exact_percentiles(values, "v", [p / 100 for p in SUMMARY_PERCENTILES], s.n)
    finally:
        values.unpersist()
    row = [s.n, s.mean, s.std, s.min] + [pct[p / 100] for p in SUMMARY_PERCENTILES] + [s.max]
    schema = ("n BIGINT, mean DOUBLE, std DOUBLE, min DOUBLE, "
              + ", ".join(f"p{p} DOUBLE" for p in SUMMARY_PERCENTILES) + ", max DOUBLE")
    return spark.createDataFrame([tuple(row)], schema)


def approx_percentiles(values: DataFrame, percents: list[int] = SUMMARY_PERCENTILES,
                       accuracy: int = 10_000) -> DataFrame:
    """percentile_approx with rank error at most n / accuracy (0.0001 x n by default)."""
    arr = ", ".join(lit(p / 100) for p in percents)
    pairs = ", ".join(f"named_struct('p', {p}, 'value', q[{i}])" for i, p in enumerate(percents))
    return (values.agg(F.expr(f"percentile_approx(v, array({arr}), {accuracy})").alias("q"))
            .selectExpr(f"inline(array({pairs}))"))


def histogram(spark: SparkSession, x: DataFrame, bins: int = 100) -> DataFrame:
    """Density histogram of ``x`` in equal bins from min to max; the last bin is closed."""
    s = x.agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()[0]
    n, lo, hi = s.n, s.lo, s.hi
    if not n:
        return spark.createDataFrame([], "bin INT, lo DOUBLE, hi DOUBLE, count BIGINT, density DOUBLE")
    w = (hi - lo) / bins if hi > lo else 1.0

    def edge(b: str) -> str:
        return f"({lit(lo)} + CAST({b} AS DOUBLE) * {lit(w)})"

    guess = f"LEAST(GREATEST(CAST(floor((x - {lit(lo)}) / {lit(w)}) AS INT), 0), {bins - 1})"
    # Put values that fall on the wrong side of a reported edge through rounding into the right bin.
    fixed = (f"CASE WHEN g > 0 AND x < {edge('g')} THEN g - 1 "
             f"WHEN g < {bins - 1} AND x >= {edge('g + 1')} THEN g + 1 ELSE g END")
    counts = (x.selectExpr("x", f"{guess} AS g").selectExpr(f"{fixed} AS bin")
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = spark.range(bins).selectExpr("CAST(id AS INT) AS bin")
    return (grid.join(counts, "bin", "left")
            .selectExpr("bin", f"{edge('bin')} AS lo",
                        f"CASE WHEN bin = {bins - 1} THEN {lit(hi)} ELSE {edge('bin + 1')} END AS hi",
                        "coalesce(count, 0) AS count",
                        f"coalesce(count, 0) / ({lit(n)} * {lit(w)}) AS density"))
