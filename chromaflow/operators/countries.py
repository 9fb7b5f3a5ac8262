"""Features whose areas differ between sampling countries.

A feature's areas lie in one row of the sheet, so each is tested where it is; only the control of false findings,
which depends on all tests, orders the features by their p-values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromaflow.functions.arrays import cells, lit
from chromaflow.operators.ranking import global_row_number
from chromaflow.sources.sheet import SampleSet

#: So many neighbouring tests are adjusted in one group.
BLOCK = 100_000


def mean_ranks(x: np.ndarray) -> np.ndarray:
    """Rank of each value in its row, from 1; equal values share their mean rank."""
    order, place = x.argsort(axis=1), np.arange(x.shape[1])
    s = np.take_along_axis(x, order, axis=1)
    new = np.hstack([np.ones((len(x), 1), bool), s[:, 1:] != s[:, :-1]])
    last = np.hstack([new[:, 1:], np.ones((len(x), 1), bool)])
    first_place = np.maximum.accumulate(np.where(new, place, 0), axis=1)
    last_place = np.minimum.accumulate(np.where(last, place, x.shape[1])[:, ::-1], axis=1)[:, ::-1]
    ranks = np.empty(x.shape)
    np.put_along_axis(ranks, order, (first_place + last_place) / 2 + 1, axis=1)
    return ranks


def chi_square_tail(h: float, freedom: int) -> float:
    """Probability that a chi-square variable with ``freedom`` degrees of freedom exceeds ``h``, as a finite sum."""
    x, half = h / 2, (freedom % 2) / 2
    tail = math.erfc(math.sqrt(x)) if half else 0.0
    powers = (k + half for k in range(freedom // 2))
    return min(1.0, tail + sum(math.exp(p * math.log(x) - x - math.lgamma(p + 1)) if x > 0 else float(p == 0) for p in powers))


def country_tests(current: DataFrame, samples: SampleSet, floor: float) -> DataFrame:
    """feature_id, h, p_value, top_country: the Kruskal-Wallis test of each feature whose values aren't all equal.

    Areas that are missing or below ``floor`` count as ``floor``.  The top country has the highest mean rank.
    """
    schema = "feature_id BIGINT, h DOUBLE, p_value DOUBLE, top_country STRING"
    placed = [s for s in samples.samples if s.country is not None]
    codes = [c for c in samples.country_codes if any(s.country == c for s in placed)]
    if len(codes) < 2:
        return current.sparkSession.createDataFrame([], schema)
    member = np.array([[s.country == c for c in codes] for s in placed], dtype=float)

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b for b in batches if len(b)):
            ranks, sizes = mean_ranks(np.stack(batch["vals"].to_numpy())), member.sum(0)
            means, middle = ranks @ member / sizes, (len(placed) + 1) / 2
            h = (len(placed) - 1) * ((means - middle) ** 2 @ sizes) / ((ranks - middle) ** 2).sum(1)
            yield pd.DataFrame({"feature_id": batch["feature_id"], "h": h, "p_value": [chi_square_tail(v, len(codes) - 1) for v in h],
                                "top_country": np.array(codes, dtype=object)[means.argmax(1)]})

    values = f"transform({cells([s.sample_id for s in placed])}, x -> greatest(coalesce(x, {lit(floor)}), {lit(floor)}))"
    return current.selectExpr("feature_id", f"{values} AS vals").filter("array_min(vals) < array_max(vals)").mapInPandas(test, schema)


def control_false_findings(tests: DataFrame) -> DataFrame:
    """Adds q_value: the p-value adjusted by Benjamini and Hochberg over all rows.

    That is the least p_value * tests / rank among the row and all with larger p-values.  Rows are adjusted in blocks of
    neighbouring ranks, to which the least value of all later blocks is added.
    """
    ranked = global_row_number(tests, ["p_value"], "rank")
    total = ranked.agg(F.max("rank").alias("total")).first()["total"] or 0
    raw = ranked.withColumns({"raw": F.col("p_value") * (F.lit(float(total)) / F.col("rank")), "block": F.expr(f"rank DIV {BLOCK}")})
    # one row per block
    later = raw.groupBy("block").agg(F.min("raw").alias("least")).withColumn(
        "later", F.min("least").over(Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1))).drop("least")
    own = F.min("raw").over(Window.partitionBy("block").orderBy(F.desc("rank")))
    return raw.withColumn("own", own).join(later, "block").withColumn("q_value", F.least("own", "later")).select(*tests.columns, "q_value")


def country_differences(current: DataFrame, samples: SampleSet, floor: float) -> DataFrame:
    """feature_id, h, p_value, q_value, top_country of every feature that can be tested."""
    return control_false_findings(country_tests(current, samples, floor)).select("feature_id", "h", "p_value", "q_value", "top_country")
