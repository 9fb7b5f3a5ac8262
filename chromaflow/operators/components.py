"""Principal components of samples by their peak areas.

There are few samples and very many features, so the components come from the samples' inner products:
each task adds up one samples-by-samples matrix over its features, Spark adds up the tasks' matrices, and
only the total, whose size depends on the width of the sheet alone, is decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.functions.arrays import cells, lit
from chromaflow.sources.sheet import SampleSet


def _inner_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = None
    for batch in batches:
        if len(batch):
            x = np.stack(batch["areas"].to_numpy())
            x = x - x.mean(axis=1, keepdims=True)
            total = x.T @ x + (0 if total is None else total)
    if total is not None:
        yield pd.DataFrame({"i": np.arange(len(total)), "products": list(total)})


def sample_components(current: DataFrame, samples: SampleSet, floor: float) -> DataFrame:
    """sample_id, pc1, pc2, share1, share2 of every sample.

    A feature's value is log10 of the area, ``floor`` where the area is smaller or missing, centred on its
    mean over the samples.  A component's score of largest size is positive.  Without any variance all
    scores and shares are 0.
    """
    n = len(samples.ids)
    values = current.selectExpr(f"transform({cells(samples.ids)}, x -> log10(greatest(coalesce(x, {lit(floor)}), {lit(floor)}))) AS areas")
    sums = F.array(*[F.sum(F.col("products")[k]) for k in range(n)])
    rows = values.mapInPandas(_inner_products, "i INT, products ARRAY<DOUBLE>").groupBy("i").agg(sums.alias("products")).collect()
    gram = np.zeros((n, n))
    for row in rows:  # one row per sample
        gram[row["i"]] = row["products"]
    variances, directions = np.linalg.eigh(gram)
    total, columns, shares = np.trace(gram), [], []
    for k in (1, 2):
        variance = max(variances[-k], 0.0) if k <= n and total > 0 else 0.0
        scores = directions[:, -k] * np.sqrt(variance) if variance else np.zeros(n)
        columns.append(scores * (-1 if n and scores[np.abs(scores).argmax()] < 0 else 1))
        shares.append(float(variance / total) if variance else 0.0)
    return current.sparkSession.createDataFrame(
        [(s, float(a), float(b), *shares) for s, a, b in zip(samples.ids, *columns)],
        "sample_id STRING, pc1 DOUBLE, pc2 DOUBLE, share1 DOUBLE, share2 DOUBLE")
