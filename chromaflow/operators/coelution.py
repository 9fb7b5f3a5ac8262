"""Features that elute together and whose areas rise and fall alike.

Every pair of coeluting features is compared, so the work lies in the pairs.  Features are dealt to cells of the
retention plane and copied to the neighbouring cells they lie near.  A task holds the features of one cell while those
around it pass by, sorted by retention time, and correlates them as products of matrices.  It keeps, for each feature,
only the number of its neighbours and the best of them.  Very crowded cells are cut into slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chromaflow.functions.arrays import cells, lit
from chromaflow.operators import passing
from chromaflow.operators.merge import RT1_TOLERANCE, RT2_TOLERANCE
from chromaflow.sources.sheet import SampleSet
from chromaflow.sources.tables import materialise

#: Extent of a cell in the first and second retention time, in tolerances.
CELL = (5, 2)
#: Features that a task holds, about.
SLICE = 32768
#: Held features that are compared at once.
BLOCK = 4096
#: Retention times are compared to this many decimals.
DECIMALS = 3
RESULT = pa.schema({"feature_id": pa.int64(), "n_coeluting": pa.int64(), "partner_id": pa.int64(), "correlation": pa.float64()})


def standardised(table: pa.Table) -> np.ndarray:
    """Values of each feature, centred and scaled so that a product of two rows is their correlation."""
    x = table["vals"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    x = x - x.mean(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def reach(tolerance: float) -> float:
    """The largest difference that is within ``tolerance`` when rounded."""
    d = tolerance + 0.5 * 10 ** -DECIMALS
    while np.round(d, DECIMALS) > tolerance:
        d = np.nextafter(d, 0)
    while np.round(np.nextafter(d, np.inf), DECIMALS) <= tolerance:
        d = np.nextafter(d, np.inf)
    return float(d)


class Partners:
    """The number of neighbours and the best partner so far of each held feature."""

    def __init__(self, held: pa.Table, rt1_tol: float, rt2_tol: float):
        self.ids, self.rt1, self.rt2 = (held[c].to_numpy() for c in ("feature_id", "rt1", "rt2"))
        self.values, self.reach1, self.reach2 = standardised(held), reach(rt1_tol), reach(rt2_tol)
        self.n, self.partner, self.ord = (np.zeros(held.num_rows, np.int64) for _ in range(3))
        self.best = np.full(held.num_rows, -np.inf)

    def passes(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.sort_by("ord")  # of equally good partners the first is found
        ids, ords, rt1, rt2 = (rows[c].to_numpy() for c in ("feature_id", "ord", "rt1", "rt2"))
        values = standardised(rows)
        first, last = np.searchsorted(self.rt1, [rt1.min() - self.reach1 - 1, rt1.max() + self.reach1 + 1])
        for start in range(first, last, BLOCK):
            k = slice(start, min(start + BLOCK, last))
            near = ((np.abs(self.rt1[k, None] - rt1) <= self.reach1) & (np.abs(self.rt2[k, None] - rt2) <= self.reach2)
                    & (self.ids[k, None] != ids))
            alike = self.values[k] @ values.T
            alike *= 1e6
            np.rint(alike, out=alike)
            alike[~near] = -np.inf
            found = alike.argmax(1)
            best = alike[np.arange(len(found)), found]
            better = (best > self.best[k]) | (best == self.best[k]) & (best > -np.inf) & (ords[found] < self.ord[k])
            self.n[k] += near.sum(1)
            for kept, new in ((self.best, best), (self.ord, ords[found]), (self.partner, ids[found])):
                kept[k] = np.where(better, new, kept[k])
        yield from ()

    def results(self) -> Iterator[pa.RecordBatch]:
        some = self.n > 0
        yield pa.record_batch([self.ids[some], self.n[some], self.partner[some], self.best[some].clip(-1e6, 1e6) / 1e6], schema=RESULT)


def coeluting_partners(current: DataFrame, samples: SampleSet, floor: float, rt1_tol: float = RT1_TOLERANCE, rt2_tol: float = RT2_TOLERANCE) -> DataFrame:
    """feature_id, n_coeluting, partner_id, correlation of every feature that coelutes with another.

    Values are log10 areas in real samples, ``floor`` where the area is smaller or missing; features with the same
    value everywhere take no part.  The partner has the highest correlation to 6 decimals, the earliest on ties.
    """
    values = f"transform({cells(samples.real)}, x -> log10(greatest(coalesce(x, {lit(floor)}), {lit(floor)})))"
    features = materialise(current.selectExpr("feature_id", "ord", "rt1", "rt2", f"{values} AS vals")
                           .filter("array_min(vals) < array_max(vals)"), "coelution-values")
    # a little more than the tolerance, for times that only coelute when rounded
    cell = lambda rt, tol, side, d: f"CAST(floor(({rt} + {lit(side * (tol + 10 ** -DECIMALS))}) / {lit(tol * CELL[d])}) AS BIGINT)"
    own = features.selectExpr("*", f"{cell('rt1', rt1_tol, 0, 0)} AS c1", f"{cell('rt2', rt2_tol, 0, 1)} AS c2")
    around = (features.selectExpr("*", f"explode(sequence({cell('rt1', rt1_tol, -1, 0)}, {cell('rt1', rt1_tol, 1, 0)})) AS c1")
              .selectExpr("*", f"explode(sequence({cell('rt2', rt2_tol, -1, 1)}, {cell('rt2', rt2_tol, 1, 1)})) AS c2"))
    own, around = passing.slices(own, around, ["c1", "c2"], SLICE)
    return passing.meet(own, around, ["c1", "c2", "slice"], ["rt1"], lambda held: Partners(held, rt1_tol, rt2_tol),
                        "feature_id BIGINT, n_coeluting BIGINT, partner_id BIGINT, correlation DOUBLE")
