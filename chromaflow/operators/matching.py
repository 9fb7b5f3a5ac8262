"""Scoring all pairs of spectra within a retention box.

Every row is sent to the few retention cells it may have pairs in, with its spectrum; a task holds the rows of one cell
while those around it pass by, and scores the pairs as products of matrices.  So no spectrum is copied for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.functions.arrays import lit
from chromaflow.operators import passing
from chromaflow.operators.merge import NDP_EPSILON, Tolerance
from chromaflow.operators.products import ROUNDING, Spectra, products

#: Extent of a cell in both retention times, in tolerances.
CELL = (5, 2)
#: Rows that a task holds, about.
SLICE = 16384
#: Held rows that are compared at once.
PART = 2048
SCORES = pa.schema({"id_a": pa.int64(), "id_b": pa.int64(), "ord_a": pa.int64(), "ord_b": pa.int64(), "base_mass": pa.float64(),
                    "ndp": pa.float64(), "disco": pa.float64()})


class Box:
    """The held rows of a cell, each the earlier one of its pairs."""

    def __init__(self, held: pa.Table, below: tuple[float, float], above: tuple[float, float]):
        self.below, self.above, self.held = below, above, held
        self.ids, self.ord, self.rt1, self.rt2 = (held[c].to_numpy() for c in ("feature_id", "ord", "rt1", "rt2"))

    def pairs(self, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
        """For parts of the held rows, which of them have which of ``rows`` in their box."""
        order, rt1, rt2 = (rows[c].to_numpy() for c in ("ord", "rt1", "rt2"))
        first, last = np.searchsorted(self.rt1, [rt1.min() - self.above[0] - 1, rt1.max() + self.below[0] + 1])
        for start in range(first, last, PART):
            k = slice(start, min(start + PART, last))
            d1, d2 = rt1 - self.rt1[k, None], rt2 - self.rt2[k, None]
            yield k, ((d1 >= -self.below[0]) & (d1 <= self.above[0]) & (d2 >= -self.below[1]) & (d2 <= self.above[1]) & (self.ord[k, None] < order))


class Count(Box):
    n = 0

    def passes(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        self.n += sum(int(near.sum()) for _, near in self.pairs(rows))
        yield from ()

    def results(self) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"n": [self.n]})


class Scores(Box):
    def __init__(self, held: pa.Table, below: tuple[float, float], above: tuple[float, float], matching: tuple[str, float] | None):
        super().__init__(held, below, above)
        self.measure, self.threshold = matching or (None, 0.0)
        self.spectra = Spectra(held)
        self.mz = np.unique(self.spectra.mz)
        self.x, self.present = self.spectra.over(self.mz), self.spectra.over(self.mz, present=True)
        self.profile, self.moments = self.spectra.profile(), moments(self.spectra)

    def passes(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        other = None
        for k, near in self.pairs(rows):
            if not near.any():
                continue
            if other is None:
                other = Spectra(rows)
                y, present, profile, (total, flat) = other.over(self.mz), other.over(self.mz, present=True), other.profile(), moments(other)
            if self.measure == "ndp" and self.threshold > 0:
                near &= self.profile[k] @ profile.T >= self.threshold - ROUNDING
            a, b = np.nonzero(near)
            dot, shared = products(self.x[k], y, a, b), products(self.present[k], present, a, b)
            a += k.start
            own = self.spectra
            ndp = dot / (own.norm[a] * other.norm[b] + NDP_EPSILON)
            n = own.peaks[a] + other.peaks[b] - shared
            with np.errstate(divide="ignore", invalid="ignore"):
                spread = [s.squares[i] - t[i] * t[i] / n for s, t, i in ((own, self.moments[0], a), (other, total, b))]
                disco = (dot - self.moments[0][a] * total[b] / n) / np.sqrt(spread[0] * spread[1])
            # a spectrum with one intensity at every m/z of both has no variance, which rounding can hide
            none = ((n == 0) | self.moments[1][a] & (own.peaks[a] == n) | flat[b] & (other.peaks[b] == n) | ~(spread[0] > 0) | ~(spread[1] > 0))
            some = np.ones(len(a), bool)
            if self.measure:
                some = ndp >= self.threshold if self.measure == "ndp" else ~none & (disco >= self.threshold)
            if some.any():
                a, b = a[some], b[some]
                yield pa.record_batch([self.ids[a], rows["feature_id"].to_numpy()[b], self.ord[a], rows["ord"].to_numpy()[b],
                                       self.held["base_mass"].combine_chunks().take(pa.array(a)), ndp[some],
                                       pa.array(disco[some], mask=none[some])], schema=SCORES)

    def results(self) -> Iterator[pa.RecordBatch]:
        yield from ()


def moments(s: Spectra) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each spectrum's intensities, and whether all of them are equal."""
    least, most = np.full(s.n, np.inf), np.full(s.n, -np.inf)
    np.minimum.at(least, s.row, s.intensity)
    np.maximum.at(most, s.row, s.intensity)
    return np.bincount(s.row, s.intensity, s.n), least == most


def _meet(rows: DataFrame, rt1_tol: Tolerance, rt2_tol: Tolerance, same_base_mass: bool, columns: list[str], hold, schema: str) -> DataFrame:
    below, above = zip(*(t if isinstance(t, tuple) else (t, t) for t in (rt1_tol, rt2_tol)))
    if min(*below, *above) < 0 or not all(map(max, below, above)):
        raise ValueError("retention-time tolerances must be positive, at least in one direction")
    rows = rows.filter("base_mass IS NOT NULL" if same_base_mass else "true").selectExpr(
        "feature_id", "ord", "rt1", "rt2", "base_mass", f"{'base_mass + 0D' if same_base_mass else '0D'} AS mass", *columns)

    def cell(d: int, shift: float) -> str:
        widest = max(below[d], above[d])  # a little more than the tolerance allows for rounding
        return f"CAST(floor((rt{d + 1} + {lit(shift + np.sign(shift) * widest / 1000)}) / {lit(widest * CELL[d])}) AS BIGINT)"

    # rows of one base mass are few, so they are not told apart by their second retention time
    second = "CAST(0 AS BIGINT)" if same_base_mass else cell(1, 0)
    held = rows.selectExpr("*", f"{cell(0, 0)} AS c1", f"{second} AS c2")
    slack = 1e-9
    around = rows.selectExpr("*", f"explode(sequence({cell(0, -above[0] - slack)}, {cell(0, below[0] + slack)})) AS c1")
    around = around.selectExpr("*", f"{second} AS c2" if same_base_mass else
                               f"explode(sequence({cell(1, -above[1] - slack)}, {cell(1, below[1] + slack)})) AS c2")
    held, around = passing.slices(held, around, ["c1", "c2", "mass"], SLICE)
    return passing.meet(held, around, ["c1", "c2", "mass", "slice"], ["rt1"], lambda table: hold(table, below, above), schema)


def count_pairs(rows: DataFrame, rt1_tol: Tolerance, rt2_tol: Tolerance, same_base_mass: bool = True) -> DataFrame:
    """``n_candidates``, one row: the pairs within the box, comparable or not."""
    found = _meet(rows, rt1_tol, rt2_tol, same_base_mass, [], Count, "n BIGINT")
    return found.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_candidates"))


def scored_pairs(rows: DataFrame, rt1_tol: Tolerance, rt2_tol: Tolerance, same_base_mass: bool = True, matching: tuple[str, float] | None = None) -> DataFrame:
    """id_a, id_b, ord_a, ord_b, base_mass, ndp, disco of all pairs within the box whose spectra are comparable, a being the earlier one.

    ``matching``, a measure and a threshold, leaves only the pairs that reach it.
    """
    return _meet(rows.filter("valid"), rt1_tol, rt2_tol, same_base_mass, ["vec.mz AS mz", "vec.intensity AS intensity"],
                 lambda table, below, above: Scores(table, below, above, matching),
                 "id_a BIGINT, id_b BIGINT, ord_a BIGINT, ord_b BIGINT, base_mass DOUBLE, ndp DOUBLE, disco DOUBLE")
