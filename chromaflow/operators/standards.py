"""Correcting areas by the internal standard that elutes nearest.

Which standard is nearest depends on the sample, as a standard may be missing there.  Whole sheet rows are compared:
each row goes to one range of first retention times, and each standard to the ranges in which it is nearest in some
sample.  So a feature crosses the network once, whatever its number of areas, and meets few standards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.functions.arrays import cells, keep, let, lit, median
from chromaflow.operators import passing
from chromaflow.operators.reshape import sql_str, to_long
from chromaflow.sources.sheet import SampleSet
from chromaflow.sources.tables import materialise

INTERNAL_STANDARD = "IS"
#: Width of a range of first retention times, in seconds.
RANGE = 10.0
#: Features that meet a range's standards in one task, about.
SLICE = 32768
#: Distances are compared to 3 decimals, so times that differ by less than this can be equally near.
EQUAL = 0.002


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix, NULL as NaN."""
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def numbers(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.float64()).to_numpy()


class Standards:
    """The standards of one range, in sheet order, with their factor in every sample."""

    def __init__(self, held: pa.Table):
        held = held.sort_by("ord")
        self.ids, self.factors = held["feature_id"].combine_chunks(), matrix(held["cells"])
        self.times = numbers(held["rt1"]), numbers(held["rt2"])
        self.present = ~np.isnan(self.factors)

    def passes(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        times, areas = (numbers(rows["rt1"]), numbers(rows["rt2"])), matrix(rows["cells"])
        first, second = (np.floor(np.abs(t[:, None] - own) * 1000 + 0.5) for t, own in zip(times, self.times))
        order = np.lexsort((second, first))  # of equally near ones the earliest in the sheet comes first
        row, sample = np.nonzero(areas > 0)
        chosen = np.full(len(row), -1)
        left = np.flatnonzero(self.present.any(0)[sample] & ~np.isnan(times[0])[row])
        for near in order.T:
            if not len(left):
                break
            standard = near[row[left]]
            found = self.present[standard, sample[left]]
            chosen[left[found]] = standard[found]
            left = left[~found]
        none = chosen < 0
        yield pa.record_batch([rows["feature_id"].combine_chunks().take(pa.array(row)), pa.array(sample, pa.int32()), pa.array(areas[row, sample]),
                               self.ids.take(pa.array(chosen, mask=none)), pa.array(self.factors[chosen, sample], mask=none)],
                              names=["feature_id", "place", "area", "standard_id", "factor"])

    def results(self) -> Iterator[pa.RecordBatch]:
        yield from ()


def in_ranges(standards: DataFrame) -> tuple[DataFrame, str]:
    """The standards once for every range in which they are nearest in some sample, and the range of any row by its ``rt1``.

    Rows that elute before or after all standards belong to the first or last range that has one.
    """
    least, most = standards.selectExpr(f"CAST(floor(min(rt1) / {RANGE}) AS BIGINT)", f"CAST(floor(max(rt1) / {RANGE}) AS BIGINT)").first()

    def range_of(time: str, otherwise: int) -> str:
        return f"CASE WHEN {time} IS NULL THEN {otherwise} ELSE greatest(least(CAST(floor({time} / {RANGE}) AS BIGINT), {most}), {least}) END"

    # a standard is nearest up to halfway to its neighbours in the sample
    neighbour = f"OVER (PARTITION BY place ORDER BY rt1 {{}} RANGE BETWEEN UNBOUNDED PRECEDING AND {lit(EQUAL)} PRECEDING)"
    found = standards.selectExpr("rt1", "posexplode(cells) AS (place, factor)").filter("factor IS NOT NULL").select("place", "rt1").distinct()
    reach = (found.selectExpr("rt1", f"max(rt1) {neighbour.format('ASC')} AS before", f"min(rt1) {neighbour.format('DESC')} AS after")
             .selectExpr("rt1", f"{range_of(f'((before + rt1) / 2 - {EQUAL})', least)} AS first", f"{range_of(f'((after + rt1) / 2 + {EQUAL})', most)} AS last")
             .selectExpr("rt1", "explode(sequence(first, last)) AS range").distinct())
    return standards.join(reach, "rt1"), range_of("rt1", least)


def normalize_to_standards(current: DataFrame, samples: SampleSet) -> DataFrame:
    """feature_id, sample_id, area, standard_id, factor, corrected_area of every positive area.

    A standard's reference is the median of its positive areas; ``factor`` = reference / its area in the sample.  Of the
    standards found in the sample, the nearest in the first retention time counts, then in the second, then the
    earliest in the sheet.  Without any, the last three columns are NULL.
    """
    columns = ["feature_id", "ord", "rt1", "rt2"]
    factors = let(median(keep(cells(samples.ids), "x > 0")), "reference", f"transform({cells(samples.ids)}, x -> CASE WHEN x > 0 THEN reference / x END)")
    standards = materialise(current.filter(F.col("keep") == INTERNAL_STANDARD).filter("feature_id IS NOT NULL AND rt1 IS NOT NULL")
                            .selectExpr(*columns, f"{factors} AS cells").filter("exists(cells, x -> x IS NOT NULL)"), "standards")
    if standards.isEmpty():
        return to_long(current, samples).filter("area > 0").selectExpr(
            "feature_id", "sample_id", "area", "CAST(NULL AS BIGINT) AS standard_id", "CAST(NULL AS DOUBLE) AS factor", "CAST(NULL AS DOUBLE) AS corrected_area")
    standards, range_of = in_ranges(standards)
    features = current.selectExpr(*columns, f"{cells(samples.ids)} AS cells", f"{range_of} AS range")
    features, standards = passing.slices(features, standards, ["range"], SLICE)
    found = passing.meet(standards, features, ["range", "slice"], ["rt1"], Standards, "feature_id BIGINT, place INT, area DOUBLE, standard_id BIGINT, factor DOUBLE")
    names = f"array({', '.join(map(sql_str, samples.ids))})"
    return found.selectExpr("feature_id", f"{names}[place] AS sample_id", "area", "standard_id", "factor", "area * factor AS corrected_area")
