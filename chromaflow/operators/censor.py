"""Censoring of areas below the detection limit.

On the dense feature-by-sample grid, an area that is missing or below the
cutoff becomes ``-cutoff`` (an area equal to the cutoff stays), the cell as
read is kept beside it as ``area_init``, and areas are rounded half to even
to integers.  Censoring its own output changes nothing.  The grid is built
row-locally from the wide sheet, so no join or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chromaflow.functions.arrays import lit, round_int
from chromaflow.operators.reshape import cell_structs
from chromaflow.sources.sheet import SampleSet


def censored_value(area: str, cutoff: float) -> str:
    c = lit(cutoff)
    return round_int(f"CASE WHEN {area} IS NULL OR {area} < {c} THEN -{c} ELSE {area} END")


def censor_areas(current: DataFrame, samples: SampleSet, cutoff: float) -> DataFrame:
    """feature_id, sample_id, area_init (NaN as NULL), area (BIGINT)."""
    grid = current.selectExpr("feature_id", f"inline({cell_structs(samples, 'nanvl({c}, CAST(NULL AS DOUBLE))')})")
    return grid.selectExpr("feature_id", "sample_id", "area AS area_init",
                           f"{censored_value('area', cutoff)} AS area")


def area_status(censored: DataFrame) -> DataFrame:
    """Per sample: cells that are zero, censored (negative) or positive."""
    status = "CASE WHEN area = 0 THEN 'zero' WHEN area < 0 THEN 'censored' WHEN area > 0 THEN 'positive' END"
    return (censored.selectExpr("sample_id", f"{status} AS status")
            .filter("status IS NOT NULL")
            .groupBy("sample_id", "status").count()
            .selectExpr("sample_id", "status", "CAST(count AS BIGINT) AS n"))
