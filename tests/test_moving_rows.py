"""Wide rows, which hold one area per sample, are moved and read no more often than a job needs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from chromaflow.functions import arrays
from chromaflow.functions import spectra as S
from chromaflow.operators import merge
from chromaflow.operators.ranking import global_row_number
from chromaflow.plans import cutoff
from chromaflow.plans.common import load
from chromaflow.plans.merge import MergeRun, merge_unknowns


@pytest.fixture(scope="module")
def inp(spark, small):
    return load(spark, small)


def final_plan(df) -> str:
    """The plan of ``df`` as it ran; a shuffle that is used again shows no second scan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_merging_reads_and_moves_the_sheet_once(inp, spark):
    run = MergeRun(spark, inp.current, inp.samples, summed=inp.summed)
    assert final_plan(merge_unknowns(run, inp.keyed())).count("feature_sheet.parquet") == 1


def test_numbered_rows_are_not_shuffled_again(spark):
    numbered = global_row_number(spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k")), ["k"], partitions=5)
    assert "hashpartitioning" not in final_plan(numbered)
    assert numbered.filter("row_no <> k + 1").isEmpty() and numbered.count() == 1000


def test_rounding_and_medians_of_awkward_numbers(spark):
    values = "array(2.5D, 3.5D, -0.5D, CAST(NULL AS DOUBLE), 72.49999999999999D)"
    row = spark.range(1).selectExpr(f"transform({values}, x -> {arrays.round_int('x')}) AS r", f"{arrays.median(values)} AS m",
                                    f"{S.intensity_at(S.peaks(repr('72.5:3 73.5:9 74:4')), '74D')} AS i").first()
    assert row.r == [2, 4, 0, None, 72] and row.m == 3.0 and row.i == 9.0
