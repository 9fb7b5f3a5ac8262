"""Jobs on the area matrix: reshaping, censoring, per-sample counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaflow.functions.arrays import lit, q, round_int
from chromaflow.operators import censor, reshape, standards
from chromaflow.plans.common import DEFAULT_CUTOFF, load
from chromaflow.sources.tables import output_dir, write_table


def areas_long(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the long areas table: one row per current feature and recorded cell."""
    inp = load(spark, folder)
    long = reshape.to_long(inp.current, inp.samples)
    return write_table(long, output_dir(spark, "areas_long", out_dir) + "/areas")


def pivot_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Long areas back to the wide sheet: one column per sample in sheet order."""
    inp = load(spark, folder)
    long = reshape.to_long(inp.current, inp.samples)
    return reshape.to_wide(long, inp.samples)


def censor_areas(spark: SparkSession, folder: str, cutoff: float = DEFAULT_CUTOFF,
                 out_dir: str | None = None) -> DataFrame:
    """Write and return the censored dense grid with the original areas kept."""
    inp = load(spark, folder)
    grid = censor.censor_areas(inp.current, inp.samples, cutoff)
    return write_table(grid, output_dir(spark, "censor_areas", out_dir) + "/censored")


def area_status_counts(spark: SparkSession, folder: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Per sample: zero, censored and positive cells after censoring."""
    inp = load(spark, folder)
    return censor.area_status(censor.censor_areas(inp.current, inp.samples, cutoff))


def area_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample: positive, zero, negative, NaN and NULL cells of current rows, as stored."""
    inp = load(spark, folder)
    long = reshape.to_long(inp.raw_current, inp.samples, keep_missing=True)
    return long.groupBy("sample_id").agg(
        F.expr("count_if(area > 0 AND NOT isnan(area))").alias("n_positive"),
        F.expr("count_if(area = 0)").alias("n_zero"),
        F.expr("count_if(area < 0)").alias("n_negative"),
        F.expr("count_if(isnan(area))").alias("n_nan"),
        F.expr("count_if(area IS NULL)").alias("n_null"))


def with_lod(spark: SparkSession, folder: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """The chosen limit of detection on every current feature."""
    return load(spark, folder).current.selectExpr("feature_id", f"{lit(cutoff)} AS lod")


def area_ave_round(spark: SparkSession, folder: str) -> DataFrame:
    """Exported average area rounded half to even to an integer."""
    return load(spark, folder).current.selectExpr("feature_id", f"{round_int(q('area_ave'))} AS area_ave")


def normalize_to_standards(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return all positive areas, corrected by the internal standard that elutes nearest."""
    inp = load(spark, folder)
    return write_table(standards.normalize_to_standards(inp.current, inp.samples), output_dir(spark, "normalize_to_standards", out_dir) + "/areas")
