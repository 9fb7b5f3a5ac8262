"""Jobs on sample roles and detection counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromaflow.operators import detection, samples
from chromaflow.plans.common import DEFAULT_CUTOFF, load
from chromaflow.sources.sheet import read_countries, read_injections, table_path


def sample_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role (real, procedural or field blank) and country of every sample column."""
    inj = read_injections(spark, table_path(folder, "injections"))
    cty = read_countries(spark, table_path(folder, "countries"))
    return samples.sample_roles(inj, cty)


def samples_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Real samples per country and in total: the denominators of detection frequencies."""
    cty = read_countries(spark, table_path(folder, "countries"))
    return samples.samples_per_country(sample_roles(spark, folder), cty)


def detection_overall(spark: SparkSession, folder: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """DN/DF of every current feature in real samples, all blanks and procedural blanks."""
    inp = load(spark, folder)
    return detection.detection_overall(inp.current, inp.samples, cutoff)


def detection_by_country(spark: SparkSession, folder: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """DN/DF of every current feature per sampling country."""
    inp = load(spark, folder)
    return detection.detection_by_country(inp.current, inp.samples, cutoff)


def detections_by_role_and_day(spark: SparkSession, folder: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Detections per injection day and sample role, to spot blanks drifting over a campaign."""
    inp = load(spark, folder)
    return detection.detections_by_role_and_day(inp.current, inp.samples, inp.tables.injections, cutoff)
