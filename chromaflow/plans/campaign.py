"""Jobs on long campaigns: tables ``campaign_areas`` and ``campaign_injections``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromaflow.operators import campaign
from chromaflow.operators.current import current_rows
from chromaflow.operators.priority import Rules
from chromaflow.plans.common import DEFAULT_CUTOFF
from chromaflow.sources.sheet import normalise_missing, read_sheet, table_path
from chromaflow.sources.tables import output_dir, write_table


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tuple(spark.read.parquet(table_path(folder, f"campaign_{t}")) for t in ("areas", "injections"))


def prioritize_campaign(spark: SparkSession, folder: str, cutoff: float = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Write and return detections, priority and ranking of every feature followed in the campaign."""
    sheet = read_sheet(spark, table_path(folder, "feature_sheet"), [])
    features = normalise_missing(current_rows(sheet.select(
        "feature_id", "exported_at", "name", "keep", "confidence_level", "target_hit", "norman_hit"))).drop("exported_at")
    table = campaign.prioritize(*_tables(spark, folder), features, Rules(cutoff))
    return write_table(table, output_dir(spark, "prioritize_campaign", out_dir) + "/prioritized")


def correct_batch_drift(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return all areas of the campaign, corrected for the instrument's changing response."""
    table = campaign.correct_drift(*_tables(spark, folder))
    return write_table(table, output_dir(spark, "correct_batch_drift", out_dir) + "/areas")


def background_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each feature's background in blanks rises or falls over the campaign."""
    return campaign.background_trend(*_tables(spark, folder))
