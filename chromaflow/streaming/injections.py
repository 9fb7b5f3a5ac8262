"""Totals of every injection, kept up to date from a stream of integrated peaks.

Each micro-batch is collapsed to the latest integration of every peak.  A later integration replaces an earlier one when
the batches are merged, whatever the order in which they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PEAKS_SCHEMA = "feature_id BIGINT, injection_id BIGINT, integrated_at TIMESTAMP, area DOUBLE"


def latest_peaks(rows: DataFrame) -> DataFrame:
    """The latest integration of every peak; its area may be NULL."""
    return rows.groupBy("feature_id", "injection_id").agg(F.max("integrated_at").alias("integrated_at"), F.max_by("area", "integrated_at").alias("area"))


def injection_totals(peaks: DataFrame, injections: DataFrame) -> DataFrame:
    """injection_id, n_peaks, total_area, last_integrated_at, listed; only positive areas count."""
    totals = latest_peaks(peaks).withColumn("area", F.expr("CASE WHEN area > 0 AND NOT isnan(area) THEN area END")).groupBy("injection_id").agg(
        F.count("area").alias("n_peaks"), F.coalesce(F.sum("area"), F.lit(0.0)).alias("total_area"), F.max("integrated_at").alias("last_integrated_at"))
    listed = injections.select("injection_id").distinct().withColumn("listed", F.lit(True))
    return totals.join(listed, "injection_id", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
