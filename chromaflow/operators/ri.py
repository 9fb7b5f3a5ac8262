"""Retention-index filling.

The library RI is kept when present (its source is then labelled
``Semi-Std_NP``, the label the workflow has always used for it); otherwise
it is filled from the semi-standard, standard and predicted sources, in that
order, with the matching label.  With no source at all, both columns keep
their input values.  ``ri_delta`` is the calculated minus the library RI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Source labels, in the order the sources are tried.
RI_SOURCES = [("ri_lib", "Semi-Std_NP"), ("ri_semi_std_np", "Semi-Std_NP"), ("ri_std_np", "Std_NP"), ("ri_ai", "AI")]


def ri_fill_exprs() -> list[str]:
    lib = "coalesce(" + ", ".join(c for c, _ in RI_SOURCES) + ")"
    label = "CASE " + " ".join(f"WHEN {c} IS NOT NULL THEN '{lab}'" for c, lab in RI_SOURCES) + " ELSE ri_source END"
    return [f"{lib} AS ri_lib", f"{label} AS ri_source", f"ri_calc - {lib} AS ri_delta"]


def ri_fill(current: DataFrame) -> DataFrame:
    return current.selectExpr("feature_id", *ri_fill_exprs())


def ri_source_counts(filled: DataFrame) -> DataFrame:
    """Rows per resulting source (NULL is its own group), with mean and spread of the delta."""
    return filled.groupBy("ri_source").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ri_delta").alias("mean_delta"),
        F.stddev_samp("ri_delta").alias("stddev_delta"))
