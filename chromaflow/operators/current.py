"""Current exports of features.

A sheet may hold a feature several times: exact copies of one export, and
re-exports with a later ``exported_at`` that correct some fields.  The
latest export of a feature is its current row; copies are equal, so any of
them will do.

``current_rows`` ranks the rows of each feature by export time and keeps
rank 1.  Spark plans the ``row_number() = 1`` filter with a partial window
group limit before the shuffle, so each map task already drops superseded
rows and copies and only one row per feature and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_rows(sheet: DataFrame, key: str = "feature_id", ts: str = "exported_at") -> DataFrame:
    """One row per ``key``: the row with the latest ``ts``."""
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return sheet.withColumn("_export_rank", F.row_number().over(w)).filter("_export_rank = 1").drop("_export_rank")


def export_stats(sheet: DataFrame, key: str = "feature_id", ts: str = "exported_at") -> DataFrame:
    """Per feature: latest and first export time, input rows and distinct exports."""
    return sheet.groupBy(key).agg(
        F.max(ts).alias("exported_at"),
        F.min(ts).alias("first_exported_at"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.count_distinct(ts).cast("int").alias("n_exports"),
    )


# Columns kept per export in the current-feature table.
EXPORT_PAYLOAD = ["ord", "confidence_level", "keep"]


def export_rows(batch: DataFrame, payload: list[str] = EXPORT_PAYLOAD) -> DataFrame:
    """Collapse a batch of sheet rows to one row per export (feature_id, exported_at).

    Rows equal in both keys are copies, so any of them carries the payload;
    ``n_rows`` counts the copies.
    """
    return batch.groupBy("feature_id", "exported_at").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.first(c).alias(c) for c in payload])


def merge_exports(batches: DataFrame) -> DataFrame:
    """One row per export from the exports of several batches; an export seen in several adds its row counts."""
    payload = [c for c in batches.columns if c not in ("feature_id", "exported_at", "n_rows")]
    return batches.groupBy("feature_id", "exported_at").agg(
        F.sum("n_rows").alias("n_rows"), *[F.first(c).alias(c) for c in payload])


def current_from_exports(exports: DataFrame, payload: list[str] = EXPORT_PAYLOAD) -> DataFrame:
    """One row per feature: payload of the latest export, first export time, rows and exports.

    A late row (earlier export time) adds to the counts but never replaces
    the latest export, whatever order the batches came in.  Everything is
    one aggregation with map-side partial results (``max_by`` keeps the
    payload of the latest export), so a feature with very many exports is
    reduced inside each map task rather than gathered into one task.
    """
    agg = exports.groupBy("feature_id").agg(
        F.max("exported_at").alias("exported_at"),
        F.min("exported_at").alias("first_exported_at"),
        F.sum("n_rows").cast("int").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_exports"),
        F.max_by(F.struct(*payload), "exported_at").alias("_latest"))
    return agg.selectExpr("feature_id", *[f"_latest.{c} AS {c}" for c in payload[:1]], "exported_at",
                          "first_exported_at", "n_rows", "n_exports",
                          *[f"_latest.{c} AS {c}" for c in payload[1:]])
