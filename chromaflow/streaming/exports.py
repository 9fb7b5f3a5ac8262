"""Keeping current-feature tables up to date from a stream of sheet exports.

Exports arrive as Parquet files in any order and any batch split.  Each
micro-batch is collapsed to one row per export (feature_id, exported_at)
and added to a table of batches; the current-feature view merges the
batches when it is read.

* A restart resumes from the stream checkpoint; a batch that ran but was
  not committed is replayed with the same id and found to be there already,
  so nothing is lost or counted twice.
* A micro-batch writes its own rows only, however large the table has grown.
* Because exports are kept apart, a late row (an export older than one
  already seen) adds to the counts but never replaces the latest export.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chromaflow.operators.current import current_from_exports, merge_exports
from chromaflow.operators.detection import detections
from chromaflow.sources.batches import BatchTable
from chromaflow.sources.sheet import SampleSet, normalise_missing


def run_stream(spark: SparkSession, source: str, schema: T.StructType, state_dir: str, checkpoint: str,
               to_exports: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None = None,
               combine: Callable[[DataFrame], DataFrame] = merge_exports) -> BatchTable:
    """Process every available file of ``source`` (a path or glob) and return the state table.

    ``to_exports`` collapses a micro-batch; ``combine`` merges the collapsed rows of several.
    """
    table = BatchTable(spark, state_dir, combine)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        table.add(to_exports(df), batch_id)

    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def export_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy("feature_id", "exported_at").agg(F.count(F.lit(1)).alias("n_rows"))


def feature_exports_view(exports: DataFrame) -> DataFrame:
    """feature_id, latest exported_at, n_rows, n_exports."""
    return merge_exports(exports).groupBy("feature_id").agg(
        F.max("exported_at").alias("exported_at"), F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_exports"))


def detection_exports(samples: SampleSet, cutoff: float) -> Callable[[DataFrame], DataFrame]:
    """Batch rows -> one row per export with its detection numbers (row-local)."""
    def run(batch: DataFrame) -> DataFrame:
        rows = normalise_missing(batch.select("feature_id", "exported_at", *[f"`{s}`" for s in samples.ids]))
        per_row = rows.selectExpr("feature_id", "exported_at",
                                  f"CAST({detections(samples.real, cutoff)} AS INT) AS dn",
                                  f"CAST({detections(samples.blanks, cutoff)} AS INT) AS dn_blanks")
        return per_row.groupBy("feature_id", "exported_at").agg(
            F.count(F.lit(1)).alias("n_rows"), F.first("dn").alias("dn"), F.first("dn_blanks").alias("dn_blanks"))
    return run


def detection_view(exports: DataFrame) -> DataFrame:
    """Detection numbers of the latest export of every feature."""
    return current_from_exports(merge_exports(exports), payload=["dn", "dn_blanks"]).select(
        "feature_id", "exported_at", "dn", "dn_blanks")
