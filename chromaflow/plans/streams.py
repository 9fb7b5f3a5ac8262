"""Streaming jobs over sheet exports, or integrated peaks, arriving as Parquet files.

``source`` is a path or glob of Parquet files; by default the folder's
``feature_sheet`` or ``campaign_areas`` table.  ``work_dir`` holds the stream checkpoint and the
exports of every batch; rerunning with the same ``work_dir`` resumes where the
last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromaflow.plans.common import DEFAULT_CUTOFF
from chromaflow.sources.sheet import load_tables, sheet_schema, table_path
from chromaflow.sources.tables import output_dir
from chromaflow.streaming import exports as st
from chromaflow.streaming import injections


def table_files(folder: str, name: str = "feature_sheet") -> str:
    """Glob matching exactly the file of one table (a file source needs a glob or a folder)."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_feature_exports(spark: SparkSession, folder: str, source: str | None = None,
                           work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current export time, rows and distinct exports per feature, kept up to date from the stream."""
    samples = load_tables(spark, folder).samples
    work = output_dir(spark, "stream_feature_exports", work_dir)
    table = st.run_stream(spark, source or table_files(folder), sheet_schema(samples.ids), f"{work}/state",
                          f"{work}/checkpoint", st.export_counts, max_files_per_trigger)
    exports = table.read()
    if exports is None:
        return spark.createDataFrame([], "feature_id BIGINT, exported_at TIMESTAMP, n_rows BIGINT, n_exports BIGINT")
    return st.feature_exports_view(exports)


def stream_detection_counts(spark: SparkSession, folder: str, source: str | None = None,
                            work_dir: str | None = None, cutoff: float = DEFAULT_CUTOFF,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Detection numbers of the latest export of every feature, kept up to date from the stream."""
    samples = load_tables(spark, folder).samples
    # The kept counts belong to one cutoff; another one starts over from the first file.
    work = output_dir(spark, "stream_detection_counts", work_dir) + f"/cutoff-{cutoff!r}"
    table = st.run_stream(spark, source or table_files(folder), sheet_schema(samples.ids), f"{work}/state",
                          f"{work}/checkpoint", st.detection_exports(samples, cutoff), max_files_per_trigger)
    exports = table.read()
    if exports is None:
        return spark.createDataFrame([], "feature_id BIGINT, exported_at TIMESTAMP, dn INT, dn_blanks INT")
    return st.detection_view(exports)


def stream_injection_totals(spark: SparkSession, folder: str, source: str | None = None, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Peak count and total area of every injection, kept up to date while its peaks are still being integrated."""
    work = output_dir(spark, "stream_injection_totals", work_dir)
    table = st.run_stream(spark, source or table_files(folder, "campaign_areas"), injections.PEAKS_SCHEMA, f"{work}/state", f"{work}/checkpoint",
                          injections.latest_peaks, max_files_per_trigger, injections.latest_peaks)
    peaks = table.read()
    return injections.injection_totals(spark.createDataFrame([], injections.PEAKS_SCHEMA) if peaks is None else peaks,
                                       spark.read.parquet(table_path(folder, "campaign_injections")))
