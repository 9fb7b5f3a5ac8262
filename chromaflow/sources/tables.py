"""Writing and reading back result tables.

Jobs that must keep a table (long areas, censored grid, quarantine,
audit...) write it as Parquet and return the table read back, which also
cuts the lineage for the steps that follow.  Without an explicit folder the
table goes below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromaflow.session import new_work_dir


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, job)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialise(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back, which cuts its lineage."""
    return write_table(df, new_work_dir(df.sparkSession, job))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed table (with its ``_SUCCESS`` marker) is at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Size and time of the last change of the table at ``path``; None if there is none."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (fs.getContentSummary(hpath).getLength(), fs.getFileStatus(hpath).getModificationTime()) if fs.exists(hpath) else None
