"""Jobs on the raw sheet: ingest, current features, repeats, export volume, profiles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chromaflow.functions.arrays import cells, count_where, q
from chromaflow.operators import current as cur
from chromaflow.operators import profile, reshape, spectra
from chromaflow.plans.common import load
from chromaflow.sources.batches import BatchTable
from chromaflow.sources.sheet import (METADATA_COLUMNS, SPECTRUM_COLUMNS, read_injections, read_sheet, require_columns, sheet_schema,
                                      table_path)
from chromaflow.sources.tables import output_dir, table_version, write_table


def ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Read the sheet, keep the current export of every feature and write the clean tables.

    Writes ``features`` (cleaned current rows with ``n_exports`` and
    ``n_cells``), ``areas`` (long, recorded cells only) and ``peaks``;
    returns the three tables read back.
    """
    inp = load(spark, folder)  # declared schema; missing columns fail here, before any job
    require_columns(inp.tables.raw.columns, ["quant_mass", "base_mass", *SPECTRUM_COLUMNS])
    out = output_dir(spark, "ingest", out_dir)
    stats = cur.export_stats(inp.tables.raw).select("feature_id", "n_exports")
    n_cells = count_where(cells(inp.samples.ids), "x IS NOT NULL")
    # Both sides are keyed by feature_id, so the join reuses their partitioning.
    cleaned = (inp.current.join(stats, "feature_id")
               .selectExpr("*", f"CAST({n_cells} AS INT) AS n_cells"))
    features = write_table(cleaned, f"{out}/features")
    areas = write_table(reshape.to_long(features, inp.samples), f"{out}/areas")
    peaks = write_table(spectra.spectrum_peaks(features), f"{out}/peaks")
    return {"features": features, "areas": areas, "peaks": peaks}


def ingest_feature_sheet(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Key columns of the cleaned current features written by ``ingest``."""
    features = ingest(spark, folder, out_dir)["features"]
    return features.select("feature_id", "ord", "exported_at", "name", "quant_mass", "base_mass",
                           "n_exports", "n_cells")


def current_features(spark: SparkSession, folder: str, batch: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Upsert the sheet's exports into the current-feature table at ``out_dir`` and return the merged table.

    ``batch`` is the identity of this input, by default the sheet file's path, size and time of change.  A
    batch that the table holds already changes nothing; batches may come in any order.
    """
    out, path = output_dir(spark, "current_features", out_dir), table_path(folder, "feature_sheet")
    exports = BatchTable(spark, f"{out}/exports", cur.merge_exports)
    exports.add(cur.export_rows(read_sheet(spark, path, [])), batch or f"{path} {table_version(spark, path)}")
    merged = cur.current_from_exports(cur.merge_exports(exports.read()))
    return write_table(merged, f"{out}/current/{uuid.uuid4().hex}")


def repeated_rows_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Features with several input rows; superseded and repeated rows go to a quarantine table."""
    inp = load(spark, folder)
    compare = [c for c in METADATA_COLUMNS if c in inp.tables.raw.columns and c not in ("feature_id", "exported_at")] + inp.samples.ids
    report, quarantine = profile.repeated_rows(inp.tables.raw, compare)
    write_table(quarantine, output_dir(spark, "repeated_rows", out_dir) + "/quarantine")
    return report


def exports_by_month(spark: SparkSession, folder: str) -> DataFrame:
    sheet = spark.read.parquet(table_path(folder, "feature_sheet")).select("feature_id", "exported_at")
    return profile.exports_by_month(sheet)


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column types and fill counts of the sheet file as it is."""
    return profile.input_profile(spark.read.parquet(table_path(folder, "feature_sheet")))


def column_fill_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which optional step outputs exist in the file and are filled on current rows."""
    present = spark.read.parquet(table_path(folder, "feature_sheet")).columns
    return profile.column_fill_check(load(spark, folder).raw_current, present)


def step_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Which processing steps the sheet allows: the columns each one lacks, and the features that have its data."""
    path = table_path(folder, "feature_sheet")
    samples = [r["sample_id"] for r in read_injections(spark, table_path(folder, "injections")).select("sample_id").collect()]
    present = set(spark.read.parquet(path).columns)
    schema = sheet_schema(samples)
    sheet = spark.read.schema(schema).parquet(path).selectExpr(*[q(f.name) for f in schema.fields if f.name in present])
    return profile.step_readiness(cur.current_rows(sheet), samples)


def first_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the sheet as exported, repeats included, with all their metadata."""
    sheet = read_sheet(spark, table_path(folder, "feature_sheet"), [])
    first = sheet.orderBy("ord", "exported_at").limit(n)
    return first.selectExpr("CAST(row_number() OVER (ORDER BY ord, exported_at) AS INT) AS row_no", "*")
