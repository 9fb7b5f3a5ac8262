"""Delivery of the processed sheet as delimited text, with a note that lists every column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chromaflow.functions.arrays import lit, q
from chromaflow.operators import priority
from chromaflow.operators.censor import censored_value
from chromaflow.operators.reshape import sql_str
from chromaflow.plans.common import DEFAULT_CUTOFF, load
from chromaflow.plans.pipeline import judged_rows
from chromaflow.sources.sheet import METADATA_COLUMNS, normalise_missing, require_columns
from chromaflow.sources.tables import output_dir

#: How the sheet is written: a missing value is \N, so that texts such as NA or an empty text come back as they were.
TEXT_FORMAT = {"header": True, "sep": ",", "nullValue": "\\N", "quote": '"', "escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
DETECTION = ["dn", "df_pct", "dn_blanks", "df_blanks_pct", "dn_proc", "df_proc_pct"]
BLANK_STATISTICS = ["sample_mean", "proc_mean", "mean_ratio", "sample_median", "proc_median", "median_ratio_proc", "fb_median", "median_ratio_fb"]


def processed_sheet(spark: SparkSession, folder: str, cutoff: float) -> DataFrame:
    """Every current feature with its results, columns in the order of delivery: metadata, detection limit, detections, by
    country, blank statistics, priority and ranking, areas as exported, censored areas."""
    inp = load(spark, folder)
    require_columns(inp.tables.raw.columns, METADATA_COLUMNS)
    ids, codes = inp.samples.ids, inp.samples.country_codes
    judged = judged_rows(normalise_missing(inp.raw_current.selectExpr("*", "struct(*) AS exported")), inp.samples, priority.Rules(cutoff))
    return judged.selectExpr(
        *[f"exported.{q(c)} AS {q(c)}" for c in METADATA_COLUMNS], f"{lit(cutoff)} AS lod", *DETECTION,
        *[f"{name.format(c.lower())} AS {q(name.format(c))}" for c in codes for name in ("dn_{}", "df_{}_pct")], *BLANK_STATISTICS, "priority", "ranking",
        *[f"exported.{q(s)} AS {q(s + '_INIT')}" for s in ids], *[f"{censored_value(q(s), cutoff)} AS {q(s)}" for s in ids])


def read_delivery(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A delivered sheet with its types; the header must match."""
    return spark.read.schema(schema).options(**TEXT_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST").csv(path)


def delivery_note(sheet: DataFrame) -> DataFrame:
    """position, column_name, n_filled and total (of numbers) of every column, from one pass over the sheet."""
    counts, rows = [], []
    for i, f in enumerate(sheet.schema.fields):
        real = isinstance(f.dataType, T.DoubleType)
        value = f"nanvl({q(f.name)}, CAST(NULL AS DOUBLE))" if real else q(f.name)
        counts += [F.expr(f"count({value})").alias(f"n{i}"),
                   F.expr(f"sum(CAST({value} AS DOUBLE))" if isinstance(f.dataType, T.NumericType) else "CAST(NULL AS DOUBLE)").alias(f"t{i}")]
        rows.append(f"named_struct('position', {i + 1}, 'column_name', {sql_str(f.name)}, 'n_filled', n{i}, 'total', t{i})")
    return sheet.agg(*counts).selectExpr(f"inline(array({', '.join(rows)}))")


def deliver_processed_sheet(spark: SparkSession, folder: str, cutoff: float = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Write the processed sheet as text with a header below ``out_dir``; the delivery note of what was written."""
    sheet, path = processed_sheet(spark, folder, cutoff), output_dir(spark, "delivery", out_dir) + "/sheet"
    sheet.write.options(**TEXT_FORMAT).csv(path)
    return delivery_note(read_delivery(spark, path, sheet.schema))
