"""Looking at a sheet before processing it.

* ``input_profile``: per column its type and non-null count (NaN counts as
  missing in floating-point columns), in one aggregation pass.
* ``column_fill_check``: whether the outputs of optional steps already exist
  and are filled, so that those steps can be skipped.
* ``repeated_rows_report``: features exported more than once, with exact
  repeats, superseded exports and the columns that changed, plus the rows to
  quarantine.
* ``step_readiness``: which processing steps the sheet's columns and their
  contents allow.
* ``exports_by_month``: export volume per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chromaflow.functions.arrays import q
from chromaflow.operators.current import export_stats
from chromaflow.operators.reshape import sql_str
from chromaflow.sources.sheet import SPECTRUM_COLUMNS
from chromaflow.sources.tables import materialise

# Output columns of optional steps; filled columns let a rerun skip the step.
STEP_OUTPUT_COLUMNS = ["base_mass", "ri_lib", "ri_source", "confidence_level", "keep", "area_ave"]


def _filled(name: str, dtype: T.DataType) -> str:
    c = q(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"{c} IS NOT NULL AND NOT isnan({c})"
    return f"{c} IS NOT NULL"


def input_profile(sheet: DataFrame) -> DataFrame:
    """position, column_name, type, non_null, n_rows for every column of the sheet."""
    fields = sheet.schema.fields
    counts = sheet.agg(
        *[F.expr(f"count_if({_filled(f.name, f.dataType)})").alias(f"c{i}") for i, f in enumerate(fields)],
        F.count(F.lit(1)).alias("n_rows"))
    rows = ", ".join(
        f"named_struct('position', {i + 1}, 'column_name', {sql_str(f.name)}, "
        f"'type', {sql_str(f.dataType.simpleString())}, 'non_null', c{i}, 'n_rows', n_rows)"
        for i, f in enumerate(fields))
    return counts.selectExpr(f"inline(array({rows}))")


def column_fill_check(current: DataFrame, present: list[str], columns: list[str] = STEP_OUTPUT_COLUMNS) -> DataFrame:
    """exists / n_filled / all_filled / any_filled per listed column."""
    types = {f.name: f.dataType for f in current.schema.fields}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        expr = f"count_if({_filled(c, types[c])})" if c in present and c in types else "CAST(0 AS BIGINT)"
        aggs.append(F.expr(expr).alias(f"c{i}"))
    counts = current.agg(*aggs)
    rows = ", ".join(
        f"named_struct('column_name', {sql_str(c)}, 'exists', {str(c in present).lower()}, 'n_filled', c{i}, "
        f"'all_filled', {str(c in present).lower()} AND c{i} = n, 'any_filled', c{i} > 0)"
        for i, c in enumerate(columns))
    return counts.selectExpr(f"inline(array({rows}))")


# Metadata columns that each processing step reads; RETENTION_INDICES are the sources that fill a missing library index.
RETENTION_INDICES = ["ri_lib", "ri_semi_std_np", "ri_std_np", "ri_ai"]
STEP_COLUMNS = {
    "base_mass": ["quant_mass"],
    "rename": ["name", "rt1", "rt2"],
    "merge": ["name", "rt1", "rt2"],
    "detection": [],
    "priority": ["keep", "confidence_level", "target_hit", "norman_hit"],
    "retention_index": ["ri_calc", *RETENTION_INDICES],
}


def step_readiness(current: DataFrame, sample_ids: list[str]) -> DataFrame:
    """step, missing_columns and n_ready: what each step lacks, and how many features have the data it works on.

    Steps that read spectra need either column of spectrum text; both are named if neither exists.  Steps that read
    areas need all sample columns.  No feature is ready for a step that lacks a column.
    """
    types = {f.name: f.dataType for f in current.schema.fields}

    def any_filled(columns: list[str]) -> str:
        return " OR ".join(f"({_filled(c, types[c])} AND CAST({q(c)} AS STRING) <> '')" for c in columns if c in types) or "false"

    spectrum, areas = any_filled(SPECTRUM_COLUMNS), any_filled(sample_ids)
    data = {"base_mass": [spectrum], "rename": [any_filled(["name"])], "merge": [any_filled(["name"]), spectrum], "detection": [areas],
            "priority": [areas], "retention_index": [any_filled(["ri_calc"]), any_filled(RETENTION_INDICES)]}
    missing = {}
    for step, needed in STEP_COLUMNS.items():
        needed = needed + (SPECTRUM_COLUMNS if step in ("base_mass", "merge") and not set(SPECTRUM_COLUMNS) & set(types) else [])
        missing[step] = sorted(set(needed + (sample_ids if step in ("detection", "priority") else [])) - set(types))
    counts = current.agg(*[F.expr("CAST(0 AS BIGINT)" if missing[s] else f"count_if({' AND '.join(f'({d})' for d in data[s])})").alias(s) for s in STEP_COLUMNS])
    rows = ", ".join(f"named_struct('step', '{s}', 'missing_columns', CAST(array({', '.join(map(sql_str, missing[s]))}) AS ARRAY<STRING>), 'n_ready', {s})"
                     for s in STEP_COLUMNS)
    return counts.selectExpr(f"inline(array({rows}))")


def exports_by_month(sheet: DataFrame) -> DataFrame:
    """month, n_rows, n_features, n_reexports (rows later than their feature's first export).

    Rows are first counted per export (feature_id, exported_at), a partial
    aggregation; a feature's first export and its row count come from a
    second one.  Re-exports of a month are its rows less the rows of first
    exports in that month, so no window gathers a feature's rows into one task.
    """
    # months are those of UTC, whatever the session's time zone
    month = "to_date(date_trunc('month', to_utc_timestamp(exported_at, current_timezone())))"
    per_export = sheet.groupBy("feature_id", "exported_at").agg(F.count(F.lit(1)).alias("n"))
    by_month = (per_export.groupBy(F.expr(month).alias("month"))
                .agg(F.sum("n").alias("n_rows"), F.count_distinct("feature_id").alias("n_features")))
    firsts = (per_export.groupBy("feature_id")
              .agg(F.min("exported_at").alias("exported_at"), F.min_by("n", "exported_at").alias("n"))
              .groupBy(F.expr(month).alias("month")).agg(F.sum("n").alias("n_first")))
    return (by_month.join(firsts, "month", "left")
            .selectExpr("month", "n_rows", "n_features", "n_rows - coalesce(n_first, 0) AS n_reexports"))


def repeated_rows(sheet: DataFrame, compare: list[str]) -> tuple[DataFrame, DataFrame]:
    """(report, quarantine) for features with more than one input row.

    ``compare`` lists the columns checked for changes between the latest and
    older exports.  The quarantine holds every input row but the current one:
    all rows of older exports, and all but one copy of the latest export.
    Copies of one export are equal, so the latest export is reduced to one
    row and a copy count by a partial aggregation; no step gathers all rows
    of one feature into a single task.

    Repeated features are found from two columns and written first.  They are
    usually few, so Spark sends them to the wide rows instead of shuffling the
    whole sheet, and everything else reads only the rows of those features.
    """
    stats = materialise(export_stats(sheet).filter("n_rows > 1"), "repeated-features")
    multi = materialise(sheet.join(stats.selectExpr("feature_id", "exported_at AS _latest"), "feature_id"), "repeated-rows")
    rest = [c for c in sheet.columns if c != "feature_id"]
    older_rows = multi.filter("exported_at < _latest").drop("_latest")
    # Copies of the latest export are equal: any one of them stands for all.
    latest = (multi.filter("exported_at = _latest")
              .groupBy("feature_id")
              .agg(F.count(F.lit(1)).alias("_copies"), F.first(F.struct(*[F.col(q(c)) for c in rest])).alias("_row")))
    extra_copies = (latest.filter("_copies > 1")
                    .selectExpr("feature_id", "_row", "explode(sequence(2, _copies)) AS _copy")
                    .select("feature_id", *[F.col(f"_row.{q(c)}").alias(c) for c in rest]))
    quarantine = older_rows.unionByName(extra_copies)
    latest_cmp = latest.select("feature_id", *[F.col(f"_row.{q(c)}").alias(f"_l{i}") for i, c in enumerate(compare)])
    older = (older_rows
             .select("feature_id", "exported_at", *[F.col(q(c)).alias(f"_o{i}") for i, c in enumerate(compare)])
             .dropDuplicates(["feature_id", "exported_at"]))
    changed_items = ", ".join(f"CASE WHEN NOT (_o{i} <=> _l{i}) THEN {sql_str(c)} END" for i, c in enumerate(compare))
    changed = (older.join(latest_cmp, "feature_id")
               .selectExpr("feature_id", f"explode(array_compact(array({changed_items}))) AS column_name")
               .groupBy("feature_id").agg(F.array_sort(F.collect_set("column_name")).alias("changed_columns")))
    report = (stats.join(changed, "feature_id", "left")
              .selectExpr("feature_id", "n_rows", "CAST(n_rows - n_exports AS INT) AS n_exact_repeats",
                          "CAST(n_exports - 1 AS INT) AS n_superseded",
                          "coalesce(changed_columns, CAST(array() AS ARRAY<STRING>)) AS changed_columns"))
    return report, quarantine
