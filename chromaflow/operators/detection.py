"""Detection numbers and frequencies.

A feature is detected in a sample when its area there is strictly above
the cutoff; NULL (and NaN, which is normalised to NULL) never counts and an
area equal to the cutoff is not detected.  The detection number (DN) counts
detections over a group of samples; the detection frequency (DF, %) divides
by the number of samples in that group, taken from the sample list and not
from the rows, and rounds half to even.

Per-feature counts are row-local over the wide sheet, so they are a single
projection with no shuffle; only the per-day summary across features
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.functions.arrays import cells, count_where, keep, lit, pct
from chromaflow.operators.reshape import to_long
from chromaflow.sources.sheet import SampleSet


def detections(ids: list[str], cutoff: float) -> str:
    """Number of the given sample cells strictly above the cutoff."""
    return count_where(cells(ids), f"x > {lit(cutoff)}")


def detected_areas(samples: SampleSet, cutoff: float) -> str:
    """The real-sample areas strictly above the cutoff, as ARRAY<DOUBLE>."""
    return keep(cells(samples.real), f"x > {lit(cutoff)}")


def detection_overall(current: DataFrame, samples: SampleSet, cutoff: float, extra: tuple[str, ...] = (), detected: str | None = None) -> DataFrame:
    """DN and DF over real samples, all blanks and procedural blanks; ``extra`` expressions over the row are appended.

    ``detected`` names a column that holds the ``detected_areas`` already.
    """
    real, blanks, proc = samples.real, samples.blanks, samples.procedural
    names = [e.rsplit(" AS ", 1)[1] for e in extra]
    return (current
            .selectExpr("feature_id", f"size({detected or detected_areas(samples, cutoff)}) AS dn",
                        f"{detections(blanks, cutoff)} AS dn_blanks", f"{detections(proc, cutoff)} AS dn_proc", *extra)
            .selectExpr("feature_id",
                        "CAST(dn AS INT) AS dn", f"{pct('dn', len(real))} AS df_pct",
                        "CAST(dn_blanks AS INT) AS dn_blanks", f"{pct('dn_blanks', len(blanks))} AS df_blanks_pct",
                        "CAST(dn_proc AS INT) AS dn_proc", f"{pct('dn_proc', len(proc))} AS df_proc_pct", *names))


def country_detections(samples: SampleSet, cutoff: float) -> str:
    """ARRAY<STRUCT<country, dn, df_pct>> over the countries in list order."""
    items = []
    for code in samples.country_codes:
        ids = samples.by_country(code)
        dn = detections(ids, cutoff)
        items.append(f"named_struct('country', '{code}', 'dn', CAST({dn} AS INT), 'df_pct', {pct(dn, len(ids))})")
    return "array(" + ", ".join(items) + ")"


def detection_by_country(current: DataFrame, samples: SampleSet, cutoff: float) -> DataFrame:
    """One row per feature and country, zero counts included."""
    return (current
            .selectExpr("feature_id", f"inline({country_detections(samples, cutoff)})")
            .select("feature_id", "country", "dn", "df_pct"))


def detections_by_role_and_day(current: DataFrame, samples: SampleSet, injections: DataFrame,
                               cutoff: float) -> DataFrame:
    """Per injection day and sample role: samples, detections, detections per sample, distinct features.

    Detected cells are exploded row-locally and joined to the sample
    dimension, which has one row per sample column (bounded by the sheet's
    width, so it is broadcast).  Counting distinct features per (day, role)
    first groups by (day, role, feature), which spreads the work over all
    features instead of the few (day, role) keys.
    """
    role = {s.sample_id: s.role for s in samples.samples}
    dims = (injections.selectExpr("sample_id", "to_date(injected_at) AS day")
            .join(current.sparkSession.createDataFrame(list(role.items()), "sample_id STRING, role STRING"),
                  "sample_id"))
    detected = (to_long(current, samples).filter(f"area > {lit(cutoff)}")
                .select("feature_id", "sample_id")
                .join(F.broadcast(dims), "sample_id"))
    counts = detected.groupBy("day", "role").agg(F.count(F.lit(1)).alias("n_detections"),
                                                F.count_distinct("feature_id").alias("n_features"))
    sizes = dims.groupBy("day", "role").agg(F.count(F.lit(1)).alias("n_samples"))
    return (sizes.join(counts, ["day", "role"], "left")
            .selectExpr("day", "role", "CAST(n_samples AS BIGINT) AS n_samples",
                        "CAST(coalesce(n_detections, 0) AS BIGINT) AS n_detections",
                        "coalesce(n_detections, 0) / n_samples AS detections_per_sample",
                        "CAST(coalesce(n_features, 0) AS BIGINT) AS n_features"))
