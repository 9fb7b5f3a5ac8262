"""Spectrum-derived columns of features.

* ``spectrum_peaks``: one row per parsed peak, with the count of pairs that
  could not be parsed.
* ``with_base_mass``: the base mass (m/z of the most intense peak).  When
  the exported base mass is filled in every row it is kept; otherwise every
  row is recomputed from one source column for the whole table.
* ``quant_mass_repair`` / ``qm_bm_ratio``: invalid quantification masses
  (not a number, missing, not positive, or absent from the spectrum by
  nominal mass) are replaced by the base mass, and the intensity of the
  quantification mass is expressed as a percentage of the base peak.
* ``spectrum_convert`` / ``spectrum_vectors``: colon text and integer-keyed
  m/z vectors used for spectral similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.functions import spectra as S
from chromaflow.functions.arrays import let

QM_NOT_FOUND = "QM not found in spec"


def row_source(text_cols: tuple[str, str] = ("spectrum", "spectrum_pairs")) -> str:
    """Row-level source text: the first column that is not NULL."""
    return f"coalesce({text_cols[0]}, {text_cols[1]})"


def spectrum_peaks(current: DataFrame, source: str | None = None) -> DataFrame:
    """feature_id, pos, mz, intensity, n_bad: one row per parsed peak."""
    src = source or row_source()
    return (current
            .selectExpr("feature_id", f"{S.checked_pairs(src)} AS cp")
            .selectExpr("feature_id", "size(filter(cp, p -> NOT p.ok)) AS n_bad",
                        "filter(cp, p -> p.ok) AS ok")
            .selectExpr("feature_id", "inline(ok)", "n_bad")
            .selectExpr("feature_id", "pos", "mz", "intensity", "CAST(n_bad AS INT) AS n_bad"))


def base_mass_plan(current: DataFrame) -> tuple[bool, str]:
    """Whether the exported base mass is complete, and which column to parse otherwise.

    One small aggregation decides for the whole table.
    """
    row = current.agg(F.count(F.lit(1)).alias("n"), F.count("base_mass").alias("n_base"),
                      F.count("spectrum").alias("n_spectrum")).collect()[0]
    complete = row.n_base == row.n
    return complete, ("spectrum" if row.n_spectrum > 0 else "spectrum_pairs")


def with_base_mass(current: DataFrame) -> DataFrame:
    """Adds/overwrites ``base_mass`` and a constant ``recomputed`` flag."""
    complete, source = base_mass_plan(current)
    if complete:
        return current.withColumn("recomputed", F.lit(False))
    return (current.withColumn("base_mass", F.expr(f"{S.base_peak(S.peaks(source))}.mz"))
            .withColumn("recomputed", F.lit(True)))


#: Intensity of the repaired quantification mass as a percentage of the base peak, from ``qi`` and ``bi``.
RATIO = ("CASE WHEN qi IS NULL THEN NULL WHEN bi IS NOT NULL AND bi <> 0 THEN "
         "CASE WHEN abs(qi / bi * 100) >= 10 THEN bround(qi / bi * 100, 0) ELSE qi / bi * 100 END END")


def repaired_masses(current: DataFrame, source: str | None = None) -> DataFrame:
    """The columns of ``current`` with peaks ``pk``, parsed input ``qm_in``, base peak ``bp`` and repaired mass ``qm``."""
    src = source or row_source()
    num = S.NUMBER
    parsed = f"CASE WHEN trim(quant_mass) RLIKE '{num}' THEN try_cast(trim(quant_mass) AS DOUBLE) END"
    step1 = "CASE WHEN qm_in > 0 THEN qm_in ELSE bp.mz END"
    return (current
            .selectExpr("*", f"{S.peaks(src)} AS pk", f"{parsed} AS qm_in")
            .selectExpr("*", f"{S.base_peak('pk')} AS bp")
            .selectExpr("*", let(step1, "q1", f"CASE WHEN {S.has_mass('pk', 'q1')} THEN q1 ELSE bp.mz END") + " AS qm"))


def quant_mass_repair(current: DataFrame) -> DataFrame:
    return repaired_masses(current).selectExpr(
        "feature_id", "qm AS quant_mass", "bp.mz AS base_mass", "NOT (qm <=> qm_in) AS repaired")


def qm_bm_ratio(current: DataFrame) -> DataFrame:
    return with_ratio(repaired_masses(current)).select("feature_id", "ratio_pct", "status")


def with_ratio(repaired: DataFrame) -> DataFrame:
    """Adds ``ratio_pct`` and ``status`` to the result of ``repaired_masses``."""
    return (repaired.selectExpr("*", f"{S.intensity_at('pk', 'qm')} AS qi", f"{S.intensity_at('pk', 'bp.mz')} AS bi")
            .selectExpr("*", f"{RATIO} AS ratio_pct", f"CASE WHEN qi IS NULL THEN '{QM_NOT_FOUND}' ELSE 'ok' END AS status"))


def spectrum_convert(current: DataFrame, column: str = "spectrum_pairs") -> DataFrame:
    return current.selectExpr("feature_id", f"{S.pairs_to_colon(column)} AS spectrum_colon",
                              f"CAST({S.convertible_pairs(column)} AS INT) AS n_pairs")


def vector_text() -> str:
    """Colon text of the row: spectrum, else the converted pair text."""
    return f"coalesce(spectrum, CASE WHEN spectrum_pairs IS NOT NULL THEN {S.pairs_to_colon('spectrum_pairs')} END)"


def feature_vectors(current: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """feature_id, valid, n_tokens, vec (sorted, deduplicated m/z -> intensity)."""
    return (current
            .selectExpr("feature_id", *extra, f"{S.vector_tokens(vector_text())} AS tok")
            .selectExpr("feature_id", *[e.rsplit(' AS ', 1)[-1] for e in extra],
                        f"{S.vector_valid('tok')} AS valid", "size(tok) AS n_tokens",
                        f"CASE WHEN {S.vector_valid('tok')} THEN {S.vector('tok')} END AS vec"))


def spectrum_vectors(current: DataFrame) -> DataFrame:
    """One row per feature and distinct m/z; invalid spectra give one row with NULL m/z."""
    v = feature_vectors(current).filter("n_tokens > 0")
    rows = ("CASE WHEN valid THEN transform(vec, e -> named_struct('mz', e.mz, 'intensity', e.intensity, 'valid', true)) "
            "ELSE array(named_struct('mz', CAST(NULL AS INT), 'intensity', CAST(NULL AS DOUBLE), 'valid', false)) END")
    return v.selectExpr("feature_id", f"inline({rows})")
