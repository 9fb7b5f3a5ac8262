"""Prioritisation of features from exemptions and the sample-to-blank ratio.

Exempt features (internal/recovery standards and mixtures by their keep
code, identification confidence 1 or 2, a target-list or second-database
hit) always get priority 2.  For the others:

* Step 1 - blank ratio: with ``b`` the ceiling of the mean positive
  procedural-blank area, every real-sample area above the cutoff gives a
  ratio ``area / b``.  The feature passes (priority 2) when at least 10 % of
  the real samples give a ratio and at least half of those ratios reach 5.
  Without procedural-blank signal there are no ratios, so the step fails.
* Step 2 - unknown frequency: for names containing ``Feature`` the
  detection frequency over real samples is kept; below 2.5 % the step
  value is 0, else 2.
* Step 3 - country rescue and Step 4 - intermediate default.

``mode='as_coded'`` reproduces the established workflow, in which Step 1
always decides the priority (so Steps 3 and 4 never apply and Step 2 only
feeds the ranking).  ``prioritize_hierarchical`` applies the documented
hierarchy instead: Step 1 pass -> 2, rare unknown -> 0, a country with
detection frequency >= 25 % -> 2, else 1.

Ranking: 2 for priority 2; 1 for priority 1 or an unknown with frequency
>= 2.5 %; else 0.  Everything is row-local over the wide sheet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.functions.arrays import cells, count_where, lit
from chromaflow.operators.blanks import proc_mean_expr
from chromaflow.operators.detection import country_detections, detected_areas
from chromaflow.sources.sheet import SampleSet

# Keep codes that exempt a feature: internal and recovery standards, mixtures, manual keeps.
EXEMPT_KEEP_CODES = ["IS", "RS", "Mix1", "Mix2", "Mix1&2", "X", "(X)"]
# Confidence levels that exempt a feature.
EXEMPT_CONFIDENCE = [1, 2]
# Reason written for exempt features.
EXEMPT_REASON = "IS/RS/Mix 1 or 2/CL 1 or 2/Target hit/NORMAN hit"


@dataclass(frozen=True)
class Rules:
    cutoff: float
    min_ratio: float = 5.0
    min_coverage: float = 0.10
    min_share: float = 0.5
    unknown_df: float = 2.5
    country_df: float = 25.0
    unknown_label: str = "Feature"


def exemption_exprs() -> list[str]:
    codes = ", ".join(f"'{c}'" for c in EXEMPT_KEEP_CODES)
    levels = ", ".join(str(c) for c in EXEMPT_CONFIDENCE)
    return [f"coalesce(keep IN ({codes}), false) AS by_keep",
            f"coalesce(confidence_level IN ({levels}), false) AS by_cl",
            "(target_hit IS NOT NULL OR norman_hit IS NOT NULL) AS by_hit"]


def exemption_flags(current: DataFrame) -> DataFrame:
    return (current.selectExpr("feature_id", *exemption_exprs())
            .selectExpr("feature_id", "by_keep", "by_cl", "by_hit", "(by_keep OR by_cl OR by_hit) AS exempt"))


def _unknown(label: str) -> str:
    # Case-sensitive containment; a missing name is never an unknown here.
    return f"coalesce(contains(name, '{label}'), false)"


def step_inputs(current: DataFrame, samples: SampleSet, rules: Rules, extra: tuple[str, ...] = (), detected: str | None = None) -> DataFrame:
    """Per feature: exemption, dn, blank mean ``b``, valid and strong ratios.

    ``extra`` expressions over the sheet row are carried along (aliased).  ``detected`` names a column that holds the
    ``detected_areas`` already.
    """
    names = [e.rsplit(" AS ", 1)[1] for e in extra]
    return (current
            .selectExpr("feature_id", "ord", "name", *exemption_exprs(),
                        f"{proc_mean_expr(samples)} AS b", f"{detected or detected_areas(samples, rules.cutoff)} AS _above", *extra)
            .selectExpr("*", "size(_above) AS dn")
            .selectExpr("feature_id", "ord", "name", "(by_keep OR by_cl OR by_hit) AS exempt", "dn", "b",
                        "CASE WHEN b IS NOT NULL THEN dn ELSE 0 END AS n_valid",
                        f"CASE WHEN b IS NOT NULL THEN {count_where('_above', f'x / b >= {lit(rules.min_ratio)}')} "
                        "ELSE 0 END AS n_strong", *names))


def step1_exprs(n_real: int, rules: Rules) -> list[str]:
    n = float(n_real) if n_real else None
    coverage = f"n_valid / {lit(n)}" if n else "CAST(0 AS DOUBLE)"
    share = "CASE WHEN n_valid > 0 THEN n_strong / n_valid ELSE CAST(0 AS DOUBLE) END"
    return [f"{coverage} AS coverage", f"{share} AS share",
            f"CASE WHEN {coverage} >= {lit(rules.min_coverage)} AND {share} >= {lit(rules.min_share)} THEN 2 ELSE 0 END"
            " AS priority_1"]


def priority_step1(current: DataFrame, samples: SampleSet, rules: Rules) -> DataFrame:
    """Step 1 for non-exempt features: n_valid, coverage and share (in %), step value."""
    base = step_inputs(current, samples, rules).filter("NOT exempt")
    return (base.selectExpr("feature_id", "n_valid", *step1_exprs(len(samples.real), rules))
            .selectExpr("feature_id", "n_valid", "coverage * 100 AS coverage_pct", "share * 100 AS share_pct",
                        "priority_1"))


def _fmt1(x: str) -> str:
    # One decimal, half to even as the workflow prints it.
    return f"format_string('%.1f', bround({x}, 1))"


def with_steps(inputs: DataFrame, n_real: int, rules: Rules) -> DataFrame:
    """Adds the values of Steps 1 and 2 to rows with name, exempt, dn, n_valid and n_strong."""
    unknown = _unknown(rules.unknown_label)
    df_unknown = f"dn / {lit(n_real)} * 100" if n_real else "CAST(NULL AS DOUBLE)"
    return inputs.selectExpr("*", *step1_exprs(n_real, rules), f"{unknown} AS is_unknown",
                             f"CASE WHEN {unknown} THEN {df_unknown} END AS df_unknowns_pct")


def decision_exprs(rules: Rules) -> list[str]:
    """Final priority and ranking from the columns that ``with_steps`` adds."""
    return ["CASE WHEN exempt THEN 2 ELSE priority_1 END AS priority",
            "CASE WHEN exempt OR priority_1 = 2 THEN 2 "
            f"WHEN is_unknown AND df_unknowns_pct >= {lit(rules.unknown_df)} THEN 1 ELSE 0 END AS ranking"]


def priority_as_coded(current: DataFrame, samples: SampleSet, rules: Rules,
                      extra: tuple[str, ...] = (), detected: str | None = None) -> DataFrame:
    """Full priority table: step values, priority, ranking and reason.

    ``extra`` expressions over the sheet row are appended as columns.  ``detected`` names a column that holds the
    ``detected_areas`` already.
    """
    extra_names = [e.rsplit(" AS ", 1)[1] for e in extra]
    base = with_steps(step_inputs(current, samples, rules, extra, detected), len(samples.real), rules)
    u = lit(rules.unknown_df)
    step1_reason = (
        f"CASE WHEN coverage >= {lit(rules.min_coverage)} THEN "
        f"  CASE WHEN share >= {lit(rules.min_share)} "
        f"    THEN concat('Step 1: ', n_valid, ' valid; ', {_fmt1('share * 100')}, '% ≥{rules.min_ratio:g}x → Priority 2') "
        f"    ELSE concat('Step 1: ', n_valid, ' valid; only ', {_fmt1('share * 100')}, '% ≥{rules.min_ratio:g}x → Priority 0') END "
        f"ELSE concat('Step 1: ', n_valid, ' valid; coverage ', {_fmt1('coverage * 100')}, '% <{rules.min_coverage * 100:g}% → Priority 0') END")
    step2_reason = (
        f"CASE WHEN is_unknown THEN CASE WHEN df_unknowns_pct < {u} "
        f"  THEN concat('Step 2: Unknown with DF=', {_fmt1('df_unknowns_pct')}, '% < {rules.unknown_df:g}% (no override)') "
        f"  ELSE concat('Step 2: Unknown with DF=', {_fmt1('df_unknowns_pct')}, '% ≥ {rules.unknown_df:g}%') END END")
    return base.selectExpr(
        "feature_id", "exempt", "dn",
        "CASE WHEN NOT exempt THEN n_valid END AS n_valid",
        "CASE WHEN NOT exempt THEN coverage * 100 END AS coverage_pct",
        "CASE WHEN NOT exempt THEN share * 100 END AS share_pct",
        "CASE WHEN NOT exempt AND is_unknown THEN dn END AS dn_unknowns",
        "CASE WHEN NOT exempt THEN df_unknowns_pct END AS df_unknowns_pct",
        "CASE WHEN NOT exempt THEN priority_1 END AS priority_1",
        f"CASE WHEN NOT exempt AND is_unknown THEN CASE WHEN df_unknowns_pct < {u} THEN 0 ELSE 2 END END AS priority_2",
        "CASE WHEN NOT exempt THEN 0 END AS priority_3",
        "CAST(NULL AS INT) AS priority_4",
        *decision_exprs(rules),
        f"CASE WHEN exempt THEN '{EXEMPT_REASON}' ELSE concat_ws('; ', {step1_reason}, {step2_reason}) END AS reason",
        *extra_names)


def prioritize(current: DataFrame, samples: SampleSet, rules: Rules) -> DataFrame:
    """feature_id, exempt, priority, ranking as the workflow codes them."""
    return priority_as_coded(current, samples, rules).select("feature_id", "exempt", "priority", "ranking")


def prioritize_hierarchical(current: DataFrame, samples: SampleSet, rules: Rules) -> DataFrame:
    """Priority by the documented hierarchy, with the rescuing country."""
    n_real = len(samples.real)
    unknown = _unknown(rules.unknown_label)
    df_unknown = f"dn / {lit(n_real)} * 100" if n_real else "CAST(NULL AS DOUBLE)"
    countries = country_detections(samples, rules.cutoff)
    rescue = f"try_element_at(filter({countries}, c -> c.df_pct >= {lit(rules.country_df)}), 1).country AS rescue"
    base = step_inputs(current, samples, rules, extra=(rescue,)).selectExpr(
        "feature_id", "exempt", "rescue", *step1_exprs(n_real, rules),
        f"{unknown} AND {df_unknown} < {lit(rules.unknown_df)} AS rare_unknown")
    return base.selectExpr(
        "feature_id",
        "CASE WHEN exempt OR priority_1 = 2 THEN 2 WHEN rare_unknown THEN 0 "
        "WHEN rescue IS NOT NULL THEN 2 ELSE 1 END AS priority",
        "CASE WHEN NOT exempt AND priority_1 <> 2 AND NOT rare_unknown THEN rescue END AS rescue_country")


def cutoff_sensitivity(current: DataFrame, samples: SampleSet, cutoffs: list[float]) -> DataFrame:
    """Per cutoff: detections in real samples, detected features, and features by ranking.

    Every feature's cells are compared with all cutoffs inside its own row; what is shuffled is one
    partial count per cutoff and task.  A cutoff has its row even if the sheet is empty.
    """
    rules = Rules(min(cutoffs))
    counts = ("transform(cutoffs, c -> named_struct('cutoff', c, 'dn', size(filter(_real, x -> x > c)), "
              f"'n_strong', size(filter(_real, x -> x > c AND x / b >= {lit(rules.min_ratio)}))))")
    per_cutoff = (current
                  .selectExpr("name", *exemption_exprs(), f"{proc_mean_expr(samples)} AS b",
                              f"filter({cells(samples.real)}, x -> x > {lit(min(cutoffs))}) AS _real",
                              f"array({', '.join(map(lit, cutoffs))}) AS cutoffs")
                  .selectExpr("name", "(by_keep OR by_cl OR by_hit) AS exempt", "b", f"inline({counts})")
                  .selectExpr("*", "CASE WHEN b IS NOT NULL THEN dn ELSE 0 END AS n_valid"))
    ranked = with_steps(per_cutoff, len(samples.real), rules).selectExpr("cutoff", "dn", *decision_exprs(rules))
    measures = {"n_detections": "sum(dn)", "n_features": "count_if(dn > 0)", "n_keep": "count_if(ranking = 2)",
                "n_borderline": "count_if(ranking = 1)", "n_discard": "count_if(ranking = 0)"}
    found = ranked.groupBy("cutoff").agg(*[F.expr(e).alias(n) for n, e in measures.items()])
    wanted = current.sparkSession.createDataFrame([(float(c),) for c in cutoffs], "cutoff DOUBLE")
    return wanted.join(found, "cutoff", "left").na.fill(0, list(measures))


def priority_changes(sheet: DataFrame, samples: SampleSet, rules: Rules) -> DataFrame:
    """Features whose priority or ranking differs between their first and their latest export.

    The rules are row-local, so every row of the sheet is judged where it is read; only its two
    decisions are then compared per feature, by an aggregation with map-side partial results.
    """
    judged = priority_as_coded(sheet, samples, rules, extra=("exported_at AS exported_at",))
    ends = judged.groupBy("feature_id").agg(
        F.min("exported_at").alias("first_exported_at"), F.max("exported_at").alias("exported_at"),
        F.min_by(F.struct("priority", "ranking"), "exported_at").alias("old"),
        F.max_by(F.struct("priority", "ranking"), "exported_at").alias("new"))
    return ends.filter("old <> new").selectExpr(
        "feature_id", "first_exported_at", "exported_at", "old.priority AS old_priority", "new.priority AS new_priority",
        "old.ranking AS old_ranking", "new.ranking AS new_ranking")
