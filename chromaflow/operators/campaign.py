"""Long measurement campaigns: areas in long form, injections described by a list.

``areas`` holds feature_id, injection_id, integrated_at and area; a peak may have been integrated several
times.  ``injections`` holds injection_id, batch_no, injected_at and role; roles come from this list alone,
compared exactly, never from injection names.  Injections that the list doesn't hold are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromaflow.functions.arrays import lit
from chromaflow.operators.priority import Rules, decision_exprs, exemption_exprs, with_steps

REAL, PROCEDURAL_BLANK, FIELD_BLANK, QUALITY_CONTROL = "real", "procedural_blank", "field_blank", "qc"
#: Slopes and standard errors below this size are rounding noise.
NOISE = 1e-9


def current_areas(areas: DataFrame) -> DataFrame:
    """feature_id, injection_id and the area of the latest integration (NULL where it withdrew the peak, NaN as NULL)."""
    latest = areas.groupBy("feature_id", "injection_id").agg(F.max_by("area", "integrated_at").alias("area"))
    return latest.withColumn("area", F.expr("nanvl(area, CAST(NULL AS DOUBLE))"))


def positive_areas(areas: DataFrame, injections: DataFrame) -> DataFrame:
    """Positive current areas with the columns of their injection."""
    return current_areas(areas).filter("area > 0").join(injections, "injection_id")


def prioritize(areas: DataFrame, injections: DataFrame, features: DataFrame, rules: Rules) -> DataFrame:
    """Priority and ranking of every feature with areas, by the rules that apply to a feature sheet.

    ``features`` holds the current name, keep, confidence_level and hits of each feature_id; a feature
    without a row there is neither exempt nor unknown.  A feature none of whose areas count has zero detections.
    """
    n_real = injections.filter(F.col("role") == REAL).count()
    counted = current_areas(areas).join(injections.select("injection_id", "role"), "injection_id", "left")
    blank_mean = F.expr(f"ceil(avg(CASE WHEN role = '{PROCEDURAL_BLANK}' AND area > 0 THEN area END) OVER (PARTITION BY feature_id))")
    above = f"area > {lit(rules.cutoff)}"
    per_feature = counted.withColumn("b", blank_mean).groupBy("feature_id").agg(
        F.expr(f"CAST(count_if(role = '{REAL}' AND {above}) AS INT)").alias("dn"),
        F.expr(f"CAST(count_if(role IN ('{PROCEDURAL_BLANK}', '{FIELD_BLANK}') AND {above}) AS INT)").alias("dn_blanks"),
        F.expr(f"count_if(role = '{REAL}' AND {above} AND b IS NOT NULL)").alias("n_valid"),
        F.expr(f"count_if(role = '{REAL}' AND {above} AND area / b >= {lit(rules.min_ratio)})").alias("n_strong"))
    described = (per_feature.join(features, "feature_id", "left")
                 .selectExpr("feature_id", "dn", "dn_blanks", "n_valid", "n_strong", "name", *exemption_exprs())
                 .selectExpr("*", "(by_keep OR by_cl OR by_hit) AS exempt"))
    return with_steps(described, n_real, rules).selectExpr("feature_id", "dn", "dn_blanks", "exempt", *decision_exprs(rules))


def correct_drift(areas: DataFrame, injections: DataFrame) -> DataFrame:
    """Areas scaled so that each batch's quality controls agree with those of the whole campaign.

    A feature's level in a batch is the median of its areas in the batch's quality controls, its reference
    the median of these levels.  ``factor`` = reference / level; NULL where the batch has no level.
    """
    used = positive_areas(areas, injections.select("injection_id", "batch_no", "role"))
    levels = (used.filter(F.col("role") == QUALITY_CONTROL).groupBy("feature_id", "batch_no").agg(F.median("area").alias("level"))
              .withColumn("reference", F.median("level").over(Window.partitionBy("feature_id"))))
    return (used.join(levels, ["feature_id", "batch_no"], "left")
            .selectExpr("feature_id", "injection_id", "CAST(batch_no AS INT) AS batch_no", "area", "reference / level AS factor")
            .withColumn("corrected_area", F.expr("area * factor")))


def background_trend(areas: DataFrame, injections: DataFrame) -> DataFrame:
    """Slope of log10 blank areas over time (per 30 days) and its standard error, by least squares.

    Features with fewer than three blank areas, or all at one time, have no trend and no row.  Residuals
    are summed in a second pass over the feature's rows: the shortcut from sums of squares loses all digits
    when the points lie close to the line.
    """
    blanks = injections.filter(F.col("role").isin(PROCEDURAL_BLANK, FIELD_BLANK))
    points = positive_areas(areas, blanks.selectExpr("injection_id", "unix_micros(injected_at) / (30 * 86400e0 * 1e6) AS t"))
    whole = Window.partitionBy("feature_id")
    lines = (points.selectExpr("feature_id", "t", "log10(area) AS y")
             .select("feature_id", (F.col("t") - F.avg("t").over(whole)).alias("t"), (F.col("y") - F.avg("y").over(whole)).alias("y"))
             .withColumn("slope", F.sum(F.expr("t * y")).over(whole) / F.expr("nullif(sum(t * t) OVER (PARTITION BY feature_id), 0)")))
    fits = lines.groupBy("feature_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("slope").alias("slope"), (F.max("t") - F.min("t")).alias("span"),
        F.sum(F.expr("t * t")).alias("tt"), F.sum(F.expr("power(y - slope * t, 2)")).alias("rest"))
    tidy = "CASE WHEN abs({0}) < " + lit(NOISE) + " THEN CAST(0 AS DOUBLE) ELSE {0} END AS {1}"
    return fits.filter("n >= 3 AND span > 0").selectExpr(
        "feature_id", "n", tidy.format("slope", "slope"), tidy.format("sqrt(rest / (n - 2) / tt)", "std_error"))
