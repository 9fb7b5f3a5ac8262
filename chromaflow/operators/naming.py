"""Unknown features and their systematic names.

A feature is unknown when its name contains the unknown keyword, ignoring
case (a missing name never does).  Unknowns are renamed
``<keyword>_<rt1 rounded half to even>_<rt2 with three decimals>``, so that
names sort and compare by retention; ``NA`` stands for a missing rt1 and
``nan`` for a missing rt2.  Named compounds keep their names untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.operators.reshape import sql_str

# Unknown keywords offered to users; the default is the first.
UNKNOWN_KEYWORDS = ["Feature", "Peak", "Unknown"]


def is_unknown(keyword: str, name: str = "name") -> str:
    return f"coalesce(contains(lower({name}), lower({sql_str(keyword)})), false)"


def systematic_name(keyword: str) -> str:
    return (f"concat({sql_str(keyword)}, '_', coalesce(CAST(CAST(bround(rt1, 0) AS BIGINT) AS STRING), 'NA'), "
            f"'_', coalesce(format_string('%.3f', bround(rt2, 3)), 'nan'))")


def rename_unknowns(current: DataFrame, keyword: str = "Feature") -> DataFrame:
    unk = is_unknown(keyword)
    return current.selectExpr("feature_id", f"CASE WHEN {unk} THEN {systematic_name(keyword)} ELSE name END AS name",
                              f"{unk} AS renamed")


def rename_preview(current: DataFrame, keyword: str = "Feature", n: int = 10) -> DataFrame:
    """The first ``n`` features in sheet order with old and new names (a top-n report)."""
    unk = is_unknown(keyword)
    return (current.selectExpr("ord", "feature_id", "name AS old_name",
                               f"CASE WHEN {unk} THEN {systematic_name(keyword)} ELSE name END AS name")
            .orderBy("ord").limit(n))


def split_known_unknown(current: DataFrame, keywords: list[str] = UNKNOWN_KEYWORDS) -> DataFrame:
    """Unknown and known counts per keyword, in one pass over the table."""
    aggs = [F.expr(f"count_if({is_unknown(k)})").alias(f"u{i}") for i, k in enumerate(keywords)]
    counts = current.agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = ", ".join(f"named_struct('keyword', {sql_str(k)}, 'n_unknown', u{i}, 'n_known', n - u{i})"
                     for i, k in enumerate(keywords))
    return counts.selectExpr(f"inline(array({rows}))")
