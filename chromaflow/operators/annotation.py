"""Identities suggested for unknown features by the identified compounds of the same sheet.

A library compound is a candidate for an unknown that elutes within its retention box, has the same base
mass and a similar spectrum.  The best few per unknown are kept; the ranking window has a group limit
before the shuffle, so an unknown with very many candidates costs no more than one with a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromaflow.functions import spectra as S
from chromaflow.operators import merge
from chromaflow.operators.naming import is_unknown
from chromaflow.operators.spectra import feature_vectors, row_source
from chromaflow.sources.tables import materialise

SUGGESTIONS = 3


def annotate_unknowns(current: DataFrame, keyword: str = merge.UNKNOWN_KEYWORD, min_score: float = merge.MIN_SIMILARITY) -> DataFrame:
    """feature_id, rank, match_id, match_name, cas and score of up to three library compounds per unknown.

    The library is every feature with a registry number that isn't itself unknown.  Features without a
    usable spectrum take no part.  Equal scores rank by the library row's position in the sheet.
    """
    columns = ("ord", "rt1", "rt2", "name", "cas", f"{S.base_peak(S.peaks(row_source()))}.mz AS base_mass", f"{is_unknown(keyword)} AS unknown")
    features = materialise(feature_vectors(current.filter(f"cas IS NOT NULL OR {is_unknown(keyword)}"), columns)
                           .filter("valid AND n_tokens > 0").selectExpr("*", f"{S.profile('vec')} AS profile"), "annotation")
    unknowns, library = features.filter("unknown"), features.filter("NOT unknown")
    scored = (merge.similarities(merge.retention_pairs(unknowns, library, matching=("ndp", min_score - 1e-6)), features)
              .selectExpr("id_a AS feature_id", "id_b AS match_id", "ord_b", "round(ndp, 6) AS score").filter(F.col("score") >= min_score))
    order = Window.partitionBy("feature_id").orderBy(F.desc("score"), "ord_b")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SUGGESTIONS)
    return (best.join(library.selectExpr("feature_id AS match_id", "name AS match_name", "cas"), "match_id")
            .select("feature_id", "rank", "match_id", "match_name", "cas", "score"))
