"""Review jobs against plain versions of what they promise."""

import numpy as np
import pytest

from chromaflow.operators import annotation, campaign, priority
from chromaflow.plans.common import load


def rankings(rows, samples, cutoff):
    return {r.feature_id: (r.priority, r.ranking) for r in priority.prioritize(rows, samples, priority.Rules(cutoff)).collect()}


def test_suggested_compounds_are_the_best_nearby(spark):
    # made-up features: unknown 1 near five compounds, unknown 2 alone, unknown 3 without a usable spectrum
    spectrum = "50:100 73:999 90:{}"
    rows = [(1, 1, "Feature 1", None, 100.0, 1.0, spectrum.format(10)), (2, 2, "feature 2", None, 500.0, 1.0, spectrum.format(10)),
            (3, 3, "Feature 3", "9-9-9", 100.0, 1.0, None), (10, 14, "tie, later", "1-1-1", 105.0, 1.2, spectrum.format(10)),
            (11, 13, "tie, earlier", "2-2-2", 110.0, 1.5, spectrum.format(10)), (12, 12, "less alike", "3-3-3", 90.0, 0.5, spectrum.format(500)),
            (13, 11, "least alike", "4-4-4", 100.0, 1.0, spectrum.format(600)), (14, 10, "too late", "5-5-5", 110.1, 1.0, spectrum.format(10)),
            (15, 9, "no number", None, 100.0, 1.0, spectrum.format(10)), (16, 8, "other base mass", "6-6-6", 100.0, 1.0, "50:999 73:990 90:10")]
    sheet = spark.createDataFrame([(*r, None) for r in rows], "feature_id BIGINT, ord BIGINT, name STRING, cas STRING, rt1 DOUBLE, rt2 DOUBLE, "
                                                              "spectrum STRING, spectrum_pairs STRING")
    found = annotation.annotate_unknowns(sheet).orderBy("feature_id", "rank").collect()
    assert [(r.feature_id, r.rank, r.match_id, r.match_name, r.cas) for r in found] == [
        (1, 1, 11, "tie, earlier", "2-2-2"), (1, 2, 10, "tie, later", "1-1-1"), (1, 3, 12, "less alike", "3-3-3")]
    assert found[0].score == 1.0 > found[2].score > 0.7


def test_campaign_without_real_samples_or_sheet_rows(spark):
    # made-up areas: a withdrawn peak, a NaN, an injection that the list doesn't hold
    areas = spark.createDataFrame([(1, 1, 1, 5e5), (1, 1, 2, None), (2, 1, 1, float("nan")), (3, 9, 1, 5e5)],
                                  "feature_id BIGINT, injection_id BIGINT, integrated_at INT, area DOUBLE")
    injections = spark.createDataFrame([(1, "Real")], "injection_id BIGINT, role STRING")
    features = spark.createDataFrame([], "feature_id BIGINT, name STRING, keep STRING, confidence_level INT, target_hit STRING, norman_hit STRING")
    found = campaign.prioritize(areas, injections, features, priority.Rules(18250.0))
    assert sorted(map(tuple, found.collect())) == [(k, 0, 0, False, 0, 0) for k in (1, 2, 3)]
