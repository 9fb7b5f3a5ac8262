"""Coeluting partners, country differences, internal standards and injection totals against plain versions."""

import math
import random
import shutil

import numpy as np
import pytest

from chromaflow.operators import coelution, countries, passing, standards
from chromaflow.plans import streams
from chromaflow.sources.sheet import Sample, SampleSet
from conftest import sf_dir

FLOOR = 100.0
CODES = ["BB", "AA", "CC", "DD"]  # nobody sampled in DD
SAMPLES = SampleSet([Sample(f"{'BB AA CC'.split()[k % 3]}_S{k}", k, "real", "BB AA CC".split()[k % 3]) for k in range(11)]
                    + [Sample("Blank_1", 11, "procedural_blank", None), Sample("QC", 12, "real", None)], CODES)


def sheet(spark, rows):
    """Made-up features: (feature_id, rt1, rt2, keep, one area per sample); ord falls as feature_id rises."""
    areas = ", ".join(f"`{s}` DOUBLE" for s in SAMPLES.ids)
    return spark.createDataFrame([(i, -i, rt1, rt2, keep, *values) for i, rt1, rt2, keep, values in rows],
                                 f"feature_id BIGINT, ord BIGINT, rt1 DOUBLE, rt2 DOUBLE, keep STRING, {areas}")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    area = lambda: rng.choice([None, 0.0, -3.0, 50.0, 250.0, 250.0, rng.uniform(90, 9000)])
    found = [(i, 5.0 * rng.randint(0, 30), round(rng.uniform(0.5, 3), 3), rng.choice(["IS", None, None, "is"]), [area() for _ in SAMPLES.ids]) for i in range(150)]
    twin = found[0]
    # equal areas and times; the same value everywhere; no area at all; nothing nearby
    return found + [(200, *twin[1:]), (201, *twin[1:]), (202, twin[1], twin[2], "IS", [300.0] * 13), (203, twin[1], twin[2], None, [None] * 13), (204, 9000.0, 1.0, None, twin[4])]


def floored(values, ids):
    return [max(v or 0, FLOOR) for v, s in zip(values, SAMPLES.ids) if s in ids]


def test_partners_equal_trying_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(coelution, "SLICE", 10)
    used = [(i, a, b, np.log10(v)) for i, a, b, _, areas in rows if len(set(v := floored(areas, SAMPLES.real))) > 1]
    expected = {}
    for i, a, b, v in used:
        near = [(-round(float(np.corrcoef(v, w)[0, 1]), 6), -j, j) for j, c, d, w in used if j != i and round(abs(a - c), 3) <= 10 and round(abs(b - d), 3) <= 0.5]
        if near:
            expected[i] = (len(near), min(near)[2], -min(near)[0])
    found = {r[0]: tuple(r)[1:] for r in coelution.coeluting_partners(sheet(spark, rows), SAMPLES, FLOOR).collect()}
    assert found.keys() == expected.keys() and 204 not in found and 202 not in found
    assert all(found[i][:2] == expected[i][:2] and found[i][2] == pytest.approx(expected[i][2], abs=2e-6) for i in found)
    assert coelution.coeluting_partners(sheet(spark, rows).limit(0), SAMPLES, FLOOR).count() == 0


def test_copies_of_a_feature_do_not_grow_with_the_features_around_it(spark, monkeypatch):
    met, copies = passing.meet, []

    def counted(held, others, *rest):
        copies.append((held.count(), others.count()))
        return met(held, others, *rest)

    monkeypatch.setattr(passing, "meet", counted)
    crowd = [(i, 120.0 + i / 1000, 1.2, None, [200.0 + i % 7 + k for k in range(13)]) for i in range(3000)]
    found = coelution.coeluting_partners(sheet(spark, crowd), SAMPLES, FLOOR)
    assert {r["n_coeluting"] for r in found.collect()} == {2999}
    assert copies[0][0] == 3000 and copies[0][1] <= 4 * 3000


def test_country_tests_equal_the_textbook_formula(spark, rows, monkeypatch):
    monkeypatch.setattr(countries, "BLOCK", 20)
    placed = [s for s in SAMPLES.samples if s.country]
    expected = {}
    for i, _, _, _, areas in rows:
        v = floored(areas, [s.sample_id for s in placed])
        if len(set(v)) > 1:
            rank = [sum(y < x for y in v) + (sum(y == x for y in v) + 1) / 2 for x in v]
            groups = {c: [r for r, s in zip(rank, placed) if s.country == c] for c in CODES[:3]}
            n = len(v)
            h = 12 / (n * (n + 1)) * sum(sum(g) ** 2 / len(g) for g in groups.values()) - 3 * (n + 1)
            h /= 1 - sum(v.count(x) ** 3 - v.count(x) for x in set(v)) / (n ** 3 - n)
            expected[i] = (h, math.exp(-h / 2), max(groups, key=lambda c: sum(groups[c]) / len(groups[c])))
    ps = sorted(p for _, p, _ in expected.values())
    found = {r["feature_id"]: r for r in countries.country_differences(sheet(spark, rows), SAMPLES, FLOOR).collect()}
    assert found.keys() == expected.keys()
    for i, (h, p, top) in expected.items():
        q = min(x * len(ps) / (k + 1) for k, x in enumerate(ps) if x >= p)
        assert (found[i]["h"], found[i]["p_value"], found[i]["q_value"]) == pytest.approx((h, p, q), abs=1e-9) and found[i]["top_country"] == top
    assert countries.country_differences(sheet(spark, rows).limit(0), SAMPLES, FLOOR).count() == 0
    assert countries.country_differences(sheet(spark, rows), SampleSet(SAMPLES.samples[:1], CODES), FLOOR).count() == 0


@pytest.mark.parametrize("h, freedom, p", [(0, 1, 1), (0, 4, 1), (3.841458820694124, 1, 0.05), (7.814727903251179, 3, 0.05), (12.591587243743977, 6, 0.05), (40, 5, 1.4933e-7)])
def test_chi_square_tail_equals_printed_tables(h, freedom, p):
    assert countries.chi_square_tail(h, freedom) == pytest.approx(p, rel=1e-4)


def test_nearest_standard_is_chosen_in_every_sample(spark, rows):
    # times that differ by less than a thousandth count as equal
    rows = rows + [(300, 12.5001, 1.0, "IS", [7.0] * 13), (301, 17.5003, 1.0, None, [7.0] * 13), (302, 22.5004, 1.3, "IS", [None, 5.0] * 6 + [8.0])]
    marks = [r for r in rows if r[3] == "IS"]
    expected = set()
    for i, a, b, _, areas in rows:
        for k, s in enumerate(SAMPLES.ids):
            if (areas[k] or 0) > 0:
                near = min(((round(abs(a - m[1]), 3), round(abs(b - m[2]), 3), -m[0], m) for m in marks if (m[4][k] or 0) > 0), default=None, key=lambda x: x[:3])
                factor = near and float(np.median([x for x in near[3][4] if (x or 0) > 0])) / near[3][4][k]
                expected.add((i, s, areas[k], near and near[3][0], near and factor, near and areas[k] * factor))
    assert set(map(tuple, standards.normalize_to_standards(sheet(spark, rows), SAMPLES).collect())) == expected
    without = standards.normalize_to_standards(sheet(spark, [r for r in rows if r[3] != "IS"]), SAMPLES)
    assert without.count() and without.filter("standard_id IS NOT NULL OR corrected_area IS NOT NULL").count() == 0


def test_standards_are_found_across_narrow_ranges_and_without_joining_areas(spark, rows, monkeypatch):
    # few standards, so that most ranges of retention times have none of their own
    rows = [(i, a, b, "IS" if i in (3, 77, 202) else None, areas) for i, a, b, _, areas in rows]
    whole = standards.normalize_to_standards(sheet(spark, rows), SAMPLES)
    assert "LeftOuter" not in whole._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(standards, "RANGE", 4.0)
    monkeypatch.setattr(standards, "SLICE", 3)
    monkeypatch.setattr(passing, "BATCH", 2)
    found = list(map(tuple, standards.normalize_to_standards(sheet(spark, rows), SAMPLES).collect()))
    marks = [r for r in rows if r[3] == "IS"]
    expected = {(i, s): min(((round(abs(a - m[1]), 3), round(abs(b - m[2]), 3), -m[0], m[0]) for m in marks if (m[4][k] or 0) > 0), default=(None,))[-1]
                for i, a, b, _, areas in rows for k, s in enumerate(SAMPLES.ids) if (areas[k] or 0) > 0}
    assert {r[:2]: r[3] for r in found} == expected and len(found) == len(expected)
    assert sorted(found, key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_injection_totals_survive_splits_and_a_restart(spark, tmp_path):
    folder = sf_dir("sf0.001")
    whole = {r["injection_id"]: r for r in streams.stream_injection_totals(spark, folder).collect()}
    peaks = spark.read.parquet(f"{folder}/campaign_areas.parquet")
    parts = [peaks.filter(f"pmod(hash(integrated_at, area), 3) = {k}").coalesce(1) for k in range(3)]
    for k, part in enumerate(parts):  # every run finds one more file and goes on from the saved progress
        part.write.parquet(str(tmp_path / f"new{k}"))
        (tmp_path / "in").mkdir(exist_ok=True)
        shutil.copy(next((tmp_path / f"new{k}").glob("*.parquet")), tmp_path / "in" / f"{k}.parquet")
        found = streams.stream_injection_totals(spark, folder, source=str(tmp_path / "in"), work_dir=str(tmp_path / "work"))
    found = {r["injection_id"]: r for r in found.collect()}
    assert found.keys() == whole.keys()
    for i, r in found.items():
        assert r["total_area"] == pytest.approx(whole[i]["total_area"]) and r.asDict() | {"total_area": 0} == whole[i].asDict() | {"total_area": 0}
