"""Spectrum and naming jobs against plain-Python versions of their rules.

Every current feature of the small and the odd tables is checked, so the
odd spectra of the export (repeated m/z, non-integer m/z, tied base peaks,
missing text, invalid quantification masses) are all covered.
"""

import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from chromaflow.operators import spectra as ops
from chromaflow.plans.common import load
from conftest import sf_dir

PAIR = re.compile(r"\(([^|()]*)\|([^|()]*)\)")
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
CONVERTIBLE = re.compile(r"\(([0-9]+)\|([0-9.]+)\)")

FOLDERS = ["sf0.001", "odd"]


def half_even(x, places=0):
    """Half-to-even rounding of the shortest decimal form of a double."""
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


def candidates(text):
    if text is None:
        return []
    t = text.strip()
    if "(" in text and "|" in text:
        return PAIR.findall(t)
    return [(tok.split(":")[0], tok.split(":")[1]) for tok in re.split(r"\s+", t) if ":" in tok]


def parse(text):
    """(peaks [(pos, mz, intensity)], number of unparsable pairs)."""
    peaks, bad = [], 0
    for k, (m, i) in enumerate(candidates(text), start=1):
        if NUMBER.match(m.strip(" ")) and NUMBER.match(i.strip(" ")):
            peaks.append((k, float(m), float(i)))
        else:
            bad += 1
    return peaks, bad


def base_peak(peaks):
    best = None
    for _, mz, inten in peaks:
        if best is None or inten > best[1]:
            best = (mz, inten)
    return best


@pytest.fixture(scope="module", params=FOLDERS)
def current(request, spark):
    folder = sf_dir(request.param)
    rows = (load(spark, folder).current
            .select("feature_id", "name", "rt1", "rt2", "quant_mass", "spectrum", "spectrum_pairs").collect())
    return folder, rows


def source_text(r):
    return r.spectrum if r.spectrum is not None else r.spectrum_pairs


def test_quant_masses_of_hand_worked_spectra(spark):
    colon, pairs = "73:50 147:100", "(77|8.5)(51|100)"
    rows = [(1, "73.0", colon, None), (2, "0", colon, None), (3, "n/a", colon, None), (4, "200", colon, None), (5, "77", None, pairs),
            (6, "73", None, None), (7, "73.4", colon, None)]
    sheet = spark.createDataFrame(rows, "feature_id BIGINT, quant_mass STRING, spectrum STRING, spectrum_pairs STRING")
    assert {r[0]: tuple(r)[1:] for r in ops.quant_mass_repair(sheet).collect()} == {
        1: (73.0, 147.0, False), 2: (147.0, 147.0, True), 3: (147.0, 147.0, True), 4: (147.0, 147.0, True), 5: (77.0, 51.0, False),
        6: (None, None, True), 7: (73.4, 147.0, False)}
    assert {r[0]: tuple(r)[1:] for r in ops.qm_bm_ratio(sheet).collect()} == {
        1: (50.0, "ok"), 2: (100.0, "ok"), 3: (100.0, "ok"), 4: (100.0, "ok"), 5: (8.5, "ok"), 6: (None, "QM not found in spec"), 7: (50.0, "ok")}


def test_pair_text_becomes_colon_text(spark):
    rows = [(1, "(77|871.48)(51|3)"), (2, "(77.5|3)(40|1)"), (3, None)]
    sheet = spark.createDataFrame(rows, "feature_id BIGINT, spectrum_pairs STRING")
    assert sorted(map(tuple, ops.spectrum_convert(sheet).collect())) == [(1, "77:871.48 51:3", 2), (2, "40:1", 1), (3, "", 0)]


INT = re.compile(r"^[+-]?[0-9]+$")
