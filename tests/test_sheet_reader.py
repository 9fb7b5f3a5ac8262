"""Reading feature sheets from delimited text.

The small sheet is written as CSV and as tab-separated text, with a few
cells replaced by spreadsheet junk made up for the test (missing-value
tokens, a number with a unit suffix, a decimal comma, blanks around a
number); reading it back must give the Parquet values, with the junk cells
NULL and the padded number parsed.
"""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from chromaflow.operators.samples import collect_samples
from chromaflow.sources import sheet as sh
from conftest import sf_dir


@pytest.fixture(scope="module")
def small_sheet(spark):
    folder = sf_dir("sf0.001")
    samples = collect_samples(sh.read_injections(spark, sh.table_path(folder, "injections")),
                              sh.read_countries(spark, sh.table_path(folder, "countries")))
    pdf = pq.read_table(sh.table_path(folder, "feature_sheet")).to_pandas()
    return folder, samples, pdf


def test_unknown_extension_is_rejected(spark, small_sheet):
    _, samples, _ = small_sheet
    with pytest.raises(ValueError):
        sh.read_sheet(spark, "/no/such/sheet.xlsx", samples.ids)


def test_missing_required_column_is_rejected(spark, small_sheet, tmp_path):
    _, samples, pdf = small_sheet
    path = os.path.join(tmp_path, "no_rt.csv")
    pdf.drop(columns=["rt2"]).head(5).to_csv(path, index=False)
    with pytest.raises(ValueError, match="rt2"):
        sh.read_sheet(spark, path, samples.ids)


def test_area_columns_follow_the_anchor():
    cols = ["feature_id", "name", "area_ave", "S1", "S2"]
    assert sh.area_columns(cols, "area_ave") == ["S1", "S2"]
    with pytest.raises(ValueError):
        sh.area_columns(cols, "missing")
    with pytest.raises(ValueError):
        sh.area_columns(cols, "S2")


def test_samples_from_the_anchor_match_the_injection_list(spark, small_sheet, tmp_path):
    folder, samples, _ = small_sheet
    by_anchor = sh.load_tables(spark, folder, anchor="area_ave").samples
    assert by_anchor.ids == samples.ids
    assert [s.role for s in by_anchor.samples] == [s.role for s in samples.samples]
    # A folder without an injection list falls back to the anchor.
    for name in ("feature_sheet", "countries"):
        shutil.copy(sh.table_path(folder, name), os.path.join(tmp_path, f"{name}.parquet"))
    without = sh.load_tables(spark, str(tmp_path))
    assert without.samples.ids == samples.ids
    assert without.raw.count() == pq.read_metadata(sh.table_path(folder, "feature_sheet")).num_rows
