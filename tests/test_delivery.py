"""Delivery, sample roles by list, column checks, first rows, and the texts that explain a priority."""

import math
import shutil

import pytest
from pyspark.sql import functions as F

from chromaflow.operators import mixture, priority
from chromaflow.plans import cutoff, delivery, detection, sheet
from chromaflow.plans.common import load
from chromaflow.sources.sheet import METADATA_COLUMNS, Sample, SampleSet, quote


def folder_with(spark, small, target, change):
    """The smallest tables with a changed feature sheet."""
    for name in ("injections", "countries"):
        shutil.copy(f"{small}/{name}.parquet", f"{target}/{name}.parquet")
    change(spark.read.parquet(f"{small}/feature_sheet.parquet")).write.parquet(f"{target}/feature_sheet.parquet")
    return str(target)


def test_delivered_sheet_reads_back_in_the_stated_order(spark, small, tmp_path):
    note = {r["column_name"]: tuple(r) for r in delivery.deliver_processed_sheet(spark, small, out_dir=f"{tmp_path}").collect()}
    inp = load(spark, small)
    ids, current = inp.samples.ids, inp.raw_current.toPandas()
    names = [n for n, _ in sorted(note.items(), key=lambda x: x[1][0])]
    assert names[:len(METADATA_COLUMNS) + 3] == [*METADATA_COLUMNS, "lod", "dn", "df_pct"]
    assert names[-2 * len(ids) - 2:] == ["priority", "ranking", *[f"{s}_INIT" for s in ids], *ids]
    for column in (*METADATA_COLUMNS, *ids):
        assert note[column if column not in ids else f"{column}_INIT"][2] == current[column].notna().sum(), column
    assert math.isclose(note[f"{ids[5]}_INIT"][3], current[ids[5]].sum()) and all(note[s][2] == len(current) for s in ids)
    overall = detection.detection_overall(spark, small).agg(F.sum("dn"), F.sum("df_proc_pct")).first()
    assert (note["dn"][3], note["df_proc_pct"][3]) == tuple(overall)


def test_awkward_texts_survive_delivery(spark, tmp_path):
    # made-up names that look like missing values or hold the format's own signs
    texts = [None, "", "NA", "null", ' "a, b" ', "two\nlines", "x\\"]
    df = spark.createDataFrame([(i, t, float("nan")) for i, t in enumerate(texts)], "i BIGINT, name STRING, area DOUBLE")
    df.write.options(**delivery.TEXT_FORMAT).csv(f"{tmp_path}/sheet")
    back = delivery.read_delivery(spark, f"{tmp_path}/sheet", df.schema)
    assert [r["name"] for r in back.orderBy("i").collect()] == texts
    assert [tuple(r) for r in delivery.delivery_note(back).collect()] == [(1, "i", 7, 21.0), (2, "name", 6, None), (3, "area", 0, None)]


def test_sheet_without_any_area(spark, small, tmp_path):
    ids = load(spark, small).samples.ids
    folder = folder_with(spark, small, tmp_path, lambda s: s.withColumns({i: F.lit(None).cast("double") for i in ids}))
    assert {r["step"]: r["n_ready"] for r in sheet.step_readiness(spark, folder).collect()}["detection"] == 0
    assert cutoff.mixture_curves(spark, folder).count() == 0
    assert mixture.component_curves(spark.createDataFrame([(1, 0.5)], "idx INT, x DOUBLE"), []).columns == ["idx", "x", "density_1", "density_2"]


def test_first_rows_are_those_of_the_sheet(spark, small):
    rows = spark.read.parquet(f"{small}/feature_sheet.parquet").select(METADATA_COLUMNS).toPandas().sort_values(["ord", "exported_at"]).head(5)
    found = sheet.first_rows(spark, small).toPandas()
    assert found["row_no"].tolist() == [1, 2, 3, 4, 5] and list(found.columns) == ["row_no", *METADATA_COLUMNS]
    assert found[["feature_id", "exported_at"]].to_numpy().tolist() == rows[["feature_id", "exported_at"]].to_numpy().tolist()


def test_steps_and_reasons_of_a_priority(spark):
    samples = SampleSet([Sample(f"R{i}", i, "real", None) for i in range(10)] + [Sample("B", 10, "procedural_blank", None)])
    sheet_rows = [  # id, name, keep, area in all real samples, area in the blank
        (1, "Feature 1", "IS", 9e4, 1e4), (2, "Feature 2", None, 9e4, 1e4), (3, "Feature 3", None, None, 1e4), (4, "decane", None, 3e4, 1e4)]
    df = spark.createDataFrame([(i, i, name, keep, *[area] * 10, blank) for i, name, keep, area, blank in sheet_rows],
                               "feature_id BIGINT, ord BIGINT, name STRING, keep STRING, " + ", ".join(f"{quote(s)} DOUBLE" for s in samples.ids))
    df = df.withColumns({"confidence_level": F.lit(None).cast("int"), "target_hit": F.lit(None).cast("string"), "norman_hit": F.lit(None).cast("string")})
    found = {r["feature_id"]: r for r in priority.priority_as_coded(df, samples, priority.Rules(18250.0)).collect()}
    assert [found[i]["reason"] for i in (1, 2, 3, 4)] == [
        priority.EXEMPT_REASON,
        "Step 1: 10 valid; 100.0% ≥5x → Priority 2; Step 2: Unknown with DF=100.0% ≥ 2.5%",
        "Step 1: 0 valid; coverage 0.0% <10% → Priority 0; Step 2: Unknown with DF=0.0% < 2.5% (no override)",
        "Step 1: 10 valid; only 0.0% ≥5x → Priority 0"]
    steps = ("priority_1", "priority_2", "priority_3", "priority_4", "priority", "ranking", "coverage_pct", "share_pct")
    assert [tuple(found[i][c] for c in steps) for i in (1, 2, 3, 4)] == [
        (None, None, None, None, 2, 2, None, None), (2, 2, 0, None, 2, 2, 100.0, 100.0), (0, 0, 0, None, 0, 0, 0.0, 0.0), (0, None, 0, None, 0, 0, 100.0, 0.0)]


def test_component_curves_lie_on_the_density_grid(spark, small):
    grid = {r["idx"]: r["x"] for r in cutoff.area_kde(spark, small).collect()}
    fit = cutoff.area_mixture_fit(spark, small).orderBy("mean").collect()
    for r in cutoff.mixture_curves(spark, small).collect():
        assert r["x"] == grid.pop(r["idx"])
        for density, part in zip((r["density_1"], r["density_2"]), fit):
            assert math.isclose(density, math.exp(-((r["x"] - part["mean"]) / part["sigma"]) ** 2 / 2) / part["sigma"] / math.sqrt(2 * math.pi), rel_tol=1e-6, abs_tol=1e-12)
    assert not grid
