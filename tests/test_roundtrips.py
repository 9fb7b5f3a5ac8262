"""Round trips and invariants of whole jobs.

* long areas pivot back to exactly the wide sheet cells;
* merging moves area between rows but never changes the table total;
* censoring is idempotent and leaves no cell below the cutoff;
* the export stream, stopped midway, restarted, and made to replay a batch
  whose commit was lost, ends with the counts of one batch pass over all rows.
"""

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from chromaflow.functions.arrays import cells, total
from chromaflow.operators import censor, reshape
from chromaflow.plans import merge as merge_jobs
from chromaflow.plans import streams
from chromaflow.plans.common import load
from chromaflow.sources.sheet import Sample, SampleSet
from conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_long_then_wide_gives_back_the_sheet(spark, sf):
    inp = load(spark, sf_dir(sf))
    ids = inp.samples.ids
    wide = inp.current.select("feature_id", *[f"`{s}`" for s in ids])
    back = reshape.to_wide(reshape.to_long(wide, inp.samples, keep_missing=True), inp.samples)
    assert back.columns == ["feature_id", *ids]
    assert back.count() == wide.count()
    assert back.exceptAll(wide).count() == 0 and wide.exceptAll(back).count() == 0


def test_scattered_cells_become_columns_without_being_aggregated(spark):
    samples = SampleSet([Sample(s, k, "real", None) for k, s in enumerate(["b", "a", "it's"], 1)])
    cells = [(f, s, float(10 * f + k)) for f in range(1, 400) for k, s in enumerate(samples.ids) if (f + k) % 3]
    cells += [(None, "a", 5.0), (900, "not in the sheet", 1.0), (901, "a", None), (902, "b", float("nan"))]
    long = spark.createDataFrame(cells, "feature_id BIGINT, sample_id STRING, area DOUBLE").repartition(7, "area")
    wide = reshape.to_wide(long, samples)
    found = {r[0]: tuple(map(str, r[1:])) for r in wide.collect()}
    expected = {f: tuple(str(float(10 * f + k)) if (f + k) % 3 else "None" for k in range(3)) for f in range(1, 400)}
    empty = ("None",) * 3
    assert found == expected | {None: ("None", "5.0", "None"), 900: empty, 901: empty, 902: ("nan", "None", "None")}
    # a hash table of all cells of a task would outgrow its memory
    assert "Aggregate" not in wide._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_merging_keeps_the_area_total(spark, sf):
    inp = load(spark, sf_dir(sf))
    run = merge_jobs.MergeRun(spark, inp.current, inp.samples)
    before = inp.current.selectExpr(f"{total(cells(inp.samples.ids))} AS t").groupBy().sum("t").collect()[0][0]
    merged = merge_jobs.merge_unknowns(run)
    after = merged.groupBy().sum("total_area").collect()[0][0]
    assert after == pytest.approx(before, rel=1e-12)
    n_absorbed = run.groups.filter("NOT is_main").count()
    assert merged.count() == inp.current.count() - n_absorbed


def test_censoring_twice_equals_once(spark):
    inp = load(spark, sf_dir("sf0.001"))
    cut = 18250.0
    once = censor.censor_areas(inp.current, inp.samples, cut)
    assert once.filter(f"area < {cut} AND area <> {-cut}").count() == 0
    assert once.filter("area IS NULL").count() == 0
    # Censor the censored grid again, as a wide sheet.
    again_wide = reshape.to_wide(once.select("feature_id", "sample_id", "area"), inp.samples)
    twice = censor.censor_areas(again_wide, inp.samples, cut)
    a = once.select("feature_id", "sample_id", "area")
    b = twice.select("feature_id", "sample_id", "area")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def export_counts_by_pandas(paths):
    df = pq.ParquetDataset(paths).read(columns=["feature_id", "exported_at"]).to_pandas()
    g = df.groupby("feature_id")["exported_at"]
    return {fid: (int(n), int(k)) for fid, n, k in zip(g.size().index, g.size().values, g.nunique().values)}


def test_stream_restart_counts_every_row_once(spark, tmp_path):
    src = tmp_path / "exports"
    src.mkdir()
    table = pq.read_table(os.path.join(sf_dir("sf0.001"), "feature_sheet.parquet"))
    rng = np.random.default_rng(3)
    order = rng.permutation(table.num_rows)
    parts = np.array_split(order, 5)
    paths = []
    for k, idx in enumerate(parts):
        path = str(tmp_path / f"part_{k}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    work = str(tmp_path / "work")
    folder = sf_dir("sf0.001")
    glob = str(src / "*.parquet")

    # First run sees three files, one batch per file.
    for p in paths[:3]:
        shutil.copy(p, src)
    streams.stream_feature_exports(spark, folder, source=glob, work_dir=work, max_files_per_trigger=1).count()

    # Lose the commit of the last batch: the restart must replay it with the same id.
    commits = sorted(os.listdir(os.path.join(work, "checkpoint", "commits")), key=lambda n: (len(n), n))
    commits = [c for c in commits if c.isdigit()]
    for name in (commits[-1], f".{commits[-1]}.crc"):
        path = os.path.join(work, "checkpoint", "commits", name)
        if os.path.exists(path):
            os.remove(path)

    for p in paths[3:]:
        shutil.copy(p, src)
    got = streams.stream_feature_exports(spark, folder, source=glob, work_dir=work, max_files_per_trigger=1)
    got = {r.feature_id: (r.n_rows, r.n_exports) for r in got.collect()}
    assert got == export_counts_by_pandas(paths)


def test_disco_merge_keeps_the_area_total(spark):
    inp = load(spark, sf_dir("sf0.001"))
    run = merge_jobs.MergeRun(spark, inp.current, inp.samples, measure="disco")
    before = inp.current.selectExpr(f"{total(cells(inp.samples.ids))} AS t").groupBy().sum("t").collect()[0][0]
    merged = merge_jobs.merge_unknowns(run)
    assert merged.groupBy().sum("total_area").collect()[0][0] == pytest.approx(before, rel=1e-12)
    edges = run.edges.select("disco").collect()
    assert all(r.disco >= 0.7 for r in edges)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_quarantine_plus_current_rows_is_the_raw_sheet(spark, sf):
    from chromaflow.operators import profile
    from chromaflow.sources.sheet import METADATA_COLUMNS

    inp = load(spark, sf_dir(sf))
    raw = inp.tables.raw
    compare = [c for c in METADATA_COLUMNS if c not in ("feature_id", "exported_at")] + inp.samples.ids
    report, quarantine = profile.repeated_rows(raw, compare)
    assert quarantine.columns == raw.columns
    both = quarantine.unionByName(inp.raw_current)
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0
    rows = {r.feature_id: r for r in report.collect()}
    assert sum(r.n_rows - 1 for r in rows.values()) == quarantine.count()


def test_repeats_are_compared_without_reading_the_whole_sheet_again(spark, tmp_path):
    from chromaflow.operators import profile

    path = str(tmp_path / "sheet")
    spark.range(40).selectExpr("id DIV 2 + id % 3 AS feature_id", "timestamp_seconds(id) AS exported_at", "id % 5 AS area").write.parquet(path)
    report, quarantine = profile.repeated_rows(spark.read.parquet(path), ["area"])
    assert report.count() and quarantine.count()
    assert not any(path in f for table in (report, quarantine) for f in table.inputFiles())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_merge_jobs_agree_with_each_other(spark, sf, tmp_path):
    folder = sf_dir(sf)
    s = merge_jobs.merge_summary(spark, folder).collect()[0]
    assert s.n_unknown == s.n_groups + s.n_absorbed + s.n_unmerged
    assert s.n_edges <= s.n_candidates
    assert merge_jobs.unmerged_unknowns(spark, folder).count() == s.n_unmerged
    audit = merge_jobs.merge_audit(spark, folder, str(tmp_path / "audit"))
    assert audit.count() == s.n_groups + s.n_absorbed
    assert audit.filter("is_main").count() == s.n_groups
    mains = {r.group_no: (r.main_id, r.n_members) for r in merge_jobs.merge_main_feature(spark, folder).collect()}
    assert len(mains) == s.n_groups and sorted(mains) == list(range(1, s.n_groups + 1))
    sizes = {r.group_no: r["count"] for r in audit.groupBy("group_no").count().collect()}
    assert {g: n for g, (_, n) in mains.items()} == sizes


def same_cell(a, b):
    """Null-safe equality with NaN equal to NaN and distinct from NULL."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_repeated_rows_report_equals_plain_count(spark, sf, tmp_path):
    from chromaflow.plans import sheet as sheet_jobs

    folder = sf_dir(sf)
    rows = pq.read_table(os.path.join(folder, "feature_sheet.parquet")).to_pylist()
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r["feature_id"], []).append(r)
    compare = [c for c in rows[0] if c not in ("feature_id", "exported_at")]
    want = {}
    for fid, rs in by_feature.items():
        if len(rs) < 2:
            continue
        exports = sorted({r["exported_at"] for r in rs})
        latest = next(r for r in rs if r["exported_at"] == exports[-1])
        older = [next(r for r in rs if r["exported_at"] == t) for t in exports[:-1]]
        changed = sorted({c for o in older for c in compare if not same_cell(o[c], latest[c])})
        want[fid] = (len(rs), len(rs) - len(exports), len(exports) - 1, changed)
    got = sheet_jobs.repeated_rows_report(spark, folder, str(tmp_path / "quarantine")).collect()
    assert {r.feature_id: (r.n_rows, r.n_exact_repeats, r.n_superseded, list(r.changed_columns)) for r in got} == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_input_profile_counts_equal_plain_count(spark, sf):
    from chromaflow.plans import sheet as sheet_jobs

    folder = sf_dir(sf)
    table = pq.read_table(os.path.join(folder, "feature_sheet.parquet"))
    want = {}
    for pos, name in enumerate(table.column_names, start=1):
        values = table.column(name).to_pylist()
        # A spreadsheet reader counts NaN as missing, like NULL.
        filled = sum(1 for v in values if v is not None and not (isinstance(v, float) and v != v))
        want[name] = (pos, filled, table.num_rows)
    got = {r.column_name: (r.position, r.non_null, r.n_rows) for r in sheet_jobs.input_profile(spark, folder).collect()}
    assert got == want
