"""The current-feature table under repeated, reordered and split batches."""

import itertools
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from chromaflow.plans import sheet
from chromaflow.sources import batches
from chromaflow.sources.batches import BatchTable
from conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_any_split_in_any_order_gives_the_same_table(spark, sf, tmp_path):
    whole = sorted(map(tuple, sheet.current_features(spark, sf_dir(sf)).collect()), key=repr)
    table = pq.read_table(os.path.join(sf_dir(sf), "feature_sheet.parquet"))
    parts = np.array_split(np.random.default_rng(1).permutation(table.num_rows), 3)
    for k, rows in enumerate(parts):
        (tmp_path / f"part{k}").mkdir()
        pq.write_table(table.take(rows), tmp_path / f"part{k}" / "feature_sheet.parquet")
    for n, order in enumerate(itertools.islice(itertools.permutations(range(3)), 0, 6, 3)):
        for k in [*order, order[0]]:  # the first batch comes twice
            found = sheet.current_features(spark, str(tmp_path / f"part{k}"), batch=f"part {k}/3", out_dir=str(tmp_path / f"out{n}"))
        assert sorted(map(tuple, found.collect()), key=repr) == whole


def test_merged_batches_are_read_once_and_still_known(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_AFTER", 2)
    table = BatchTable(spark, str(tmp_path), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    for day in range(5):
        assert table.add(spark.createDataFrame([(0, 1), (day, 10)], "k INT, n BIGINT"), day) and not table.add(spark.range(1), day)
        found = {r["k"]: r["n"] for r in table.read().groupBy("k").agg(F.sum("n").alias("n")).collect()}
        assert found == {0: 11 + day} | {k: 10 for k in range(1, day + 1)}
    assert len(list(tmp_path.glob("merged-*"))) == 2 and not table.add(spark.range(1), 0)
    for marker in tmp_path.glob("merged-*/batches/_SUCCESS"):  # stopped before the list was complete
        marker.unlink()
    assert table.read().agg(F.sum("n")).first()[0] == 55


def test_same_file_is_one_batch(spark, tmp_path):
    first = sheet.current_features(spark, sf_dir("sf0.001"), out_dir=str(tmp_path)).collect()
    assert sorted(sheet.current_features(spark, sf_dir("sf0.001"), out_dir=str(tmp_path)).collect()) == sorted(first)


def test_batch_stopped_halfway_is_written_anew(spark, tmp_path):
    table, rows = BatchTable(spark, str(tmp_path)), spark.range(5)
    assert table.read() is None
    table.add(rows, 7)
    for marker in tmp_path.glob("*/*/_SUCCESS"):
        marker.unlink()
    assert table.read() is None
    assert table.add(rows, 7) and not table.add(rows, 7) and table.add(rows, "a/b %")
    assert table.read().count() == 10
