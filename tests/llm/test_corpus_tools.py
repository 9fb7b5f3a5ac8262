"""Sharding, ranked lexical search and whitening against plain versions, with odd rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chromaflow.llm import lexical_search, queries, sharding, whitening
from llm.conftest import lower

TERM = re.compile(lexical_search.TERM)


def loads(assigned, shards=8):
    """Total size of each shard, after checking that its slots run from 0 without gaps."""
    found = {}
    for r in assigned.collect():
        found.setdefault(r["shard"], []).append((r["slot"], r["size"] or 0))
    for slots in found.values():
        assert sorted(s for s, _ in slots) == list(range(len(slots)))
    return [sum(size for _, size in found.get(s, [])) for s in range(shards)]


def test_shards_are_of_nearly_equal_size_and_keep_copies_together(spark, documents, nothing):
    docs = documents.select("doc_id", "text", F.length("text").alias("size"), F.col("key").alias("slot"), F.xxhash64("text").alias("copies"))
    assigned = sharding.assign_shards(docs, 8, "copies", "size").persist()
    sizes = loads(assigned)
    assert max(sizes) - min(sizes) <= 2 * docs.agg(F.max("size")).first()[0]
    assert sorted(r[0] for r in assigned.select("doc_id").collect()) == sorted(r[0] for r in docs.select("doc_id").collect())
    divided = assigned.groupBy("copies").agg(F.count_distinct("shard").alias("n")).where("n > 1").count()
    assert divided <= 7
    assert sharding.assign_shards(docs.limit(0), 8, "copies", "size").count() == 0


def test_one_key_with_a_third_of_all_rows_is_divided(spark):
    rows = spark.range(30_000).selectExpr("if(id % 3 = 0, null, id) as key", "id % 7 + 1 as size")
    sizes = loads(sharding.assign_shards(rows, 8, "key", "size"))
    assert max(sizes) - min(sizes) <= 0.002 * sum(sizes) / 8 + 7


def test_few_rows_and_one_huge_row(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 10 ** 9), ("c", 1), ("c", None), (None, -5)], "key string, size bigint")
    assert sum(loads(sharding.assign_shards(rows, 3, "key", "size").withColumn("size", F.greatest("size", F.lit(0))), 3)) == 10 ** 9 + 2


def test_written_shards_hold_their_rows_in_order(spark, tmp_path):
    rows = spark.range(100).selectExpr("id as key", "1 as size")
    sharding.write_shards(sharding.assign_shards(rows, 4, "key", "size"), f"{tmp_path}/out", rows_per_file=10)
    one = spark.read.parquet(f"{tmp_path}/out/shard=2")
    assert sorted(r["key"] for r in one.collect()) == list(range(50, 75)) and len(one.inputFiles()) >= 3


def plain_ranking(docs, items, k):
    counted = [(key, Counter(TERM.findall(lower(text)))) for key, text in docs]
    counted = [(key, c, sum(c.values())) for key, c in counted if c]
    n, total, holding = len(counted), sum(size for _, _, size in counted), Counter(t for _, c, _ in counted for t in c)
    for item, terms in items.items():
        scores = []
        for key, c, size in counted:
            m = 50 + 50 * size * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c), key))
        yield from ((item, rank + 1, key, -s) for rank, (s, key) in enumerate(sorted(x for x in scores if x[0] < 0)[:k]))


@pytest.mark.parametrize("tile", [None, 3])
def test_ranking_equals_a_plain_loop(spark, documents, rows, medium, nothing, monkeypatch, tile):
    if tile:
        for name in ("ITEM_TILE", "TERM_TILE", "ITEMS_PER_PASS"):
            monkeypatch.setattr(lexical_search, name, {"ITEMS_PER_PASS": 30}.get(name, tile * 7))
        monkeypatch.setattr(lexical_search, "DOCUMENT_TILE", 100)
    items = spark.read.parquet(f"{medium}/benchmark.parquet").select("item_id", "text")
    odd = [(1000, "café CAFÉ a1"), (1000, "東京"), (1001, ""), (1002, None), (None, "the"), (1003, "nosuchword")]
    items = items.unionByName(spark.createDataFrame(odd, items.schema))
    terms = {}
    for r in items.where("item_id is not null").collect():
        terms.setdefault(r["item_id"], set()).update(TERM.findall(lower(r["text"])))
    found = [tuple(r) for r in lexical_search.rank_documents(documents, items, 20).collect()]
    assert sorted(found) == sorted(plain_ranking(rows, terms, 20))
    assert lexical_search.rank_documents(nothing, items).count() == lexical_search.rank_documents(documents, items.limit(0)).count() == 0


def test_equal_scores_are_ranked_by_key(spark):
    docs = spark.createDataFrame([(i, "same words here") for i in range(40, 0, -1)] + [(50, "other")], "doc_id bigint, text string").repartition(7)
    found = lexical_search.rank_documents(docs, spark.createDataFrame([(1, "words")], "item_id int, text string"), 5)
    assert [r["doc_id"] for r in found.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_solver_equals_a_standard_decomposition():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 30, 64):
        normal = rng.normal(size=(size, size))
        for square in (normal, normal * 10.0 ** rng.uniform(-8, 3, size), np.outer(normal[0], normal[0]), np.eye(size), np.zeros((size, size)), np.round(normal)):
            r = np.linalg.qr(square, mode="r")
            squares, v = whitening.principal_directions(r, 4)
            values = np.linalg.svd(r, compute_uv=False)
            assert np.abs(np.sqrt(squares) - values).max() <= 1e-13 * max(values[0], 1)
            assert np.abs(v.T @ v - np.eye(v.shape[1])).max(initial=0) < 1e-13
            assert np.abs(r.T @ (r @ v) - v * squares[:v.shape[1]]).max(initial=0) <= 1e-13 * max(values[0] ** 2, 1)


def test_whitened_vectors_equal_a_plain_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TRIANGLES_PER_TASK", 2)
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.3, (300, 8)) * np.arange(1, 9))]
    copies = [(1000 + i, vectors[0][1]) for i in range(150)] + [(None, vectors[1][1])]
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, []), (904, [1.0]), (905, [float("inf")] * 8)]
    df = spark.createDataFrame(vectors + copies + odd, "vec_id bigint, embedding array<double>").repartition(9).withColumn("key", F.lit(1))
    found = whitening.whiten(df).toPandas().sort_values(["vec_id", "component"], na_position="last")
    x = np.floor(np.array([v for _, v in vectors]) * 256)
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    plain = ((x - sums / n) @ directions[:, :3:-1]) / np.sqrt(values[:3:-1])
    assert len(found) == 4 * 451 and set(found["n"]) == {300}
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 4)[:300]), np.abs(plain), atol=1e-11)
    assert found["deviation"].to_numpy()[:1200:4].tolist() == ((n * x - sums) ** 2).sum(1).astype(int).tolist()
    assert np.allclose(found["explained"].to_numpy()[:4], values[:3:-1] / values.sum()) and found["identity_error"].max() < 1e-12


def test_vectors_without_spread_have_no_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id bigint, embedding array<float>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0, 1.0])], "vec_id bigint, embedding array<float>")
    assert [(r["vec_id"], round(abs(r["whitened"]), 6)) for r in whitening.whiten(line).orderBy("vec_id").collect()] == [(1, 1.224745), (2, 0.0), (3, 1.224745)]


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[2 ** 40, 0], [1, 1]])
    assert whitening.exact_deviation(x, 2, np.array([0, 0])) == [None, 8]
    assert whitening.exact_deviation(x, 2 ** 30, np.array([0, 0])) == [None, 2 ** 61]


def test_documents_are_dealt_by_bytes(spark, small):
    found = queries.sharded_documents(spark, small)
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert found.agg(F.sum("size")).first()[0] == spark.read.parquet(f"{small}/documents.parquet").selectExpr("sum(octet_length(coalesce(text, '')) + 1)").first()[0]
