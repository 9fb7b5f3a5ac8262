"""Ranked search for the documents that share most with given items, as a product of dense matrices.

A document's score for an item adds up, over the item's distinct terms, the term's weight (rare terms weigh more)
times its impact in the document (which grows with its occurrences and levels off, sooner in short documents).
Weights and impacts are whole numbers.  Documents are reduced to the terms that occur in any item, and then scored
tile by tile: items times documents, over a tile of the terms that both sides hold.  A tile is narrow enough that no sum
in it can reach 2^53, so the floating-point product is exact whatever the order of adding, and equal scores are equal.

Every task keeps its best documents of each item, ties included, and these compete in the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chromaflow.llm.batches import text_slices
from chromaflow.session import new_work_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Maps a text's UTF-8 bytes so that splitting at spaces gives the terms.
TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
ITEM_TILE, TERM_TILE, DOCUMENT_TILE = 256, 1024, 2048
# Tasks hold so many items and (item, term) pairs at once; more are searched for in several passes.
ITEMS_PER_PASS, PAIRS_PER_PASS = 10_000, 1_000_000


class Cells(NamedTuple):
    """The filled cells of a sparse matrix, ordered by term."""
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def dense(self, rows: int, terms: np.ndarray) -> np.ndarray:
        """The matrix of the given ordered terms, a column each."""
        some = slice(*np.searchsorted(self.term, [terms[0], terms[-1] + 1]))
        column = np.searchsorted(terms, self.term[some])
        there = terms[column] == self.term[some]
        matrix = np.zeros((rows, len(terms)))
        matrix[self.row[some][there], column[there]] = self.value[some][there]
        return matrix


def distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), F.lit(0)))


def count_terms(df: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """``(key, n, terms, counts)``: all terms of each document, and the numbers and occurrences of those in ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(len(vocabulary), 1)
        for batch in text_slices(batches, "text"):
            lengths, found, ends = [], [], []
            for value in pc.fill_null(batch["text"].cast(pa.binary()), b""):
                terms = value.as_py().translate(TO_TERMS).split()
                lengths.append(len(terms))
                found += [number for t in terms if (number := vocabulary.get(t)) is not None]
                ends.append(len(found))
            row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            cells, counts = np.unique(row * size + np.array(found, np.int64), return_counts=True)
            offsets = pa.array(np.searchsorted(cells, np.arange(len(ends) + 1) * size).astype(np.int32))
            yield pa.record_batch([batch["key"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array((cells % size).astype(np.int32))),
                                   pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))], ["key", "n", "terms", "counts"])

    rows = df.where(df[key].isNotNull()).select(df[key].cast("bigint").alias("key"), df[text].alias("text"))
    return rows.mapInArrow(count, "key bigint, n bigint, terms array<int>, counts array<bigint>")


def tile_scores(items: Cells, documents: Cells, n_items: int, n_documents: int) -> np.ndarray:
    """Exact scores, items by documents."""
    scores = np.zeros((n_items, n_documents), np.int64)
    terms = np.intersect1d(items.term, documents.term)
    if len(terms):
        largest = int(items.value.max()) * int(documents.value.max())
        width = min(TERM_TILE, max(1, (2 ** 53 - 1) // max(largest, 1)))
        for at in range(0, len(terms), width):
            tile = terms[at:at + width]
            scores += (items.dense(n_items, tile) @ documents.dense(n_documents, tile).T).astype(np.int64)
    return scores


def best(item: np.ndarray, key: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` rows of highest score of each item, smaller keys first among equals."""
    order = np.lexsort((key, -score, item))
    item, key, score = item[order], key[order], score[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[kept], key[kept], score[kept]


def score_documents(counted: DataFrame, items: Cells, n_items: int, n: int, total: int, k: int) -> DataFrame:
    """``(item, key, score)``: each task's ``k`` best documents of every item."""
    tiles = []
    for first in range(0, n_items, ITEM_TILE):
        there = (items.row >= first) & (items.row < first + ITEM_TILE)
        tiles.append((first, Cells(items.row[there] - first, items.term[there], items.value[there])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, key, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        mark = np.ones(n_items, np.int64)  # the score that a document must reach
        for batch in (b.slice(at, DOCUMENT_TILE) for b in batches for at in range(0, b.num_rows, DOCUMENT_TILE)):
            keys, length = batch["key"].to_numpy(), batch["n"].to_numpy()
            row = np.repeat(np.arange(len(keys)), pc.list_value_length(batch["terms"]).to_numpy())
            occurring, term = batch["counts"].flatten().to_numpy(), batch["terms"].flatten().to_numpy()
            size = 50 + 50 * length * n // total
            order = np.argsort(term, kind="stable")
            documents = Cells(row[order], term[order], (1_000_000_000 * occurring // (1000 * occurring + 20 * size[row]))[order])
            for first, tile in tiles:
                here = min(ITEM_TILE, n_items - first)
                scores = tile_scores(tile, documents, here, len(keys))
                i, d = np.nonzero(scores >= mark[first:first + here, None])
                found = best(i + first, keys[d], scores[i, d], k)
                item, key, score = (np.append(a, b) for a, b in zip((item, key, score), found))
            item, key, score = best(item, key, score, k)
            full = np.flatnonzero(np.bincount(item, minlength=n_items) == k)
            mark[full] = score[np.searchsorted(item, full, "right") - 1]
        yield pa.record_batch([pa.array(item), pa.array(key), pa.array(score)], ["item", "key", "score"])

    return counted.where("size(terms) > 0").mapInArrow(search, "item bigint, key bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """``(item_key, rank, key, score)``: the ``k`` documents of highest score above 0 for every item.

    A term is a run of letters, digits and characters beyond ASCII, in which only A to Z are lower-cased.  With N
    documents that hold a term, L terms in all, and a document of n terms, its length counts as
    m = 50 + 50 n N div L; a term that df documents hold weighs floor(1000 ln((2N + 2) / (2 df + 1))), and tf occurrences
    make an impact of 10^9 tf div (1000 tf + 20 m).

    ``key`` holds whole numbers; equal scores are ordered by it.  Documents without a key take no part.  Repeated
    documents each have a rank; rows that repeat an item's key are one item with the terms of all.  Items without a key or
    term, and all items if no document holds a term, have no rows.  Other columns are ignored.
    """
    pairs = (items.where(items[item_key].isNotNull()).select(items[item_key].alias("item"), F.explode(distinct_terms(items[text])).alias("term")).distinct())
    size = pairs.agg(F.count_distinct("item"), F.count("*")).first()
    passes = 1 + max(size[0] // ITEMS_PER_PASS, size[1] // PAIRS_PER_PASS)
    results = [one_pass(docs, pairs.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == p), k, key, text) for p in range(passes)]
    found = results[0]
    for other in results[1:]:
        found = found.unionByName(other)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score")


def one_pass(docs: DataFrame, pairs: DataFrame, k: int, key: str, text: str) -> DataFrame:
    """``(item, key, score)``: candidates for the best documents of the items in ``pairs``, which fit into a task."""
    spark, item_type = docs.sparkSession, pairs.schema["item"].dataType.simpleString()
    held = pairs.toPandas()
    names, row = np.unique(held["item"].to_numpy(), return_inverse=True)
    terms, term = np.unique(held["term"].to_numpy(str), return_inverse=True)
    path = new_work_dir(spark, "lexical-search")
    vocabulary = {t.encode(): number for number, t in enumerate(terms.tolist())}
    count_terms(docs, vocabulary, key, text).write.option("compression", "zstd").parquet(path)
    counted = spark.read.parquet(path)
    n, total = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    order = np.argsort(term, kind="stable")
    found = score_documents(counted, Cells(row[order], term[order], weight[term][order]), len(names), n, max(total, 1), k)
    numbered = spark.createDataFrame([(i, v) for i, v in enumerate(names.tolist())], f"number bigint, item {item_type}")
    return found.join(numbered, found["item"] == numbered["number"]).select(numbered["item"], "key", "score")
