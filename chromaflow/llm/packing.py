"""Packing token ids into sequences of fixed length: concatenate and cut.

All documents form one long stream of tokens, cut every ``length`` tokens.  Where a document lies in that
stream follows from two passes of prefix sums: each task adds up the tokens of its own documents while it
encodes them, and the totals of all tasks then give every task's offset.  No row moves to another task.
Only the last sequence can be shorter than ``length``, so at most ``length - 1`` places are padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromaflow.llm.batches import text_slices
from chromaflow.llm.bpe import load
from chromaflow.session import new_work_dir

PIECE = "struct<start: bigint, length: bigint, sequence_id: bigint, offset: bigint, ids: binary>"


def tokenise(df: DataFrame, tokenizer: str, end_id: int | None, key: str, text: str) -> DataFrame:
    """``(key, ids binary, n, task, first)``: each document's ids, their number, and how many tokens its task had before."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, at = load(tokenizer), TaskContext.get().partitionId(), 0
        end = b"" if end_id is None else np.uint32(end_id).tobytes()
        for batch in text_slices(batches, "text"):
            ids = [bpe.encode(t or "") + end for t in batch.column("text").to_pylist()]
            ends = at + np.cumsum([len(i) // 4 for i in ids])
            firsts, at = np.concatenate(([at], ends[:-1])), int(ends[-1])
            yield pa.record_batch([batch.column("key"), pa.array(ids, pa.binary()), pa.array(np.diff(firsts, append=at)), pa.array(np.full(len(ids), task, np.int32)),
                                   pa.array(firsts)], ["key", "ids", "n", "task", "first"])

    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, ids binary, n bigint, task int, first bigint")


def pack(df: DataFrame, tokenizer: str, length: int = 1024, end_id: int | None = 0,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs every row of ``df`` into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: ``key``, ``start`` (tokens of the document before the piece),
    ``length``, ``sequence_id`` (from 0), ``offset`` (place in the sequence), ``ids`` (the piece's ids as
    little-endian unsigned 32-bit integers) and ``doc_tokens``.  The pieces of a sequence fill it from
    offset 0 without gaps.  ``end_id`` closes each document; a NULL or empty text is that id alone, or has no
    piece if ``end_id`` is None.  Repeated keys are separate documents; other columns are ignored.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "packing")
    # Written once: the offsets below hold for the very order in which the tasks saw the rows.
    tokenise(df, tokenizer, end_id, key, text).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    # One row per task, whatever the number of documents.
    totals = tokens.groupBy("task").agg(F.max(F.col("first") + F.col("n")).alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = (tokens.join(F.broadcast(offsets), "task")
              .select("key", "ids", F.col("n").alias("doc_tokens"),
                      (F.col("before") + F.col("first")).alias("at"))
              .where("doc_tokens > 0"))
    # Cutting the ids before the rows are multiplied keeps a long document from being copied once per piece.
    pieces = F.expr(f"""transform(sequence(at div {length}, (at + doc_tokens - 1) div {length}), s -> cast(struct(
        greatest(s * {length} - at, 0L),
        least((s + 1) * {length}, at + doc_tokens) - greatest(s * {length}, at),
        s,
        greatest(at - s * {length}, 0L),
        substring(ids, cast(4 * greatest(s * {length} - at, 0L) + 1 as int),
                  cast(4 * (least((s + 1) * {length}, at + doc_tokens) - greatest(s * {length}, at)) as int))) as {PIECE}))""")
    return (placed.select(F.col("key").alias(key), "doc_tokens", F.explode(pieces).alias("piece"))
            .select(key, "piece.*", "doc_tokens"))
