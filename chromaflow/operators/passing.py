"""Comparing all rows of one side of a group with all of the other, while only one side is held.

Rows come sorted by group, so a task keeps the held side of one group in memory and lets the other side pass by in
batches.  Held groups can therefore be large, and few copies of the passing rows cross the network.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Passing rows that are compared at once.
BATCH = 512


def slices(held: DataFrame, passing: DataFrame, key: list[str], most: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``slice``: groups of over ``most`` held rows are cut, and every slice meets all that pass."""
    crowded = held.groupBy(*key).count().filter(F.col("count") > most).selectExpr(*key, f"CAST(count DIV {most} AS INT) AS last_slice")
    if crowded.isEmpty():
        return held.withColumn("slice", F.lit(0)), passing.withColumn("slice", F.lit(0))
    cut, every = "CAST(pmod(xxhash64(feature_id), coalesce(last_slice, 0) + 1) AS INT)", "explode(sequence(0, coalesce(last_slice, 0)))"
    held, passing = (side.join(F.broadcast(crowded), key, "left").withColumn("slice", F.expr(how)).drop("last_slice")
                     for side, how in ((held, cut), (passing, every)))
    return held, passing


def meet(held: DataFrame, passing: DataFrame, key: list[str], order: list[str], hold: Callable, schema: str) -> DataFrame:
    """What ``hold(rows)`` finds for the held rows of each group, an object with two generators of record batches.

    ``passes(rows)`` gets the passing rows, ``BATCH`` at a time and sorted by ``order``, as the held ones are;
    ``results()`` ends the group.  Groups in which nothing is held or nothing passes are left out.  Keys are numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, found = None, [], None
        for batch in batches:
            marks = np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in (*key, "passing")])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                *group, passes = marks[:, start]
                if group != now:
                    if found:
                        yield from found.results()
                    now, rows, found = group, [], None
                if not passes:
                    rows.append(batch.slice(start, end - start))
                elif rows:
                    found = found or hold(pa.Table.from_batches(rows).combine_chunks())
                    for k in range(start, end, BATCH):
                        yield from found.passes(pa.Table.from_batches([batch.slice(k, min(BATCH, end - k))]))
        if found:
            yield from found.results()

    both = held.withColumn("passing", F.lit(0)).unionByName(passing.withColumn("passing", F.lit(1)))
    # the work lies in the comparisons, not in the bytes: few small rows still deserve all tasks
    tasks = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.repartition(tasks, *key).sortWithinPartitions(*key, "passing", *order).mapInArrow(run, schema)
