"""Shards of nearly equal size, cut along sampled splitters.

Rows are ordered by a key, and every shard takes one range of that order.  Where to cut is learned from a sample of
keys in which a row appears the likelier the larger it is: its quantiles split the table into ranges of about equal
size, whose exact totals are then added up.  A range that should be cut inside is overfull; it is sampled and split
again, until every cut lies where it should.  Rows of equal keys are told apart by their place in the table, so even a
key that fills several shards can be divided.

Rows with equal keys stay together unless a cut falls among them: with a hash of the text as the key, copies of a text
share a shard.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from chromaflow.session import new_work_dir

SAMPLE_ROWS, RANGES = 4096, 256


def range_number(splitters: list[Row], key_type: str) -> Column:
    """How many of the ordered ``splitters`` lie at or before a row's ``(key, id)``, by binary search."""
    if not splitters:
        return F.lit(0)
    places = F.array(*(F.struct(F.lit(s["key"]).cast(key_type).alias("key"), F.lit(s["id"]).alias("id")) for s in splitters))
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(splitters).bit_length()))))
    reached = lambda at, step: F.get(places, at + step - 1) <= F.struct("key", "id")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(reached(at, step), at + step).otherwise(at))


def balanced_cuts(rows: DataFrame, shards: int, tolerance: float) -> list[Row]:
    """The ordered ``(key, id)`` at which the second and later shards start.

    ``rows`` holds ``key``, ``id`` (unique) and ``size``.  The driver sees at most about ``SAMPLE_ROWS`` sampled keys at
    a time and the totals of ``RANGES`` ranges.
    """
    key_type = rows.schema["key"].dataType.simpleString()
    total = rows.agg(F.sum("size")).first()[0] or 0
    targets, slack = [total * s // shards for s in range(1, shards)], tolerance * total / shards
    splitters, before = [], []
    overfull, to_split = {0}, total
    while overfull and to_split:
        drawn = F.pmod(F.xxhash64("id", F.lit(len(splitters))), F.lit(1 << 30)) / (1 << 30) < F.col("size") * SAMPLE_ROWS / to_split
        known = {s["id"] for s in splitters}
        sample = (rows.withColumn("range", range_number(splitters, key_type)).where(F.col("range").isin(*overfull) & drawn)
                  .select("range", "key", "id").orderBy("key", "id").collect())
        sample = [s for s in sample[::1 + len(sample) // RANGES] if s["id"] not in known]
        if not sample:
            break
        splitters = [s for r in range(len(splitters) + 1) for s in [*splitters[r - 1:r], *(s for s in sample if s["range"] == r)]]
        sums = dict(rows.groupBy(range_number(splitters, key_type)).agg(F.sum("size")).collect())
        before, at = [], 0
        for r in range(len(splitters)):
            at += sums.get(r, 0)
            before.append(at)
        # only the splitters on both sides of a target are needed from here on
        near = sorted({i for t in targets for i in (bisect_right(before, t) - 1, bisect_right(before, t)) if 0 <= i < len(before)})
        splitters, before = [splitters[i] for i in near], [before[i] for i in near]
        ends = [0, *before, total]
        places = {t: bisect_right(before, t) for t in targets}
        overfull = {r for t, r in places.items() if min(t - ends[r], ends[r + 1] - t) > slack}
        to_split = sum(ends[r + 1] - ends[r] for r in overfull)
    cuts = []
    for t in targets:
        i = min(range(len(before) + 1), key=lambda i: abs([*before, total][i] - t))
        cuts += splitters[i:i + 1]
    return cuts


def assign_shards(df: DataFrame, shards: int, key: str, size: str, tolerance: float = 0.001) -> DataFrame:
    """Every row of ``df`` with its ``shard`` (from 0) and its ``slot`` there (from 0, without gaps).

    The sizes of shards add up to nearly the same: each cut is off by at most ``tolerance`` of a shard, or by less
    than one row where rows are larger than that.  ``key`` is any column that can be ordered, NULL first; rows of one
    key are divided only where a cut falls among them.  A NULL or negative ``size`` counts as 0.  Repeated rows are kept.
    With fewer rows than shards, some shards are empty.  Columns of ``df`` named ``shard`` or ``slot`` are replaced.

    ``df`` is written once, so that sampling, totals and slots speak of the same rows: leave out long columns if only
    the assignment is needed.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "sharding")
    (df.select(F.struct("*").alias("row"), df[key].alias("key"), F.greatest(F.coalesce(df[size], F.lit(0)), F.lit(0)).cast("bigint").alias("size"),
               F.monotonically_increasing_id().alias("id"))
     .write.option("compression", "zstd").parquet(path))
    rows = spark.read.parquet(path)
    shard = range_number(balanced_cuts(rows, shards, tolerance), rows.schema["key"].dataType.simpleString())
    # an id's upper bits number the task that wrote it, so slots follow from the counts of tasks
    placed = rows.select("row", "id", shard.alias("shard"), F.shiftright("id", 33).alias("task"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (placed.groupBy("task", "shard").agg(F.count("*").alias("n"))
              .select("task", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("task", "shard").orderBy("id")) - 1
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")]
    return placed.join(firsts, ["task", "shard"]).select(*kept, "shard", (F.col("first") + within).alias("slot"))


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Writes the result of ``assign_shards`` below ``path``, one folder ``shard=<number>`` for each shard, rows ordered by slot."""
    part = F.floor(F.col("slot") / rows_per_file)
    rows = assigned.repartition("shard", part).sortWithinPartitions("shard", "slot")
    rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
