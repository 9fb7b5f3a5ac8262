"""Global row numbers without funnelling a table through one task.

An ordered window without a partition key moves every row into a single
task.  ``global_row_number`` instead range-partitions the rows by the
order key, numbers the sorted rows of each partition as they are written, and
adds the row count of all earlier partitions when they are read back; only one
count per partition reaches the driver, and rows move once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.sources.tables import materialise


def global_row_number(df: DataFrame, order_cols: list[str], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1-based position of the row in the order of ``order_cols``."""
    spark = df.sparkSession
    n_parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    # the lower 33 bits of the generated id count the rows of a partition from 0
    ordered = (df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_local", F.expr("(monotonically_increasing_id() & 8589934591) + 1")))
    ordered = materialise(ordered, "row-numbers")
    counts = ordered.groupBy("_part").count().collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[row["_part"]] = running
        running += row["count"]
    offset_rows = [(p, o) for p, o in offsets.items()] or [(0, 0)]
    # One row per partition: a size bound set by the partition count.
    offset_df = spark.createDataFrame(offset_rows, "_part INT, _offset BIGINT")
    return (ordered.join(F.broadcast(offset_df), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
