"""Wide sheet <-> long (feature, sample, area) table.

``to_long`` turns a row's sample columns into rows with a generator over the
array of its cells; sample name and sheet position follow from a cell's place
there, without a join.  ``to_wide`` brings a feature's cells together and puts
them into the columns of the explicit sample list (sheet order).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.functions.arrays import cells, q
from chromaflow.sources.sheet import SampleSet


def sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def cell_structs(samples: SampleSet, value: str = "{c}", ids: list[str] | None = None) -> str:
    """array(named_struct(sample_id, sheet_pos, area), ...) over the sample columns.

    ``value`` is an expression template in which ``{c}`` stands for the quoted cell.
    """
    pos = {s.sample_id: s.sheet_pos for s in samples.samples}
    items = [f"named_struct('sample_id', {sql_str(s)}, 'sheet_pos', {int(pos[s])}, "
             f"'area', {value.format(c=q(s))})" for s in (ids if ids is not None else samples.ids)]
    return "array(" + ", ".join(items) + ")"


def to_long(current: DataFrame, samples: SampleSet, keep_missing: bool = False,
            keys: tuple[str, ...] = ("feature_id",)) -> DataFrame:
    """One row per feature and sample; missing cells dropped unless ``keep_missing``."""
    long = (current.selectExpr(*[q(k) for k in keys], f"{cells(samples.ids)} AS _cells")
            .selectExpr(*[q(k) for k in keys], "posexplode(_cells) AS (_place, area)"))
    if not keep_missing:
        long = long.filter("area IS NOT NULL AND NOT isnan(area)")
    names = ", ".join(sql_str(s.sample_id) for s in samples.samples)
    positions = ", ".join(str(int(s.sheet_pos)) for s in samples.samples)
    return long.selectExpr(*[q(k) for k in keys], f"array({names})[_place] AS sample_id", f"array({positions})[_place] AS sheet_pos", "area")


def feature_starts(ids: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Where another feature begins, in rows of which those of one feature are neighbours."""
    marks = np.array([np.asarray(ids.is_null()), np.asarray(ids.fill_null(0))])
    return np.array([0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1)])


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring cells of one feature as one row, with a list of places and one of values."""
    for batch in batches:
        if batch.num_rows:
            ids, places, values = batch.columns
            starts = feature_starts(ids)
            ends = pa.array([*starts, batch.num_rows], pa.int32())
            yield pa.record_batch([ids.take(pa.array(starts)), *(pa.ListArray.from_arrays(ends, c) for c in (places, values))], names=batch.schema.names)


def to_wide(long: DataFrame, samples: SampleSet, value: str = "area") -> DataFrame:
    """One row per feature, one column per sample in sheet order; of several cells for one place any counts.

    Cells that lie together are packed before they are sorted by feature, so tasks hold features rather than cells.
    """
    columns = ", ".join(f"named_struct('sample_id', {sql_str(s)}, 'place', {k})" for k, s in enumerate(samples.ids))
    places = long.sparkSession.range(1).selectExpr(f"inline(array({columns}))")
    placed = (long.select("feature_id", "sample_id", F.col(value).alias("value")).join(F.broadcast(places), "sample_id", "left")
              .selectExpr("feature_id", "coalesce(place, -1) AS place", "value"))
    names, types = ["feature_id", *samples.ids], dict(placed.dtypes)

    def widened(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        """One row for each feature of ``rows``, which begin at ``starts``."""
        lists = rows["value"].combine_chunks()
        values, place = lists.flatten(), rows["place"].combine_chunks().flatten().to_numpy()
        feature = np.repeat(np.searchsorted(starts, np.arange(len(rows)), "right") - 1, lists.value_lengths().to_numpy())
        known = np.flatnonzero(place >= 0)
        cell = np.full((len(samples.ids), len(starts)), -1)
        cell[place[known], feature[known]] = known
        return pa.record_batch([rows["feature_id"].combine_chunks().take(pa.array(starts)),
                                *(values.take(pa.array(c, mask=c < 0)) for c in cell)], names=names)

    def wide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([*last, batch])
                starts = feature_starts(rows["feature_id"])
                if len(starts) > 1:  # the last feature may go on in the next batch
                    yield widened(rows.slice(0, starts[-1]), starts[:-1])
                last = rows.slice(starts[-1]).to_batches()
        if last:
            yield widened(pa.Table.from_batches(last), np.array([0]))

    key, cell = types["feature_id"], types["value"]
    rows = placed.mapInArrow(packed, f"feature_id {key}, place ARRAY<INT>, value ARRAY<{cell}>")
    return (rows.repartition("feature_id").sortWithinPartitions("feature_id")
            .mapInArrow(wide, ", ".join([f"feature_id {key}", *(f"{q(s)} {cell}" for s in samples.ids)])))
