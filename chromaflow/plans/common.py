"""Shared inputs of the named jobs.

Every job takes the folder that holds the Parquet tables ``feature_sheet``,
``injections`` and ``countries`` and reads them through ``load``.  The
working cutoff defaults to ``DEFAULT_CUTOFF``, a detection limit in area
units chosen for the study; jobs accept another one as a parameter.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chromaflow.functions.arrays import cells, q, total
from chromaflow.operators.current import current_rows
from chromaflow.operators.samples import assign_roles
from chromaflow.sources.sheet import SheetTables, load_tables, normalise_missing

# Detection limit in peak-area units used when no other cutoff is chosen.
DEFAULT_CUTOFF = 18250.0
# A feature's key that is never NULL, so that a join needs no filter on it and several uses of the joined rows share one shuffle.
MERGE_KEY = "coalesce(CAST(feature_id AS STRING), '')"


class Inputs:
    """Lazily built DataFrames over one folder of tables."""

    def __init__(self, spark: SparkSession, folder: str, roles: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder
        self.tables: SheetTables = load_tables(spark, folder)
        if roles is not None:
            self.tables.samples = assign_roles(self.tables.samples, roles)

    @property
    def samples(self):
        return self.tables.samples

    @cached_property
    def raw_current(self) -> DataFrame:
        """Current rows with values as stored (NaN kept)."""
        return current_rows(self.tables.raw)

    @cached_property
    def current(self) -> DataFrame:
        """Current rows with missing values normalised to NULL."""
        return normalise_missing(self.raw_current)

    @cached_property
    def summed(self) -> DataFrame:
        """Current rows with ``total_area`` in place of the sample areas, which are added up before any row moves."""
        sheet, ids = self.tables.sheet, set(self.samples.ids)
        return current_rows(sheet.selectExpr(*[q(c) for c in sheet.columns if c not in ids], f"{total(cells(self.samples.ids))} AS total_area"))

    def keyed(self, columns: list[str] | None = None) -> DataFrame:
        """Current rows as ``merge_unknowns`` joins them: brought together by ``MERGE_KEY``, so that they don't move again.

        ``columns`` are expressions for the metadata to carry (default: all of it).
        """
        sheet, ids = self.tables.sheet, set(self.samples.ids)
        carried = columns or [q(c) for c in sheet.columns if c not in ids]
        latest = current_rows(sheet.selectExpr(*carried, *map(q, self.samples.ids), "exported_at AS _exported", f"{MERGE_KEY} AS _key"), "_key", "_exported")
        return latest.drop("_exported")


def load(spark: SparkSession, folder: str, roles: dict[str, str] | None = None) -> Inputs:
    """The tables of ``folder``; ``roles`` gives every sample column its role in place of the patterns in sample names."""
    return Inputs(spark, folder, roles)
