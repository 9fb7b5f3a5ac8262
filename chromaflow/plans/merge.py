"""Jobs merging near-duplicate unknown features.

``MergeRun`` computes the merge once per folder and parameter set; the
named jobs expose its parts.  Edges and group tables are checkpointed, so
later steps start from stored results instead of recomputing the joins.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaflow.functions.arrays import cells, q, total
from chromaflow.operators import matching, merge, reshape
from chromaflow.operators.naming import is_unknown
from chromaflow.plans.common import MERGE_KEY, load
from chromaflow.sources.sheet import SampleSet
from chromaflow.sources.tables import materialise, output_dir, write_table

#: Settings compared before one is chosen: rt1 tolerance, whether base masses must be equal, and least similarity.
COMPARED_SETTINGS = [
    (merge.RT1_TOLERANCE, True, merge.MIN_SIMILARITY),
    (merge.RT1_TOLERANCE, False, merge.MIN_SIMILARITY),
    ((5.0, 10.0), True, merge.MIN_SIMILARITY),
    ((5.0, 10.0), False, merge.MIN_SIMILARITY),
    (merge.RT1_TOLERANCE, True, 0.9),
]


class MergeRun:
    """One merge over current features (wide, missing values normalised) and their samples."""

    def __init__(self, spark: SparkSession, current: DataFrame, samples: SampleSet,
                 keyword: str = merge.UNKNOWN_KEYWORD, rt1_tol: merge.Tolerance = merge.RT1_TOLERANCE,
                 rt2_tol: merge.Tolerance = merge.RT2_TOLERANCE, threshold: float = merge.MIN_SIMILARITY,
                 measure: str = "ndp", same_base_mass: bool = True, summed: DataFrame | None = None):
        """``summed``: the same rows with their ``total_area`` in place of areas, from which unknowns are then taken."""
        self.spark, self.summed = spark, summed
        self.current, self.samples = current, samples
        self.keyword, self.box = keyword, (rt1_tol, rt2_tol, same_base_mass)
        self.threshold, self.measure = threshold, measure

    @cached_property
    def unknowns(self) -> DataFrame:
        # profiles serve to rule out pairs while rows are joined, which no merge does
        rows, area = (self.current, None) if self.summed is None else (self.summed, "total_area")
        return materialise(merge.unknown_features(rows, self.samples, self.keyword, area).drop("profile"), "merge-unknowns")

    @cached_property
    def candidates(self) -> DataFrame:
        return merge.candidate_pairs(self.unknowns, *self.box)

    @cached_property
    def scored(self) -> DataFrame:
        return matching.scored_pairs(self.unknowns, *self.box)

    @cached_property
    def edges(self) -> DataFrame:
        return materialise(matching.scored_pairs(self.unknowns, *self.box, matching=(self.measure, self.threshold)), "merge-edges")

    @cached_property
    def _grouped(self) -> tuple[DataFrame, DataFrame]:
        """(members, mains): every group member with its flags, and one row per group."""
        g = merge.greedy_groups(self.edges)
        g = merge.number_groups(g, self.unknowns.select("feature_id", "ord"))
        members = g.join(self.unknowns.select("feature_id", "ord", "total_area"), "feature_id")
        mains = materialise(merge.group_mains(members), "merge-mains")
        members = (members.join(mains.select("group_no", "main_id"), "group_no")
                   .selectExpr("feature_id", "seed_id", "group_no", "is_seed", "ord", "total_area",
                               "feature_id = main_id AS is_main"))
        return materialise(members, "merge-members"), mains

    @property
    def groups(self) -> DataFrame:
        """feature_id, seed_id, group_no, is_seed, ord, total_area, is_main for every member."""
        return self._grouped[0]

    @property
    def mains(self) -> DataFrame:
        """group_no, main_id, merged_ids, n_members, group_total for every group."""
        return self._grouped[1]


def _run(spark: SparkSession, folder: str, measure: str = "ndp") -> MergeRun:
    inp = load(spark, folder)
    return MergeRun(spark, inp.current, inp.samples, measure=measure, summed=inp.summed)


def unknown_total_area(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).unknowns.select("feature_id", "total_area")


def merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).candidates.select("id_a", "id_b", "base_mass")


def similarity_ndp(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).scored.select("id_a", "id_b", "ndp")


def similarity_disco(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).scored.select("id_a", "id_b", "disco")


def merge_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).edges.select("id_a", "id_b", "ndp")


def merge_groups(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).groups.select("feature_id", "seed_id", "group_no", "is_seed")


def merge_main_feature(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).mains.select("group_no", "main_id", "merged_ids", "n_members")


def merged_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Long per-sample areas of the surviving main features (sums over members)."""
    run = _run(spark, folder)
    member_main = run.groups.join(run.mains.select("group_no", "main_id"), "group_no").select("feature_id", "main_id")
    wide = merge.merged_area_sums(run.current, member_main, run.samples)
    return reshape.to_long(wide, run.samples, keep_missing=True).select("feature_id", "sample_id", "area")


def merge_audit_table(run: MergeRun) -> DataFrame:
    return (run.groups.join(run.unknowns.select("feature_id", "name", "rt1", "rt2", "base_mass"), "feature_id")
            .selectExpr("feature_id", "group_no", "is_main", "name", "rt1", "rt2", "base_mass", "total_area"))


def merge_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return every group member with its pre-merge values."""
    run = _run(spark, folder)
    return write_table(merge_audit_table(run), output_dir(spark, "merge_audit", out_dir) + "/audit")


def unmerged_unknowns(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return run.unknowns.join(run.groups.select("feature_id"), "feature_id", "left_anti").select("feature_id", "ord")


def merge_summary(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    n_current = run.current.count()
    n_unknown = run.unknowns.count()
    g = run.groups.agg(F.count(F.lit(1)).alias("members"),
                       F.count_distinct("group_no").alias("groups")).collect()[0]
    rows = [(n_unknown, n_current - n_unknown, matching.count_pairs(run.unknowns, *run.box).first()[0], run.edges.count(), g.groups,
             g.members - g.groups, n_unknown - g.members)]
    return spark.createDataFrame(rows, "n_unknown BIGINT, n_known BIGINT, n_candidates BIGINT, n_edges BIGINT, "
                                       "n_groups BIGINT, n_absorbed BIGINT, n_unmerged BIGINT")


def merge_sensitivity(spark: SparkSession, folder: str,
                      settings: list[tuple[merge.Tolerance, bool, float]] = COMPARED_SETTINGS) -> DataFrame:
    """Candidate pairs, matches, groups and absorbed rows of the merge under each of several settings, numbered from 1.

    All settings share one table of unknowns, and their match graphs are grouped together, round by round.
    """
    unknowns = _run(spark, folder).unknowns
    counts, edges = [], []
    for number, (rt1_tol, same_base_mass, threshold) in enumerate(settings, 1):
        box = (rt1_tol, merge.RT2_TOLERANCE, same_base_mass)
        counts.append(matching.count_pairs(unknowns, *box).withColumn("setting", F.lit(number)))
        edges.append(matching.scored_pairs(unknowns, *box, matching=("ndp", threshold)).withColumn("setting", F.lit(number)))
    edges = materialise(reduce(DataFrame.unionByName, edges).select("setting", "id_a", "id_b", "ord_a", "ord_b"), "compared-edges")
    groups = merge.greedy_groups(edges, within=("setting",)).groupBy("setting").agg(
        F.count_if("is_seed").alias("n_groups"), F.count_if(~F.col("is_seed")).alias("n_absorbed"))
    return (reduce(DataFrame.unionByName, counts).join(edges.groupBy("setting").agg(F.count("*").alias("n_edges")), "setting", "left")
            .join(groups, "setting", "left").select("setting", "n_candidates", "n_edges", "n_groups", "n_absorbed").fillna(0))


def merge_unknowns(run: MergeRun, keyed: DataFrame | None = None) -> DataFrame:
    """Current rows after merging: absorbed members dropped, mains carry group sums.

    Returns feature_id, group_no, merged_ids, total_area plus the merged sheet columns.
    Current rows cross the network once, to meet the group membership (one
    row per member).  Rows in no group pass through; member rows collapse
    into their main row by one aggregation keyed by the main feature, which
    keeps the main's own metadata and sums every sample over the members
    (0 when all members are NULL).  ``keyed``: the current rows brought
    together by ``_key`` already (default: those of ``run``).
    """
    ids = run.samples.ids
    current = run.current.selectExpr("*", f"{MERGE_KEY} AS _key") if keyed is None else keyed
    meta = [c for c in current.columns if c not in {*ids, "_key"}]
    membership = (run.groups.select("feature_id", "group_no")
                  .join(run.mains.select("group_no", "main_id", "merged_ids"), "group_no"))
    # hashing the few narrow rows of the membership spares sorting the wide ones
    membership = membership.selectExpr(f"{MERGE_KEY} AS _key", "group_no", "main_id", "merged_ids").hint("shuffle_hash")
    tagged = current.join(membership, "_key", "left").drop("_key")
    singles = tagged.filter("main_id IS NULL").select(
        *[F.col(q(c)) for c in meta], F.lit(None).cast("int").alias("group_no"),
        F.lit(None).cast("string").alias("merged_ids"), *[F.col(q(s)) for s in ids])
    merged = (tagged.filter("main_id IS NOT NULL").groupBy("main_id")
              .agg(F.max_by(F.struct(*[F.col(q(c)) for c in meta]), F.col("feature_id") == F.col("main_id"))
                   .alias("_main"),
                   F.first("group_no").cast("int").alias("group_no"), F.first("merged_ids").alias("merged_ids"),
                   *[F.expr(f"coalesce(sum({q(s)}), CAST(0 AS DOUBLE))").alias(s) for s in ids])
              .select(*[F.col(f"_main.{q(c)}").alias(c) for c in meta], "group_no", "merged_ids",
                      *[F.col(q(s)) for s in ids]))
    return singles.unionByName(merged).selectExpr("*", f"{total(cells(ids))} AS total_area")


def merge_unknown_features(spark: SparkSession, folder: str, out_dir: str | None = None,
                           measure: str = "ndp") -> DataFrame:
    """Merge near-duplicate unknowns; writes the merge audit and all unknowns after merging."""
    inp = load(spark, folder)
    run = MergeRun(spark, inp.current, inp.samples, measure=measure, summed=inp.summed)
    out = output_dir(spark, f"merge_unknown_features_{measure}", out_dir)
    write_table(merge_audit_table(run), f"{out}/audit")
    merged = write_table(merge_unknowns(run, inp.keyed()), f"{out}/merged")
    write_table(merged.filter(is_unknown(run.keyword)), f"{out}/unknowns_after_merge")
    return merged.select("feature_id", "group_no", "merged_ids", "total_area")


def merge_unknown_features_disco(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The same merge with matches scored by mean-centred cosine (DISCO) instead of the dot product.

    Mean-centring ignores the shared offset of two spectra, so the two
    measures can group different rows; running both shows where they differ.
    """
    return merge_unknown_features(spark, folder, out_dir, measure="disco")
