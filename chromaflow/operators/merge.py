"""Merging near-duplicate unknown features.

Unknown features (name contains the keyword, ignoring case) that elute
within a retention-time box of each other, share their base mass and have
similar spectra are split signals of one compound.  The merge:

1. ``candidate_pairs``: a range self-join.  Rows are keyed by retention-time cells (and base mass, if it must be
   equal); one side is copied to the neighbouring cells, so the join is an equi-join on the cell followed by the
   exact box test.  A crowded cell is cut into slices that other tasks join.
2. normalised dot product (NDP) and mean-centred cosine (DISCO) over the union of m/z values; pairs sharing no m/z
   score 0.  ``matching.scored_pairs`` finds and scores all pairs within the box at once.  ``similarities`` scores given
   pairs, from per-feature vectors joined to each.  For that, every row can carry a short profile of its spectrum into
   the range join, from which follows the best score a pair could have; pairs that can't reach the threshold are
   dropped there and never meet their vectors.
3. ``greedy_groups``: walking unknowns in sheet order, each unused row seeds
   a group and absorbs its unused later matches (not transitive).  This is
   the lexicographically first maximal independent set of the match graph,
   computed in parallel rounds: rows without an undecided earlier match are seeds and absorb their matches.  A
   decided row leaves with its edges, so each round reads fewer edges than the one before.
4. ``group_mains``: the member with the largest total area (earliest on
   ties) survives, carrying per-sample sums of all members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.functions import spectra as S
from chromaflow.functions.arrays import cells, lit, total
from chromaflow.operators.naming import is_unknown
from chromaflow.operators.ranking import global_row_number
from chromaflow.operators.spectra import row_source, vector_text
from chromaflow.session import new_work_dir
from chromaflow.sources.sheet import SampleSet
from chromaflow.sources.tables import write_table

# Merge settings of the established workflow.
UNKNOWN_KEYWORD = "feature"
RT1_TOLERANCE = 10.0
RT2_TOLERANCE = 0.5
MIN_SIMILARITY = 0.7
NDP_EPSILON = 1e-10


#: A cell of more rows is joined in slices of this size.
CROWDED = 5000
#: Retention tolerance: how far a later row may lie from an earlier one, or (below, above) if that differs by direction.
Tolerance = float | tuple[float, float]


def unknown_features(current: DataFrame, samples: SampleSet, keyword: str = UNKNOWN_KEYWORD, area: str | None = None) -> DataFrame:
    """Unknowns with ord, retention times, base mass, total area, similarity vector and its profile.

    ``area`` names a column that holds the total area already.
    """
    return (current.filter(is_unknown(keyword))
            .selectExpr("feature_id", "ord", "name", "rt1", "rt2",
                        f"{S.base_peak(S.peaks(row_source()))}.mz AS base_mass",
                        f"{area or total(cells(samples.ids))} AS total_area",
                        f"{S.vector_tokens(vector_text())} AS _tok")
            .selectExpr("feature_id", "ord", "name", "rt1", "rt2", "base_mass", "total_area",
                        f"{S.vector_valid('_tok')} AS valid",
                        f"CASE WHEN {S.vector_valid('_tok')} THEN {S.vector('_tok')} END AS vec")
            .selectExpr("*", f"{S.profile('vec')} AS profile"))


def can_reach(measure: str, threshold: float) -> str:
    """Condition on ``profile``, ``norm``, ``total`` and ``peaks`` of rows a and b: false only if the pair scores below ``threshold``.

    The product of two profiles bounds the spectra's dot product.  Mean-centring also depends on the number n of
    m/z in their union, which lies between the larger number of peaks and the sum of both.
    """
    if threshold <= 0:
        return "true"
    # written out term by term, as a loop over arrays would not be compiled
    dot = "(" + " + ".join(f"profile_a[{k}] * profile_b[{k}]" for k in range(S.PROFILE_CLASSES)) + ") * (1 + 1e-9)"
    if measure == "ndp":
        return f"{dot} >= {lit(threshold)} * (norm_a * norm_b + {lit(NDP_EPSILON)})"
    least_n = "greatest(peaks_a, peaks_b, 1)"
    shared_mean = f"greatest(-total_a * total_b / greatest(peaks_a + peaks_b, 1), -total_a * total_b / {least_n})"
    spread = "greatest(norm_{0} * norm_{0} * (1 - 1e-9) - total_{0} * total_{0} / " + least_n + ", CAST(0 AS DOUBLE))"
    return f"{dot} + {shared_mean} >= {lit(threshold * (1 - 1e-9))} * sqrt({spread.format('a')} * {spread.format('b')})"


def retention_pairs(left: DataFrame, right: DataFrame, rt1_tol: Tolerance = RT1_TOLERANCE, rt2_tol: Tolerance = RT2_TOLERANCE,
                    same_base_mass: bool = True, matching: tuple[str, float] | None = None, where: str = "true") -> DataFrame:
    """id_a, id_b, ord_a, ord_b, base_mass of all rows of both sides that share a retention box.

    A row of ``right`` lies in the box if its retention times differ from those of the row of ``left`` by no more
    than the tolerances.  ``base_mass``, that of the left row, must be equal unless ``same_base_mass`` is false.  With
    ``matching``, a measure and a threshold, pairs whose profiles show that they can't reach it are left out.  ``where``
    is a further condition on the returned columns.
    """
    (below1, above1), (below2, above2) = (t if isinstance(t, tuple) else (t, t) for t in (rt1_tol, rt2_tol))
    if min(below1, above1, below2, above2) < 0 or not max(below1, above1) or not max(below2, above2):
        raise ValueError("retention-time tolerances must be positive, at least in one direction")
    # Cells slightly wider than the tolerance keep every in-box pair within one neighbouring cell.
    w1, w2 = lit(max(below1, above1) * (1 + 1e-9)), lit(max(below2, above2) * (1 + 1e-9))
    cell = ["c1", "c2", *(["mass"] if same_base_mass else [])]

    def keyed(rows: DataFrame, side: str) -> DataFrame:
        profile = [f"profile AS profile_{side}", f"sqrt(aggregate(vec, CAST(0 AS DOUBLE), (s, e) -> s + e.intensity * e.intensity)) AS norm_{side}",
                   f"aggregate(vec, CAST(0 AS DOUBLE), (s, e) -> s + e.intensity) AS total_{side}", f"size(vec) AS peaks_{side}"]
        return (rows.filter("base_mass IS NOT NULL" if same_base_mass else "true").filter("true" if matching is None else "vec IS NOT NULL")
                .selectExpr(f"feature_id AS id_{side}", f"ord AS ord_{side}", f"rt1 AS rt1_{side}", f"rt2 AS rt2_{side}", "base_mass AS mass",
                            f"CAST(floor(rt1 / {w1}) AS BIGINT) AS c1", f"CAST(floor(rt2 / {w2}) AS BIGINT) AS c2", *(profile if matching else [])))

    a, b = keyed(left, "a").withColumn("base_mass", F.col("mass")), keyed(right, "b")
    around = ("inline(transform(sequence(0, 8), d -> named_struct("
              "'c1', c1 + CAST(d DIV 3 AS BIGINT) - 1, 'c2', c2 + CAST(d % 3 AS BIGINT) - 1)))")
    b = b.selectExpr(*[c for c in b.columns if c not in ("c1", "c2") and (same_base_mass or c != "mass")], around)
    a = a if same_base_mass else a.drop("mass")
    crowded = a.groupBy(*cell).count().filter(F.col("count") > CROWDED).selectExpr(*cell, f"CAST(count DIV {CROWDED} AS INT) AS last_slice")
    if not crowded.isEmpty():
        a = a.join(crowded, cell, "left").withColumn("slice", F.expr("CAST(pmod(xxhash64(id_a), coalesce(last_slice, 0) + 1) AS INT)")).drop("last_slice")
        b = b.join(crowded, cell, "left").withColumn("slice", F.expr("explode(sequence(0, coalesce(last_slice, 0)))")).drop("last_slice")
        cell = [*cell, "slice"]
    # The work lies in the pairs, not in the bytes: few small rows still deserve all tasks.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (a.repartition(tasks, *cell).join(b, cell)
            .filter(where)
            .filter(f"rt1_b - rt1_a BETWEEN {lit(-below1)} AND {lit(above1)} "
                    f"AND rt2_b - rt2_a BETWEEN {lit(-below2)} AND {lit(above2)}")
            .filter("true" if matching is None else can_reach(*matching))
            .select("id_a", "id_b", "ord_a", "ord_b", "base_mass"))


def candidate_pairs(unknowns: DataFrame, rt1_tol: Tolerance = RT1_TOLERANCE, rt2_tol: Tolerance = RT2_TOLERANCE,
                    same_base_mass: bool = True, matching: tuple[str, float] | None = None) -> DataFrame:
    """id_a, id_b, ord_a, ord_b, base_mass for every pair of unknowns inside the retention box, a being the earlier one."""
    return retention_pairs(unknowns, unknowns, rt1_tol, rt2_tol, same_base_mass, matching, "ord_a < ord_b")


def similarities(pairs: DataFrame, unknowns: DataFrame) -> DataFrame:
    """Pairs whose two spectra are comparable, with ``ndp`` and ``disco``."""
    va = unknowns.selectExpr("feature_id AS id_a", "valid AS valid_a", "vec AS vec_a")
    vb = unknowns.selectExpr("feature_id AS id_b", "valid AS valid_b", "vec AS vec_b")
    joined = pairs.join(va, "id_a").join(vb, "id_b").filter("valid_a AND valid_b")
    dot = ("aggregate(vec_a, CAST(0 AS DOUBLE), (acc, e) -> acc + e.intensity * "
           "coalesce(try_element_at(map_b, e.mz), CAST(0 AS DOUBLE)))")
    sums = [f"aggregate({v}, CAST(0 AS DOUBLE), (acc, e) -> acc + {f})" for v, f in
            (("vec_a", "e.intensity"), ("vec_b", "e.intensity"),
             ("vec_a", "e.intensity * e.intensity"), ("vec_b", "e.intensity * e.intensity"))]
    scored = joined.selectExpr(
        "id_a", "id_b", "ord_a", "ord_b", "base_mass",
        f"{let_map('vec_b', 'map_b', dot)} AS d",
        f"{sums[0]} AS sa", f"{sums[1]} AS sb", f"{sums[2]} AS qa", f"{sums[3]} AS qb",
        "size(array_union(transform(vec_a, e -> e.mz), transform(vec_b, e -> e.mz))) AS n",
        *(f"size(array_distinct(transform({v}, e -> e.intensity))) AS kinds_{v[-1]}" for v in ("vec_a", "vec_b")),
        "size(vec_a) AS n_a", "size(vec_b) AS n_b")
    return scored.selectExpr(
        "id_a", "id_b", "ord_a", "ord_b", "base_mass",
        f"d / (sqrt(qa) * sqrt(qb) + {lit(NDP_EPSILON)}) AS ndp",
        # a spectrum with one intensity at every m/z of both has no variance, which rounding can hide
        "CASE WHEN n > 0 AND NOT (n_a = n AND kinds_a = 1) AND NOT (n_b = n AND kinds_b = 1) AND (qa - sa * sa / n) > 0 AND (qb - sb * sb / n) > 0 "
        "THEN (d - sa * sb / n) / sqrt((qa - sa * sa / n) * (qb - sb * sb / n)) END AS disco")


def let_map(vec: str, name: str, body: str) -> str:
    """Evaluate ``body`` with ``name`` bound to the vector as a MAP<mz, intensity>."""
    return f"element_at(transform(array(map_from_entries({vec})), {name} -> {body}), 1)"


def match_edges(scored: DataFrame, measure: str = "ndp", threshold: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs whose score reaches the threshold; NULL or NaN scores never pass."""
    return scored.filter(f"{measure} IS NOT NULL AND NOT isnan({measure}) AND {measure} >= {lit(threshold)}")


def greedy_groups(edges: DataFrame, work_dir: str | None = None, within: tuple[str, ...] = ()) -> DataFrame:
    """feature_id, seed_id, is_seed for every member of a group of two or more.

    ``edges`` holds id_a, id_b, ord_a, ord_b with ord_a < ord_b, and the columns ``within``, if any: their values
    tell apart graphs that are grouped each for itself, at once.

    Undecided edges and the rows that each round absorbs are written as Parquet below ``work_dir`` (default: a fresh
    folder below the session's shared checkpoint folder) and read back.  A written table cuts the lineage and,
    unlike ``checkpoint()``, carries no physical ordering of the previous round into the next plan, so planning time
    stays flat however many rounds a long chain of matches needs.
    """
    work = work_dir or new_work_dir(edges.sparkSession, "greedy_groups")
    a, b = [*within, "id_a"], [*within, "id_b"]
    every = undecided = write_table(edges.select(*a, "id_b", "ord_a", "ord_b"), f"{work}/edges_0")
    rounds = 0
    while not undecided.isEmpty():
        # who has no undecided earlier match is a seed, and takes all its later ones
        waiting = undecided.select(*within, F.col("id_b").alias("id_a")).distinct()
        taken = write_table(undecided.join(waiting, a, "left_anti").select(*b).distinct(), f"{work}/absorbed/round={rounds}")
        left = undecided.join(taken, b, "left_anti").join(taken.withColumnRenamed("id_b", "id_a"), a, "left_anti")
        rounds += 1
        undecided = write_table(left, f"{work}/edges_{rounds}")
    if not rounds:
        return every.selectExpr(*within, "id_a AS feature_id", "id_a AS seed_id", "true AS is_seed")
    absorbed = edges.sparkSession.read.parquet(f"{work}/absorbed").select(*b)
    owner = (every.join(absorbed, b).join(absorbed.withColumnRenamed("id_b", "id_a"), a, "left_anti")
             .groupBy(*b).agg(F.min_by("id_a", "ord_a").alias("seed_id")))
    members = owner.selectExpr(*within, "id_b AS feature_id", "seed_id", "false AS is_seed")
    heads = owner.select(*within, "seed_id").distinct().selectExpr(*within, "seed_id AS feature_id", "seed_id", "true AS is_seed")
    return members.unionByName(heads)


def number_groups(groups: DataFrame, ords: DataFrame) -> DataFrame:
    """Adds group_no: 1, 2, ... by the seed's sheet order."""
    seeds = (groups.filter("is_seed").select("seed_id")
             .join(ords.selectExpr("feature_id AS seed_id", "ord AS seed_ord"), "seed_id"))
    numbered = global_row_number(seeds, ["seed_ord"], "group_no").select("seed_id", "group_no")
    return groups.join(numbered, "seed_id").select("feature_id", "seed_id", "group_no", "is_seed")


def group_mains(members: DataFrame) -> DataFrame:
    """Per group: main_id (largest total, earliest ord on ties), merged_ids, n_members, group total.

    ``members`` holds feature_id, group_no, ord, total_area.
    """
    return (members.groupBy("group_no")
            .agg(F.expr("array_sort(collect_list(named_struct('neg_total', -total_area, 'ord', ord, "
                        "'id', feature_id)))").alias("m"),
                 F.sum("total_area").alias("group_total"))
            .selectExpr("group_no", "m[0].id AS main_id",
                        "array_join(transform(m, x -> CAST(x.id AS STRING)), '_') AS merged_ids",
                        "CAST(size(m) AS INT) AS n_members", "group_total"))


def merged_area_sums(current: DataFrame, member_main: DataFrame, samples: SampleSet) -> DataFrame:
    """Per main feature: one column per sample with the members' summed areas (0 when all are NULL).

    Sums run as one partial aggregation keyed by the main feature.
    """
    rows = current.select("feature_id", *[F.col(f"`{s}`") for s in samples.ids]).join(member_main, "feature_id")
    aggs = [F.expr(f"coalesce(sum(`{s}`), CAST(0 AS DOUBLE))").alias(s) for s in samples.ids]
    return rows.groupBy("main_id").agg(*aggs).withColumnRenamed("main_id", "feature_id")
