"""Merge building blocks against plain Python versions on rows the tests build.

* greedy grouping in parallel rounds equals the sequential "each unused row
  seeds a group" walk on many random match graphs;
* the bucketed range self-join finds exactly the pairs an all-pairs loop
  finds, including boundary distances, missing base masses and a crowded cell;
* NDP and mean-centred cosine equal their direct definitions over the m/z
  union of the two spectra.
"""

import random

import pytest

from chromaflow.functions import spectra as S
from chromaflow.operators import matching, merge


def sequential_groups(order, edges):
    """The sequential walk: rows in order; an unused row absorbs its unused later matches."""
    later = {n: [] for n in order}
    for a, b in edges:
        later[a].append(b)
    pos = {n: k for k, n in enumerate(order)}
    used, owner = set(), {}
    for i in order:
        if i in used:
            continue
        matches = [j for j in sorted(later[i], key=pos.get) if j not in used]
        if matches:
            used.add(i)
            owner[i] = i
            for j in matches:
                used.add(j)
                owner[j] = i
    return owner


def random_graph(rng, offset, n_nodes, p):
    ids = list(range(offset, offset + n_nodes))
    ords = rng.sample(range(10 * n_nodes), n_nodes)
    order = [i for _, i in sorted(zip(ords, ids))]
    ord_of = dict(zip(ids, ords))
    edges = []
    for x in range(n_nodes):
        for y in range(x + 1, n_nodes):
            if rng.random() < p:
                a, b = ids[x], ids[y]
                if ord_of[a] > ord_of[b]:
                    a, b = b, a
                edges.append((a, b))
    return order, ord_of, edges


def test_greedy_rounds_equal_sequential_walk(spark):
    rng = random.Random(7)
    rows, want = [], {}
    offset = 0
    for g in range(400):
        n = rng.randint(1, 14)
        p = rng.choice([0.1, 0.3, 0.6, 0.9])
        order, ord_of, edges = random_graph(rng, offset, n, p)
        # Separate graphs share no node, so their union is grouped graph by graph.
        for a, b in edges:
            rows.append((a, b, ord_of[a], ord_of[b]))
        want.update(sequential_groups(order, edges))
        offset += n
    # A long chain: every node matches the next one only.
    chain = list(range(offset, offset + 40))
    chain_edges = list(zip(chain, chain[1:]))
    rows += [(a, b, a, b) for a, b in chain_edges]
    want.update(sequential_groups(chain, chain_edges))

    edges_df = spark.createDataFrame(rows, "id_a BIGINT, id_b BIGINT, ord_a BIGINT, ord_b BIGINT")
    got = {r.feature_id: (r.seed_id, r.is_seed) for r in merge.greedy_groups(edges_df).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    assert all(is_seed == (fid == seed) for fid, (seed, is_seed) in got.items())


def test_graphs_kept_apart_are_grouped_each_for_itself_and_rounds_shrink(spark, tmp_path):
    rng, rows, want = random.Random(8), [], {}
    for run in (1, 2, 3):
        order, ord_of, edges = random_graph(rng, 0, 30, 0.1 * run)
        rows += [(run, a, b, ord_of[a], ord_of[b]) for a, b in edges]
        want |= {(run, k): v for k, v in sequential_groups(order, edges).items()}
    edges = spark.createDataFrame(rows, "run INT, id_a BIGINT, id_b BIGINT, ord_a BIGINT, ord_b BIGINT")
    assert {(r.run, r.feature_id): r.seed_id for r in merge.greedy_groups(edges, f"{tmp_path}", ("run",)).collect()} == want
    left = [spark.read.parquet(str(p)).count() for p in sorted(tmp_path.glob("edges_*"), key=lambda p: int(p.name[6:]))]
    assert left[0] == len(rows) and left[-1] == 0 and all(a > b for a, b in zip(left, left[1:]))


def test_greedy_rounds_with_no_edges(spark):
    edges_df = spark.createDataFrame([], "id_a BIGINT, id_b BIGINT, ord_a BIGINT, ord_b BIGINT")
    assert merge.greedy_groups(edges_df).count() == 0


def brute_pairs(rows, tol1, tol2, same_base_mass=True):
    (below1, above1), (below2, above2) = (t if isinstance(t, tuple) else (t, t) for t in (tol1, tol2))
    out = set()
    for a in rows:
        for b in rows:
            if a[1] < b[1] and (not same_base_mass or a[4] is not None and a[4] == b[4]) \
                    and -below1 <= b[2] - a[2] <= above1 and -below2 <= b[3] - a[3] <= above2:
                out.add((a[0], b[0]))
    return out


@pytest.mark.parametrize("crowded", [merge.CROWDED, 10])
def test_candidate_pairs_equal_all_pairs_loop(spark, monkeypatch, crowded):
    monkeypatch.setattr(merge, "CROWDED", crowded)
    rng = random.Random(3)
    rows = []
    fid = 0
    for _ in range(600):
        fid += 1
        bm = rng.choice([73.0, 73.0, 73.0, 91.0, 147.0, None])
        rows.append((fid, rng.randint(0, 10_000), round(rng.uniform(-30, 300), 1), round(rng.uniform(0, 5), 2), bm))
    # Odd rows: exactly on the tolerance, just beyond it, equal ord order, negative times.
    rows += [(10_001, 20_001, 100.0, 1.0, 55.0), (10_002, 20_002, 110.0, 1.5, 55.0),
             (10_003, 20_003, 120.0000001, 1.5, 55.0), (10_004, 20_004, -10.0, -0.5, 55.0),
             (10_005, 20_005, 0.0, 0.0, 55.0), (10_006, 20_006, 0.0, 0.0, None)]
    # A crowded cell: many rows of one base mass within one box.
    rows += [(11_000 + k, 30_000 + k, 50.0 + k * 0.01, 2.0, 207.0) for k in range(60)]
    df = spark.createDataFrame(rows, "feature_id BIGINT, ord BIGINT, rt1 DOUBLE, rt2 DOUBLE, base_mass DOUBLE")
    got = {(r.id_a, r.id_b) for r in merge.candidate_pairs(df, 10.0, 0.5).collect()}
    assert got == brute_pairs(rows, 10.0, 0.5)
    got_wide = {(r.id_a, r.id_b) for r in merge.candidate_pairs(df, 25.0, 2.0).collect()}
    assert got_wide == brute_pairs(rows, 25.0, 2.0)
    for box in (((5.0, 10.0), 0.5, True), ((5.0, 10.0), (0.0, 0.3), False), (10.0, 0.5, False)):
        assert {(r.id_a, r.id_b) for r in merge.candidate_pairs(df, *box).collect()} == brute_pairs(rows, *box), box


def test_candidate_pairs_reject_non_positive_tolerance(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 1.0, 73.0)],
                               "feature_id BIGINT, ord BIGINT, rt1 DOUBLE, rt2 DOUBLE, base_mass DOUBLE")
    with pytest.raises(ValueError):
        merge.candidate_pairs(df, 0.0, 0.5)


def test_similarity_of_hand_worked_spectra(spark):
    spectra = [(1, "40:3 41:4"), (2, "40:4 41:3"), (3, "40:1 42:2"), (4, "40:1.86 41:1.86 42:1.86"), (5, "40:2.23 41:2.23 42:2.23"),
               (6, "40.5:10 41:20"), (7, "40:99 40:4 41:3")]
    unknowns = (spark.createDataFrame(spectra, "feature_id BIGINT, spectrum STRING").selectExpr("feature_id", f"{S.vector_tokens('spectrum')} AS tok")
                .selectExpr("feature_id", f"{S.vector_valid('tok')} AS valid", f"CASE WHEN {S.vector_valid('tok')} THEN {S.vector('tok')} END AS vec"))
    pairs = spark.createDataFrame([(a, b, a, b, 73.0) for a, b in [(1, 2), (1, 3), (4, 5), (1, 6), (1, 7)]],
                                  "id_a BIGINT, id_b BIGINT, ord_a BIGINT, ord_b BIGINT, base_mass DOUBLE")
    got = {(r.id_a, r.id_b): (r.ndp, r.disco) for r in merge.similarities(pairs, unknowns).collect()}
    # a spectrum with a fractional m/z is not comparable; flat ones have no variance; a repeated m/z keeps its last intensity
    assert set(got) == {(1, 2), (1, 3), (4, 5), (1, 7)}
    assert got[1, 2] == pytest.approx((0.96, -1.0)) and got[1, 7] == pytest.approx((0.96, -1.0))
    assert got[1, 3] == pytest.approx((0.2683281573, -0.9607689228))
    assert got[4, 5][0] == pytest.approx(1.0) and got[4, 5][1] is None


@pytest.mark.parametrize("measure", ["ndp", "disco"])
@pytest.mark.parametrize("threshold", [0.0, 0.5, 0.7, 0.95])
def test_profiles_drop_only_pairs_that_cannot_match(spark, measure, threshold):
    rng = random.Random(21)
    spectra = [" ".join(f"{m}:{rng.choice([-3, 0, 1, 5, 20, rng.random() * 100])}" for m in rng.sample(range(40, 60), rng.randint(1, 12))) for _ in range(120)]
    spectra += ["", "50.5:3", "41:2", "41:2 42:2", "41:4"]
    rows = [(i, i, 50.0, 1.0, 73.0, s) for i, s in enumerate(spectra)]
    unknowns = (spark.createDataFrame(rows, "feature_id BIGINT, ord BIGINT, rt1 DOUBLE, rt2 DOUBLE, base_mass DOUBLE, spectrum STRING")
                .selectExpr("*", f"{S.vector_tokens('spectrum')} AS tok").selectExpr("*", f"{S.vector_valid('tok')} AS valid")
                .selectExpr("*", f"CASE WHEN valid THEN {S.vector('tok')} END AS vec").selectExpr("*", f"{S.profile('vec')} AS profile")).persist()

    def matches(pairs):
        return {(r.id_a, r.id_b) for r in merge.match_edges(merge.similarities(pairs, unknowns), measure, threshold).collect()}

    few = merge.candidate_pairs(unknowns, matching=(measure, threshold))
    assert matches(few) == matches(merge.candidate_pairs(unknowns))
    assert threshold < 0.7 or few.count() < len(spectra) ** 2 / 4


def test_match_edges_drop_null_and_nan_scores(spark):
    rows = [(1, 2, 1, 2, 73.0, 0.7, None), (1, 3, 1, 3, 73.0, float("nan"), 0.9),
            (2, 3, 2, 3, 73.0, 0.6999999, 0.1), (3, 4, 3, 4, 73.0, None, 1.0)]
    df = spark.createDataFrame(rows, "id_a BIGINT, id_b BIGINT, ord_a BIGINT, ord_b BIGINT, base_mass DOUBLE, "
                                     "ndp DOUBLE, disco DOUBLE")
    assert {(r.id_a, r.id_b) for r in merge.match_edges(df, "ndp", 0.7).collect()} == {(1, 2)}
    assert {(r.id_a, r.id_b) for r in merge.match_edges(df, "disco", 0.7).collect()} == {(1, 3), (3, 4)}


def test_group_mains_pick_largest_total_then_earliest(spark):
    members = [(10, 1, 5, 100.0), (11, 1, 3, 100.0), (12, 1, 9, 50.0),
               (20, 2, 1, 0.0), (21, 2, 2, 0.0)]
    df = spark.createDataFrame(members, "feature_id BIGINT, group_no INT, ord BIGINT, total_area DOUBLE")
    got = {r.group_no: (r.main_id, r.merged_ids, r.n_members, r.group_total)
           for r in merge.group_mains(df).collect()}
    assert got == {1: (11, "11_10_12", 3, 250.0), 2: (20, "20_21", 2, 0.0)}


def test_global_row_number_is_independent_of_partitions(spark):
    from chromaflow.operators.ranking import global_row_number

    rng = random.Random(5)
    ords = rng.sample(range(100_000), 3000)
    df = spark.createDataFrame([(k, o) for k, o in enumerate(ords)], "id BIGINT, o BIGINT")
    want = {k: rank + 1 for rank, (o, k) in enumerate(sorted((o, k) for k, o in enumerate(ords)))}
    for parts in (1, 3, 8):
        got = {r.id: r.row_no for r in global_row_number(df, ["o"], partitions=parts).collect()}
        assert got == want, parts


def test_merge_groups_are_independent_of_shuffle_partitions(spark):
    import os

    from chromaflow.plans import merge as merge_jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in merge_jobs.merge_groups(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and results[0]


def test_settings_of_the_merge_are_compared(spark, small):
    from chromaflow.plans import merge as merge_jobs

    found = {r.setting: tuple(r)[1:] for r in merge_jobs.merge_sensitivity(spark, small).collect()}
    summary = merge_jobs.merge_summary(spark, small).first()
    assert found[1] == (summary.n_candidates, summary.n_edges, summary.n_groups, summary.n_absorbed)
    assert all(found[2][k] >= found[1][k] >= found[3][k] and found[2][k] >= found[4][k] >= found[3][k] for k in (0, 1))
    assert found[5][0] == found[1][0] and found[5][1] <= found[1][1]


@pytest.mark.parametrize("cut", [16384, 30])
def test_scored_pairs_equal_scoring_every_candidate(spark, monkeypatch, cut):
    monkeypatch.setattr(matching, "SLICE", cut)
    monkeypatch.setattr(matching, "PART", cut)
    rng = random.Random(5)
    spectra = [" ".join(f"{m}:{rng.choice([0, 5, 5, 20, rng.random() * 100])}" for m in rng.sample(range(40, 50), rng.randint(1, 8))) for _ in range(250)]
    spectra += ["", "50.5:3", "41:2", "41:2 42:2", "41:4", "41:0"]
    rows = [(i, rng.randint(0, 300), rng.choice([10.0 * rng.randint(-5, 20), rng.uniform(-50, 200)]), rng.uniform(0, 3), rng.choice([73.0, 73.0, 91.0, None]), s)
            for i, s in enumerate(spectra)]
    unknowns = (spark.createDataFrame(rows, "feature_id BIGINT, ord BIGINT, rt1 DOUBLE, rt2 DOUBLE, base_mass DOUBLE, spectrum STRING")
                .selectExpr("*", f"{S.vector_tokens('spectrum')} AS tok").selectExpr("*", f"{S.vector_valid('tok')} AS valid")
                .selectExpr("*", f"CASE WHEN valid THEN {S.vector('tok')} END AS vec").persist())
    scores = lambda df: {(r.id_a, r.id_b): (r.base_mass, r.ndp, r.disco) for r in df.collect()}
    for box in ((10.0, 0.5, True), ((5.0, 10.0), (0.0, 0.3), False)):
        pairs = merge.candidate_pairs(unknowns, *box).persist()
        expected, found = scores(merge.similarities(pairs, unknowns)), scores(matching.scored_pairs(unknowns, *box))
        assert found.keys() == expected.keys() and len(found) > 100
        assert all(found[p][0] == expected[p][0] and found[p][1:] == pytest.approx(expected[p][1:]) for p in found)
        assert matching.count_pairs(unknowns, *box).first()[0] == pairs.count()
        for k, measure in ((1, "ndp"), (2, "disco")):
            few = scores(matching.scored_pairs(unknowns, *box, matching=(measure, 0.7)))
            assert few.keys() == {p for p, s in expected.items() if s[k] is not None and s[k] >= 0.7}
