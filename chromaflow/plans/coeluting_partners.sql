-- For every feature the coeluting one whose log10 areas in real samples correlate best.
WITH cur AS (
    SELECT * FROM feature_sheet
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY exported_at DESC) = 1
),
roles AS (
    SELECT sample_id, sheet_pos,
           CASE WHEN starts_with(sample_id, 'Blank_') THEN 'procedural_blank'
                WHEN contains(sample_id, 'FB') THEN 'field_blank' ELSE 'real' END AS role
    FROM injections
),
wide AS (SELECT * EXCLUDE (ord, exported_at, name, cas, quant_mass, base_mass, rt1, rt2, ri_calc, ri_lib, ri_semi_std_np, ri_std_np, ri_ai, ri_source, spectrum, spectrum_pairs, keep, confidence_level, target_hit, norman_hit, area_ave) FROM cur),
cells AS (
    SELECT u.feature_id, u.sample_id, r.sheet_pos, r.role, CASE WHEN isnan(u.area) THEN NULL ELSE u.area END AS area
    FROM wide UNPIVOT INCLUDE NULLS (area FOR sample_id IN (COLUMNS(* EXCLUDE (feature_id)))) u
    JOIN roles r USING (sample_id)
),
vals AS (
    SELECT feature_id, list(log10(greatest(coalesce(area, 18250), 18250)) ORDER BY sample_id) AS v
    FROM cells WHERE role = 'real' GROUP BY feature_id
),
f AS (SELECT c.feature_id, c.ord, c.rt1, c.rt2, v FROM cur c JOIN vals USING (feature_id) WHERE list_min(v) < list_max(v)),
pairs AS (
    SELECT a.feature_id, b.feature_id AS partner_id, b.ord, a.v AS va, b.v AS vb
    FROM f a JOIN f b ON b.rt1 BETWEEN a.rt1 - 10.001 AND a.rt1 + 10.001
    WHERE round(abs(a.rt1 - b.rt1), 3) <= 10 AND round(abs(a.rt2 - b.rt2), 3) <= 0.5 AND a.feature_id <> b.feature_id
),
points AS (SELECT feature_id, partner_id, ord, unnest(va) AS x, unnest(vb) AS y FROM pairs),
scored AS (SELECT feature_id, partner_id, ord, round(corr(x, y), 6) AS correlation FROM points GROUP BY ALL)
SELECT feature_id, count(*) OVER (PARTITION BY feature_id) AS n_coeluting, partner_id, correlation
FROM scored QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY correlation DESC, ord) = 1
