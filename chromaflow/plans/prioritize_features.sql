-- Priority and ranking of every current feature as coded (cutoff 18250).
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
f AS (SELECT feature_id, name, coalesce(keep IN ('IS', 'RS', 'Mix1', 'Mix2', 'Mix1&2', 'X', '(X)'), false) AS by_keep,
           coalesce(confidence_level IN (1, 2), false) AS by_cl,
           (coalesce(target_hit NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A'), false) OR coalesce(norman_hit NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A'), false)) AS by_hit FROM cur),
b AS (
    SELECT feature_id,
           ceil(avg(area) FILTER (WHERE role = 'procedural_blank' AND area > 0)) AS b,
           count(*) FILTER (WHERE role = 'real' AND area > 18250) AS dn
    FROM cells GROUP BY feature_id
),
strong AS (
    SELECT c.feature_id, count(*) AS n_strong
    FROM cells c JOIN b USING (feature_id)
    WHERE c.role = 'real' AND c.area > 18250 AND b.b IS NOT NULL AND c.area / b.b >= 5
    GROUP BY c.feature_id
),
st AS (
    SELECT f.feature_id, f.name, (f.by_keep OR f.by_cl OR f.by_hit) AS exempt, b.dn,
           CASE WHEN b.b IS NOT NULL THEN b.dn ELSE 0 END AS n_valid,
           coalesce(strong.n_strong, 0) AS n_strong
    FROM f JOIN b USING (feature_id) LEFT JOIN strong USING (feature_id)
),
p AS (
    SELECT *, n_valid / (SELECT count(*) FROM roles WHERE role = 'real') AS coverage,
           CASE WHEN n_valid > 0 THEN n_strong / n_valid ELSE 0 END AS share
    FROM st
),
r AS (
    SELECT feature_id, exempt,
           CAST(CASE WHEN exempt OR (coverage >= 0.10 AND share >= 0.5) THEN 2 ELSE 0 END AS INTEGER) AS priority,
           CAST(CASE WHEN exempt OR (coverage >= 0.10 AND share >= 0.5) THEN 2
                     WHEN coalesce(contains(name, 'Feature'), false) AND dn / (SELECT count(*) FROM roles WHERE role = 'real') * 100 >= 2.5 THEN 1
                     ELSE 0 END AS INTEGER) AS ranking
    FROM p
)
SELECT feature_id, exempt, priority, ranking FROM r
