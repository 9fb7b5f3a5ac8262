-- Detection numbers of the latest export of every feature (cutoff 18250).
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
)
SELECT c.feature_id, any_value(cur.exported_at) AS exported_at,
       CAST(count(*) FILTER (WHERE c.role = 'real' AND c.area > 18250) AS INTEGER) AS dn,
       CAST(count(*) FILTER (WHERE c.role <> 'real' AND c.area > 18250) AS INTEGER) AS dn_blanks
FROM cells c JOIN cur USING (feature_id) GROUP BY c.feature_id
